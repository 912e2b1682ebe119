"""Tests for deduplication: tie-breaking, nulls, tombstones, and incremental load invariants."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, expr, raise_error

import solerow
from solerow import SchemaError
from tests.comparison import assert_same_rows, values

SCHEMA = "id BIGINT, k STRING, ver BIGINT, val STRING, deleted BOOLEAN"
KEYS, ORDER = ["k"], ["ver", "id"]

keys_and_versions = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])),
    max_size=12,
)


@pytest.fixture(scope="module")
def versions(table):
    return table(
        [
            (1, "a", 1, "x", False),
            (2, "a", 2, "y", False),
            (3, "a", 2, "x", False),
            (4, "b", 1, "p", False),
            (5, "b", 2, "p", True),
            (6, None, 1, "m", False),
            (7, None, 2, "n", None),
            (8, "c", None, None, False),
            (9, "d", None, "q", True),
            (10, "d", 1, "r", False),
        ],
        SCHEMA,
    )


def test_keep_latest_breaks_ties_by_next_ordering_column(versions):
    assert values(solerow.keep_latest(versions, KEYS, ORDER), "id") == [3, 5, 7, 8, 10]


def test_keep_first_sorts_null_versions_last(versions):
    assert values(solerow.keep_first(versions, KEYS, ORDER), "id") == [1, 4, 6, 8, 10]


def test_keep_n_per_key_ignores_exact_duplicates(versions):
    top_n_df = solerow.keep_n_per_key(versions.union(versions), KEYS, ORDER, 2)
    assert values(top_n_df, "id") == list(range(2, 11))
    assert values(top_n_df.filter("recency = 2"), "id") == [2, 4, 6, 9]


def test_key_is_dropped_only_when_latest_row_is_tombstone(versions):
    assert values(solerow.keep_latest_live(versions, KEYS, ORDER, "deleted"), "id") == [
        3,
        7,
        8,
        10,
    ]


def test_tombstone_condition_accepts_column_expression(versions):
    live_df = solerow.keep_latest_live(versions, KEYS, ORDER, col("val") == "x")
    assert values(live_df, "id") == [5, 7, 8, 10]


def test_drop_consecutive_removes_only_adjacent_duplicates(versions):
    deduped_df = solerow.drop_consecutive(versions, KEYS, ["id"], ["val"])
    assert values(deduped_df, "id") == [1, 2, 3, 4, 6, 7, 8, 9, 10]


def test_null_keys_form_one_group(versions):
    groups = solerow.duplicate_groups(versions, KEYS)
    assert_same_rows(groups, [("a", 3), ("b", 2), ("d", 2), (None, 2)])
    assert_same_rows(solerow.duplicate_profile(versions, KEYS), [(10, 5, 5)])
    assert solerow.distinct_rows(versions, ["k", "val"]).count() == 8


def test_new_rows_uses_null_safe_key_matching(versions, table):
    existing_df = table([(None,), (None,), ("a",)], "k STRING")
    assert values(solerow.new_rows(versions, existing_df, KEYS, ORDER), "id") == [
        5,
        8,
        10,
    ]


def test_upsert_keeps_existing_row_when_all_ordering_columns_tie(table):
    existing_df = table([(1, "a", 1, "stored", False)], SCHEMA)
    changes_df = table([(1, "a", 1, "then changed", False)], SCHEMA)
    assert_same_rows(
        solerow.upsert_latest(existing_df, changes_df, KEYS, ORDER), existing_df
    )


def test_distinct_rows_normalizes_negative_zero_and_nan(table):
    df = table([(-0.0,), (-0.0,), (math.nan,), (-math.nan,)], "x DOUBLE")
    zero, nan = values(solerow.distinct_rows(df), "x")
    assert math.copysign(1, zero) == 1 and math.isnan(nan)


def test_supports_map_payloads_and_special_characters_in_column_names(versions):
    df = versions.withColumnRenamed("k", "the.k`ey").withColumn(
        "m", create_map("id", "val")
    )
    keys = ["the.k`ey"]
    assert values(solerow.keep_n_per_key(df, keys, ORDER, 1), "id") == [3, 5, 7, 8, 10]
    marked_df = solerow.mark_duplicates(df, keys, ORDER, "id")
    assert values(marked_df.filter("NOT is_duplicate"), "id") == [1, 4, 6, 8, 10]


@given(pairs=keys_and_versions, cut=st.integers(0, 12))
def test_incremental_upsert_matches_full_recompute(table, pairs, cut):
    rows = [(row_id, key, ver, "", False) for row_id, (key, ver) in enumerate(pairs)]
    sorted_rows = sorted(rows, key=lambda row: (row[2] or 0, row[0]))
    expected = {row[1]: row for row in sorted_rows}.values()
    snapshot_df = solerow.keep_latest(table(rows[:cut], SCHEMA), KEYS, ORDER)
    changes_df = table(rows[cut // 2 :], SCHEMA).repartition(3)
    assert_same_rows(
        solerow.upsert_latest(snapshot_df, changes_df, KEYS, ORDER), expected
    )


@pytest.mark.parametrize(
    "operation",
    [
        solerow.distinct_rows,
        lambda df: solerow.union_distinct(df, df),
        lambda df: solerow.keep_first(df, KEYS, ORDER),
        lambda df: solerow.keep_latest_live(df, KEYS, ORDER, "deleted"),
        lambda df: solerow.keep_n_per_key(df, KEYS, ORDER, 2),
        lambda df: solerow.dedup_by_content(df, "val", "id"),
        lambda df: solerow.drop_consecutive(df, KEYS, ["id"], ["val"]),
    ],
)
def test_operations_are_idempotent(versions, operation):
    result_df = operation(versions)
    assert_same_rows(operation(result_df.repartition(3)), result_df)


@pytest.mark.parametrize(
    ("keys", "order_by", "message"),
    [
        (["nope"], ORDER, "unknown columns .'nope'. in keys"),
        (KEYS, ["nope"], "unknown columns .'nope'. in order_by"),
        ([], ORDER, "non-empty list"),
        ("k", ORDER, "non-empty list"),
    ],
)
def test_invalid_columns_are_rejected_before_reading(versions, keys, order_by, message):
    unreadable_df = versions.filter(raise_error("was read").isNull())
    with pytest.raises(SchemaError, match=message):
        solerow.keep_latest(unreadable_df, keys, order_by)


@pytest.mark.parametrize(
    "value", ["map(1, 2)", "parse_json('1')", "array(struct(map(1, 2)))"]
)
def test_maps_and_variants_cannot_be_compared(versions, value):
    with pytest.raises(SchemaError, match="'extra'.*cannot be compared"):
        solerow.distinct_rows(versions.withColumn("extra", expr(value)))


def test_input_schemas_must_match_ignoring_column_order(versions):
    reordered_df = versions.select(*reversed(versions.columns))
    assert_same_rows(solerow.union_distinct(versions, reordered_df), versions)
    with pytest.raises(SchemaError, match="val: expected string, found no column"):
        solerow.union_distinct(versions, versions.drop("val"))
    downcast_df = versions.withColumn("ver", col("ver").cast("int"))
    with pytest.raises(SchemaError, match="ver: expected bigint, found int"):
        solerow.upsert_latest(versions, downcast_df, KEYS, ORDER)
