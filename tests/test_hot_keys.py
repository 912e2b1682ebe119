"""Tests that a hot key with a third of all rows is split across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from solerow.operators.ordered import SLICE, KeyOrder
from solerow.operators.skew import SLICES_PER_PARTITION, HotKeys
from tests.comparison import assert_same_rows

N_ROWS, N_PARTITIONS = 30_000, 32


@pytest.fixture
def skewed(spark, split_keys, configure):
    """Return a DataFrame where a third of the keys are null and times have many ties and nulls."""
    configure("spark.sql.shuffle.partitions", N_PARTITIONS)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(N_ROWS).selectExpr(
        "id",
        "if(id % 3 = 0, null, id % 1000) AS k",
        "nullif(pmod(hash(id), 3), 0) AS t",
        "nullif(pmod(hash(id, 1), 50000), 7) AS v",
    )


def largest_task_fraction(df) -> float:
    """Return the fraction of rows in the largest partition.

    Collects every column so that Spark cannot prune the work being measured.
    """
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_only_frequent_keys_are_hot_and_slice_count_is_bounded(skewed):
    hot_keys = HotKeys.find(skewed, ["k"])
    assert len(hot_keys.slices_by_hash) == 1
    assert hot_keys.max_slices == pytest.approx(
        SLICES_PER_PARTITION * N_PARTITIONS / 3, rel=0.2
    )
    assert not HotKeys.find(skewed, ["id"])


def test_attach_matches_window_aggregate_without_skew(skewed):
    actual_df = HotKeys.find(skewed, ["k"]).attach(skewed, "total", F.sum("v"), ["id"])
    baseline_df = skewed.withColumn("total", F.sum("v").over(Window.partitionBy("k")))
    assert_same_rows(actual_df, baseline_df)
    assert (
        largest_task_fraction(actual_df)
        < 0.1
        < 0.3
        < largest_task_fraction(baseline_df)
    )


def test_lookup_does_not_drop_or_duplicate_rows(skewed, table):
    lookup_df = table(
        [(None, "hot"), (1, "one"), (-1, "unused")], "k BIGINT, name STRING"
    )
    joined_df = HotKeys.find(skewed, ["k"]).lookup(skewed, lookup_df, "left", ["id"])
    expected_df = skewed.selectExpr(
        "*", "CASE WHEN k IS NULL THEN 'hot' WHEN k = 1 THEN 'one' END"
    )
    assert_same_rows(joined_df, expected_df)
    assert largest_task_fraction(joined_df) < 0.1


def test_identical_rows_are_distributed_across_partitions(skewed):
    duplicates_df = skewed.select("k")
    assert (
        largest_task_fraction(
            HotKeys.find(duplicates_df, ["k"]).attach(duplicates_df, "n", count("*"))
        )
        < 0.2
    )


@pytest.mark.parametrize("fitted_on", ["true", "t = 1"])
def test_ordered_windows_are_exact_regardless_of_slice_boundaries(skewed, fitted_on):
    key_order = KeyOrder.fit(skewed.where(fitted_on), ["k"], ["t", "id"])
    window = Window.partitionBy("k").orderBy(asc_nulls_last("t"), "id")
    value = struct("v")
    cases = [
        (key_order.previous(skewed, "x", value), lag(value)),
        (key_order.following(skewed, "x", value), lead(value)),
        (key_order.running_max(skewed, "x", col("v")), F.max("v")),
        (key_order.row_number(skewed, "x"), row_number()),
    ]
    for actual_df, window_fn in cases:
        assert_same_rows(actual_df, skewed.withColumn("x", window_fn.over(window)))


def test_ordered_windows_are_balanced(skewed):
    key_order = KeyOrder.fit(skewed, ["k"], ["t", "id"])
    assert largest_task_fraction(key_order.row_number(skewed, "x")) < 0.1


def test_supports_thousands_of_slices_per_key(skewed, configure):
    configure("spark.sql.shuffle.partitions", 2_000)
    configure("spark.sql.adaptive.enabled", True)
    key_order = KeyOrder.fit(skewed, ["k"], ["id"])
    assert key_order.sliced(skewed).select(SLICE).distinct().count() > 2_000
    numbered_df = key_order.row_number(skewed, "place").where("k IS NULL")
    assert numbered_df.where("place = id div 3 + 1").count() == N_ROWS // 3
