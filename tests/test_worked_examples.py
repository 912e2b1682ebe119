"""Test jobs on small inputs against manually computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from solerow.plans.registry import get_jobs
from solerow.sources.catalog import SCHEMAS
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as (column names, *rows) tuples. Omitted columns are null."""

    def pad_rows_to_schema(table_name, columns, *rows):
        schema_cols = StructType.fromDDL(SCHEMAS[table_name]).names
        return [
            tuple(dict(zip(columns.split(), row)).get(c) for c in schema_cols)
            for row in rows
        ]

    def run_job(job_name, **tables):
        rows_by_table = {
            name: pad_rows_to_schema(name, *spec) for name, spec in tables.items()
        }
        return get_jobs()[job_name](spark, str(write_tables(tmp_path, rows_by_table)))

    return run_job


def test_only_partitions_covered_by_feed_are_flagged_for_reload(run):
    feed_rows = [
        ("same", 1, "x"),
        ("same", 1, "y"),
        ("changed", 2, "x"),
        ("new", 3, "x"),
        ("b", 5, "x"),
    ]
    stored_rows = [
        ("same", 1, "x"),
        ("changed", 2, "y"),
        ("old", 4, "x"),
        ("a", 5, "x"),
        ("b", 5, "x"),
    ]
    report_df = run(
        "diverging_partitions",
        deliveries=(
            "delivery_id received_ts event_uid event_ts props",
            *[
                (i, day(9), uid, day(d), props)
                for i, (uid, d, props) in enumerate(feed_rows)
            ],
        ),
        stored_events=(
            "event_uid event_ts props",
            *[(uid, day(d), props) for uid, d, props in stored_rows],
        ),
    )
    assert_same_rows(
        report_df.drop("tenant_id"),
        [
            (date(2024, 1, 2), 1, 1, 0, "differs"),
            (date(2024, 1, 3), 0, 1, 0, "not_loaded"),
            (date(2024, 1, 4), 1, 0, 1, "not_in_feed"),
            (date(2024, 1, 5), 2, 1, 1, "not_in_feed"),
        ],
    )


def test_single_batch_window_detects_only_consecutive_duplicates(run):
    headers = [(batch_id, day(batch_id), batch_id // 5) for batch_id in range(1, 6)]
    report_df = run(
        "batch_window_coverage",
        insert_batches=("batch_id received_ts producer_id", *headers),
        batch_rows=("batch_id sensor", *enumerate("aabaa", 1)),
    )
    assert_same_rows(report_df, [(1, 1, 1), (10, 2, 0), (100, 2, 0), (1000, 2, 0)])


def test_retry_token_reused_with_different_rows_is_a_conflict(run):
    headers = [
        (batch_id, day(batch_id), 7, token)
        for batch_id, token in enumerate("ttttuu", 1)
    ]
    contents = enumerate(["a", "a", "bc", "cb", "d", "d"], 1)
    report_df = run(
        "retry_token_conflicts",
        insert_batches=("batch_id received_ts producer_id retry_token", *headers),
        batch_rows=(
            "batch_id sensor",
            *[(i, sensor) for i, text in contents for sensor in text],
        ),
    )
    assert_same_rows(report_df, [(7, "t", 4, 2, 2)])


def test_key_spelling_variants_are_grouped_per_tenant(run):
    keys = [(1, "Ré"), (1, "Ré"), (1, "ré "), (1, "other"), (2, "RÉ")]
    log_rows = [(change_id, day(1), *key) for change_id, key in enumerate(keys)]
    columns = "change_id logged_ts tenant_id record_key"
    [result_row] = run(
        "key_spelling_variants", record_log=(columns, *log_rows)
    ).collect()
    assert result_row == (1, "ré", 2, 3, "Ré")


def test_each_new_version_cancels_previous_version(run):
    log_rows = [
        (1, 1, "new", None),
        (2, 2, "paid", None),
        (2, 2, "paid", None),
        (3, 3, None, True),
    ]
    signed_df = run(
        "signed_rows_from_log",
        record_log=(
            "change_id ver status deleted logged_ts",
            *[(*row, day(1)) for row in log_rows],
        ),
    )
    expected = [("new", 1), ("new", -1), ("paid", 1), ("paid", -1)]
    assert_same_rows(signed_df.select("status", "row_sign"), expected)


def test_stream_collapses_out_of_order_cancellations_and_ignores_replays(run):
    entries = [
        (1, day(1), 1, -1),
        (2, day(5), 1, 1),
        *[(3, day(5), 2, 1)] * 2,
        (4, day(9), 3, -1),
    ]
    columns = "entry_id logged_ts ver row_sign"
    collapsed_df = run(
        "stream_collapse_signed_rows", session_states=(columns, *entries)
    )
    assert_same_rows(collapsed_df.select("ver", "net"), [(2, 1), (3, -1)])


def test_rollup_does_not_double_count_redelivery_in_later_load(run):
    feed_rows = [
        (1, day(1), "a", day(1), 5),
        (2, day(20), "a", day(1), 5),
        (3, day(20), "b", day(1), 2),
    ]
    columns = "delivery_id received_ts event_uid event_ts amount"
    rollup_df = run("rollup_loaded_events", deliveries=(columns, *feed_rows))
    assert_same_rows(rollup_df, [(None, date(2024, 1, 1), 2, 7)])


def test_only_partition_with_exact_duplicates_is_rewritten(run):
    stored_rows = [("a", day(1)), ("a", day(1)), ("a", day(2)), ("b", day(2))]
    report_df = run(
        "dedup_dirty_days", stored_events=("event_uid event_ts", *stored_rows)
    )
    expected = [(date(2024, 1, 1), 1, True), (date(2024, 1, 2), 2, False)]
    assert_same_rows(report_df.select("event_day", "n_after", "rewritten"), expected)
