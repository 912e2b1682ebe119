"""Jobs that make inserts idempotent."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date

from solerow.functions.columns import total
from solerow.functions.times import timestamp_ntz_lit
from solerow.operators import batches, redirects
from solerow.operators.fates import CleaningRules
from solerow.plans.roles import BATCHES, DELIVERIES, MERGE_ORDER
from solerow.sources.catalog import read_table
from solerow.sources.folders import Folder, Location
from solerow.sources.workspace import (
    materialize,
    releasing_intermediates,
    new_work_folder,
)
from solerow.tables.appending import SummingTable
from solerow.tables.clean_events import CleanEventTable
from solerow.tables.loads import BatchTable, InsertOnlyTable
from solerow.tables.token_batches import TokenBatchTable

RETRY_WINDOW = timedelta(minutes=10)
CANDIDATE_WINDOW_SIZES = [1, 10, 100, 1000]
SECOND_LOAD_START = datetime(2024, 1, 16)
ROLLUP_KEYS = ["tenant_id", "event_day"]
CLEANING_RULES = CleaningRules(
    feed=DELIVERIES,
    event_time="event_ts",
    action=["tenant_id", "user_id", "event_type", "record_key", "amount"],
    double_submit_gap=timedelta(seconds=5),
)


def load_new_events(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Load new events from the feed into a copy of the stored events; return the inserted rows."""
    folder = folder or new_work_folder(spark, "events")
    stored_events = read_table(spark, data_dir, "stored_events")
    table = InsertOnlyTable(spark, folder, stored_events.schema)
    table.create(stored_events)
    deliveries = read_table(spark, data_dir, "deliveries")
    return table.load(deliveries, DELIVERIES.keys, DELIVERIES.arrival)


def publish_clean_events(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Load the feed, remapping merged user ids and dropping redeliveries and double submits.

    Return the final user id and load outcome of each delivery.
    """
    folder = folder or new_work_folder(spark, "clean-events")
    stored_events, deliveries, merges = (
        read_table(spark, data_dir, name)
        for name in ("stored_events", "deliveries", "user_merges")
    )
    table = CleanEventTable(spark, folder, stored_events.schema, CLEANING_RULES)
    table.create(stored_events)
    with releasing_intermediates():
        id_mapping = redirects.resolve_redirects(
            merges, "from_user_id", "to_user_id", MERGE_ORDER
        )
        remapped = redirects.remap_to_survivors(
            deliveries, "user_id", id_mapping, spread_by=["delivery_id"]
        )
        audit_log = table.load(materialize(remapped))
    return audit_log.select(
        "delivery_id", col("user_id").alias("final_user_id"), "fate"
    )


def rollup_loaded_events(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Load the feed in two increments and maintain deduplicated daily totals per tenant."""
    folder = folder or new_work_folder(spark, "events-with-rollup")
    deliveries = read_table(spark, data_dir, "deliveries")
    root = Folder(spark, folder)
    events = InsertOnlyTable(
        spark, root / "events", deliveries.drop(*DELIVERIES.arrival).schema
    )
    rollup = SummingTable(
        spark, root / "rollup", _daily_totals(deliveries).schema, ROLLUP_KEYS
    )
    in_first_load = col("received_ts") < timestamp_ntz_lit(SECOND_LOAD_START)
    for increment in (
        deliveries.filter(in_first_load),
        deliveries.filter(~in_first_load),
    ):
        events.load(increment, DELIVERIES.keys, DELIVERIES.arrival)
        events.feed(rollup, _daily_totals)
    return rollup.current()


def load_batches_once(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Load each batch of readings once, skipping retries with identical content."""
    folder = folder or new_work_folder(spark, "readings")
    rows = read_table(spark, data_dir, "batch_rows")
    table = BatchTable(spark, folder, rows.schema, BATCHES.batch_id)
    table.load(rows)
    return table.read()


def dedup_batches_by_token(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Load one complete batch per retry token, quarantine invalid ones, and return each status."""
    folder = folder or new_work_folder(spark, "readings")
    headers = read_table(spark, data_dir, "insert_batches")
    rows = read_table(spark, data_dir, "batch_rows")
    table = TokenBatchTable(spark, folder, rows.schema, headers.schema, BATCHES)
    table.load(headers, rows)
    return table.ledger().select("batch_id", "n_rows", "verdict", "retry_of")


def recent_batch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that duplicate one from the same producer within ten minutes."""
    headers = read_table(spark, data_dir, "insert_batches")
    rows = read_table(spark, data_dir, "batch_rows")
    return batches.detect_recent_retries(headers, rows, BATCHES, RETRY_WINDOW)


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose rows partially or fully overlap with earlier batches."""
    return batches.batch_overlap(
        read_table(spark, data_dir, "batch_rows"), BATCHES.batch_id
    )


def batch_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate batches detected by per-producer dedup windows of 1 to 1,000 batches."""
    headers = read_table(spark, data_dir, "insert_batches")
    rows = read_table(spark, data_dir, "batch_rows")
    return batches.measure_window_coverage(
        headers, rows, BATCHES, CANDIDATE_WINDOW_SIZES
    )


def retry_token_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retry tokens reused for different rows, where deduplicating by token would lose data."""
    headers = read_table(spark, data_dir, "insert_batches")
    return batches.find_token_conflicts(
        headers, read_table(spark, data_dir, "batch_rows"), BATCHES
    )


def _daily_totals(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("event_day", to_date("event_ts"))
        .groupBy(*ROLLUP_KEYS)
        .agg(count("*").alias("n_events"), total("amount").alias("amount_total"))
    )
