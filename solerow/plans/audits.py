"""Audit jobs that compute exact duplicate metrics and diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from solerow.operators import audit, key_discovery, numbering, redelivery, uploads
from solerow.plans.roles import (
    CHANGE_LINE_SCHEMA,
    DELIVERIES,
    EVENT_PAYLOAD,
    RECORDS,
    TENANT_EVENT_KEYS,
)
from solerow.sources.catalog import read_table

# A minute, ten minutes, an hour, a day, a week and 31 days.
CANDIDATE_DELAY_MINUTES = [1, 10, 60, 1440, 10080, 44640]

SESSION_COLUMNS = [
    "session_id",
    "ver",
    "row_sign",
    "tenant_id",
    "page_views",
    "active_secs",
]


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events that a tenant received more than once."""
    return audit.duplicate_groups(
        read_table(spark, data_dir, "deliveries"), TENANT_EVENT_KEYS
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's total rows, distinct keys and duplicate rows."""
    return audit.duplicate_profile(
        read_table(spark, data_dir, "deliveries"), TENANT_EVENT_KEYS
    )


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each redelivery and link it to the event's first delivery."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return audit.mark_duplicates(
        deliveries, DELIVERIES.keys, DELIVERIES.arrival, "delivery_id"
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered with conflicting payloads, and report the columns that differ."""
    deliveries = read_table(spark, data_dir, "deliveries")
    conflicts = audit.find_conflicting_duplicates(
        deliveries, DELIVERIES.keys, EVENT_PAYLOAD
    )
    return conflicts.withColumnRenamed("n_rows", "n_deliveries")


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a tenant's record keys that differ only in case, surrounding spaces or Unicode form."""
    log = read_table(spark, data_dir, "record_log")
    return audit.find_spelling_variants(log, ["tenant_id"], "record_key")


def version_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records with replayed, missing, tied, skipped or out-of-order versions."""
    return audit.find_version_anomalies(
        read_table(spark, data_dir, "record_log"), RECORDS
    )


def log_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous ranges of change ids that appear once, were replayed or are missing."""
    return numbering.find_id_runs(
        read_table(spark, data_dir, "record_log"), RECORDS.change_id
    )


def cross_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates missed when each day is deduplicated independently."""
    deliveries = read_table(spark, data_dir, "deliveries")
    with_day = deliveries.withColumn("received_day", to_date("received_ts"))
    return audit.count_new_keys_by_period(
        with_day, DELIVERIES.keys, "received_day"
    ).select(
        "received_day",
        "n_rows",
        (col("n_rows") - col("n_keys")).alias("n_same_day"),
        col("n_seen").alias("n_seen_before"),
        "n_new",
    )


def redelivery_delay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates detected and late events dropped for each candidate watermark delay."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return redelivery.measure_watermark_coverage(
        deliveries, DELIVERIES, "event_ts", CANDIDATE_DELAY_MINUTES
    )


def reconcile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored events with the feed by key: missing, conflicting or stored repeatedly."""
    stored = read_table(spark, data_dir, "stored_events")
    deliveries = read_table(spark, data_dir, "deliveries")
    return audit.reconcile_extracts(stored, deliveries, DELIVERIES.keys, EVENT_PAYLOAD)


def diverging_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenant-day partitions that differ from the deduplicated feed, and flag safe reloads."""
    stored, deliveries = (
        read_table(spark, data_dir, name).withColumn("event_day", to_date("event_ts"))
        for name in ("stored_events", "deliveries")
    )
    return audit.find_partitions_to_reload(
        stored, deliveries, DELIVERIES, ["tenant_id", "event_day"]
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that fan out between the feed and the raw log, inflating rows and amounts."""
    deliveries = read_table(spark, data_dir, "deliveries")
    log = read_table(spark, data_dir, "record_log")
    return audit.measure_join_fanout(
        deliveries, log, RECORDS.keys, "amount"
    ).withColumnsRenamed({"n_facts": "n_deliveries", "n_lookup_rows": "n_log_rows"})


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each uploaded file's blank, valid and invalid lines, and detect duplicate uploads."""
    return uploads.build_upload_report(
        read_table(spark, data_dir, "landing_lines"), CHANGE_LINE_SCHEMA
    )


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal candidate keys that are at least 99% unique over distinct session log rows."""
    sessions = read_table(spark, data_dir, "session_states")
    return key_discovery.discover_keys(sessions, SESSION_COLUMNS, min_share=0.99)
