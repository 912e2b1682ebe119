"""Jobs that deduplicate by selecting surviving rows or merging duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from solerow.operators import matching, merging, sequences, signed, survivors
from solerow.operators.throttle import throttle
from solerow.plans.roles import DELIVERIES, RECORD_FIELDS, RECORDS, SESSIONS
from solerow.sources.catalog import read_table

VERSIONS_TO_KEEP = 3
ACTION_DEDUP_KEYS = ["user_id", "tenant_id", "event_type", "record_key", "amount"]
DOUBLE_SUBMIT_GAP = timedelta(seconds=5)
THROTTLE_WAIT = timedelta(minutes=10)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sensor readings within and across insert batches."""
    return survivors.distinct_rows(
        read_table(spark, data_dir, "batch_rows").drop("batch_id")
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored events with the feed and drop duplicate rows."""
    feed = read_table(spark, data_dir, "deliveries").drop(*DELIVERIES.arrival)
    return survivors.union_distinct(read_table(spark, data_dir, "stored_events"), feed)


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each user's latest delivery by event time."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return survivors.keep_latest(deliveries, ["user_id"], ["event_ts", "delivery_id"])


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest version of each record."""
    log = read_table(spark, data_dir, "record_log")
    return survivors.keep_first(log, RECORDS.keys, RECORDS.order_by)


def keep_n_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each record's three latest changes, ranked by recency."""
    log = read_table(spark, data_dir, "record_log")
    return survivors.keep_n_per_key(
        log, RECORDS.keys, RECORDS.order_by, VERSIONS_TO_KEEP
    )


def keep_latest_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each record's latest row, excluding records whose latest row is a tombstone."""
    log = read_table(spark, data_dir, "record_log")
    return survivors.keep_latest_live(
        log, RECORDS.keys, RECORDS.order_by, RECORDS.deleted
    )


def dedup_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest document id and the content fingerprint for each distinct text."""
    documents = read_table(spark, data_dir, "documents")
    return survivors.dedup_by_content(documents, "text", "doc_id").select(
        "doc_id", "fingerprint"
    )


def dedup_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first delivery per event and payload, ignoring JSON serialisation differences."""
    deliveries = read_table(spark, data_dir, "deliveries")
    payloads = deliveries.select(*DELIVERIES.arrival, "event_uid", "props")
    deduped = matching.dedup_json_payloads(
        payloads, DELIVERIES.keys, "props", DELIVERIES.arrival
    )
    return deduped.drop("received_ts")


def drop_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop consecutive deliveries of the same event type per user, keeping the first."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return sequences.drop_consecutive(
        deliveries, ["user_id"], ["event_ts", "delivery_id"], compared=["event_type"]
    )


def debounce_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce double submits, returning one row per burst.

    A double submit repeats the same action under a new event id within a few seconds.
    """
    deliveries = read_table(spark, data_dir, "deliveries").drop("props")
    events = survivors.keep_first(deliveries, DELIVERIES.keys, DELIVERIES.arrival)
    bursts = sequences.debounce(
        events.drop("received_ts"),
        ACTION_DEDUP_KEYS,
        "event_ts",
        "delivery_id",
        DOUBLE_SUBMIT_GAP,
        resembles=deliveries,
    )
    n_events = col("n_rows").alias("n_events")
    return bursts.select("delivery_id", "event_uid", "event_ts", "last_ts", n_events)


def throttle_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle deliveries to at most one per user and event type every ten minutes."""
    keys = ["user_id", "event_type"]
    rows = read_table(spark, data_dir, "deliveries").select(
        "delivery_id", *keys, "received_ts"
    )
    return throttle(rows, keys, "received_ts", "delivery_id", THROTTLE_WAIT)


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items into one row per order key and line number."""
    return merging.merge_duplicates(
        read_table(spark, data_dir, "lineitem"),
        ["l_orderkey", "l_linenumber"],
        [
            count("*").alias("n_rows"),
            F.sum("l_quantity").alias("quantity"),
            F.max("l_shipdate").alias("last_ship"),
        ],
    )


def merge_sparse_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each record's partial updates since its last delete into its latest known values."""
    log = read_table(spark, data_dir, "record_log")
    return merging.merge_sparse_updates(log, RECORDS, RECORD_FIELDS)


def collapse_signed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the session log to the state and cancel rows that do not offset each other."""
    return signed.collapse_signed_rows(
        read_table(spark, data_dir, "session_states"), SESSIONS
    )
