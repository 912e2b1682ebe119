"""Streaming jobs that replay the stored tables as micro-batches, with restarts in between."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date

from solerow.functions.columns import total
from solerow.functions.times import hour_start
from solerow.operators.signed import aggregate_net_versions
from solerow.operators.sketches import approx_distinct_keys
from solerow.plans.roles import DELIVERIES, RECORD_FIELDS, RECORDS, SESSIONS
from solerow.sources.catalog import read_table
from solerow.sources.folders import Location
from solerow.sources.workspace import new_work_folder
from solerow.streaming import operators
from solerow.streaming.arrivals import FirstArrivalDedup, DuplicateRateMonitor
from solerow.streaming.bounded import TtlDedup, WatermarkDedup
from solerow.streaming.changes import LiveTotalsJob, ChangeDetectionJob, UpsertJob
from solerow.streaming.job import (
    AppendModeJob,
    UpdateModeJob,
    CompleteModeJob,
    StreamJob,
)
from solerow.streaming.operators import DEFAULT_SALTS
from solerow.streaming.replay import replay

WATERMARK_DELAY = timedelta(minutes=10)
KEY_TTL = timedelta(hours=24)
STORM_THRESHOLD_PERCENT = 30
EVENT_DEDUP_KEYS = ["event_uid", "event_ts", "event_type", "amount"]


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    folder: Location | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Deduplicate the at-least-once feed with unbounded state, emitting each event once."""
    folder = folder or new_work_folder(spark, "unique-events")
    deliveries = read_table(spark, data_dir, "deliveries")

    def build_job(stream: DataFrame) -> StreamJob:
        events = operators.stream_dedup(stream, DELIVERIES.keys, salts)
        return AppendModeJob(events, folder)

    return replay(build_job, [deliveries], DELIVERIES.received_at, folder)


def stream_dedup_within_delay(
    spark: SparkSession,
    data_dir: str,
    folder: Location | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Deduplicate within a ten-minute event-time watermark, dropping and counting late rows."""
    folder = folder or new_work_folder(spark, "timely-events")
    deliveries = read_table(spark, data_dir, "deliveries")

    def build_job(stream: DataFrame) -> StreamJob:
        return WatermarkDedup(
            stream, folder, DELIVERIES, "event_ts", WATERMARK_DELAY, salts
        )

    return replay(build_job, [deliveries], DELIVERIES.received_at, folder)


def stream_dedup_expiring(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Deduplicate with a 24-hour key TTL based on arrival time, without dropping late events."""
    folder = folder or new_work_folder(spark, "daily-events")
    deliveries = read_table(spark, data_dir, "deliveries")

    def build_job(stream: DataFrame) -> StreamJob:
        return TtlDedup(stream, folder, DELIVERIES, KEY_TTL)

    return replay(build_job, [deliveries], DELIVERIES.received_at, folder)


def stream_new_events(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Emit only the first delivery of each event that is not already stored."""
    folder = folder or new_work_folder(spark, "new-events")
    stored_events = read_table(spark, data_dir, "stored_events")
    deliveries = read_table(spark, data_dir, "deliveries")

    def build_job(stream: DataFrame) -> StreamJob:
        return FirstArrivalDedup(stream, folder, DELIVERIES, history=stored_events)

    return replay(build_job, [deliveries], DELIVERIES.received_at, folder)


def stream_repeat_monitor(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Monitor the feed's hourly duplicate rate and flag retry storms."""
    folder = folder or new_work_folder(spark, "repeats")
    deliveries = read_table(spark, data_dir, "deliveries")
    projected = deliveries.select(*DELIVERIES.keys, *DELIVERIES.arrival)

    def build_job(stream: DataFrame) -> StreamJob:
        return DuplicateRateMonitor(stream, folder, DELIVERIES, STORM_THRESHOLD_PERCENT)

    return replay(build_job, [projected], DELIVERIES.received_at, folder)


def stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    folder: Location | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Maintain hourly event counts and amounts, deduplicating identical redeliveries."""
    folder = folder or new_work_folder(spark, "hourly-totals")
    deliveries = read_table(spark, data_dir, "deliveries").select(
        "received_ts", *EVENT_DEDUP_KEYS
    )

    def build_job(stream: DataFrame) -> StreamJob:
        timestamped_events = stream.select(*EVENT_DEDUP_KEYS).filter(
            col("event_ts").isNotNull()
        )
        totals = (
            operators.stream_dedup(timestamped_events, EVENT_DEDUP_KEYS, salts)
            .groupBy(hour_start(col("event_ts")).alias("hour_start"), "event_type")
            .agg(count("*").alias("n_events"), total("amount").alias("amount_total"))
        )
        return CompleteModeJob(totals, folder, keys=["hour_start", "event_type"])

    return replay(build_job, [deliveries], DELIVERIES.received_at, folder)


def stream_distinct_users_approx(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Estimate daily distinct users and events, keeping two small sketches per day in state."""
    folder = folder or new_work_folder(spark, "daily-users")
    deliveries = read_table(spark, data_dir, "deliveries")
    projected = deliveries.select("received_ts", "user_id", "event_uid")

    def build_job(stream: DataFrame) -> StreamJob:
        daily_counts = stream.groupBy(to_date("received_ts").alias("received_day")).agg(
            count("*").alias("n_deliveries"),
            approx_distinct_keys(["user_id"]).alias("n_users"),
            approx_distinct_keys(["event_uid"]).alias("n_events"),
        )
        return CompleteModeJob(daily_counts, folder, keys=["received_day"])

    return replay(build_job, [projected], DELIVERIES.received_at, folder)


def stream_latest(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Emit each record's latest row as it changes, and return the last one emitted."""
    folder = folder or new_work_folder(spark, "latest-records")
    log = read_table(spark, data_dir, "record_log")

    def build_job(stream: DataFrame) -> StreamJob:
        latest = operators.stream_latest(stream, RECORDS.keys, RECORDS.order_by)
        return UpdateModeJob(latest, folder, RECORDS.keys)

    return replay(build_job, [log], RECORDS.logged_at, folder)


def stream_upsert_table(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Upsert the change stream into the stored snapshot and return its live rows."""
    folder = folder or new_work_folder(spark, "records")
    snapshot = read_table(spark, data_dir, "record_snapshot")
    log = read_table(spark, data_dir, "record_log")

    def build_job(stream: DataFrame) -> StreamJob:
        return UpsertJob(stream, folder, RECORDS, snapshot)

    return replay(build_job, [log], RECORDS.logged_at, folder)


def stream_real_changes(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Emit record changes, filtering out replays, stale versions and no-op updates."""
    folder = folder or new_work_folder(spark, "real-changes")
    log = read_table(spark, data_dir, "record_log")

    def build_job(stream: DataFrame) -> StreamJob:
        return ChangeDetectionJob(stream, folder, RECORDS, RECORD_FIELDS)

    return replay(build_job, [log], RECORDS.logged_at, folder)


def stream_live_totals(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Maintain totals of live records per tenant and status, retracting superseded versions."""
    folder = folder or new_work_folder(spark, "live-totals")
    log = read_table(spark, data_dir, "record_log")

    def build_job(stream: DataFrame) -> StreamJob:
        return LiveTotalsJob(stream, folder, RECORDS, ["tenant_id", "status"], "amount")

    return replay(build_job, [log], RECORDS.logged_at, folder)


def stream_collapse_signed_rows(
    spark: SparkSession,
    data_dir: str,
    folder: Location | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Emit the running net of state and cancel rows per session version; return nonzero nets."""
    folder = folder or new_work_folder(spark, "session-nets")
    sessions = read_table(spark, data_dir, "session_states")

    def build_job(stream: DataFrame) -> StreamJob:
        entries = operators.stream_dedup(
            stream.filter(SESSIONS.is_signed), ["entry_id"], salts
        )
        net_versions = aggregate_net_versions(entries, SESSIONS)
        return UpdateModeJob(net_versions, folder, ["session_id", "ver"])

    return replay(build_job, [sessions], SESSIONS.logged_at, folder).filter(
        col("net") != 0
    )


def stream_merge_feeds(
    spark: SparkSession,
    data_dir: str,
    folder: Location | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Union the snapshot backfill and the live log into one deduplicated stream."""
    folder = folder or new_work_folder(spark, "merged-feeds")
    feeds = [
        read_table(spark, data_dir, name) for name in ("record_snapshot", "record_log")
    ]

    def build_job(backfill: DataFrame, live: DataFrame) -> StreamJob:
        merged = operators.stream_union_distinct(backfill, live, salts=salts)
        return AppendModeJob(merged, folder)

    return replay(build_job, feeds, RECORDS.logged_at, folder)
