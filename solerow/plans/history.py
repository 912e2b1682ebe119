"""Jobs that derive version history and point-in-time state from the record change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from solerow.operators import history, survivors
from solerow.plans.roles import DELIVERIES, RECORD_FIELDS, RECORDS
from solerow.sources.catalog import read_table
from solerow.sources.folders import Location, publish
from solerow.sources.workspace import new_work_folder

MONDAYS = [datetime(2024, 1, day) for day in (8, 15, 22, 29)]


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild point-in-time snapshots of the live records visible at each of ``MONDAYS``."""
    log = read_table(spark, data_dir, "record_log")
    return history.state_as_of(
        log, RECORDS, MONDAYS, ["change_id", "ver", "status", "amount"]
    )


def version_history(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Write an SCD Type 2 table with one validity interval per effective state of each record."""
    folder = folder or new_work_folder(spark, "record-history")
    log = read_table(spark, data_dir, "record_log")
    intervals = history.version_history(
        log, RECORDS, RECORD_FIELDS, changed_at="changed_ts"
    )
    return publish(intervals, folder)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the minimal set of changes that brings the snapshot up to date."""
    snapshot = read_table(spark, data_dir, "record_snapshot")
    log = read_table(spark, data_dir, "record_log")
    return history.net_changes(snapshot, log, RECORDS, RECORD_FIELDS)


def signed_rows_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log to state and cancel rows whose signed sums give live totals per status."""
    log = read_table(spark, data_dir, "record_log")
    return history.to_signed_rows(log, RECORDS, ["status", "amount"])


def daily_live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total amount of live records at the end of each day."""
    return history.compute_daily_live_totals(
        read_table(spark, data_dir, "record_log"), RECORDS, "amount"
    )


def events_with_record_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the version of its record as of the event's arrival time."""
    deliveries = read_table(spark, data_dir, "deliveries")
    events = survivors.keep_first(deliveries, DELIVERIES.keys, DELIVERIES.arrival)
    return history.join_state_as_of(
        _select_record_references(events),
        DELIVERIES.received_at,
        DELIVERIES.delivery_id,
        read_table(spark, data_dir, "record_log"),
        RECORDS,
        fields=["change_id", "ver", "status"],
        resembles=_select_record_references(deliveries),
    ).drop("received_ts")


def _select_record_references(rows: DataFrame) -> DataFrame:
    return rows.filter(col("record_key").isNotNull()).select(
        *DELIVERIES.arrival, *RECORDS.keys
    )
