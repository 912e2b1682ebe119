"""Jobs that compact, update, repair and deduplicate stored tables."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    to_date,
    when,
)

from solerow.functions.columns import is_live, total
from solerow.functions.times import timestamp_ntz_lit
from solerow.operators.joins import join_on_keys
from solerow.operators.survivors import union_stored_and_incoming
from solerow.plans.roles import (
    DELIVERIES,
    EVENT_PAYLOAD,
    RECORD_FIELDS,
    RECORDS,
    SESSIONS,
)
from solerow.sources.catalog import read_table, table_path
from solerow.sources.folders import Location
from solerow.sources.workspace import new_work_folder
from solerow.tables import content, repair, snapshots
from solerow.tables.appending import LogTable
from solerow.tables.by_day import DatePartitionedTable
from solerow.tables.loads import InsertOnlyTable
from solerow.tables.revisable import RevisableTable

INCREMENTAL_LOAD_STARTS = [datetime(2024, 1, 11), datetime(2024, 1, 21)]
RETENTION_CUTOFF = datetime(2024, 1, 24)
BAD_LOAD_DAY = date(2024, 1, 20)
SESSION_VALUES = ["page_views", "active_secs", "tenant_id"]


def compact_log(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Compact the log into a new snapshot with one row per record, partitioned by tenant."""
    folder = folder or new_work_folder(spark, "record-snapshot")
    source = table_path(data_dir, "record_log")
    return snapshots.compact(
        spark,
        source,
        folder,
        RECORDS.keys,
        RECORDS.order_by,
        partition_by=["tenant_id"],
    )


def upsert_snapshot(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Upsert the log into the stored snapshot and publish the result as a new snapshot."""
    folder = folder or new_work_folder(spark, "record-snapshot")
    source = table_path(data_dir, "record_snapshot")
    changes = read_table(spark, data_dir, "record_log")
    return snapshots.upsert_snapshot(
        source, changes, folder, RECORDS.keys, RECORDS.order_by
    )


def rolling_compaction(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Append the log in three loads, compact after each, and return metrics for each cycle."""
    folder = folder or new_work_folder(spark, "records")
    log = read_table(spark, data_dir, "record_log")
    table = LogTable(spark, folder, log.schema, RECORDS.keys, RECORDS.order_by)
    after_load_1, after_load_2 = (
        col("logged_ts") >= timestamp_ntz_lit(start)
        for start in INCREMENTAL_LOAD_STARTS
    )
    cycle_metrics = [
        _append_and_compact(table, load_no, log.filter(in_load))
        for load_no, in_load in enumerate(
            [~after_load_1, after_load_1 & ~after_load_2, after_load_2], start=1
        )
    ]
    return reduce(DataFrame.unionByName, cycle_metrics)


def compact_changed_days(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Upsert the log into a date-partitioned snapshot; report which partitions were rewritten."""
    folder = folder or new_work_folder(spark, "records-by-day")
    snapshot = read_table(spark, data_dir, "record_snapshot")
    table = DatePartitionedTable(spark, folder, snapshot.schema, "logged_ts")
    table.create(snapshot)
    report = table.upsert(
        read_table(spark, data_dir, "record_log"), RECORDS.keys, RECORDS.order_by
    )
    return _with_row_count_after(report, table).withColumnRenamed("day", "logged_day")


def dedup_dirty_days(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Remove exact duplicate events, rewriting only the affected date partitions."""
    folder = folder or new_work_folder(spark, "events-by-day")
    stored_events = read_table(spark, data_dir, "stored_events")
    table = DatePartitionedTable(spark, folder, stored_events.schema, "event_ts")
    table.create(stored_events)
    return _with_row_count_after(table.deduplicate(), table).withColumnRenamed(
        "day", "event_day"
    )


def trim_log_history(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Write the log without superseded versions and tombstones that are past retention."""
    folder = folder or new_work_folder(spark, "record-log")
    source = table_path(data_dir, "record_log")
    return snapshots.trim_log(spark, source, folder, RECORDS, RETENTION_CUTOFF)


def clean_stored_table(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Split the stored events into a clean table and an archive.

    Return the number of copies kept and removed for each distinct row.
    """
    folder = folder or new_work_folder(spark, "cleaned-events")
    source = table_path(data_dir, "stored_events")
    clean, archive = repair.clean_table(
        spark, source, folder, DELIVERIES.keys, EVENT_PAYLOAD
    )
    is_kept = col("kept")
    return (
        union_stored_and_incoming(clean, archive, "kept")
        .groupBy(*clean.columns)
        .agg(count_if(is_kept).alias("n_kept"), count_if(~is_kept).alias("n_removed"))
    )


def withdraw_bad_load(
    spark: SparkSession,
    data_dir: str,
    folder: Location | None = None,
    day: date = BAD_LOAD_DAY,
) -> DataFrame:
    """Roll back one day's changes to the record table and return the restored versions."""
    folder = folder or new_work_folder(spark, "revised-records")
    snapshot = read_table(spark, data_dir, "record_snapshot")
    log = read_table(spark, data_dir, "record_log")
    table = RevisableTable(spark, folder, log.schema, RECORDS)
    table.create(snapshot, log)
    table.withdraw(to_date("logged_ts") == lit(day), snapshot, log)
    return table.corrections().select(
        *RECORDS.keys, "withdrawn_id", "change_id", "ver", *RECORD_FIELDS, "deleted"
    )


def repair_signed_log(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Append and return compensating rows that fix the signed sums in a copy of the session log."""
    folder = folder or new_work_folder(spark, "session-log")
    sessions = read_table(spark, data_dir, "session_states")
    table = InsertOnlyTable(spark, folder, sessions.schema)
    table.create(sessions)
    return repair.repair_signed_log(table, SESSIONS, SESSION_VALUES).select(
        "session_id",
        "ver",
        "tenant_id",
        "page_views",
        "active_secs",
        "row_sign",
        "n_rows",
    )


def store_content_once(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Store each distinct document text once and return metadata for the restored documents."""
    folder = folder or new_work_folder(spark, "documents")
    content.store_content_once(read_table(spark, data_dir, "documents"), "text", folder)
    derived_cols = {"n_bytes": octet_length("text").cast("long")}
    restored = content.restore_content(spark, folder, derived=derived_cols)
    return restored.select("doc_id", "fingerprint", "n_bytes", "n_refs")


def _append_and_compact(table: LogTable, load_no: int, rows: DataFrame) -> DataFrame:
    """Append one load, compact the table, and return metrics for the cycle.

    The appended rows are counted eagerly so that the load is not read after compaction.
    """
    previous_rows = table.rows(before=load_no)
    table.append(load_no, rows)
    n_appended = lit(table.loads[load_no].read(table.schema).count()).cast("long")
    table.compact()
    is_old = col("is_old")
    is_new_and_live = ~is_old & is_live(RECORDS.deleted)
    return union_stored_and_incoming(
        previous_rows, table.rows(before=load_no + 1), "is_old"
    ).agg(
        lit(load_no).alias("load_no"),
        n_appended.alias("n_appended"),
        (n_appended + count_if(is_old)).alias("n_before"),
        count_if(~is_old).alias("n_after"),
        count_if(is_new_and_live).alias("n_live"),
        total(when(is_new_and_live, col("amount"))).alias("live_amount"),
    )


def _with_row_count_after(report: DataFrame, table: DatePartitionedTable) -> DataFrame:
    """Add each date partition's current row count to the report as ``n_after``."""
    current_counts = table.read().groupBy(to_date(table.time_col).alias("day")).count()
    n_after = coalesce("count", lit(0)).alias("n_after")
    report_cols = report.drop("rewritten").columns
    return join_on_keys(report, current_counts, ["day"], "left").select(
        *report_cols, n_after, "rewritten"
    )
