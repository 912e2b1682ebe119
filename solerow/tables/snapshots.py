"""Query, compact, upsert and trim plain Parquet folders of versioned rows.

Tables partitioned by this library store their schema. For a folder partitioned by another
writer, pass ``schema``; otherwise the partition columns are read as strings.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from solerow.errors import SchemaError
from solerow.functions.columns import cols
from solerow.layouts import ChangeLog
from solerow.operators.history import trim_history
from solerow.operators.survivors import keep_latest, keep_latest_live, upsert_latest
from solerow.sources.folders import Folder, Location, staged, write_parquet
from solerow.tables.verification import require_same_rows


def current_view(
    spark: SparkSession,
    path: Location,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Expose the latest row for each key in a log folder as the temporary view ``name``.

    No data is rewritten. Key filters are pushed down to the scan; other filters apply after
    deduplication and cannot expose an older version. Call again to pick up newly appended files.
    """
    rows = read_versions(Folder(spark, path), schema, order_by)
    keep_latest(rows, keys, order_by).createOrReplaceTempView(name)
    return spark.table(name)


def compact(
    spark: SparkSession,
    src: Location,
    dst: Location,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    schema: StructType | None = None,
) -> DataFrame:
    """Write the latest row for each key in ``src``, including tombstones, as the snapshot ``dst``.

    Fails if ``dst`` exists or is inside ``src``. Returns the snapshot, read back from storage.
    """
    source = Folder(spark, src)
    destination = Folder(spark, dst)
    with staged(destination, sources=[source]) as staging:
        latest = keep_latest(read_versions(source, schema, order_by), keys, order_by)
        write_parquet(latest, staging, partition_by)
    return destination.read(latest.schema)


def upsert_snapshot(
    src: Location,
    changes: DataFrame,
    dst: Location,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    schema: StructType | None = None,
) -> DataFrame:
    """Upsert ``changes`` into the snapshot ``src`` and write the result as the snapshot ``dst``.

    Changes whose columns or types differ from the snapshot's are rejected. Returns the new
    snapshot, read back from storage.
    """
    spark = changes.sparkSession
    source = Folder(spark, src)
    destination = Folder(spark, dst)
    with staged(destination, sources=[source]) as staging:
        merged = upsert_latest(
            read_versions(source, schema, order_by), changes, keys, order_by
        )
        write_parquet(merged, staging, partition_by)
    return destination.read(merged.schema)


def trim_log(
    spark: SparkSession,
    src: Location,
    dst: Location,
    log: ChangeLog,
    cutoff: datetime,
    schema: StructType | None = None,
) -> DataFrame:
    """Copy the log ``src`` to ``dst``, dropping its history before ``cutoff``.

    Commits only if the live changes are the same in both. Returns the new log, read back from
    storage.
    """
    source = Folder(spark, src)
    destination = Folder(spark, dst)
    with staged(destination, sources=[source]) as staging:
        rows = read_versions(source, schema, log.order_by)
        write_parquet(trim_history(rows, log, cutoff), staging)
        before = _live_changes(rows, log)
        after = _live_changes(staging.read(rows.schema), log)
        require_same_rows(before, after, "trimming changed the live records")
    return destination.read(rows.schema)


def read_versions(
    source: Folder, schema: StructType | None, order_by: Sequence[str]
) -> DataFrame:
    """Read ``source``, rejecting untyped ``order_by`` columns: as strings, 10 sorts before 9."""
    if schema is None and (
        untyped := [n for n in source.untyped_columns() if n in order_by]
    ):
        raise SchemaError(
            f"pass a schema: {source} does not store the types of {untyped}"
        )
    return source.read(schema)


def _live_changes(rows: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the key and ordering columns of each live record's latest change.

    These identify the row, so no payload columns are read.
    """
    live = keep_latest_live(rows, log.keys, log.order_by, log.deleted)
    return live.select(*cols([*log.keys, *log.order_by]))
