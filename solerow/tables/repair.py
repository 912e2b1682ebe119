"""Repair stored tables: deduplicate a table with no row id, or correct an unbalanced signed log."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, sequence, struct
from pyspark.sql.types import StructType

from solerow.errors import VerificationError
from solerow.functions.columns import col, cols, pack
from solerow.operators.audit import mark_duplicates
from solerow.operators.numbering import with_unused_ids
from solerow.operators.signed import SignedLog, compute_corrections
from solerow.sources.folders import Folder, Location, staged, write_parquet
from solerow.sources.workspace import materialize_and_count, releasing_intermediates
from solerow.tables.loads import InsertOnlyTable
from solerow.tables.snapshots import read_versions

COPIES_PER_TASK = 100_000


class CleanedTable(NamedTuple):
    """The source table split into deduplicated rows and archived duplicates."""

    clean: DataFrame
    archive: DataFrame


def clean_table(
    spark: SparkSession,
    src: Location,
    dst: Location,
    keys: Sequence[str],
    order_by: Sequence[str],
    schema: StructType | None = None,
) -> CleanedTable:
    """Write the first row for each key to ``dst/clean`` and its duplicates to ``dst/archive``.

    The Parquet row index and file path break ties between identical rows and are stable across task
    retries. Both tables are committed together, and only if the clean keys are unique and the row
    counts reconcile. See ``solerow.tables.snapshots`` for when to pass ``schema``.
    """
    source = Folder(spark, src)
    destination = Folder(spark, dst)
    with staged(destination, sources=[source]) as staging:
        rows = read_versions(source, schema, order_by)
        indexed = rows.withColumn(
            "__place", struct("_metadata.row_index", "_metadata.file_path")
        )
        marked = mark_duplicates(indexed, keys, [*order_by, "__place"], "__place")
        marked.drop("__place", "survivor_id").write.parquet(
            staging.path, partitionBy="is_duplicate"
        )
        for name, is_duplicate in (("clean", "false"), ("archive", "true")):
            partition = staging / f"is_duplicate={is_duplicate}"
            partition.create()
            partition.move_to(staging / name)
        verify_cleaned(rows, _read(staging, rows), keys)
    return _read(destination, rows)


def verify_cleaned(
    source: DataFrame, cleaned: CleanedTable, keys: Sequence[str]
) -> None:
    """Raise ``VerificationError`` if clean keys are not unique or row counts do not reconcile."""
    n_clean, n_keys = cleaned.clean.agg(count("*"), count_distinct(pack(keys))).first()
    if n_clean != n_keys:
        raise VerificationError(f"the clean table has {n_clean} rows for {n_keys} keys")
    n_archived = cleaned.archive.count()
    n_source = source.count()
    if n_clean + n_archived != n_source:
        raise VerificationError(
            f"{n_clean} clean and {n_archived} archived rows of {n_source}"
        )


def repair_signed_log(
    table: InsertOnlyTable, log: SignedLog, value_cols: Sequence[str]
) -> DataFrame:
    """Append the result of ``compute_corrections`` to a signed log as one load, and return it.

    Appended rows get unused entry ids and the log's latest timestamp. They are committed only if
    the log then needs no further correction, so a rerun is a no-op.
    """
    existing = table.read()
    corrections, n_corrections = materialize_and_count(
        compute_corrections(existing, log, value_cols)
    )
    if not n_corrections:
        return corrections
    with releasing_intermediates(), table.loads.stage(
        table.loads.next_number()
    ) as staging:
        exploded = _explode_corrections(corrections)
        rows = with_unused_ids(exploded, exploded.columns, existing, log.entry_id)
        rows = rows.withColumn(
            log.logged_at, existing.agg(F.max(col(log.logged_at))).scalar()
        )
        write_parquet(rows.select(*cols(table.schema.names)), staging)
        if not compute_corrections(
            existing.union(staging.read(table.schema)), log, value_cols
        ).isEmpty():
            raise VerificationError(
                "the corrections leave a key with more than one standing state"
            )
    return corrections


def _explode_corrections(corrections: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times, splitting large counts across tasks."""
    return (
        corrections.selectExpr(
            "*", f"explode(sequence(1, n_rows, {COPIES_PER_TASK})) AS __first"
        )
        .repartition(*cols(corrections.columns), "__first")
        .selectExpr("*", f"least(__first + {COPIES_PER_TASK - 1}, n_rows) AS __last")
        .withColumn("__copy", explode(sequence("__first", "__last")))
        .drop("n_rows", "__first", "__last")
    )


def _read(folder: Folder, source: DataFrame) -> CleanedTable:
    return CleanedTable(
        *((folder / name).read(source.schema) for name in CleanedTable._fields)
    )
