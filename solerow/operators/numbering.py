"""Audit and assign a log's sequential ids without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    expr,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from solerow.functions.columns import col
from solerow.operators.ordered import KeyOrder
from solerow.sources.workspace import materialize_and_count
from solerow.validation import require_comparable

MAX_ID = 2**63 - 1


def find_id_runs(df: DataFrame, id_col: str) -> DataFrame:
    """Split the min-to-max id range into maximal runs of the same ``kind`` (gaps and islands).

    Each id is classified as ``missing``, ``once`` or ``replayed``. Returns ``first_id`` and
    ``last_id`` (both inclusive), ``kind`` and ``n_rows``. Each gap produces one row regardless of
    its length. Null ids are ignored.
    """
    require_comparable(df, id_col=[id_col])
    counts = (
        df.groupBy(col(id_col).cast("long").alias("id"))
        .agg(count("*").alias("n"))
        .dropna()
    )
    kind = when(F.col("n") > 1, "replayed").otherwise("once")
    ids, order = _build_global_order(counts.withColumn("kind", kind), ["id"])
    curr_id, prev_id = F.col("id"), F.col("before.id")
    follows_gap = prev_id + 1 < curr_id
    is_run_start = (
        prev_id.isNull() | follows_gap | (F.col("before.kind") != F.col("kind"))
    )
    lagged_df = order.previous(order.sliced(ids), "before", struct("id", "kind"))
    runs = (
        order.running_max(lagged_df, "first_id", when(is_run_start, curr_id))
        .groupBy("first_id", "kind")
        .agg(
            F.max(curr_id).alias("last_id"),
            F.sum("n").alias("n_rows"),
            F.max(when(follows_gap, prev_id + 1)).alias("gap_start"),
        )
    )
    first_id = F.col("first_id")
    gap_start = F.col("gap_start")
    run = _run_struct(first_id, F.col("last_id"), F.col("kind"), F.col("n_rows"))
    gap = _run_struct(
        gap_start, try_subtract(first_id, lit(1)), lit("missing"), lit(0).cast("long")
    )
    return runs.select(
        inline(array_compact(array(run, when(gap_start.isNotNull(), gap))))
    )


def with_unused_ids(
    df: DataFrame, order_by: Sequence[str], log: DataFrame, id_col: str
) -> DataFrame:
    """Assign consecutive ids not used in ``log``. ``order_by`` must uniquely identify each row.

    New ids start after the log's maximum id, or fill its largest gap if that would overflow.
    """
    rows, order = _build_global_order(df, order_by)
    n_rows, (min_id, offset) = (
        rows.count(),
        log.agg(F.min(col(id_col)), F.max(col(id_col))).first(),
    )
    if offset is None or offset + n_rows > MAX_ID and min_id > n_rows:
        offset = 0
    elif offset + n_rows > MAX_ID:
        gaps = find_id_runs(log, id_col).filter("kind = 'missing'")
        offset = gaps.orderBy(expr("first_id / 2 - last_id / 2")).first().first_id - 1
    return (
        order.row_number(rows, id_col)
        .withColumn(id_col, col(id_col) + offset)
        .drop("__all")
    )


def _build_global_order(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, KeyOrder]:
    """Order the whole table by treating it as one hot key, range-partitioned into slices."""
    rows, n_rows = materialize_and_count(df.withColumn("__all", lit(0)))
    return rows, KeyOrder.fit(rows, ["__all"], order_by, n_rows)


def _run_struct(
    first_id: Column, last_id: Column, kind: Column, n_rows: Column
) -> Column:
    fields = {"first_id": first_id, "last_id": last_id, "kind": kind, "n_rows": n_rows}
    return struct(*[value.alias(name) for name, value in fields.items()])
