"""Merge rows that share a key into one record that combines their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    count,
    lit,
    max_by,
    when,
)

from solerow.functions.columns import col, cols, is_live, pack, unique_names
from solerow.layouts import ChangeLog
from solerow.operators.matching import id_if_null_key
from solerow.operators.skew import HotKeys
from solerow.operators.survivors import drop_exact_duplicates
from solerow.validation import require_columns, require_comparable


def merge_duplicates(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate to one row per key, applying ``aggs`` to all rows, including exact duplicates."""
    require_comparable(df, keys=keys)
    return df.groupBy(*cols(keys)).agg(*aggs)


def merge_sparse_updates(
    df: DataFrame, log: ChangeLog, fields: Sequence[str]
) -> DataFrame:
    """Merge partial updates, taking the latest non-null value of each field per record.

    Only changes after the record's last tombstone are used, so deleted values never reappear.
    Returns the keys, the latest version, the fields and ``n_changes``.
    """
    log.check(df)
    require_columns(df, fields=fields)
    version = pack(log.order_by)
    last_delete = F.col("__last_delete")
    changes = df.select(
        *cols(unique_names(*log.keys, *log.order_by, log.deleted, *fields))
    )
    changes_since_delete = (
        HotKeys.find(changes, log.keys)
        .attach(
            changes,
            "__last_delete",
            F.max(when(~is_live(log.deleted), version)),
            log.order_by,
        )
        .filter(last_delete.isNull() | (version > last_delete))
        .drop("__last_delete")
    )
    return merge_duplicates(
        drop_exact_duplicates(changes_since_delete, [*log.keys, log.change_id]),
        log.keys,
        [
            F.max(col(log.version)).alias(log.version),
            *[latest_non_null(field, log.order_by) for field in fields],
            count("*").alias("n_changes"),
        ],
    )


def merge_by_priority(
    df: DataFrame,
    match_key: str,
    id_col: str,
    order_by: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Build a golden record per match key from each field's highest-priority non-null value.

    Greater ``order_by`` values take priority, and rows with a null match key are not merged.
    Returns ``survivor_id`` (the group's minimum id), the match key, ``n_rows`` and the fields.
    """
    require_comparable(df, match_key=[match_key], id_col=[id_col], order_by=order_by)
    require_columns(df, fields=fields)
    return (
        df.groupBy(col(match_key), id_if_null_key(match_key, id_col))
        .agg(
            F.min(col(id_col)).alias("survivor_id"),
            count("*").alias("n_rows"),
            *[latest_non_null(field, order_by) for field in fields],
        )
        .select("survivor_id", col(match_key), "n_rows", *cols(fields))
    )


def latest_non_null(field: str, order_by: Sequence[str]) -> Column:
    """Return an aggregate expression for the latest non-null value of ``field``."""
    return max_by(col(field), when(col(field).isNotNull(), pack(order_by))).alias(field)


def source_priority(source: Column, sources_by_priority: Sequence[str]) -> Column:
    """Return a priority for ``order_by``: highest for the first listed source, 0 if unlisted."""
    ascending_sources = array(*[lit(name) for name in reversed(sources_by_priority)])
    return coalesce(array_position(ascending_sources, source), lit(0))
