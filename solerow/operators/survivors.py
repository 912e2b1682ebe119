"""Deduplication operators. Each surviving row is one input row, never a merge of several."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number

from solerow.functions.columns import (
    col,
    cols,
    asc_nulls_last,
    is_live,
    desc_nulls_last,
    unique_names,
)
from solerow.functions.hashing import hash_prefixed_keys, text_fingerprint
from solerow.validation import (
    is_comparable,
    require_columns,
    require_comparable,
    require_same_schema,
)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct rows of ``df``, selecting ``columns`` first if given."""
    columns = df.columns if columns is None else columns
    require_comparable(df, columns=columns)
    return df.select(*cols(columns)).distinct()


def union_distinct(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name and remove duplicate rows.

    Inputs with mismatched column names or types are rejected, because an implicit cast could make
    different values equal.
    """
    for other in others:
        require_same_schema(first.schema, other.schema)
    return distinct_rows(reduce(DataFrame.unionByName, others, first))


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows, assuming rows with the same ``keys`` are identical in every column."""
    # Grouping by all columns allows hash aggregation; non-key string columns would force a sort.
    return df.distinct() if is_comparable(df.schema) else df.dropDuplicates(list(keys))


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Safe to apply incrementally: reapplying it to per-batch results gives the overall latest rows.
    """
    require_comparable(df, keys=keys, order_by=order_by)
    return _top_n_per_key(df, keys, desc_nulls_last(order_by), 1).drop("__rank")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    require_comparable(df, keys=keys, order_by=order_by)
    return _top_n_per_key(df, keys, asc_nulls_last(order_by), 1).drop("__rank")


def keep_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` latest distinct rows per key, ranked from 1 in a ``recency`` column.

    For an ``n`` above 1,000, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to match, so
    that the limit is still applied to hot keys before the shuffle.
    """
    require_comparable(df, keys=keys, order_by=order_by)
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    versions = drop_exact_duplicates(df, unique_names(*keys, *order_by))
    latest = _top_n_per_key(versions, keys, desc_nulls_last(order_by), n)
    return latest.withColumn("recency", F.col("__rank")).drop("__rank")


def keep_latest_live(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    delete_flag: str | Column,
) -> DataFrame:
    """Return the latest row for each key, excluding keys whose latest row is a tombstone.

    Tombstones are filtered after deduplication; filtering them first would resurrect older rows.
    """
    if isinstance(delete_flag, str):
        require_columns(df, deleted=[delete_flag])
    return keep_latest(df, keys, order_by).filter(is_live(delete_flag))


def dedup_by_content(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Keep the row with the lowest id for each distinct text, and add the text's ``fingerprint``.

    Rows are grouped by fingerprint, so the text column is shuffled only if the caller selects it.
    """
    require_columns(df, text_col=[text_col])
    fingerprinted = df.withColumn("fingerprint", text_fingerprint(col(text_col)))
    return keep_first(fingerprinted, ["fingerprint"], [id_col])


def new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row for each key that is not in ``existing``.

    Stored keys are unioned in as marker rows that always rank first. This takes one shuffle instead
    of two for deduplication plus an anti join, and reduces duplicate stored keys before shuffling.
    """
    require_comparable(incoming, keys=keys, order_by=order_by)
    require_columns(existing, keys=keys)
    stored_keys = existing.select(*cols(keys))
    require_same_schema(stored_keys.schema, incoming.select(*cols(keys)).schema)
    stored_markers = stored_keys.withColumn("__stored", lit(True))
    combined = incoming.unionByName(stored_markers, allowMissingColumns=True)
    latest = keep_latest(combined, keys, ["__stored", *order_by])
    return latest.filter(F.col("__stored").isNull()).drop("__stored")


def upsert_latest(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    stored_flag: str | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``current``, keeping the latest row per key; ties keep ``current``.

    Tombstones are retained so that an older, late-arriving row cannot resurrect a deleted key. If
    ``stored_flag`` is given, a column of that name indicates whether the row came from ``current``.
    """
    require_comparable(current, keys=keys, order_by=order_by)
    flag = stored_flag or "__stored"
    latest = keep_latest(
        union_stored_and_incoming(current, changes, flag), keys, [*order_by, flag]
    )
    return latest.drop("__stored")


def union_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, flag: str
) -> DataFrame:
    """Union two DataFrames with the same schema, adding a ``flag`` that is true for stored rows."""
    require_same_schema(stored.schema, incoming.schema)
    return stored.withColumn(flag, lit(True)).unionByName(
        incoming.withColumn(flag, lit(False))
    )


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], ordering: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a ``__rank`` column.

    Spark applies the limit in every input task before the shuffle, so at most ``n`` rows of a hot
    key are shuffled per task.
    """
    window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*ordering)
    return df.withColumn("__rank", row_number().over(window)).filter(
        F.col("__rank") <= n
    )
