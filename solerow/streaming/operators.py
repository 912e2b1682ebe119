"""Stateful transformations on streaming DataFrames."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    max_by,
    pmod,
    spark_partition_id,
    timestamp_micros,
    unhex,
    xxhash64,
)

from solerow.functions.columns import col, cols, pack, unpack, exclude_names
from solerow.functions.hashing import row_fingerprint
from solerow.functions.times import epoch_micros, to_micros
from solerow.validation import is_comparable, require_comparable, require_same_schema

DEFAULT_SALTS = 16

# Spark's watermark starts at the Unix epoch, so rows with a zero timestamp would always be late.
_CLOCK_OFFSET = timedelta(days=2000 * 365)


def stream_dedup(
    df: DataFrame, keys: Sequence[str], salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Deduplicate by key without a watermark. No row is late, and state grows with each new key.

    Spark sends all rows of a key to one task. To mitigate skew, they are first deduplicated in up
    to ``salts`` buckets, at the cost of a second state store. Both stages exist for any number
    of salts, so it can be increased on restart when a key becomes hot.
    """
    require_comparable(df, keys=keys)
    return _deduplicate_with_salting(
        df, keys, salts, lambda input_df, subset: input_df.dropDuplicates(subset)
    )


def stream_dedup_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    delay: timedelta,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Deduplicate by key within an event-time watermark of ``delay``, evicting expired state.

    A row that lags the maximum event time by the delay may be dropped even if its key is new, and
    a key can be emitted again once its state expires. See ``stream_dedup`` for ``salts``.
    """
    require_comparable(df, keys=keys, time_col=[time_col])
    shifted_time = timestamp_micros(
        epoch_micros(col(time_col)) + to_micros(_CLOCK_OFFSET)
    )
    watermarked_df = df.withColumn("__clock", shifted_time).withWatermark(
        "__clock", f"{delay // timedelta(milliseconds=1)} milliseconds"
    )
    return _deduplicate_with_salting(
        watermarked_df,
        keys,
        salts,
        lambda input_df, subset: input_df.dropDuplicatesWithinWatermark(subset),
    ).drop("__clock")


def stream_union_distinct(
    first_df: DataFrame, *other_dfs: DataFrame, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Union several streams and emit each distinct row once, however far one of them lags.

    The state holds a 32-byte fingerprint per row, regardless of row width.
    """
    require_comparable(first_df, columns=first_df.columns)
    union_df = first_df
    for other_df in other_dfs:
        require_same_schema(first_df.schema, other_df.schema)
        union_df = union_df.unionByName(other_df)
    union_df = union_df.withColumn(
        "__fingerprint", unhex(row_fingerprint(union_df, first_df.columns))
    )
    return stream_dedup(union_df, ["__fingerprint"], salts).drop("__fingerprint")


def stream_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, for output mode ``update``. Rows may arrive out of order.

    Partial aggregation reduces a hot key in each input task before the shuffle.
    """
    require_comparable(df, keys=keys, order_by=order_by)
    value_cols = exclude_names(df.columns, keys)
    return (
        df.groupBy(*cols(keys))
        .agg(max_by(pack(value_cols), pack(order_by)).alias("__row"))
        .select(*cols(keys), *unpack("__row", value_cols))
        .select(*cols(df.columns))
    )


def _deduplicate_with_salting(
    df: DataFrame,
    keys: Sequence[str],
    salts: int,
    deduplicate: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    if salts < 1:
        raise ValueError(f"salts must be at least 1, got {salts}")
    hashable_cols = [field.name for field in df.schema if is_comparable(field.dataType)]
    salt = pmod(xxhash64(spark_partition_id(), *cols(hashable_cols)), lit(salts))
    partially_deduped_df = deduplicate(
        df.withColumn("__salt", salt), [*keys, "__salt"]
    ).drop("__salt")
    return deduplicate(partially_deduped_df, list(keys))
