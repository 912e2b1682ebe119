"""Remove consecutive duplicates and debounce events within each key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, when

from solerow.functions.columns import (
    col,
    cols,
    pack,
    ascending_sort_key,
    unpack,
    exclude_names,
)
from solerow.operators.ordered import KeyOrder
from solerow.validation import require_comparable


def drop_consecutive(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Drop consecutive duplicates per key on the ``compared`` columns: A A B A becomes A B A."""
    require_comparable(df, keys=keys, order_by=order_by, compared=compared)
    return drop_consecutive_duplicates(
        df, KeyOrder.fit(df, keys, order_by), pack(compared)
    )


def drop_consecutive_duplicates(
    df: DataFrame, order: KeyOrder, state: Column
) -> DataFrame:
    """Keep each key's first row and rows whose ``state`` struct differs from the previous row's."""
    return (
        order.previous(df, "__previous", state)
        .filter(~state.eqNullSafe(F.col("__previous")))
        .drop("__previous")
    )


def debounce(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    gap: timedelta,
    resembles: DataFrame | None = None,
) -> DataFrame:
    """Return the first row of each burst of events, with the burst's ``last_ts`` and ``n_rows``.

    A row at most ``gap`` after its key's previous row belongs to the same burst, so burst duration
    is unbounded. A row with a null timestamp forms its own burst. If ``df`` is expensive to
    compute, pass a similarly distributed table as ``resembles`` for hot key detection.
    """
    order_by = [time_col, id_col]
    require_comparable(df, keys=keys, order_by=order_by, columns=df.columns)
    order = KeyOrder.fit(df if resembles is None else resembles, keys, order_by)
    event_time = col(time_col)
    value_cols = exclude_names(df.columns, keys)
    within_gap = coalesce(event_time - F.col("__previous") <= lit(gap), lit(False))
    burst_start = when(
        ~within_gap,
        struct(ascending_sort_key(order_by).alias("__position"), *cols(value_cols)),
    )
    lagged_df = order.previous(order.sliced(df), "__previous", event_time)
    return (
        order.running_max(lagged_df, "__opening", burst_start)
        .select(
            *cols(keys), *unpack("__opening", value_cols), event_time.alias("__time")
        )
        .groupBy(*cols(df.columns))
        .agg(F.max("__time").alias("last_ts"), count("*").alias("n_rows"))
    )
