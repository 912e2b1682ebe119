"""Skew-aware window functions that stay exact when a key is split across tasks.

A hot key's rows are range-partitioned into slices by sort order. The window function runs within
each slice, then over one summary row per slice to propagate values across slice boundaries.
Without hot keys, this falls back to a plain window.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_list,
    count,
    cume_dist,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    when,
)

from solerow.functions.columns import (
    col,
    cols,
    asc_nulls_last,
    ascending_sort_key,
    unique_names,
)
from solerow.operators.joins import join_on_keys
from solerow.operators.skew import SAMPLE_SEED, HotKeys, sample_fraction
from solerow.sources.workspace import materialize

SLICE = "__slice"
FAN_OUT = 16


@dataclass(frozen=True)
class KeyOrder:
    """A per-key window ordered by ``order_by`` ascending, nulls last.

    Rows that tie on ``order_by`` share a slice, so deduplicate first. The slice boundaries
    (``cuts``) and slice summaries are broadcast; ``HotKeys`` bounds the number of both.
    """

    hot: HotKeys
    order_by: Sequence[str]
    cuts: DataFrame | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
    ) -> KeyOrder:
        """Eagerly compute slice boundaries by sampling ``df``, which may be a cheaper proxy."""
        hot_keys = HotKeys.find(df, keys, n_rows)
        if not hot_keys:
            return cls(hot_keys, order_by, None)
        sample = (
            df.select(*cols(unique_names(*keys, *order_by)))
            .sample(sample_fraction(hot_keys.slice_rows), SAMPLE_SEED)
            .filter(hot_keys.is_hot)
            .select(*cols(keys), ascending_sort_key(order_by).alias("__cut"))
        )
        # Materialize so that every plan branch and retried task sees the same boundaries.
        return cls(
            hot_keys, order_by, materialize(_build_search_tree(sample, hot_keys))
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or before each row, if there are hot keys.

        The window methods call this automatically. Call it first to share one shuffle among them.
        """
        if self.cuts is None or SLICE in df.columns:
            return df
        sliced_df = df.withColumns(
            {SLICE: lit(0), "__position": ascending_sort_key(self.order_by)}
        )
        for stride in _strides(self.hot):
            level = self.cuts.filter(f"__stride = {stride}").drop("__stride")
            sliced_df = (
                join_on_keys(
                    sliced_df, broadcast(level), [*self.hot.keys, SLICE], "left"
                )
                .withColumn(
                    SLICE,
                    col(SLICE) + stride * expr(_binary_search_sql(0, FAN_OUT - 1)),
                )
                .drop("__cuts")
            )
        return sliced_df.drop("__position")

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the key's previous row (lag). Wrap nullable values in a struct."""
        last = max_by(value, ascending_sort_key(self.order_by))
        return self._scan(df, name, lag, value, last, coalesce, running=False)

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the key's next row (lead). Wrap nullable values in a struct."""
        first = min_by(value, ascending_sort_key(self.order_by))
        return self._scan(df, name, lead, value, first, coalesce, running=False)

    def running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of non-null ``value`` per key, including the current row."""
        return self._scan(df, name, F.max, value, F.max(value), greatest, running=True)

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self._scan(
            df, name, F.sum, lit(1), count("*"), operator.add, running=True
        )

    def _scan(
        self,
        df: DataFrame,
        name: str,
        window_fn: Callable[[Column], Column],
        value: Column,
        slice_agg: Column,
        merge_fn: Callable[[Column, Column], Column],
        *,
        running: bool,
    ) -> DataFrame:
        """Apply a window function within slices and over their summaries, then merge the two."""
        keys = self.hot.keys
        partition_cols = [*keys, SLICE] if self.hot else keys
        row_window = Window.partitionBy(*cols(partition_cols)).orderBy(
            *asc_nulls_last(self.order_by)
        )
        summary_window = Window.partitionBy(*cols(keys)).orderBy(SLICE)
        if running:
            row_window = row_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            summary_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
        sliced_df = self.sliced(df)
        windowed_df = sliced_df.withColumn(name, window_fn(value).over(row_window))
        if not self.hot:
            return windowed_df
        carry_value = F.col("__beyond")
        carry_df = (
            sliced_df.filter(self.hot.is_hot)
            .groupBy(*cols(partition_cols))
            .agg(slice_agg.alias("__beyond"))
            .withColumn("__beyond", window_fn(carry_value).over(summary_window))
        )
        return (
            join_on_keys(windowed_df, broadcast(carry_df), partition_cols, "left")
            .withColumn(name, coalesce(merge_fn(col(name), carry_value), col(name)))
            .select(*cols([*df.columns, name]))
        )


def _build_search_tree(sample: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build a search tree of slice boundaries from evenly spaced sample quantiles per hot key.

    A node holds fewer than ``FAN_OUT`` boundaries: every ``__stride``-th one after the start of its
    ``SLICE``. A lookup visits one node per stride, so the arrays it searches stay small regardless
    of the key's slice count.
    """
    keys = cols(hot_keys.keys)
    window = Window.partitionBy(*keys).orderBy("__cut")
    boundary_index = col("__number")
    stride = coalesce(
        *[when(boundary_index % size == 0, size) for size in _strides(hot_keys)]
    )
    node_start = boundary_index - boundary_index % (stride * FAN_OUT)
    return (
        sample.withColumn("__share", ceil(cume_dist().over(window) * hot_keys.n_slices))
        .filter("__share > 1")
        .groupBy(*keys, "__share")
        .agg(F.min("__cut").alias("__cut"))
        .withColumn("__number", F.row_number().over(window))
        .groupBy(*keys, stride.alias("__stride"), node_start.alias(SLICE))
        .agg(sort_array(collect_list("__cut")).alias("__cuts"))
    )


def _strides(hot_keys: HotKeys) -> list[int]:
    """Return the powers of ``FAN_OUT`` needed for the largest key, from the tree root down to 1."""
    strides = [1]
    while strides[0] * FAN_OUT < hot_keys.max_slices:
        strides.insert(0, strides[0] * FAN_OUT)
    return strides


def _binary_search_sql(low: int, high: int) -> str:
    """Build a SQL binary search that counts the ``__cuts`` at or before ``__position``."""
    if low == high:
        return str(low)
    mid = (low + high) // 2
    upper_sql = _binary_search_sql(mid + 1, high)
    lower_sql = _binary_search_sql(low, mid)
    return f"if(get(__cuts, {mid}) <= __position, {upper_sql}, {lower_sql})"
