"""Mitigate data skew by detecting hot keys and salting their rows.

Aggregations and top-1 windows reduce a hot key before the shuffle and do not need salting. Use this
module for operations that keep every row, such as adding a per-key aggregate or lookup value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from solerow.functions.columns import col, cols
from solerow.functions.hashing import key_hash, key_hash_in, key_hash_lookup
from solerow.operators.joins import join_on_keys
from solerow.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.solerow.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 1


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that would fill more than half of an average shuffle partition.

    A slice is the portion of a hot key's rows that one task should process. A table has at most
    ``SLICES_PER_PARTITION`` slices per shuffle partition. This bounds the number of hot keys, and
    therefore the data collected or broadcast here, regardless of input size.

    Hot keys are detected by sampling. They affect only partitioning, never results, so they can be
    detected on a cheaper table with a similar key distribution.
    """

    keys: Sequence[str]
    slices_by_hash: Mapping[int, int]
    slice_rows: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_rows: int | None = None,
        min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
    ) -> HotKeys:
        """Detect hot keys by eagerly sampling ``df``. Pass ``n_rows`` to skip the row count.

        The session's ``spark.solerow.minSliceRows`` overrides ``min_slice_rows``.
        """
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        max_total_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(min_slice_rows))
        )
        slice_rows = max(min_slice_rows, n_rows // max_total_slices)
        if n_rows < 2 * slice_rows:
            return cls(keys, {}, slice_rows)
        fraction = sample_fraction(slice_rows)
        hot_keys = (
            df.select(*cols(keys))
            .sample(fraction, SAMPLE_SEED)
            .groupBy(key_hash(keys))
            .agg(floor(count("*") / (fraction * slice_rows)).alias("n_slices"))
            .filter(F.col("n_slices") >= 2)
        )
        sorted_hot_keys = sorted(hot_keys.collect(), key=lambda row: -row.n_slices)
        return cls(keys, dict(sorted_hot_keys), slice_rows)

    def __bool__(self) -> bool:
        return bool(self.slices_by_hash)

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key."""
        return key_hash_in(self.keys, self.slices_by_hash)

    @property
    def n_slices(self) -> Column:
        """The number of slices for a row's key."""
        return when(
            self.is_hot, key_hash_lookup(self.keys, self.slices_by_hash)
        ).otherwise(1)

    @property
    def max_slices(self) -> int:
        """The number of slices for the most frequent key."""
        return max(self.slices_by_hash.values(), default=1)

    def attach(
        self, df: DataFrame, name: str, aggregate: Column, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a column ``name`` holding ``aggregate`` computed over all rows with the same key."""
        return self.attach_all(df, {name: aggregate}, spread_by)

    def attach_all(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add several per-key aggregate columns in a single shuffle. See ``attach``.

        Non-skewed keys use a window. Hot keys are aggregated separately, with partial aggregation
        before the shuffle, and the results (one row per key) are broadcast-joined back.
        """
        window = Window.partitionBy(*cols(self.keys), *(["__salt"] if self else []))
        window_aggs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        if not self:
            return df.withColumns(window_aggs)
        agg_struct = struct(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        hot_aggs = (
            df.filter(self.is_hot)
            .groupBy(*cols(self.keys))
            .agg(agg_struct.alias("__hot"))
        )
        salted = self._salted(df, spread_by).withColumns(window_aggs)
        output_cols = {
            name: when(self.is_hot, F.col("__hot")[name]).otherwise(col(name))
            for name in aggregates
        }
        joined = join_on_keys(salted, broadcast(hot_aggs), self.keys, "left")
        return joined.withColumns(output_cols).drop("__hot", "__salt")

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, which can be any size but must have one row per key.

        Hot keys are salted in ``df``, and only their lookup rows are replicated, once per salt.
        """
        if not self:
            return join_on_keys(df, lookup_df, self.keys, how)
        replicated = lookup_df.withColumn(
            "__salt", explode(sequence(lit(0), self.n_slices - 1))
        )
        salted = self._salted(df, spread_by)
        return join_on_keys(salted, replicated, [*self.keys, "__salt"], how).drop(
            "__salt"
        )

    def _salted(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a salt that can distribute even identical rows and is stable across task retries."""
        salt_hash = xxhash64(spark_partition_id(), *cols(spread_by))
        return df.withColumn("__salt", pmod(salt_hash, self.n_slices))


def sample_fraction(slice_rows: int) -> float:
    """Return a sampling fraction that yields enough rows per slice to estimate its size."""
    return min(1.0, SAMPLES_PER_SLICE / slice_rows)
