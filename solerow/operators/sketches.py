"""Approximate key statistics using sketches whose size is independent of key cardinality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from solerow.functions.columns import cols, total
from solerow.functions.hashing import key_hash, key_hash_in
from solerow.operators.survivors import union_stored_and_incoming
from solerow.session import get_shuffle_partitions
from solerow.validation import require_comparable

DEFAULT_RSD = 0.012

# HyperLogLog with 2**bits registers has a relative standard error of this factor / sqrt(2**bits).
_HLL_ERROR_FACTOR = 1.04
_HLL_BITS = range(4, 22)

# 64 shards of 2**11 hashes each give a cardinality error of about 0.3%.
_OVERLAP_SHARDS = 64
_OVERLAP_BITS = 11

_SAMPLE_RESOLUTION = 1 << 32


def key_sketch(keys: Sequence[str], rsd: float = DEFAULT_RSD) -> Column:
    """Aggregate the keys into a mergeable HyperLogLog sketch. Null counts as a key."""
    for bits in _HLL_BITS:
        if _HLL_ERROR_FACTOR / math.sqrt(2**bits) <= rsd:
            return hll_sketch_agg(key_hash(keys), bits)
    raise ValueError(
        f"no sketch reaches a relative standard deviation of {rsd}; count exactly"
    )


def approx_distinct_keys(keys: Sequence[str], rsd: float = DEFAULT_RSD) -> Column:
    """Return an aggregate that estimates the distinct key count, capped at the row count."""
    return least(hll_sketch_estimate(key_sketch(keys, rsd)), count("*"))


def estimate_duplicate_profile(
    df: DataFrame, keys: Sequence[str], rsd: float
) -> DataFrame:
    """Return one row: exact ``n_rows``, estimated ``n_keys`` and their difference ``n_surplus``."""
    require_comparable(df, keys=keys)
    counts = df.agg(
        count("*").alias("n_rows"), approx_distinct_keys(keys, rsd).alias("n_keys")
    )
    return counts.withColumn("n_surplus", col("n_rows") - col("n_keys"))


def build_key_sketches(
    df: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    rsd: float = DEFAULT_RSD,
) -> DataFrame:
    """Build one key ``sketch`` per group, to be stored and passed to ``merge_key_sketches``."""
    require_comparable(df, keys=keys, group_by=group_by)
    return df.groupBy(*cols(group_by)).agg(key_sketch(keys, rsd).alias("sketch"))


def merge_key_sketches(
    sketches: DataFrame, group_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Estimate ``n_keys`` for coarser groups; a key in several sketches is counted once."""
    require_comparable(sketches, group_by=group_by, sketch=["sketch"])
    n_keys = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*cols(group_by)).agg(*aggs, n_keys.alias("n_keys"))


def estimate_overlap(
    stored: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of estimated key counts: ``n_stored``, ``n_feed``, ``n_shared`` and ``n_new``.

    Uses Theta sketches because they support intersection. The key space is sharded and the
    per-shard estimates are summed, so no single task has to merge every sketch in the cluster.
    """
    for df in (stored, feed):
        require_comparable(df, keys=keys)
    is_stored = col("__stored")
    hashed_key = col("__hash")
    n_stored, n_feed, n_shared = (
        total(theta_sketch_estimate(sketch))
        for sketch in (col("stored"), col("feed"), theta_intersection("stored", "feed"))
    )
    return (
        union_stored_and_incoming(
            stored.select(*cols(keys)), feed.select(*cols(keys)), "__stored"
        )
        .select(is_stored, key_hash(keys).alias("__hash"))
        .groupBy(pmod(hashed_key, _OVERLAP_SHARDS))
        .agg(
            theta_sketch_agg(when(is_stored, hashed_key), _OVERLAP_BITS).alias(
                "stored"
            ),
            theta_sketch_agg(when(~is_stored, hashed_key), _OVERLAP_BITS).alias("feed"),
        )
        .agg(
            n_stored.alias("n_stored"),
            n_feed.alias("n_feed"),
            least(n_shared, n_stored, n_feed).alias("n_shared"),
        )
        .withColumn("n_new", col("n_feed") - col("n_shared"))
    )


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], one_in: int) -> DataFrame:
    """Return the keys in more than ``1 / one_in`` of all rows, with ``n_rows`` and ``n_total``.

    An eager first pass finds candidates using a frequent-items sketch of about ``2 * one_in``
    counters, which has no false negatives. A second pass counts only the candidates, so the result
    is exact while memory use and shuffle size stay independent of key cardinality. ``one_in`` must
    not exceed 5,000.
    """
    require_comparable(df, keys=keys)
    n_total = df.count()
    # Per-task sketches are merged in one place, so cap the task count regardless of input size.
    hashes = df.select(key_hash(keys).alias("hash")).coalesce(
        get_shuffle_partitions(df.sparkSession)
    )
    (candidates,) = hashes.stat.freqItems(["hash"], support=1 / (2 * one_in)).first()
    return (
        df.filter(key_hash_in(keys, candidates))
        .groupBy(*cols(keys))
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > n_total // one_in)
        .withColumn("n_total", lit(n_total).cast("long"))
    )


def sample_whole_keys(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the keys, keeping all their rows to preserve duplicate groups.

    Sampling depends only on the key and the seed. It needs no shuffle and selects the same keys
    across runs and tables.
    """
    require_comparable(df, keys=keys)
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    hash_bucket = pmod(key_hash(keys, seed), lit(_SAMPLE_RESOLUTION))
    return df.filter(hash_bucket < int(fraction * _SAMPLE_RESOLUTION))
