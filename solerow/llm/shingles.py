"""Word shingling and prefix-filter blocking that guarantees every similar pair shares a block."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, explode
from xxhash import xxh3_64_intdigest

from solerow.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    RECORDS_PER_CHUNK,
    BucketShuffle,
    run_bounds,
)
from solerow.llm.tasks import Rows, chunks, map_rows
from solerow.session import get_shuffle_partitions

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_BUCKET = 2_000_000
# A shingle is hot if it would fill this fraction of a bucket. Hot shingles are detected in a sample
# that contains each about ``HOT_SAMPLE_COUNT`` times. They affect partitioning, never the results.
HOT_BUCKET_FRACTION = 1 / 8
HOT_SAMPLE_COUNT = 32
MAX_HOT_SHINGLES = 1_000_000
# Shingle key, document id and shingle set size.
POSTING_DTYPES = (np.int32, np.int64, np.int32)
# Document id, shingle set size, frequency, block, and shingle count for that frequency and block.
SHARED_COUNT_DTYPES = (np.int64, np.int32, np.int64, np.int64, np.int64)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A non-blank text with fewer
    than ``width`` words produces a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    n_shingles = max(len(words) - width + 1, 1)
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = shingles * HASH_BASE + hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def prefix_blocks(
    texts: DataFrame, width: int, threshold: Fraction, n_shingles: int
) -> DataFrame:
    """Assign ``texts`` (id, bytes) to blocks, returning ``id``, ``n_shingles``, ``block``, ``reach``.

    Any two sets with Jaccard similarity of at least ``threshold`` share a block in which neither
    set's size exceeds the other's ``reach``. This uses prefix filtering: with shingles ordered by
    corpus frequency, similar sets must share one of their rarest. A shingle's blocking key is the
    minimum id of the documents containing it, so the many shingles shared by near-duplicates map
    to few blocks. A document whose rarest shingles are all unique to it gets no block, regardless
    of how common the rest are.
    """
    spark = texts.sparkSession
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * (n_shingles // (n_partitions * SHINGLES_PER_BUCKET) + 1)
    hot = spark.sparkContext.broadcast(
        _find_hot_shingles(texts, width, n_shingles / n_buckets)
    )
    posting_shuffle = BucketShuffle.to(n_buckets, POSTING_DTYPES)
    count_shuffle = BucketShuffle.to(n_buckets, SHARED_COUNT_DTYPES)
    postings = posting_shuffle.deliver(
        map_rows(
            texts,
            partial(_emit_postings, width, posting_shuffle, hot),
            PACKED_BLOCK_SCHEMA,
        )
    )
    shared_counts = map_rows(
        postings,
        partial(_count_shared_shingles, posting_shuffle, count_shuffle, hot),
        PACKED_BLOCK_SCHEMA,
    )
    schema = "id LONG, n_shingles LONG, block LONG, reach LONG"
    return map_rows(
        count_shuffle.deliver(shared_counts),
        partial(_select_rarest_blocks, threshold, count_shuffle),
        schema,
    )


def _truncate_hashes(shingles: np.ndarray) -> np.ndarray:
    """Keep the low 32 bits of each hash. A rare collision within a bucket only adds a candidate."""
    return shingles.astype(np.int32)


def _find_hot_shingles(texts: DataFrame, width: int, bucket_size: float) -> pa.Table:
    """Return ``key``, ``frequency`` and ``block`` of shingles that would cause skew, sorted by key."""
    hot_threshold = max(bucket_size * HOT_BUCKET_FRACTION, 4 * HOT_SAMPLE_COUNT)
    fraction = HOT_SAMPLE_COUNT / hot_threshold

    def extract_keys(rows: Rows) -> Rows:
        return (
            (doc_id, _truncate_hashes(shingle_set(text, width)))
            for doc_id, text in rows
        )

    return (
        map_rows(
            texts.sample(fraction, seed=1), extract_keys, "id LONG, keys ARRAY<INT>"
        )
        .select("id", explode("keys").alias("key"))
        .groupBy("key")
        .agg(ceil(count("*") / fraction).alias("frequency"), F.min("id").alias("block"))
        .filter(col("frequency") >= hot_threshold)
        .orderBy(desc("frequency"), "key")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("key")
    )


def _emit_postings(width: int, out: BucketShuffle, hot: Broadcast, texts: Rows) -> Rows:
    """Emit postings bucketed by shingle hash, or by document id for hot shingles."""
    doc_shingles = ((doc_id, shingle_set(text, width)) for doc_id, text in texts)
    for chunk in chunks(
        doc_shingles, lambda entry: len(entry[1]) + 1, RECORDS_PER_CHUNK
    ):
        ids, shingle_sets = zip(*chunk)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int32)
        ids, shingles = np.repeat(ids, sizes), np.concatenate(shingle_sets)
        keys = _truncate_hashes(shingles)
        buckets = _hash_to_bucket(shingles, out.n_buckets)
        is_hot = np.isin(keys, hot.value["key"])
        buckets[is_hot] = _hash_to_bucket(ids[is_hot], out.n_buckets)
        yield from out.pack(buckets, [keys, ids, np.repeat(sizes, sizes)])


def _count_shared_shingles(
    out: BucketShuffle, back: BucketShuffle, hot: Broadcast, postings: Rows
) -> Rows:
    """Count each document's shared shingles, grouped by frequency and block."""
    hot_keys, hot_frequencies, hot_blocks = (
        column.to_numpy() for column in hot.value.columns
    )
    for keys, ids, sizes in out.unpack(postings):
        order = np.argsort(keys)
        is_duplicate = np.diff(keys[order]) == 0
        is_hot = np.isin(keys[order], hot_keys)
        order = order[
            is_hot | np.append(is_duplicate, False) | np.append(False, is_duplicate)
        ]
        keys = keys[order]
        ids = ids[order]
        sizes = sizes[order]
        bounds = run_bounds(keys)
        frequencies, blocks = np.diff(bounds), np.minimum.reduceat(ids, bounds[:-1])
        _, key_idx, hot_idx = np.intersect1d(
            keys[bounds[:-1]], hot_keys, True, return_indices=True
        )
        frequencies[key_idx], blocks[key_idx] = (
            hot_frequencies[hot_idx],
            hot_blocks[hot_idx],
        )
        group_keys = [
            np.repeat(column, np.diff(bounds)) for column in (frequencies, blocks)
        ]
        shared_counts = _reduce_by_key(
            np.add, [ids, sizes, *group_keys], np.ones(len(ids), np.int64)
        )
        yield from back.pack(
            _hash_to_bucket(shared_counts[0], back.n_buckets), shared_counts
        )


def _select_rarest_blocks(
    threshold: Fraction, back: BucketShuffle, shared: Rows
) -> Rows:
    numerator, denominator = threshold.as_integer_ratio()
    for ids, sizes, frequencies, blocks, counts in back.unpack(shared):
        sort_keys = [ids, sizes.astype(np.int64), -frequencies, blocks]
        ids, sizes, _, blocks, counts = _reduce_by_key(np.add, sort_keys, counts)
        # Per (frequency, block), the maximum overlap with a set whose rarest shared shingle is in it.
        bounds = run_bounds(ids, sizes)
        overlaps = np.cumsum(counts)
        overlaps -= np.repeat((overlaps - counts)[bounds[:-1]], np.diff(bounds))
        in_prefix = overlaps * denominator >= sizes * numerator
        prefix_keys = [column[in_prefix] for column in (ids, sizes, blocks)]
        ids, sizes, blocks, overlaps = _reduce_by_key(
            np.maximum, prefix_keys, overlaps[in_prefix]
        )
        max_match_sizes = overlaps * (numerator + denominator) // numerator - sizes
        yield from zip(
            ids.tolist(), sizes.tolist(), blocks.tolist(), max_match_sizes.tolist()
        )


def _hash_to_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return (values.astype(np.uint64) * HASH_BASE >> 32) * np.uint64(n_buckets) >> 32


def _reduce_by_key(
    combine: np.ufunc, keys: list[np.ndarray], values: np.ndarray
) -> list[np.ndarray]:
    """Group by the key columns and return the sorted distinct keys with their reduced values."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    group_starts = run_bounds(*keys)[:-1]
    return [
        *(key[group_starts] for key in keys),
        combine.reduceat(values[order], group_starts),
    ]
