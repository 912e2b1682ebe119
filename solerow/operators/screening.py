"""A split block Bloom filter stored as a table, so it can exceed a single machine's memory.

Each row is a block of eight 64-bit words. A key hashes to one block and sets one bit in each word.
The filter is built with an aggregation and probed with a join, both on the block index.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
)

from solerow.functions.columns import all_of, cols
from solerow.functions.hashing import key_hash
from solerow.operators.sketches import approx_distinct_keys
from solerow.validation import require_comparable

# Gives a false positive rate of about 0.4% at 13 bits per key.
KEYS_PER_BLOCK = 40

_WORDS = [f"word_{index}" for index in range(8)]
_BIT_INDEX_WIDTH = 6
_BLOCK_SEED, _BIT_SEED = 101, 202


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Build a Bloom filter over the keys of ``df``, sized for ``n_keys``.

    If omitted, ``n_keys`` is estimated eagerly. The keys themselves are not stored. Every row
    includes ``n_blocks``, so a persisted filter is self-describing.
    """
    require_comparable(df, keys=keys)
    if n_keys is None:
        (n_keys,) = df.agg(approx_distinct_keys(keys)).first()
    n_blocks = max(1, math.ceil(n_keys / KEYS_PER_BLOCK))
    return (
        df.select(
            _block_index(keys, n_blocks).alias("block"),
            key_hash(keys, _BIT_SEED).alias("__bits"),
        )
        .groupBy("block")
        .agg(*[bit_or(mask).alias(word) for word, mask in _bit_masks().items()])
        .withColumn("n_blocks", lit(n_blocks).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return each distinct key of ``df`` with ``n_rows`` and a ``maybe_stored`` membership flag.

    False means the key is definitely absent. Key types must match those used to build the filter.
    """
    require_comparable(df, keys=keys)
    (n_blocks,) = bloom_filter.select("n_blocks").first() or (1,)
    blocks = bloom_filter.select(
        col("block").alias("__block"), struct(*_WORDS).alias("__words")
    )
    words = col("__words")
    all_bits_set = all_of(
        words[word].bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()
    )
    return (
        df.groupBy(*cols(keys))
        .agg(count("*").alias("n_rows"))
        .withColumn("__block", _block_index(keys, n_blocks))
        .join(blocks, "__block", "left")
        .withColumn("__bits", key_hash(keys, _BIT_SEED))
        .select(
            *cols(keys),
            "n_rows",
            coalesce(all_bits_set, lit(False)).alias("maybe_stored"),
        )
    )


def _block_index(keys: Sequence[str], n_blocks: int) -> Column:
    return pmod(key_hash(keys, _BLOCK_SEED), lit(n_blocks))


def _bit_masks() -> dict[str, Column]:
    """Build a single-bit mask per word, using six bits of the ``__bits`` hash as the bit index."""
    masks = {}
    for index, word in enumerate(_WORDS):
        bit_index = (
            shiftright("__bits", index * _BIT_INDEX_WIDTH).bitwiseAND(63).cast("int")
        )
        masks[word] = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return masks
