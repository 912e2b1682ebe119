"""Join helpers for skewed keys and tables that are too large to broadcast."""

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from solerow.operators.skew import HotKeys
from solerow.sources.workspace import materialize

SCREEN_WORDS = 1 << 21
BLOOM_BITS_PER_KEY = 4
# Corpus rows cost far more to process than table rows, so keys are salted at a lower threshold.
MIN_SLICE_ROWS = 100


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> HotKeys:
    """Find the keys of a materialized DataFrame that have too many rows for one task."""
    return HotKeys.find(df, keys, n_rows, MIN_SLICE_ROWS)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    n_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join the materialized ``df`` to a ``lookup_df`` with one row per key, salting hot keys."""
    return detect_hot_keys(df, keys, n_rows).lookup(df, lookup_df, how, spread_by)


class KeyBloomFilter:
    """A Bloom filter over a table's 64-bit keys, used to prefilter a corpus before an exact join.

    It is broadcast as at most ``SCREEN_WORDS`` rows of two integers, regardless of the key count.
    There are no false negatives, and null keys never pass. The false positive rate is about
    1 in 7,000 at two million keys and 1 in 20 at twenty million.
    """

    def __init__(self, keys_df: DataFrame, key_col: str):
        self._word, self._bits, self._flag = map(
            unused_name, ("word", "bits", "passes")
        )
        word_index, mask = _word_and_mask(col(key_col))
        words = keys_df.groupBy(word_index.alias(self._word)).agg(
            bit_or(mask).alias(self._bits)
        )
        self._words = broadcast(materialize(words))

    def mark(self, df: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row passes the filter."""
        word_index, mask = _word_and_mask(key)
        might_contain = key.isNotNull() & (col(self._bits).bitwiseAND(mask) == mask)
        joined = df.join(self._words, word_index == col(self._word), "left")
        flagged = joined.withColumn(
            flag_col, col(self._bits).isNotNull() & might_contain
        )
        return flagged.drop(self._word, self._bits)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Return the rows that pass the filter and those that do not. Each result scans ``df``."""
        flagged = self.mark(df, key, self._flag)
        might_contain = col(self._flag)
        return flagged.filter(might_contain).drop(self._flag), flagged.filter(
            ~might_contain
        ).drop(self._flag)


def unused_name(purpose: str) -> str:
    """Return a temporary column name that does not collide with the caller's columns."""
    return f"{purpose}_{uuid4().hex}"


def _word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key.

    The low half of the hash selects the word. Six-bit groups of the high half each select one bit.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, 32 + 6 * i).bitwiseAND(63)
        for i in range(BLOOM_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return pmod(key_hash, lit(SCREEN_WORDS)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
