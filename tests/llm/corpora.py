"""Test helpers for synthetic text, column name conflicts and tokenization."""

import random
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from solerow.llm.catalog import tokenizer_file

EOS_TOKEN_ID = 2
SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ".split()
INTERNAL_COLUMN_NAMES = """
    id tag row rank score verdict spans mentions words word at shingle window start end ids part
    offset length block component root packed bounds copies group content payload original key
    origin bucket shard vector n_shingles component_id
""".split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: object, n_words: int) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(generate_words(seed, n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns({name: lit(f"my {name}") for name in INTERNAL_COLUMN_NAMES})


def conflicting_columns_preserved(df: DataFrame) -> bool:
    """Return whether every row still has the values added by ``with_conflicting_columns``."""
    rows = df.select(*INTERNAL_COLUMN_NAMES).distinct().collect()
    return [list(row) for row in rows] == [
        [f"my {name}" for name in INTERNAL_COLUMN_NAMES]
    ]


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    """Load an unmodified tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(tokenizer_file(name)))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return the token ids of the full text, followed by the EOS token id."""
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def unpack_token_ids(ids: bytes) -> list[int]:
    """Decode a binary ``ids`` value as little-endian uint32 token ids."""
    return np.frombuffer(ids, "<u4").tolist()
