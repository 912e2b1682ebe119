"""Helpers for selecting document text and joining operator results back to the source rows."""

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, xxhash64

from solerow.functions.columns import col
from solerow.llm.joins import KeyBloomFilter, unused_name
from solerow.llm.tasks import Rows, map_rows
from solerow.validation import require_columns

# Join key for per-document results: the row's ID and a hash of its text. Together they distinguish
# rows with the same ID and distribute duplicate texts across partitions to avoid skew.
ROW_KEY = ["id", "tag"]


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text sanitized to non-null, valid UTF-8."""
    require_columns(docs, id_col=[id_col], text_col=[text_col])
    return docs.select(
        col(id_col).cast("long").alias("doc_id"),
        sanitize_text(col(text_col)).alias("text"),
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return the output of ``select_texts`` with the ``ROW_KEY`` columns added."""
    return select_texts(docs, id_col, text_col).withColumns(
        _row_key(F.col("doc_id"), F.col("text"))
    )


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def join_on_row_key(
    docs: DataFrame, id_col: str, text_col: str, results: DataFrame, how: str
) -> DataFrame:
    """Left-join or anti-join ``docs`` to a materialized table on ``ROW_KEY``.

    Rows ruled out by a ``KeyBloomFilter`` bypass the join, so their text is never shuffled.
    """
    join_key = _row_key(col(id_col).cast("long"), sanitize_text(col(text_col)))
    candidates, unmatched = KeyBloomFilter(results, "id").split(docs, join_key["id"])
    aliases = {name: unused_name(name) for name in ROW_KEY}
    join_condition = [join_key[name] == F.col(aliases[name]) for name in ROW_KEY]
    joined = candidates.join(results.withColumnsRenamed(aliases), join_condition, how)
    return unmatched.unionByName(
        joined.drop(*aliases.values()), allowMissingColumns=True
    )


def compress_texts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a Zstandard-compressed ``packed`` column before shuffling to Python.

    Spark's default shuffle codec has no entropy coding, so its output is about 50% larger on prose.
    """
    passthrough = df.drop("text")

    def compress(rows: Rows) -> Rows:
        compressor = zstandard.ZstdCompressor(level=1)
        return ((*values, compressor.compress(text)) for *values, text in rows)

    reordered = df.select(*passthrough.columns, F.col("text").cast("binary"))
    return map_rows(
        reordered, compress, f"{passthrough.schema.toNullable().toDDL()}, packed BINARY"
    )


def _row_key(doc_id: Column, text: Column) -> dict[str, Column]:
    return {"id": coalesce(doc_id, lit(0)), "tag": xxhash64(text)}
