"""Pack documents into training sequences by concatenating their tokens and splitting the stream."""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from solerow.llm.corpus import select_texts
from solerow.llm.tasks import Batches, map_batches
from solerow.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from solerow.sources.literals import create_local_df
from solerow.sources.workspace import materialize


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    sequence_length: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, split them at sequence boundaries and return one row per segment.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence) and ``ids``, as
    little-endian 32-bit integers. Every sequence but the last is full.

    The first pass materializes each partition's tokens with a running total. The second pass
    converts these to global offsets using prefix sums of the per-partition totals. Tokens are
    never shuffled, and documents stay in input partition order.

    Null or empty text yields only the end-of-document token, and long text spans multiple
    sequences. Every row is packed, even if its id is null or duplicated.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoded = materialize(
        map_batches(
            select_texts(docs, id_col, text_col),
            partial(_encode_with_running_total, encoder),
            "doc_id LONG, n_tokens LONG, ids BINARY, part INT, before LONG",
        )
    )
    with_offsets = encoded.join(
        broadcast(_compute_partition_offsets(encoded)), "part"
    ).selectExpr(
        "*", "part_offset + before AS first", "part_offset + before + n_tokens AS stop"
    )
    sequence_ids = expr(
        f"sequence(first DIV {sequence_length}, (stop - 1) DIV {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest("first", sequence_start)
    start = segment_start - col("first")
    length = least("stop", sequence_start + sequence_length) - segment_start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring(
            "ids", start * TOKEN_ID_DTYPE.itemsize + 1, length * TOKEN_ID_DTYPE.itemsize
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``: the ``offset``, ``length``,
    ``doc_id`` and ``start`` of each segment, for attention masks. A short sequence is padded
    with ``pad_id``, unless its length is a power of two.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    tokens = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            tokens, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_with_running_total(encoder: TextEncoder, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in encoder.encode(batches):
        n_tokens = batch["n_tokens"].to_numpy()
        end_offsets = running_total + np.cumsum(n_tokens)
        running_total = end_offsets[-1]
        batch = batch.append_column(
            "part", pa.array(np.full(len(batch), partition_id, np.int32))
        )
        yield batch.append_column("before", pa.array(end_offsets - n_tokens))


def _compute_partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return the global token offset at which each partition starts."""
    totals = sorted(encoded.groupBy("part").agg(F.sum("n_tokens")).collect())
    offsets = accumulate((total for _, total in totals), initial=0)
    rows = [
        (partition_id, offset) for (partition_id, _), offset in zip(totals, offsets)
    ]
    return create_local_df(encoded.sparkSession, rows, "part INT, part_offset LONG")
