"""Shuffle many small integer records as compressed columnar blocks, one per bucket and chunk.

Using one Spark row per record would take several times the space and be much slower.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import isqrt
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from solerow.llm.tasks import Rows, chunks, map_rows
from solerow.session import get_shuffle_partitions

PACKED_BLOCK_SCHEMA = "bucket INT, parcel BINARY"
RECORDS_PER_CHUNK = 1_000_000
# Splitting a chunk into more blocks than this costs more than shuffling it twice.
MAX_DIRECT_BUCKETS = 8_192


@dataclass(frozen=True)
class BucketShuffle:
    """A shuffle into ``n_buckets`` buckets, for records whose columns have the given ``types``.

    With very many buckets, each block would hold only a few records, so the shuffle uses two
    stages: records go to a group of ``span`` buckets first, then are split by bucket in chunks
    of the same size.
    """

    n_buckets: int
    types: Sequence[type]
    span: int

    @classmethod
    def to(cls, n_buckets: int, types: Sequence[type]) -> BucketShuffle:
        """Create a direct shuffle or, for many buckets, a two-stage one.

        The two-stage shuffle uses about ``sqrt(n_buckets)`` bucket groups.
        """
        return cls(
            n_buckets, types, 1 if n_buckets <= MAX_DIRECT_BUCKETS else isqrt(n_buckets)
        )

    def pack(self, buckets: np.ndarray, columns: Sequence[np.ndarray]) -> Rows:
        """Serialize a chunk of records into rows of ``PACKED_BLOCK_SCHEMA``."""
        if self.span == 1:
            return _pack(buckets, columns)
        return _pack(
            buckets // self.span, [(buckets % self.span).astype(np.uint16), *columns]
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Distribute buckets evenly over shuffle partitions, with each bucket's blocks adjacent."""
        n_partitions = get_shuffle_partitions(blocks.sparkSession)
        if self.span > 1:
            # Salt each bucket group by source partition id, so a retried task gets the same salt.
            salt = spark_partition_id() % -(-n_partitions * self.span // self.n_buckets)
            by_group = blocks.repartition(n_partitions, "bucket", salt)
            sorted_blocks = by_group.sortWithinPartitions("bucket")
            blocks = map_rows(sorted_blocks, self._pass_on, PACKED_BLOCK_SCHEMA)
        return blocks.repartitionById(n_partitions, "bucket").sortWithinPartitions(
            "bucket"
        )

    def unpack(self, blocks: Rows) -> Iterator[list[np.ndarray]]:
        """Deserialize shuffled blocks and yield the columns of each bucket."""
        for _, rows in groupby(blocks, key=itemgetter(0)):
            yield _concat_blocks(_unpack(block, self.types) for _, block in rows)

    def _pass_on(self, blocks: Rows) -> Rows:
        for group_id, rows in groupby(blocks, key=itemgetter(0)):
            unpacked = (_unpack(block, [np.uint16, *self.types]) for _, block in rows)
            for chunk in chunks(
                unpacked, lambda columns: len(columns[0]), RECORDS_PER_CHUNK
            ):
                bucket_offsets, *columns = _concat_blocks(chunk)
                yield from _pack(
                    bucket_offsets.astype(np.int64) + group_id * self.span, columns
                )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal records, followed by the record count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def _pack(buckets: np.ndarray, columns: Sequence[np.ndarray]) -> Rows:
    """Yield one compressed row per non-empty bucket, with each column split into byte planes."""
    compressor = zstandard.ZstdCompressor(level=1)
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    for start, stop in pairwise(run_bounds(buckets[order])):
        indices = order[start:stop]
        stream = compressor.compressobj()
        parts = []
        for column in columns:
            planes = column[indices].view(np.uint8).reshape(len(indices), -1).T
            parts.append(stream.compress(planes.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        yield int(buckets[indices[0]]), b"".join([*parts, stream.flush()])


def _unpack(block: bytes, types: Sequence[type]) -> list[np.ndarray]:
    end_offsets = np.cumsum([np.dtype(dtype).itemsize for dtype in types])
    content = zstandard.ZstdDecompressor().decompressobj().decompress(block)
    column_planes = np.split(
        np.frombuffer(content, np.uint8).reshape(end_offsets[-1], -1), end_offsets[:-1]
    )
    return [
        np.frombuffer(planes.T.tobytes(), dtype)
        for planes, dtype in zip(column_planes, types)
    ]


def _concat_blocks(blocks: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*blocks)]
