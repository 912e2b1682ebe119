"""Store token ids in raw binary shards, with constant-time access by document id.

Directory layout::

    shards/*.bin   token ids in ascending document id order, little-endian, with no framing
    index/*.mph    one file per hash bucket of document ids: the size of a minimal perfect hash
                   function, the serialized function, and one ``SLOT_DTYPE`` entry per document
    store.json     manifest with the token id dtype and the store's files
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, struct

from solerow.functions.columns import col
from solerow.llm.corpus import select_texts
from solerow.llm.files import attempt_file_name, create_file, open_file, read_ranges
from solerow.llm.perfect_hash import PerfectHash, splitmix64
from solerow.llm.tasks import (
    Batches,
    Rows,
    arrow_schema,
    map_batches,
    map_rows,
    to_batch,
)
from solerow.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder, flatten_token_ids
from solerow.session import get_shuffle_partitions
from solerow.sources.folders import Folder, Location, staged
from solerow.sources.workspace import materialize_and_count

KEYS_PER_BUCKET = 1_000_000
MANIFEST = "store.json"
LOCATION_SCHEMA = "file STRING, at LONG, size LONG, doc_id LONG, start LONG"
SIZE_BYTES = 8
# Index entry for a document; offset and length are in tokens. The fingerprint is collision-free
# for 64-bit ids, so lookups have no false positives.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<u4")]
)


def write_token_store(
    docs: DataFrame,
    destination: Location,
    encoder: TextEncoder,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize all texts and write them atomically to a new store.

    Shards are range-partitioned by document id and use 16-bit integers if the vocabulary allows.
    A null or empty text is encoded as just the end id, and no text is split across shards. Every
    row is written: null ids sort last and are not indexed, and a duplicate id resolves to one of
    its rows.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, destination)
    id_type = "<u2" if encoder.max_id < 2**16 else "<u4"
    sorted_docs = (
        select_texts(docs, id_col, text_col)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(asc_nulls_last("doc_id"), "origin")
        .sortWithinPartitions(asc_nulls_last("doc_id"), "text")
    )
    with staged(folder) as staging_dir:
        (staging_dir / "shards").create()
        (staging_dir / "index").create()
        write_shard = partial(
            _write_shard, (staging_dir / "shards").uri, encoder, id_type
        )
        schema = "doc_id LONG, shard INT, file STRING, offset LONG, length LONG"
        locations, n_docs = materialize_and_count(
            map_batches(sorted_docs, write_shard, schema)
        )
        shards = sorted(
            locations.groupBy("shard", "file").agg(F.sum("length")).collect()
        )
        n_buckets = max(get_shuffle_partitions(spark), -(-n_docs // KEYS_PER_BUCKET))
        buckets = _write_index(locations, (staging_dir / "index").uri, n_buckets)
        manifest = {"id_type": id_type, "shards": shards, "buckets": buckets}
        staging_dir.write_note(MANIFEST, json.dumps(manifest))
    return TokenStore.open(spark, folder)


@dataclass
class TokenStore:
    """Token store reader. ``shards`` maps each shard to its file name and global token offset."""

    uri: str
    id_type: np.dtype
    shards: dict[int, tuple[str, int]]
    buckets: list[str | None]
    _functions: dict[int, tuple[PerfectHash, int]] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, location: Location) -> TokenStore:
        """Open an existing store by reading its manifest."""
        folder = Folder(spark, location)
        manifest = json.loads(folder.read_note(MANIFEST))
        starts = accumulate(
            (n_tokens for _, _, n_tokens in manifest["shards"]), initial=0
        )
        shards = {
            shard: (file, start)
            for (shard, file, _), start in zip(manifest["shards"], starts)
        }
        return cls(
            folder.uri, np.dtype(manifest["id_type"]), shards, manifest["buckets"]
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store.

        A lookup takes two range reads once the bucket's hash function is cached.
        """
        keys = np.array([doc_id], np.int64)
        bucket = int(_hash_to_bucket(keys, len(self.buckets))[0])
        for _, payload in read_ranges(f"{self.uri}/shards", self._locate(bucket, keys)):
            return np.frombuffer(payload, self.id_type)
        return None

    def read(self, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Look up documents in bulk, returning one row per distinct id found.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
        (little-endian 32-bit integers). Only document ids and their locations are shuffled.
        """
        location_schema = arrow_schema(LOCATION_SCHEMA)

        def lookup_locations(bucket_keys: pa.Table) -> pa.Table:
            rows = self._locate(
                bucket_keys["bucket"][0].as_py(), bucket_keys["doc_id"].to_numpy()
            )
            return pa.table(to_batch(list(rows), location_schema))

        distinct_keys = (
            keys.select(col(id_col).cast("long").alias("doc_id")).dropna().distinct()
        )
        by_bucket = _with_bucket(distinct_keys, len(self.buckets)).groupBy("bucket")
        locations = by_bucket.applyInArrow(lookup_locations, LOCATION_SCHEMA)
        by_shard = locations.repartition(
            get_shuffle_partitions(keys.sparkSession), "file"
        )
        return map_rows(
            by_shard.sortWithinPartitions("file", "at"),
            self._documents,
            "doc_id LONG, start LONG, n_tokens LONG, ids BINARY",
        )

    def _documents(self, locations: Rows) -> Rows:
        for (*_, doc_id, start), payload in read_ranges(
            f"{self.uri}/shards", locations
        ):
            ids = np.frombuffer(payload, self.id_type)
            yield doc_id, start, len(ids), ids.astype(TOKEN_ID_DTYPE).tobytes()

    def _locate(self, bucket: int, keys: np.ndarray) -> Rows:
        """Yield (file, byte offset, byte length, id, global token offset) for each key found."""
        if self.buckets[bucket] is None:
            return
        with open_file(f"{self.uri}/index", self.buckets[bucket]) as file:
            perfect_hash, table_start = self._function(bucket, file)
            slots = perfect_hash.slots(keys)
            keys, slots = keys[slots >= 0], slots[slots >= 0]
            if not len(keys):
                return
            min_slot, n_slots = slots.min(), np.ptp(slots) + 1
            table = file.read_at(
                n_slots * SLOT_DTYPE.itemsize,
                table_start + min_slot * SLOT_DTYPE.itemsize,
            )
        entries = np.frombuffer(table, SLOT_DTYPE)[slots - min_slot]
        found = entries["fingerprint"] == _fingerprint(keys)
        bytes_per_token = self.id_type.itemsize
        for key, (_, offset, shard, length) in zip(
            keys[found].tolist(), entries[found].tolist()
        ):
            file_name, shard_start = self.shards[shard]
            yield file_name, offset * bytes_per_token, length * bytes_per_token, key, shard_start + offset

    def _function(self, bucket: int, file: pa.NativeFile) -> tuple[PerfectHash, int]:
        """Return a bucket's hash function and slot table byte offset, cached after first use."""
        if bucket not in self._functions:
            size = int.from_bytes(file.read_at(SIZE_BYTES, 0), "little")
            perfect_hash = PerfectHash.from_bytes(file.read_at(size, SIZE_BYTES))
            self._functions[bucket] = perfect_hash, SIZE_BYTES + size
        return self._functions[bucket]


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys, 0)


def _hash_to_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (_fingerprint(keys) % np.uint64(n_buckets)).astype(np.int32)


def _with_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add a ``bucket`` column using the same hash as readers outside Spark."""

    def add_bucket(batches: Batches) -> Batches:
        for batch in batches:
            buckets = _hash_to_bucket(batch["doc_id"].to_numpy(), n_buckets)
            yield batch.append_column("bucket", pa.array(buckets))

    return map_batches(df, add_bucket, f"{df.schema.toNullable().toDDL()}, bucket INT")


def _write_shard(
    folder_uri: str, encoder: TextEncoder, id_type: str, batches: Batches
) -> Batches:
    shard = TaskContext.get().partitionId()
    file_name = attempt_file_name(".bin")
    tokens_written = 0
    with create_file(folder_uri, file_name) as file:
        for batch in encoder.encode(batches):
            file.write(flatten_token_ids(batch["ids"]).astype(id_type).tobytes())
            lengths = batch["n_tokens"].to_numpy()
            end_offsets = tokens_written + np.cumsum(lengths)
            tokens_written = end_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": end_offsets - lengths,
                    "length": lengths,
                }
            )


def _write_index(
    locations: DataFrame, folder_uri: str, n_buckets: int
) -> list[str | None]:
    """Write one index file per non-empty bucket and return the file names, indexed by bucket."""

    def write_bucket(rows: pa.Table) -> pa.Table:
        keys = rows["doc_id"].to_numpy()
        file_name = attempt_file_name(".mph")
        perfect_hash = PerfectHash.build(keys)
        table = np.empty(len(rows), SLOT_DTYPE)
        slots = perfect_hash.slots(keys)
        table["fingerprint"][slots] = _fingerprint(keys)
        for column in ("shard", "offset", "length"):
            table[column][slots] = rows[column].to_numpy()
        header = perfect_hash.to_bytes()
        with create_file(folder_uri, file_name) as file:
            file.write(
                len(header).to_bytes(SIZE_BYTES, "little") + header + table.tobytes()
            )
        return pa.table({"bucket": rows["bucket"][:1], "file": [file_name]})

    deduplicated_locations = (
        locations.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(struct("shard", "offset", "length")).alias("place"))
        .select("doc_id", "place.*")
    )
    by_bucket = _with_bucket(deduplicated_locations, n_buckets).groupBy("bucket")
    files = dict(
        by_bucket.applyInArrow(write_bucket, "bucket INT, file STRING").collect()
    )
    return [files.get(bucket) for bucket in range(n_buckets)]
