"""Hash-partitioned state tables, where a micro-batch reads only the partitions for its keys."""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, shiftrightunsigned
from pyspark.sql.types import StructType

from solerow.functions.hashing import key_hash
from solerow.sources.folders import Folder, read_folders, scratch_folder, write_parquet
from solerow.sources.series import FolderSeries
from solerow.tables.appending import LogTable

RANGE_BYTES = 4 << 20
MAX_RANGE_BITS = 18
MAX_BROADCAST_ROWS = 2_000_000

_RANGE, _BITS_NOTE = "key_range", "_range_bits"


class HashPartitionedSeries(FolderSeries):
    """A folder series whose large entries are partitioned by the leading bits of a key hash."""

    def __init__(self, folder: Folder, label: str, keys: Sequence[str]):
        super().__init__(folder.spark, folder, label)
        self.keys = keys

    def write_once(self, entry_id: int, df: DataFrame) -> bool:
        if entry_id in self:
            return False
        with self.stage(entry_id) as staging_dir:
            self.lay_out(df, staging_dir)
        return True

    def lay_out(self, df: DataFrame, staging_dir: Folder) -> None:
        """Write an entry with enough partitions to keep each within about ``RANGE_BYTES``."""
        with scratch_folder(staging_dir.parent) as temp_dir:
            unpartitioned_dir = temp_dir / "whole"
            write_parquet(df, unpartitioned_dir)
            n_bits = min(
                (unpartitioned_dir.size() // RANGE_BYTES).bit_length(), MAX_RANGE_BITS
            )
            if n_bits:
                partitioned_df = unpartitioned_dir.read(df.schema).withColumn(
                    _RANGE, _key_range(self.keys, n_bits)
                )
                write_parquet(partitioned_df, staging_dir, partition_by=[_RANGE])
            else:
                unpartitioned_dir.move_to(staging_dir)
        staging_dir.write_note(_BITS_NOTE, str(n_bits))

    def range_bits(self, entry_id: int) -> int:
        """Return the number of hash bits used to partition an entry."""
        return int(self[entry_id].read_note(_BITS_NOTE))

    def data_folders(self, entry_id: int) -> list[Folder]:
        return (
            self[entry_id].glob(f"{_RANGE}=*")
            if self.range_bits(entry_id)
            else [self[entry_id]]
        )


class BatchKeyFilter:
    """Filter stored entries by the keys in a micro-batch.

    Pass ``n_rows`` to avoid counting the batch. Entries with a total size below ``min_bytes`` are
    too small to benefit from filtering, and are read in full without scanning the batch.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        n_rows: int | None = None,
        min_bytes: int = 0,
    ):
        self.batch, self.keys = batch_df, keys
        self.n_rows, self.min_bytes = n_rows, min_bytes

    def read(
        self, schema: StructType, *entries: tuple[HashPartitionedSeries, Sequence[int]]
    ) -> DataFrame:
        """Read the stored rows for the batch's keys. The result may also include other keys.

        For batches of up to ``MAX_BROADCAST_ROWS`` rows, the key hashes are broadcast so that the
        partitions are filtered without a shuffle. For larger batches, both sides are shuffled.
        """
        full_scan = not self._worth_filtering(entries)
        folders = [
            folder
            for series, entry_ids in entries
            for entry_id in entry_ids
            for folder in (
                series.data_folders(entry_id)
                if full_scan
                else self._folders(series, entry_id)
            )
        ]
        stored_df = read_folders(self.batch.sparkSession, folders, schema)
        if full_scan:
            return stored_df
        hash_col = key_hash(self.keys).alias("__hash")
        batch_hashes_df = self.batch.select(hash_col).distinct()
        if folders and (self.n_rows or self.batch.count()) <= MAX_BROADCAST_ROWS:
            batch_hashes_df = broadcast(batch_hashes_df)
        return (
            stored_df.select("*", hash_col)
            .join(batch_hashes_df, "__hash", "left_semi")
            .drop("__hash")
        )

    def _worth_filtering(
        self, entries: Sequence[tuple[HashPartitionedSeries, Sequence[int]]]
    ) -> bool:
        sizes = (
            series[entry_id].size()
            for series, entry_ids in entries
            for entry_id in entry_ids
        )
        return any(
            total_bytes >= self.min_bytes
            for total_bytes in accumulate(sizes, initial=0)
        )

    def _folders(self, series: HashPartitionedSeries, entry_id: int) -> list[Folder]:
        n_bits = series.range_bits(entry_id)
        if not n_bits:
            return [series[entry_id]]
        range_ids = sorted(
            {prefix >> (MAX_RANGE_BITS - n_bits) for prefix in self._finest_ranges}
        )
        return list(
            filter(
                Folder.exists,
                [series[entry_id] / f"{_RANGE}={range_id}" for range_id in range_ids],
            )
        )

    @cached_property
    def _finest_ranges(self) -> list[int]:
        """The batch's distinct hash prefixes: at most ``2 ** MAX_RANGE_BITS`` for any batch size."""
        prefixes_df = self.batch.select(
            _key_range(self.keys, MAX_RANGE_BITS)
        ).distinct()
        return [prefix for (prefix,) in prefixes_df.collect()]


class KeyedState(LogTable):
    """A log table that is hash-partitioned for key lookups."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        super().__init__(folder.spark, folder, schema, keys, order_by)
        self.loads = HashPartitionedSeries(self.loads.root, self.loads.label, keys)
        self.snapshots = HashPartitionedSeries(
            self.snapshots.root, self.snapshots.label, keys
        )

    def rows_of(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the rows for the keys in ``batch_df``, optionally from ``before`` a given load."""
        snapshot_ids, load_ids = self._parts(before)
        key_filter = BatchKeyFilter(batch_df, self.keys)
        return key_filter.read(
            self.schema, (self.snapshots, snapshot_ids), (self.loads, load_ids)
        )


def _key_range(keys: Sequence[str], n_bits: int) -> Column:
    return shiftrightunsigned(key_hash(keys), 64 - n_bits)
