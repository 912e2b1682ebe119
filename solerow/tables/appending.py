"""Keyed merge-on-read tables with cheap appends and periodic compaction."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from solerow.errors import DestinationError
from solerow.functions.columns import col, cols, total, exclude_names
from solerow.operators.merging import merge_duplicates
from solerow.operators.survivors import keep_latest
from solerow.sources.folders import Folder, Location
from solerow.sources.series import SEQUENCE_COL, FolderSeries
from solerow.validation import require_same_schema

MAX_PENDING_RATIO = 0.2
MAX_PENDING_LOADS = 256


class _TableSegments(NamedTuple):
    """The IDs of a table's segments: at most one snapshot, and the loads after it."""

    snapshot: list[int]
    loads: list[int]


class AppendTable(ABC):
    """A table of sequential loads, with snapshots that each cover all loads up to their own ID.

    Readers see the latest snapshot plus the loads after it, so compaction does not change the
    table's contents, and a compacted load is never read again. All state is stored in the
    folders: to recover from an interruption, reopen the table and retry the last call.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType,
        keys: Sequence[str],
    ):
        root = Folder(spark, path)
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.loads = FolderSeries(spark, root / "loads", "load")
        self.snapshots = FolderSeries(spark, root / "snapshots", "through")

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge to one row per key. Incremental merges must match merging all rows at once.

        Stored rows carry their load or snapshot ID in ``SEQUENCE_COL``, which the result omits.
        """

    def create(self, df: DataFrame) -> None:
        """Initialize the table with the merged ``df`` as snapshot 0, unless it already exists."""
        require_same_schema(self.schema, df.schema)
        if self.next_load() == 0:
            self.snapshots.write_once(0, self.merge(df))

    def next_load(self) -> int:
        """Return the lowest valid ID for a new load."""
        return max(self.loads.next_number(), self.snapshots.next_number())

    def append(self, load_id: int, df: DataFrame) -> bool:
        """Append a load with an ID above all earlier ones. Returns False if it already exists."""
        require_same_schema(self.schema, df.schema)
        if load_id in self.loads or load_id in self.snapshots:
            return False
        next_id = self.next_load()
        if load_id < next_id:
            raise DestinationError(
                f"load {load_id} comes too late; the next number is {next_id}"
            )
        return self.loads.write_once(load_id, df)

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows, optionally as they were ``before`` a given load."""
        return self._read(self._parts(before)).drop(SEQUENCE_COL)

    def current(self) -> DataFrame:
        """Return one merged row per key."""
        segments = self._parts()
        df = self._read(segments)
        return self.merge(df) if segments.loads else df.drop(SEQUENCE_COL)

    def refresh_view(self, name: str) -> None:
        """Register the current state as temp view ``name``. Call again to include later loads."""
        self.current().createOrReplaceTempView(name)

    def compact(self) -> None:
        """Merge the latest snapshot and the pending loads into a new snapshot."""
        segments = self._parts()
        if segments.loads:
            self.snapshots.write_once(
                max(segments.loads), self.merge(self._read(segments))
            )

    def compact_if_due(self, min_loads: int = 1) -> None:
        """Compact once ``min_loads`` or more pending loads are large relative to the snapshot.

        This keeps compaction cost proportional to the data appended, so a small load does not
        rewrite a large table. The size threshold is ignored once ``MAX_PENDING_LOADS`` is reached.
        """
        snapshot_ids, load_ids = self._parts()
        if len(load_ids) < min_loads:
            return
        snapshot_bytes = self.snapshots.size(snapshot_ids)
        pending_bytes = self.loads.size(load_ids)
        if (
            pending_bytes >= MAX_PENDING_RATIO * snapshot_bytes
            or len(load_ids) >= MAX_PENDING_LOADS
        ):
            self.compact()

    def superseded_folders(self) -> list[Folder]:
        """Return the folders that new readers no longer need, for a retention job to expire."""
        *older_ids, latest_id = self.snapshots.numbers() or [-1]
        compacted_ids = [
            load_id for load_id in self.loads.numbers() if load_id <= latest_id
        ]
        return [self.snapshots[n] for n in older_ids] + [
            self.loads[n] for n in compacted_ids
        ]

    def _parts(self, before: int | None = None) -> _TableSegments:
        snapshot_ids = self.snapshots.numbers(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return _TableSegments(
            snapshot_ids,
            [n for n in self.loads.numbers(before) if n > last_compacted_id],
        )

    def _read(self, segments: _TableSegments) -> DataFrame:
        snapshot_df = self.snapshots.read_numbered(self.schema, segments.snapshot)
        if not segments.loads:
            return snapshot_df
        return snapshot_df.unionByName(
            self.loads.read_numbered(self.schema, segments.loads)
        )


class LogTable(AppendTable):
    """An append table that keeps the latest row per key, including tombstones.

    Ties in ``order_by`` are broken by keeping the row that was stored first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        super().__init__(spark, path, schema, keys)
        self.order_by = order_by

    def merge(self, df: DataFrame) -> DataFrame:
        if SEQUENCE_COL not in df.columns:
            return keep_latest(df, self.keys, self.order_by)
        negated_seq_df = df.withColumn(SEQUENCE_COL, -col(SEQUENCE_COL))
        return keep_latest(
            negated_seq_df, self.keys, [*self.order_by, SEQUENCE_COL]
        ).drop(SEQUENCE_COL)


class SummingTable(AppendTable):
    """An append table of partial sums: every non-key column is summed on merge."""

    def merge(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            total(name).cast(self.schema[name].dataType).alias(name)
            for name in exclude_names(self.schema.names, self.keys)
        ]
        return merge_duplicates(df, self.keys, sum_exprs).select(
            *cols(self.schema.names)
        )
