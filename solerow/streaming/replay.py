"""Replay stored tables through a streaming job, to backfill it or test it on historical data."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when

from solerow.functions.columns import col
from solerow.functions.hashing import key_hash
from solerow.functions.times import timestamp_ntz_lit
from solerow.session import get_shuffle_partitions
from solerow.sources.folders import Folder, Location, claim, scratch_folder, staged
from solerow.sources.series import FolderSeries
from solerow.streaming.job import StreamJob
from solerow.validation import is_comparable

DEFAULT_CHUNKS = 3
MIN_STATE_PARTITIONS = 2
# Fewer rows do not justify the overhead of opening a state store.
MIN_ROWS_PER_STATE_PARTITION = 25_000


def replay(
    job_factory: Callable[..., StreamJob],
    tables: Sequence[DataFrame],
    time_col: str,
    folder: Location,
    n_chunks: int = DEFAULT_CHUNKS,
) -> DataFrame:
    """Replay ``tables`` through the job that ``job_factory`` builds from one stream per table.

    Each table's ``time_col`` range is split into ``n_chunks`` equal intervals, so micro-batch
    boundaries depend on neither the row count nor the session. The chunks are moved one at a time
    into a landing folder. For each, the job resumes from its checkpoint, processes it as one
    micro-batch and stops, like a scheduled run.

    Chunks are staged under ``folder``, usually the job's own, so an interrupted replay resumes
    where it stopped and a completed one is not repeated. Raises ``DestinationError`` if the folder
    was initialized with different input data. Returns the job's result.
    """
    spark = tables[0].sparkSession
    root = Folder(spark, folder) / "replay"
    sources = [_ReplaySource(table, time_col) for table in tables]
    claim(
        root, [[source.summary.n_rows, source.summary.checksum] for source in sources]
    )
    completion_marker = root / "finished"
    with _staging_folder(root / "copies") as staging_dir:
        feeds = [
            _ChunkedFeed(source, staging_dir / str(i))
            for i, source in enumerate(sources)
        ]
        job = job_factory(*[feed.stream() for feed in feeds])
        if not completion_marker.exists():
            _run_replay(job, feeds, n_chunks)
            completion_marker.create()
    return job.result()


class _ReplaySource:
    """A table to be replayed."""

    def __init__(self, table: DataFrame, time_col: str):
        self.table, self.time = table, col(time_col)

    @cached_property
    def summary(self) -> Row:
        """Table statistics: ``n_rows``, ``first`` and ``last`` timestamps, and a ``checksum``."""
        hashable_cols = [
            field.name for field in self.table.schema if is_comparable(field.dataType)
        ]
        return self.table.agg(
            count("*").alias("n_rows"),
            F.min(self.time).alias("first"),
            F.max(self.time).alias("last"),
            F.sum(key_hash(hashable_cols).cast("decimal(28,0)"))
            .cast("string")
            .alias("checksum"),
        ).first()


class _ChunkedFeed:
    """A copy of a table in numbered chunks that are moved into a landing folder one at a time."""

    def __init__(self, history: _ReplaySource, folder: Folder):
        self.history, self.table = history, history.table
        self.waiting = FolderSeries(folder.spark, folder / "waiting", "instalment")
        self.arrived = folder / "arrived"

    def stream(self) -> DataFrame:
        self.arrived.create()
        reader = self.table.sparkSession.readStream.schema(self.table.schema)
        return reader.parquet(self.arrived.path, recursiveFileLookup=True)

    def cut(self, n_chunks: int) -> None:
        """Split the table into chunks by time and stage them, unless an earlier run did."""
        if self.waiting.root.exists():
            return
        _, min_time, max_time, _ = self.history.summary
        bounds = (
            [
                min_time + (max_time - min_time) * i // n_chunks
                for i in range(1, n_chunks)
            ]
            if min_time
            else []
        )
        chunk_id = coalesce(
            *[
                when(self.history.time <= timestamp_ntz_lit(bound), i)
                for i, bound in enumerate(bounds)
            ],
            lit(n_chunks - 1),
        )
        partition_col = self.waiting.label
        with staged(self.waiting.root) as staging_dir:
            # The copy is read once, so dictionary encoding would cost more than it saves.
            writer = self.table.withColumn(partition_col, chunk_id).write.partitionBy(
                partition_col
            )
            writer.option("parquet.enable.dictionary", False).parquet(staging_dir.path)

    def release_next(self) -> bool:
        """Move the next chunk, if any, into the landing folder. Returns whether more remain."""
        chunk_ids = self.waiting.numbers()
        if chunk_ids:
            self.waiting[chunk_ids[0]].move_to(self.arrived / str(chunk_ids[0]))
        return len(chunk_ids) > 1


def _run_replay(job: StreamJob, feeds: Sequence[_ChunkedFeed], n_chunks: int) -> None:
    n_rows = sum(feed.history.summary.n_rows for feed in feeds)
    target_partitions = max(
        MIN_STATE_PARTITIONS, n_rows // MIN_ROWS_PER_STATE_PARTITION
    )
    state_partitions = min(get_shuffle_partitions(job.spark), target_partitions)
    for feed in feeds:
        feed.cut(n_chunks)
    while feeds:
        feeds = [feed for feed in feeds if feed.release_next()]
        job.run(state_partitions)


def _staging_folder(parent: Folder) -> AbstractContextManager[Folder]:
    """Reuse and retain an interrupted replay's folder, or create one that is deleted on success."""
    existing_names = parent.names()
    if existing_names:
        return nullcontext(parent / existing_names[0])
    return scratch_folder(parent, keep_on_error=True)
