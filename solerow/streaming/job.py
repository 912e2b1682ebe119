"""Streaming jobs that write to a folder with exactly-once semantics across restarts."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from solerow.functions.columns import cols
from solerow.operators.survivors import (
    keep_first,
    keep_latest,
    union_stored_and_incoming,
)
from solerow.sources.folders import Folder, Location, read_folders
from solerow.sources.series import SEQUENCE_COL, FolderSeries
from solerow.sources.workspace import releasing_intermediates

PROGRESS_INTERVAL_SECONDS = 5

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Applied unless the session sets them. Keyed state must not be limited by the heap, and no job
# here emits output when only the watermark advances.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a mounted file system, the default checkpoint file manager spawns several processes per file.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query together with the folder that holds its checkpoint and its results."""

    def __init__(self, stream_df: DataFrame, folder: Location):
        self.stream = stream_df
        self.spark = stream_df.sparkSession
        self.folder = Folder(self.spark, folder)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, configured with its sink and output mode."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        ``state_partitions`` defaults to the session's shuffle partitions. Spark fixes it at the
        first start.
        """
        return self._launch(state_partitions, trigger)

    def run(self, state_partitions: int | None = None, **trigger) -> None:
        """Like ``start``, but block until termination. The default trigger is ``availableNow``."""
        query = self._launch(state_partitions, trigger or {"availableNow": True})
        try:
            while not query.awaitTermination(PROGRESS_INTERVAL_SECONDS):
                self.record_progress(query)
        finally:
            query.stop()
            self.record_progress(query)

    def record_progress(self, query: StreamingQuery) -> None:
        """Hook called periodically by ``run``, for jobs that record query metrics."""

    def _launch(self, state_partitions: int | None, trigger: Mapping) -> StreamingQuery:
        defaults = dict(_DEFAULT_SETTINGS)
        if self.folder.uri.startswith("file:"):
            defaults |= _MOUNTED_FOLDER_SETTINGS
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self.writer().option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        with _QUERY_START_LOCK, _override_session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()


class AppendModeJob(StreamJob):
    """Append the rows that a stream emits to the Parquet table ``output``."""

    def __init__(
        self, stream_df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
    ):
        super().__init__(stream_df, folder)
        self.output = self.folder / "output"
        self.partition_by = partition_by

    def writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.format("parquet").option(
            "path", self.output.path
        )
        return writer.partitionBy(*self.partition_by)

    def result(self) -> DataFrame:
        output_folders = [self.output] if self.output.exists() else []
        return read_folders(self.spark, output_folders, self.stream.schema)


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators.

    ``process`` must be idempotent: it reads only what earlier micro-batches committed, and
    commits under its own ``batch_id``.
    """

    def writer(self) -> DataStreamWriter:
        process_batch = releasing_intermediates()(self.process)
        return self.stream.writeStream.outputMode("update").foreachBatch(process_batch)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and commit its output."""


class UpdateModeJob(MicroBatchJob):
    """Write each micro-batch's updated rows to ``updates/batch=<id>`` for downstream consumers."""

    def __init__(self, stream_df: DataFrame, folder: Location, keys: Sequence[str]):
        super().__init__(stream_df, folder)
        self.keys = keys
        self.updates = FolderSeries(self.spark, self.folder / "updates")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        publish_stateful(self.updates, batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the last row emitted for each key."""
        updates_df = self.updates.read_numbered(
            self.stream.schema, self.updates.numbers()
        )
        return keep_latest(updates_df, self.keys, [SEQUENCE_COL]).drop(SEQUENCE_COL)


class CompleteModeJob(MicroBatchJob):
    """Write a streaming aggregation's full result to ``report/batch=<id>`` per micro-batch."""

    def __init__(self, stream_df: DataFrame, folder: Location, keys: Sequence[str]):
        super().__init__(stream_df, folder)
        self.keys = keys
        self.report = FolderSeries(self.spark, self.folder / "report")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.report.read_latest(batch_df.schema, before=batch_id)
        merged_df = keep_first(
            union_stored_and_incoming(previous_df, batch_df, "__stored"),
            self.keys,
            ["__stored"],
        )
        publish_stateful(
            self.report, batch_id, merged_df.select(*cols(batch_df.columns))
        )

    def result(self) -> DataFrame:
        return self.report.read_latest(self.stream.schema)


def publish_stateful(series: FolderSeries, batch_id: int, df: DataFrame) -> None:
    """Write the output of a stateful operator idempotently.

    A batch written before a failure is still evaluated on retry, as only that commits the state.
    """
    if not series.write_once(batch_id, df):
        df.write.format("noop").mode("append").save()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
