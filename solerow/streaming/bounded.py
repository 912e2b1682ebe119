"""Deduplicate streams with bounded state that does not grow with the age of the feed."""

import json
import logging
import threading
from datetime import datetime, timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from solerow.functions.columns import col, cols, unique_names
from solerow.functions.times import timestamp_ntz_lit
from solerow.layouts import Feed
from solerow.operators.skew import HotKeys
from solerow.operators.survivors import keep_first
from solerow.operators.throttle import fit_bands, throttle
from solerow.sources.folders import Folder, Location, read_folders
from solerow.sources.literals import create_local_df
from solerow.sources.series import FolderSeries
from solerow.streaming.job import AppendModeJob, MicroBatchJob, StreamJob
from solerow.streaming.operators import DEFAULT_SALTS, stream_dedup_within
from solerow.tables.keyed import HashPartitionedSeries, BatchKeyFilter
from solerow.validation import require_comparable

_HASH_BYTES = 8
_LATEST_ARRIVAL_FILE = "_newest_arrival"
_LATE_SCHEMA = "batch BIGINT, n_late BIGINT"

logger = logging.getLogger(__name__)


class WatermarkDedup(AppendModeJob):
    """Deduplicate by key within an event-time watermark of ``delay``, dropping late rows.

    A row whose event time is null or after its arrival could push the watermark into the future
    and make every other row late. Such rows are quarantined in the same commit as the output.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: Location,
        feed: Feed,
        event_time: str,
        delay: timedelta,
        salts: int = DEFAULT_SALTS,
    ):
        feed.check(stream)
        require_comparable(stream, event_time=[event_time])
        is_valid = coalesce(col(event_time) <= col(feed.received_at), lit(False))
        deduped_df = stream_dedup_within(
            stream.filter(is_valid), feed.keys, event_time, delay, salts
        )
        routed_df = deduped_df.withColumn("route", lit("emitted")).unionByName(
            stream.filter(~is_valid).withColumn("route", lit("quarantine"))
        )
        super().__init__(routed_df, folder, partition_by=["route"])
        self.late = FolderSeries(self.spark, self.folder / "late")
        self._recording = threading.Lock()

    def result(self) -> DataFrame:
        """Return the deduplicated rows."""
        return self._routed_to("emitted")

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for an invalid event time."""
        return self._routed_to("quarantine")

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        query = super().start(state_partitions, **trigger)
        self.spark.streams.addListener(_ProgressRecorder(self, query))
        self.record_progress(query)
        return query

    def late_report(self) -> DataFrame:
        """Return the number of late rows dropped (``n_late``) per completed micro-batch."""
        if not self.late.numbers():
            return create_local_df(self.spark, [], _LATE_SCHEMA)
        return self.spark.read.json(self.late.root.path, _LATE_SCHEMA).select(
            "batch", "n_late"
        )

    def record_progress(self, query: StreamingQuery) -> None:
        with self._recording:
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId not in self.late:
                    n_late = sum(
                        op.numRowsDroppedByWatermark for op in progress.stateOperators
                    )
                    logger.info(
                        "micro-batch %d dropped %d rows as late",
                        progress.batchId,
                        n_late,
                    )
                    with self.late.stage(progress.batchId) as staging_dir:
                        staging_dir.write_note(
                            "late.json", json.dumps({"n_late": n_late})
                        )

    def _routed_to(self, route: str) -> DataFrame:
        return super().result().filter(F.col("route") == route).drop("route")


class _ProgressRecorder(StreamingQueryListener):
    """Listener that records a job's micro-batch progress for a single query run."""

    def __init__(self, job: StreamJob, query: StreamingQuery):
        self.job, self.query = job, query

    def onQueryStarted(self, event) -> None:
        """Do nothing; the query is already running when the listener is registered."""

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self.query.runId:
            self.job.record_progress(self.query)

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.query.runId:
            self.job.spark.streams.removeListener(self)


class TtlDedup(MicroBatchJob):
    """Drop duplicates of a key until ``ttl`` of arrival time has passed since it was last emitted.

    Event time is ignored, so no rows are dropped as late. Micro-batches must follow arrival order,
    but their boundaries do not affect the result. State in ``remembered`` is append-only: each
    micro-batch adds the emitted keys that have not expired by its end, and looks up only its own
    keys in the unexpired state partitions.
    """

    def __init__(self, stream: DataFrame, folder: Location, feed: Feed, ttl: timedelta):
        feed.check(stream)
        super().__init__(stream, folder)
        self.feed, self.memory = feed, ttl
        self.entry = stream.select(
            *cols(unique_names(*feed.keys, *feed.arrival))
        ).schema
        self.output = FolderSeries(self.spark, self.folder / "output")
        self.remembered = HashPartitionedSeries(
            self.folder / "remembered", "batch", feed.keys
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_ts = col(self.feed.received_at)
        delivery_id = self.feed.delivery_id
        n_rows, min_ts, max_ts = batch_df.agg(
            count("*"), F.min(arrival_ts), F.max(arrival_ts)
        ).first()
        if not n_rows or batch_id in self.remembered:
            return
        keys = self.feed.keys
        received_at = self.feed.received_at
        arrivals_df = batch_df.select(*cols(self.entry.names))
        # A batch spanning less than the TTL emits each key at most once, so keep_first is enough.
        if max_ts - min_ts < self.memory:
            hot_keys = HotKeys.find(arrivals_df, keys, n_rows)
            eligible_df = self._due(arrivals_df, hot_keys, batch_id, n_rows, min_ts)
            deduped_df = keep_first(eligible_df, keys, self.feed.arrival)
        else:
            bands = fit_bands(arrivals_df, keys, received_at, self.memory, n_rows)
            eligible_df = self._due(arrivals_df, bands.hot, batch_id, n_rows, min_ts)
            deduped_df = throttle(
                eligible_df, keys, received_at, delivery_id, self.memory, bands
            )
        emitted_df = batch_df.join(
            deduped_df.select(col(delivery_id)), delivery_id, "left_semi"
        )
        self.output.write_once(batch_id, emitted_df.select(*cols(batch_df.columns)))
        unexpired_df = (
            self.output[batch_id].read(self.entry).filter(~self._has_expired(max_ts))
        )
        with self.remembered.stage(batch_id) as staging_dir:
            self.remembered.lay_out(unexpired_df, staging_dir)
            staging_dir.write_note(_LATEST_ARRIVAL_FILE, max_ts.isoformat())

    def result(self) -> DataFrame:
        return self.output.read_all(self.stream.schema)

    def superseded_folders(self) -> list[Folder]:
        """Return the expired state partitions, which a retention job can safely delete."""
        seq_nos = self.remembered.numbers()
        unexpired = (
            self._running(seq_nos, self._newest_arrival(seq_nos[-1])) if seq_nos else []
        )
        return [
            self.remembered[seq_no]
            for seq_no in seq_nos[: len(seq_nos) - len(unexpired)]
        ]

    def _due(
        self,
        arrivals_df: DataFrame,
        hot_keys: HotKeys,
        batch_id: int,
        n_rows: int,
        min_ts: datetime,
    ) -> DataFrame:
        """Filter out arrivals whose key was emitted by an earlier micro-batch within the TTL."""
        keys = self.feed.keys
        arrival_ts = col(self.feed.received_at)
        unexpired = self._running(self.remembered.numbers(before=batch_id), min_ts)
        # The key filter only pays off if it is smaller than the data it filters. With hot keys,
        # it needs less than one hash per row.
        min_bytes = 0 if hot_keys else n_rows * _HASH_BYTES
        last_emitted_df = (
            BatchKeyFilter(arrivals_df, keys, n_rows, min_bytes)
            .read(self.entry, (self.remembered, list(unexpired)))
            .unionByName(self._forgotten_too_soon(unexpired, min_ts))
            .groupBy(*cols(keys))
            .agg(F.max(arrival_ts).alias("__emitted"))
        )
        return (
            hot_keys.lookup(
                arrivals_df, last_emitted_df, "left", [self.feed.delivery_id]
            )
            .filter(
                coalesce(arrival_ts - F.col("__emitted") >= lit(self.memory), lit(True))
            )
            .drop("__emitted")
        )

    def _forgotten_too_soon(
        self, unexpired: dict[int, datetime], min_ts: datetime
    ) -> DataFrame:
        """Recover emitted rows that expired from state but may match out-of-order arrivals."""
        folders = [
            self.output[seq_no]
            for seq_no, max_ts in unexpired.items()
            if min_ts < max_ts
        ]
        emitted_df = read_folders(
            self.spark, list(filter(Folder.exists, folders)), self.entry
        )
        return emitted_df.filter(
            self._has_expired(max(unexpired.values(), default=min_ts))
        )

    def _has_expired(self, as_of: datetime) -> Column:
        return timestamp_ntz_lit(as_of) - col(self.feed.received_at) >= lit(self.memory)

    def _running(self, seq_nos: list[int], as_of: datetime) -> dict[int, datetime]:
        """Map the sequence number of each unexpired state partition to its latest arrival time."""
        entries = (
            (seq_no, self._newest_arrival(seq_no)) for seq_no in reversed(seq_nos)
        )
        return dict(takewhile(lambda entry: as_of - entry[1] < self.memory, entries))

    def _newest_arrival(self, seq_no: int) -> datetime:
        return datetime.fromisoformat(
            self.remembered[seq_no].read_note(_LATEST_ARRIVAL_FILE)
        )
