"""Distinguish each key's first arrival from its duplicates, with no state expiry.

Spark's state store keeps a running row count per key, which is unioned into the same micro-batch
as the input rows. A key is new if and only if its count in the micro-batch equals its running
count. As a result, state is one counter per key, hot keys are partially aggregated before every
shuffle, and duplicates within a micro-batch are resolved deterministically by arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, grouping, min_by, when
from pyspark.sql.types import StructType

from solerow.functions.columns import col, cols, pack, ascending_sort_key, total
from solerow.functions.times import hour_start
from solerow.layouts import Feed
from solerow.sources.folders import Folder, Location, publish
from solerow.sources.series import FolderSeries
from solerow.streaming.job import MicroBatchJob, publish_stateful
from solerow.validation import require_columns, require_same_schema

_MONITOR_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, n_deliveries BIGINT, n_repeats BIGINT, is_storm BOOLEAN"
)


class FirstArrivalDedup(MicroBatchJob):
    """Append the first arrival of each key that is not in ``history`` to ``output``.

    Historical keys are snapshotted when the job is first created and seed the state in the first
    micro-batch. Later micro-batches do not read them again.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: Location,
        feed: Feed,
        history: DataFrame | None = None,
    ):
        feed.check(stream)
        keys_df = stream.select(*cols(feed.keys))
        if history is not None:
            snapshot_dir = Folder(stream.sparkSession, folder) / "history"
            keys_df = keys_df.unionByName(
                _stream_keys_once(history, keys_df.schema, snapshot_dir)
            )
        super().__init__(_union_running_counts(stream, keys_df, feed.keys), folder)
        self.feed, self.schema = feed, stream.schema
        self.output = FolderSeries(self.spark, self.folder / "output")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_order = when(_is_delivery(), ascending_sort_key(self.feed.arrival))
        first_row = min_by(pack(self.schema.names), arrival_order)
        deduped_df = (
            batch_df.groupBy(*cols(self.feed.keys))
            .agg(first_row.alias("__row"), _is_new_key().alias("__is_new"))
            .filter("__is_new")
            .select("__row.*")
        )
        publish_stateful(self.output, batch_id, deduped_df)

    def result(self) -> DataFrame:
        return self.output.read_all(self.schema)


class DuplicateRateMonitor(MicroBatchJob):
    """Maintain a report of ``n_deliveries`` and ``n_repeats`` per arrival hour (``hour_start``).

    ``is_storm`` flags hours in which duplicates exceed ``storm_percent`` percent of deliveries.
    """

    def __init__(
        self, stream: DataFrame, folder: Location, feed: Feed, storm_percent: int
    ):
        feed.check(stream)
        keys = cols(feed.keys)
        arrivals_df = stream.select(
            *keys, hour_start(col(feed.received_at)).alias("__hour")
        )
        super().__init__(
            _union_running_counts(arrivals_df, stream.select(*keys), feed.keys), folder
        )
        self.keys = feed.keys
        self.storm_percent = storm_percent
        self.schema = StructType.fromDDL(_MONITOR_SCHEMA)
        self.report = FolderSeries(self.spark, self.folder / "report")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.report.read_latest(self.schema, before=batch_id).drop(
            "is_storm"
        )
        exceeds_threshold = (
            F.col("n_repeats") * 100 > F.col("n_deliveries") * self.storm_percent
        )
        report_df = (
            previous_df.unionByName(self._additions(batch_df))
            .groupBy("hour_start")
            .agg(
                total("n_deliveries").alias("n_deliveries"),
                total("n_repeats").alias("n_repeats"),
            )
            .withColumn("is_storm", exceeds_threshold)
        )
        publish_stateful(self.report, batch_id, report_df)

    def result(self) -> DataFrame:
        return self.report.read_latest(self.schema)

    def _additions(self, batch_df: DataFrame) -> DataFrame:
        """Compute the micro-batch's deltas to the hourly counts.

        Counts every delivery as a duplicate, then subtracts one in each new key's first hour.
        """
        keys, hour = cols(self.keys), F.col("__hour")
        n_deliveries = when(grouping(hour) == 0, count_if(_is_delivery()))
        return (
            batch_df.withColumn("__first_hour", hour)
            .groupingSets([keys, [hour]], *keys, hour)
            .agg(
                F.min("__first_hour").alias("hour_start"),
                n_deliveries.alias("n_deliveries"),
                coalesce(n_deliveries, when(_is_new_key(), -1)).alias("n_repeats"),
            )
            .filter(F.col("hour_start").isNotNull())
            .select("hour_start", "n_deliveries", "n_repeats")
        )


def _union_running_counts(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union ``df`` with one row per updated key, holding its running count in ``__n_ever``."""
    counts_df = keys_df.groupBy(*cols(keys)).agg(count("*").alias("__n_ever"))
    return df.unionByName(counts_df, allowMissingColumns=True)


def _is_delivery() -> Column:
    return F.col("__n_ever").isNull()


def _is_new_key() -> Column:
    """Return a per-key aggregate that is true if the key first appears in this micro-batch."""
    return count_if(_is_delivery()) == F.max("__n_ever")


def _stream_keys_once(
    history: DataFrame, key_schema: StructType, snapshot_dir: Folder
) -> DataFrame:
    require_columns(history, keys=key_schema.names)
    keys_df = history.select(*cols(key_schema.names))
    require_same_schema(key_schema, keys_df.schema)
    if not snapshot_dir.exists():
        publish(keys_df, snapshot_dir)
    return history.sparkSession.readStream.schema(key_schema).parquet(snapshot_dir.path)
