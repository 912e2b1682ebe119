"""Change data capture (CDC) streaming jobs that need each record's previous version.

Spark's built-in stateful operators expose only the updated state, and a Python state function would
receive all rows of a hot key in one call. These jobs store their state in a table instead and
process each micro-batch with the batch operators, which handle key skew. The table is partitioned
by key hash, and each micro-batch reads only the hash ranges containing its keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, when

from solerow.functions.columns import (
    col,
    cols,
    is_live,
    pack,
    total,
    unique_names,
    unpack,
)
from solerow.functions.hashing import hash_prefixed_keys
from solerow.layouts import ChangeLog
from solerow.operators.history import accept_changes
from solerow.operators.survivors import keep_latest, union_stored_and_incoming
from solerow.sources.folders import Location
from solerow.sources.series import FolderSeries
from solerow.streaming.job import MicroBatchJob
from solerow.tables.appending import LogTable
from solerow.tables.keyed import KeyedState
from solerow.validation import require_comparable

MIN_STATE_LOADS = 8


class UpsertJob(MicroBatchJob):
    """Upsert changes into ``table``, starting from a snapshot and keeping one row per key.

    Changes may arrive out of order. Tombstones are retained so that a stale row cannot restore a
    deleted record. The table is complete and readable after every micro-batch: large batches are
    compacted into a new snapshot immediately, and small ones are merged on read until enough
    accumulate to trigger compaction.
    """

    def __init__(
        self, stream: DataFrame, folder: Location, log: ChangeLog, snapshot: DataFrame
    ):
        log.check(stream)
        super().__init__(stream, folder)
        self.log = log
        self.table = LogTable(
            self.spark, self.folder / "table", stream.schema, log.keys, log.order_by
        )
        self.table.create(snapshot)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id + 1, self.table.merge(batch_df))
        self.table.compact_if_due()

    def result(self) -> DataFrame:
        """Return the table's current rows, excluding tombstones."""
        return self.table.current().filter(is_live(self.log.deleted))


class ChangeDetectionJob(MicroBatchJob):
    """Append to ``output`` only the changes that alter a record's ``fields`` or delete marker.

    Replays, stale versions and no-op updates are dropped. Micro-batches must follow
    arrival order, but their boundaries do not affect the result.
    """

    def __init__(
        self, stream: DataFrame, folder: Location, log: ChangeLog, fields: Sequence[str]
    ):
        log.check(stream)
        require_comparable(stream, fields=fields)
        super().__init__(stream, folder)
        self.log, self.fields = log, fields
        self.output = FolderSeries(self.spark, self.folder / "output")
        self.state = KeyedState(
            self.folder / "state", stream.schema, log.keys, log.order_by
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys, order_by = self.log.keys, self.log.order_by
        current_df = keep_latest(
            self.state.rows_of(batch_df, before=batch_id), keys, order_by
        )
        accepted_df = accept_changes(current_df, batch_df, self.log, self.fields)
        self.output.write_once(batch_id, accepted_df.filter("is_real").drop("is_real"))
        self.state.append(batch_id, keep_latest(batch_df, keys, order_by))
        self.state.compact_if_due(MIN_STATE_LOADS)

    def result(self) -> DataFrame:
        return self.output.read_all(self.stream.schema)


class LiveTotalsJob(MicroBatchJob):
    """Maintain ``n_records`` and ``amount_total`` of non-deleted records per group in ``totals``.

    Changes may arrive out of order. Each new version of a record retracts the previous version's
    contribution, so totals are updated incrementally without a full recomputation.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: Location,
        log: ChangeLog,
        group_by: Sequence[str],
        amount: str,
    ):
        log.check(stream)
        require_comparable(stream, group_by=group_by, amount=[amount])
        self.columns = unique_names(
            *log.keys, *log.order_by, log.deleted, *group_by, amount
        )
        super().__init__(stream.select(*cols(self.columns)), folder)
        self.log = log
        self.group_by = group_by
        self.amount = amount
        state_schema = self.stream.withColumn("replaced", pack(self.columns)).schema
        self.state = KeyedState(
            self.folder / "state", state_schema, log.keys, log.order_by
        )
        self.totals = FolderSeries(self.spark, self.folder / "totals")
        self.totals_schema = self._summed(self._contributions(self.stream, 1)).schema

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state.append(batch_id, self._winners(batch_df, batch_id))
        updates_df = self.state.loads[batch_id].read(self.state.schema)
        replaced_df = updates_df.filter(F.col("replaced").isNotNull()).select(
            "replaced.*"
        )
        totals_df = self._summed(
            self.totals.read_latest(self.totals_schema, before=batch_id)
            .unionByName(self._contributions(updates_df, 1))
            .unionByName(self._contributions(replaced_df, -1))
        )
        amount_type = self.totals_schema["amount_total"].dataType
        totals_df = totals_df.withColumn(
            "amount_total", F.col("amount_total").cast(amount_type)
        )
        self.totals.write_once(batch_id, totals_df.filter(F.col("n_records") > 0))
        self.state.compact_if_due(MIN_STATE_LOADS)

    def result(self) -> DataFrame:
        return self.totals.read_latest(self.totals_schema)

    def _winners(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest row per new or updated key, with its prior state in ``replaced``."""
        row = pack(self.columns)
        sort_key = pack([*self.log.order_by, "__stored"])
        stored_df = self.state.rows_of(batch_df, before=batch_id).drop("replaced")
        return (
            union_stored_and_incoming(stored_df, batch_df, "__stored")
            .groupBy(*hash_prefixed_keys(self.log.keys))
            .agg(
                max_by(row, sort_key).alias("__latest"),
                max_by(row, when(F.col("__stored"), sort_key)).alias("replaced"),
            )
            .filter(~F.col("__latest").eqNullSafe(F.col("replaced")))
            .select(*unpack("__latest", self.columns), "replaced")
        )

    def _contributions(self, rows: DataFrame, sign: int) -> DataFrame:
        signed_amount = col(self.amount) if sign > 0 else -col(self.amount)
        return rows.filter(is_live(self.log.deleted)).select(
            *cols(self.group_by),
            lit(sign).alias("n_records"),
            signed_amount.alias("amount_total"),
        )

    def _summed(self, contributions_df: DataFrame) -> DataFrame:
        return contributions_df.groupBy(*cols(self.group_by)).agg(
            total("n_records").alias("n_records"),
            total("amount_total").alias("amount_total"),
        )
