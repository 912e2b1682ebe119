"""A deduplicated table that supports rolling back a bad load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from solerow.functions.columns import col, cols, pack, unpack, exclude_names
from solerow.layouts import ChangeLog
from solerow.operators.joins import join_on_keys
from solerow.operators.skew import HotKeys
from solerow.operators.survivors import drop_exact_duplicates, upsert_latest
from solerow.sources.folders import Location, read_folders, write_parquet
from solerow.sources.series import FolderSeries
from solerow.sources.workspace import (
    materialize,
    materialize_and_count,
    releasing_intermediates,
)


class RevisableTable:
    """Immutable, versioned snapshots of the latest row for each key, including tombstones.

    A rollback commits the corrected ``rows`` together with an ``archive`` of the withdrawn
    changes and the resulting ``corrections``. Archived changes are never reapplied.
    """

    def __init__(
        self, spark: SparkSession, path: Location, schema: StructType, log: ChangeLog
    ):
        self.spark = spark
        self.schema = schema
        self.log = log
        self.snapshots = FolderSeries(spark, path, "snapshot")

    def create(self, base: DataFrame, changes: DataFrame) -> None:
        """Create the table by applying ``changes`` to ``base``. No-op if the table exists."""
        if not self.snapshots.numbers():
            self._publish(rows=self._merged(base, changes))

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._read("rows", self.snapshots.numbers()[-1:], self.schema)

    def archive(self) -> DataFrame:
        """Return all withdrawn changes, without duplicates."""
        return self._read("archive", self.snapshots.numbers(), self.schema)

    def corrections(self) -> DataFrame:
        """Return the restored row and ``withdrawn_id`` for each key whose latest row was withdrawn.

        If no row remained to restore, all columns except the keys and ``withdrawn_id`` are null.
        """
        withdrawn_id = StructField(
            "withdrawn_id", self.schema[self.log.change_id].dataType
        )
        schema = StructType([*self.schema, withdrawn_id])
        return self._read("corrections", self.snapshots.numbers(), schema)

    def upsert(self, changes: DataFrame) -> None:
        """Upsert ``changes`` into a new snapshot, ignoring replays of withdrawn changes."""
        self._publish(rows=self._merged(self.read(), self._unless_archived(changes)))

    @releasing_intermediates()
    def withdraw(self, is_bad: Column, base: DataFrame, changes: DataFrame) -> None:
        """Roll back the changes matching ``is_bad``, as if they had never been applied.

        ``base`` and ``changes`` must cover the table's full input history. Only keys whose latest
        row is withdrawn are recomputed. Nothing is written if all bad changes are already
        archived.
        """
        keys = self.log.keys
        order_by = self.log.order_by
        change_id = self.log.change_id
        changes = self._unless_archived(changes)
        is_bad = coalesce(is_bad, lit(False))
        bad_changes, n_bad = materialize_and_count(
            drop_exact_duplicates(changes.filter(is_bad), [change_id])
        )
        if not n_bad:
            return
        current = self.read()
        join_keys = [*keys, *order_by]
        affected_keys = materialize(
            join_on_keys(
                current, bad_changes.select(*cols(join_keys)), join_keys, "semi"
            ).select(*cols(keys), pack(order_by).alias("__withdrawn"))
        )

        def filter_affected(rows: DataFrame) -> DataFrame:
            return HotKeys.find(rows, keys).lookup(
                rows, affected_keys, "semi", spread_by=[change_id]
            )

        restored = materialize(
            self._merged(
                filter_affected(base), filter_affected(changes.filter(~is_bad))
            )
        )
        value_cols = exclude_names(self.schema.names, keys)
        replacements = restored.select(
            *cols(keys), pack(order_by).alias("__rank"), pack(value_cols).alias("__row")
        )
        # A base row that ties with a withdrawn change was already the latest, so is no correction.
        corrections = (
            join_on_keys(affected_keys, replacements, keys, "left")
            .filter(~F.col("__rank").eqNullSafe(F.col("__withdrawn")))
            .withColumn("withdrawn_id", F.col("__withdrawn")[change_id])
            .select(*cols(keys), *unpack("__row", value_cols), "withdrawn_id")
        )
        rows = join_on_keys(current, affected_keys, keys, "anti").unionByName(restored)
        self._publish(rows=rows, archive=bad_changes, corrections=corrections)

    def _merged(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return upsert_latest(existing, changes, self.log.keys, self.log.order_by)

    def _unless_archived(self, changes: DataFrame) -> DataFrame:
        archived_ids = self.archive().select(col(self.log.change_id))
        return join_on_keys(changes, archived_ids, [self.log.change_id], "anti")

    def _read(self, name: str, versions: list[int], schema: StructType) -> DataFrame:
        folders = [self.snapshots[version] / name for version in versions]
        return read_folders(
            self.spark, [folder for folder in folders if folder.exists()], schema
        )

    def _publish(self, **tables: DataFrame) -> None:
        with self.snapshots.stage(self.snapshots.next_number()) as staging:
            for name, rows in tables.items():
                write_parquet(rows, staging / name)
