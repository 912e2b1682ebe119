"""A date-partitioned table whose maintenance operations rewrite only the affected partitions."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from solerow.functions.columns import col, cols, unique_names
from solerow.functions.hashing import row_fingerprint
from solerow.operators.survivors import upsert_latest
from solerow.sources.folders import Folder, Location, read_folders, write_parquet
from solerow.sources.literals import create_local_df
from solerow.sources.series import FolderSeries
from solerow.validation import require_comparable, require_same_schema

_MANIFEST_FILE = "_days.json"
_NULL_DATE_PARTITION = "none"


class DatePartitionedTable:
    """A table partitioned by the date of ``time_col``, with an extra partition for null timestamps.

    Each version holds the partitions it rewrote and a manifest that locates the rest. It is
    committed with a single rename, so changes are atomic for readers and other partitions are not
    touched. Only a name and a few counts per partition are handled on the driver.
    """

    def __init__(
        self, spark: SparkSession, path: Location, schema: StructType, time_col: str
    ):
        self.spark = spark
        self.schema = schema
        self.time_col = time_col
        self.versions = FolderSeries(spark, path, "version")
        self._day = coalesce(
            col(time_col).cast("date").cast("string"), lit(_NULL_DATE_PARTITION)
        )
        self._day_label = f"{time_col}_day"

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` as is, unless it already exists."""
        require_same_schema(self.schema, df.schema)
        if not self.versions.numbers():
            self._replace([], df)

    def folders(self) -> dict[str, Folder]:
        """Return the current folder of each non-empty partition, keyed by ISO date."""
        return {
            day: self._folder(day, version) for day, version in self._listing().items()
        }

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``days``."""
        folders = [
            folder
            for day, folder in self.folders().items()
            if days is None or day in days
        ]
        return read_folders(self.spark, folders, self.schema)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Upsert ``changes_df``, keeping only the latest row per key, in that row's date partition.

        Only the key and ordering columns are read from partitions with no added or removed rows.
        Returns per ``day``: ``n_before``, ``n_removed``, ``n_added`` and ``rewritten``.
        """
        stats = self._tally(changes_df, keys, order_by).collect()
        changed_days = {row.day for row in stats if row.n_removed or row.n_added}
        if changed_days:
            unchanged_df = self.read({row.day for row in stats} - changed_days)
            unchanged_keys_df = unchanged_df.select(
                *cols(unique_names(*keys, *order_by, self.time_col))
            )
            stored_df = self.read(changed_days).unionByName(
                unchanged_keys_df, allowMissingColumns=True
            )
            latest_df = upsert_latest(stored_df, changes_df, keys, order_by)
            self._replace(
                changed_days, latest_df.filter(self._day.isin(sorted(changed_days)))
            )
        return self._report(
            stats, changed_days, "n_before BIGINT, n_removed BIGINT, n_added BIGINT"
        )

    def deduplicate(self) -> DataFrame:
        """Remove exact duplicates, rewriting only the partitions that contain them.

        Duplicates share a date, so each partition is checked independently, by fingerprint instead
        of by whole row. Returns per ``day``: ``n_before``, ``n_removed`` and ``rewritten``.
        """
        stored_df = self.read()
        require_comparable(stored_df, columns=stored_df.columns)
        n_distinct = count_distinct(
            unhex(row_fingerprint(stored_df, stored_df.columns))
        )
        stats = (
            stored_df.groupBy(self._day.alias("day"))
            .agg(count("*"), (count("*") - n_distinct).alias("n_removed"))
            .collect()
        )
        changed_days = {row.day for row in stats if row.n_removed}
        if changed_days:
            self._replace(changed_days, self.read(changed_days).distinct())
        return self._report(stats, changed_days, "n_before BIGINT, n_removed BIGINT")

    def superseded_folders(self) -> list[Folder]:
        """Return partition folders new readers no longer need, for a retention job to expire."""
        *older_manifests, latest_manifest = [
            self._listing(version) for version in self.versions.numbers()
        ] or [{}]
        superseded = {
            entry for manifest in older_manifests for entry in manifest.items()
        } - latest_manifest.items()
        return [self._folder(day, version) for day, version in sorted(superseded)]

    def _replace(self, days: Collection[str], df: DataFrame) -> None:
        """Commit a new version that overwrites the partitions in ``days`` with ``df``."""
        version = self.versions.next_number()
        prefix = f"{self._day_label}="
        manifest = {
            day: day_version
            for day, day_version in self._listing().items()
            if day not in days
        }
        with self.versions.stage(version) as staging_dir:
            write_parquet(
                df.withColumn(self._day_label, self._day),
                staging_dir,
                [self._day_label],
            )
            partition_names = [
                name for name in staging_dir.names() if name.startswith(prefix)
            ]
            manifest |= {name.removeprefix(prefix): version for name in partition_names}
            staging_dir.write_note(_MANIFEST_FILE, json.dumps(manifest, sort_keys=True))

    def _listing(self, version: int | None = None) -> dict[str, int]:
        """Read a manifest (latest by default), mapping each date to the version that wrote it."""
        version = self.versions.next_number() - 1 if version is None else version
        return (
            json.loads(self.versions[version].read_note(_MANIFEST_FILE))
            if version >= 0
            else {}
        )

    def _folder(self, day: str, version: int) -> Folder:
        return self.versions[version] / f"{self._day_label}={day}"

    def _report(
        self, stats: Sequence[Row], changed_days: Collection[str], counts_ddl: str
    ) -> DataFrame:
        rows = [(*row, row.day in changed_days) for row in stats]
        report_df = create_local_df(
            self.spark, rows, f"day STRING, {counts_ddl}, rewritten BOOLEAN"
        )
        return report_df.withColumn("day", F.col("day").try_cast("date"))

    def _tally(
        self, changes_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Compute the upsert's row counts per partition, without reading any payload columns."""
        stored_df, role = self.read(), F.col("role")
        day = self._day.alias("day")
        latest_df = upsert_latest(
            stored_df, changes_df, keys, order_by, stored_flag="__was_stored"
        )
        outcome = when(F.col("__was_stored"), "kept").otherwise("added")
        return (
            stored_df.select(day, lit("before").alias("role"))
            .unionByName(latest_df.select(day, outcome.alias("role")))
            .groupBy("day")
            .agg(
                count_if(role == "before").alias("n_before"),
                (count_if(role == "before") - count_if(role == "kept")).alias(
                    "n_removed"
                ),
                count_if(role == "added").alias("n_added"),
            )
        )
