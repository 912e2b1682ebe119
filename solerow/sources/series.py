"""Sequentially numbered, write-once folders for table loads or report versions."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from solerow.sources.folders import (
    Folder,
    Location,
    read_folders,
    staged,
    write_parquet,
)

SEQUENCE_COL = "__number"


class FolderSeries:
    """A sequence of partitions ``<label>=0``, ``<label>=1``, ... under one root folder.

    Each partition is committed atomically, and writing it again changes nothing, so retried loads
    and replayed micro-batches are idempotent. Any Parquet reader can read the whole series
    as a table partitioned by ``label``.
    """

    def __init__(self, spark: SparkSession, path: Location, label: str = "batch"):
        self.root = Folder(spark, path)
        self.label = label

    def __getitem__(self, seq_no: int) -> Folder:
        return self.root / f"{self.label}={seq_no}"

    def __contains__(self, seq_no: int) -> bool:
        return self[seq_no].exists()

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the sorted committed sequence numbers, optionally only those below ``before``."""
        prefix = f"{self.label}="
        seq_nos = [
            int(name[len(prefix) :])
            for name in self.root.names()
            if name.startswith(prefix)
        ]
        return sorted(seq_no for seq_no in seq_nos if before is None or seq_no < before)

    def next_number(self) -> int:
        """Return the highest sequence number plus one, or 0 for an empty series."""
        return max(self.numbers(), default=-1) + 1

    def size(self, seq_nos: Sequence[int]) -> int:
        """Return the total size in bytes of the given partitions."""
        return sum(self[seq_no].size() for seq_no in seq_nos)

    def stage(self, seq_no: int) -> AbstractContextManager[Folder]:
        """Open a staging folder to commit multiple tables atomically under ``seq_no``."""
        return staged(self[seq_no])

    def write_once(self, seq_no: int, df: DataFrame) -> bool:
        """Publish ``df`` as partition ``seq_no`` if absent, and return whether it was written."""
        if seq_no in self:
            return False
        with self.stage(seq_no) as staging_dir:
            write_parquet(df, staging_dir)
        return True

    def read_all(self, schema: StructType, table: str | None = None) -> DataFrame:
        """Read all partitions, optionally only the ``table`` subfolder of each."""
        folders = [
            self[seq_no] / table if table else self[seq_no] for seq_no in self.numbers()
        ]
        return read_folders(self.root.spark, folders, schema)

    def read_numbered(self, schema: StructType, seq_nos: Sequence[int]) -> DataFrame:
        """Read the given partitions, adding each row's sequence number as ``SEQUENCE_COL``."""
        folders = [folder for seq_no in seq_nos for folder in self.data_folders(seq_no)]
        df = read_folders(self.root.spark, folders, schema)
        if not folders:
            return df.withColumn(SEQUENCE_COL, lit(None).cast("long"))
        path_suffix = substring_index("_metadata.file_path", f"/{self.label}=", -1)
        return df.withColumn(
            SEQUENCE_COL, substring_index(path_suffix, "/", 1).cast("long")
        )

    def data_folders(self, seq_no: int) -> list[Folder]:
        """Return the folders containing the Parquet files of partition ``seq_no``."""
        return [self[seq_no]]

    def read_latest(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Read the latest partition (below ``before``), or an empty DataFrame if there is none."""
        latest = self.numbers(before)[-1:]
        return read_folders(
            self.root.spark, [self[seq_no] for seq_no in latest], schema
        )
