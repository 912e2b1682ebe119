"""File system helpers and atomic writes for shared storage.

Published data is immutable. Output is written to a hidden staging directory next to its destination
and committed with a single rename, so the file system must support atomic directory renames, as it
must for Structured Streaming checkpoints. Each destination supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from os import PathLike
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from solerow.errors import DestinationError
from solerow.functions.columns import col, cols

Location = str | PathLike

SCHEMA_FILE = "_schema.json"
INPUT_MANIFEST_FILE = "tables.json"


class Folder:
    """A path or URI, accessed using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __fspath__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with ``.`` and ``..`` resolved."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def contains(self, other: Folder) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri}/")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, destination: Folder) -> None:
        """Rename the folder to ``destination``, which must not exist."""
        _require_not_exists(destination)
        if not self._file_system.rename(self._hadoop_path, destination._hadoop_path):
            raise OSError(f"could not rename {self} to {destination}")

    def write_note(self, name: str, text: str) -> None:
        """Write ``text`` to a new metadata file in this folder."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to this folder, failing if it already exists."""
        with closing(
            self._file_system.create((self / name)._hadoop_path, False)
        ) as stream:
            stream.write(content)

    def read_note(self, name: str) -> str:
        """Read a metadata file written by ``write_note``."""
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def glob(self, pattern: str) -> list[Folder]:
        """Return the files and folders under this path that match a Hadoop glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [Folder(self.spark, match.getPath().toString()) for match in matches]

    def depth(self) -> int:
        """Return the maximum nesting depth of the entries under this folder."""
        depth = 0
        while self._file_system.globStatus(
            (self / "/".join("*" * (depth + 1)))._hadoop_path
        ):
            depth += 1
        return depth

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table at this path using ``schema``, defaulting to the stored schema.

        If neither is available, partition columns are read as strings, because partition type
        inference would collapse ``007`` and ``7`` into the same key.
        """
        if schema is None and (self / SCHEMA_FILE).exists():
            schema = StructType.fromJson(json.loads(self.read_note(SCHEMA_FILE)))
        if schema is None:
            inferred_df = self.spark.read.parquet(self.path)
            untyped_cols = self.untyped_columns()
            if not untyped_cols:
                return inferred_df
            overrides = {name: StructField(name, StringType()) for name in untyped_cols}
            schema = StructType(
                [overrides.get(field.name, field) for field in inferred_df.schema]
            )
        return read_folders(self.spark, [self], schema)

    def untyped_columns(self) -> list[str]:
        """Return the partition column names, or an empty list if the table has a stored schema."""
        if (self / SCHEMA_FILE).exists():
            return []
        for status in self._file_system.globStatus((self / "*=*")._hadoop_path) or []:
            if status.isDirectory():
                name = status.getPath().getName()
                return [
                    unquote(name.partition("=")[0]),
                    *(self / name).untyped_columns(),
                ]
        return []


class ScratchFolder(Folder):
    """A temporary folder hidden from readers of its parent; the only kind the library deletes."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, parent / f"_scratch-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._file_system.delete(self._hadoop_path, True)


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(*null_cols).limit(0)
    return (
        spark.read.schema(schema)
        .parquet(*map(str, folders))
        .select(*cols(schema.names))
    )


@contextmanager
def scratch_folder(parent: Folder, keep_on_error: bool = False) -> Iterator[Folder]:
    """Yield a ``ScratchFolder`` and delete it on exit, optionally keeping it on error."""
    scratch = ScratchFolder(parent)
    skip_cleanup = keep_on_error
    try:
        yield scratch
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            scratch.remove()


@contextmanager
def staged(destination: Folder, sources: Sequence[Folder] = ()) -> Iterator[Folder]:
    """Yield a staging folder to write and validate output, renamed to ``destination`` on success.

    The destination is not created if the job fails or is interrupted. A destination that already
    exists or is inside one of the job's ``sources`` is rejected before any work starts.
    """
    _require_not_exists(destination)
    for source in sources:
        if source.contains(destination):
            raise DestinationError(f"{destination} lies inside the source {source}")
    with scratch_folder(destination.parent) as scratch:
        staging_dir = scratch / "draft"
        yield staging_dir
        staging_dir.move_to(destination)


def claim(folder: Folder, input_summary: object) -> None:
    """Bind a resumable job's folder to its input, identified by a JSON-serializable summary.

    The first call writes a manifest. Later calls raise ``DestinationError`` if the summary differs.
    """
    manifest_dir = folder / "input"
    manifest_json = json.dumps(input_summary)
    if not manifest_dir.exists():
        with staged(manifest_dir) as staging_dir:
            staging_dir.write_note(INPUT_MANIFEST_FILE, manifest_json)
    elif manifest_dir.read_note(INPUT_MANIFEST_FILE) != manifest_json:
        raise DestinationError(f"{folder} was begun with other rows; use a new folder")


def write_parquet(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet table, optionally partitioned by ``partition_by``.

    Rebalancing writes each small partition as one file and splits skewed partitions across tasks.
    Partition paths do not preserve column types or order, so the schema is stored with the data.
    """
    if not partition_by:
        df.write.parquet(folder.path)
        return
    str_cols = [
        name
        for name in partition_by
        if isinstance(df.schema[name].dataType, StringType)
    ]
    output_df = df.withColumns(
        {name: _require_non_empty_partition_value(name) for name in str_cols}
    )
    output_df = output_df.hint("rebalance", *cols(partition_by))
    output_df.write.partitionBy(*partition_by).parquet(folder.path)
    folder.write_note(SCHEMA_FILE, df.schema.json())


def publish(
    df: DataFrame, destination: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically write ``df`` as a new table and return a DataFrame that reads from it."""
    folder = Folder(df.sparkSession, destination)
    with staged(folder) as staging_dir:
        write_parquet(df, staging_dir, partition_by)
    return folder.read(df.schema)


def _require_not_exists(destination: Folder) -> None:
    if destination.exists():
        raise DestinationError(f"{destination} exists already")


def _require_non_empty_partition_value(name: str) -> Column:
    """Fail on empty strings in a partition column, since they would be read back as null."""
    error_expr = raise_error(f"cannot partition by {name}: it holds empty text")
    return when(col(name) == "", error_expr).otherwise(col(name))
