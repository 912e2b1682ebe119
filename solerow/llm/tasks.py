"""Utilities for running Python in Spark tasks over size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solerow.sources.workspace import new_work_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
INPUT_BATCH_BYTES = 6 << 20
BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 256

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[tuple]
Item = TypeVar("Item")

_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size.

    Spark's default batch holds tens of megabytes of documents and is copied off-heap several times
    when transferred to Python. A limit already set on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(INPUT_BATCH_BYTES))
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    folder = new_work_folder(spark, "library")
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile((folder / zip_name).uri)
    _prepared_contexts.add(sc)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this library on the workers, then release unused Arrow memory."""

    def transform_and_release_memory(batches: Batches) -> Batches:
        yield from transform(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform_and_release_memory, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples. Best suited to a few large rows."""
    output_schema = arrow_schema(schema)

    def transform_batches(batches: Batches) -> Batches:
        for rows in chunks(transform(rows_of(batches)), _row_bytes, BATCH_BYTES):
            yield to_batch(rows, output_schema)

    return map_batches(df, transform_batches, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Driver only, as parsing requires the session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a possibly empty sequence of tuples to a record batch."""
    columns = zip(*rows) if rows else [[] for _ in schema]
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def chunks(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into lists, yielding each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def slices(data: pa.RecordBatch | pa.Array, limit: int = BATCH_BYTES) -> Iterator:
    """Split Arrow data into consecutive slices, each at most ``limit`` bytes or a single row."""
    if len(data) > 1 and data.nbytes > limit:
        middle = len(data) // 2
        yield from slices(data.slice(0, middle), limit)
        yield from slices(data.slice(middle), limit)
    elif len(data):
        yield data


def rows_of(batches: Batches) -> Rows:
    """Yield rows as tuples, converting one slice at a time."""
    for batch in batches:
        for batch_slice in slices(batch):
            yield from zip(*(column.to_pylist() for column in batch_slice.columns))


def _row_bytes(row: tuple) -> int:
    size = ROW_OVERHEAD_BYTES
    for value in row:
        if isinstance(value, (bytes, str)):
            size += len(value)
        elif isinstance(value, np.ndarray):
            size += value.nbytes
    return size
