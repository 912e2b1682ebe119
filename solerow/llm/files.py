"""Read and write binary files on shared storage from Spark tasks.

Each task attempt writes to a unique file name and reports that name in its output rows.
Spark commits the output of only one attempt, so readers never see a partially written file.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from solerow.llm.tasks import Rows

WRITE_BUFFER_BYTES = 1 << 20


def attempt_file_name(suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new binary file for writing, without compression."""
    file_system, path = _locate(folder_uri, name)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    file_system, path = _locate(folder_uri, name)
    return file_system.open_input_file(path)


def read_ranges(folder_uri: str, rows: Rows) -> Iterator[tuple[tuple, bytes]]:
    """Yield each row with the bytes of the range it references.

    Rows must start with (file name, offset, length). Sort them by file to avoid reopening files.
    """
    for name, file_rows in groupby(rows, key=itemgetter(0)):
        with open_file(folder_uri, name) as file:
            for row in file_rows:
                yield row, file.read_at(row[2], row[1])


def _locate(folder_uri: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder_uri}/{name}", safe="/:@"))
