"""A two-level index that maps URLs to record locations in web archives.

Lines have the form ``<key> <timestamp> <JSON>`` and are sorted by key. Keys start with the reversed
host, so a site's captures are contiguous. Each key range is one part: ``<part>.cdx.gz`` stores its
lines in independently compressed blocks, and ``<part>.idx`` stores each block's first key, offset
and length. Lookups search this sparse index and read only the blocks that may contain the key.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, struct, to_json

from solerow.llm.files import attempt_file_name, create_file, open_file
from solerow.llm.tasks import Rows, chunks, map_rows
from solerow.llm.warc_records import GZIP_FORMAT, gzip_member, target_uri
from solerow.session import get_shuffle_partitions

LINES_PER_BLOCK = 1_000
CAPTURE_SCHEMA = "key STRING, filename STRING, offset LONG, length LONG"

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?"
    r"(?P<host>[^/?#:]*)(?P<port>:[0-9]+)?/?(?P<path>[^#]*)",
    re.IGNORECASE,
)


def url_key(url: str | None) -> str:
    """Convert a URL to a SURT-style index key.

    For example, ``https://docs.example.org/a?b#c`` becomes ``org,example,docs)/a?b``. The scheme,
    user info, leading ``www``, default ports and fragment are dropped, and the host is lowercased.
    """
    host, port, path = _URL.match(target_uri(url)).group("host", "port", "path")
    port = "" if port in (None, ":80", ":443") else port
    return f"{','.join(reversed(host.lower().split('.')))}{port})/{path}"


class IndexPart(NamedTuple):
    """One key range of the index. A key with many captures can span multiple parts."""

    name: str
    first_key: str
    last_key: str


@dataclass(frozen=True)
class CaptureIndex:
    """A handle to a persisted index. Holds only the list of parts, one per shuffle partition."""

    uri: str
    parts: list[IndexPart]

    @classmethod
    def write(
        cls,
        captures: DataFrame,
        uri: str,
        timestamp: str,
        block_lines: int = LINES_PER_BLOCK,
    ) -> CaptureIndex:
        """Index a materialized table with ``CAPTURE_SCHEMA`` columns, storing any extras too."""
        metadata_json = to_json(struct(*captures.drop("key").columns))
        lines = (
            captures.repartitionByRange("key", "filename", "offset")
            .sortWithinPartitions("key", "filename", "offset")
            .select(
                "key",
                concat_ws(" ", "key", lit(timestamp), metadata_json).alias("line"),
            )
        )
        write_part = partial(_write_part, uri, block_lines)
        parts = map_rows(
            lines, write_part, "name STRING, first_key STRING, last_key STRING"
        )
        return cls(uri, sorted(IndexPart(*row) for row in parts.collect()))

    def find(self, urls: DataFrame) -> DataFrame:
        """Look up a single-column DataFrame of URLs by key, returning each capture once."""
        routed = map_rows(
            urls.distinct(), self._route, "part STRING, key STRING"
        ).distinct()
        by_part = routed.repartition(get_shuffle_partitions(urls.sparkSession), "part")
        return map_rows(
            by_part.sortWithinPartitions("part", "key"), self._search, CAPTURE_SCHEMA
        )

    def captures_of(self, url: str | None) -> Rows:
        """Look up a single URL like ``find``, without running a Spark job."""
        return self._search(self._route([(url,)]))

    def _route(self, urls: Rows) -> Rows:
        for (url,) in urls:
            key = url_key(url)
            start = bisect_left(self.parts, key, key=attrgetter("last_key"))
            stop = bisect_right(self.parts, key, key=attrgetter("first_key"))
            yield from ((part.name, key) for part in self.parts[start:stop])

    def _search(self, routed: Rows) -> Rows:
        for name, rows in groupby(routed, key=itemgetter(0)):
            with open_file(self.uri, f"{name}.idx") as file:
                sparse_index = [
                    line.split("\t") for line in file.read().decode().splitlines()
                ]
            with open_file(self.uri, f"{name}.cdx.gz") as file:
                read_block = lru_cache(maxsize=2)(partial(_read_block, file))
                for _, key in rows:
                    # Also read the preceding block, since its last lines may have this key.
                    start, stop = _equal_range(sparse_index, key)
                    for _, offset, length in sparse_index[max(start - 1, 0) : stop]:
                        yield from _find_captures(
                            read_block(int(offset), int(length)), key
                        )


def _write_part(folder_uri: str, block_lines: int, lines: Rows) -> Rows:
    name = attempt_file_name("")
    sparse_index = []
    offset = 0
    with create_file(folder_uri, f"{name}.cdx.gz") as file:
        for block in chunks(lines, lambda _: 1, block_lines):
            length = file.write(
                gzip_member("".join(f"{line}\n" for _, line in block).encode())
            )
            sparse_index.append((block[0][0], offset, length))
            offset, last_key = offset + length, block[-1][0]
    if sparse_index:
        with create_file(folder_uri, f"{name}.idx") as file:
            file.write(
                "".join(
                    f"{key}\t{pos}\t{size}\n" for key, pos, size in sparse_index
                ).encode()
            )
        yield name, sparse_index[0][0], last_key


def _read_block(file, offset: int, length: int) -> list[list[str]]:
    content = zlib.decompress(file.read_at(length, offset), GZIP_FORMAT)
    return [line.split(" ", 2) for line in content.decode().splitlines()]


def _find_captures(block: list[list[str]], key: str) -> Rows:
    for _, _, metadata_json in block[slice(*_equal_range(block, key))]:
        capture = json.loads(metadata_json)
        yield key, capture["filename"], capture["offset"], capture["length"]


def _equal_range(lines: list[list[str]], key: str) -> tuple[int, int]:
    return bisect_left(lines, key, key=itemgetter(0)), bisect_right(
        lines, key, key=itemgetter(0)
    )
