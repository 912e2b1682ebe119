"""Write web pages as deduplicated WARC files with a capture index, and fetch them by URL.

An archive is a directory containing ``warc/*.warc.gz``, the capture index in ``index/``, and
``archive.json``, a manifest listing the archive's files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from solerow.functions.columns import col
from solerow.llm.capture_index import (
    CAPTURE_SCHEMA,
    LINES_PER_BLOCK,
    CaptureIndex,
    IndexPart,
    url_key,
)
from solerow.llm.files import attempt_file_name, create_file, read_ranges
from solerow.llm.joins import detect_hot_keys
from solerow.llm.tasks import Rows, map_rows
from solerow.llm.warc_records import (
    Page,
    Record,
    parse_record,
    build_response_record,
    build_revisit_record,
    target_uri,
)
from solerow.session import get_shuffle_partitions
from solerow.sources.folders import Folder, Location, staged
from solerow.sources.workspace import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)
from solerow.validation import require_columns

MANIFEST = "archive.json"
RECORD_SCHEMA = """
    page_id LONG, url STRING, record_type STRING, payload_digest STRING, refers_to LONG,
    payload BINARY
"""


def write_archive(
    pages: DataFrame,
    destination: Location,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    block_lines: int = LINES_PER_BLOCK,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> WebArchive:
    """Atomically write a new archive with one record per row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records that refer to it. Payloads
    are compared by SHA-256, although the records store the conventional SHA-1 digest.

    Null HTML becomes an empty payload, and long pages are not truncated. A null or empty URL
    becomes ``about:blank``. Rows with a null id are always responses and are never referenced by
    revisits. Duplicate rows produce duplicate records.
    """
    require_columns(pages, id_col=[id_col], url_col=[url_col], html_col=[html_col])
    folder = Folder(pages.sparkSession, destination)
    captured_at_utc = captured_at.astimezone(timezone.utc)
    payloads = pages.select(
        col(id_col).cast("long").alias("page_id"),
        col(url_col).cast("string").alias("url"),
        coalesce(col(html_col).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    with staged(folder) as staging_dir:
        (staging_dir / "warc").create()
        (staging_dir / "index").create()
        rows = payloads.join(
            _find_revisits(payloads, min_revisit_bytes), ["page_id", "content"], "left"
        )
        record_locations = map_rows(
            rows.select(
                "page_id", "url", unhex(F.sha1("payload")), "payload", "original.*"
            ),
            partial(
                _write_records,
                (staging_dir / "warc").uri,
                f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
            ),
            f"{CAPTURE_SCHEMA}, url STRING",
        )
        captures, metrics = materialize_with_metrics(
            record_locations, files=collect_set("filename")
        )
        timestamp = f"{captured_at_utc:%Y%m%d%H%M%S}"
        index = CaptureIndex.write(
            captures, (staging_dir / "index").uri, timestamp, block_lines
        )
        manifest = {"warc": sorted(metrics["files"]), "index": index.parts}
        staging_dir.write_note(MANIFEST, json.dumps(manifest))
    return WebArchive.open(pages.sparkSession, folder)


@dataclass(frozen=True)
class WebArchive:
    """WARC archive reader. URLs with the same ``url_key`` resolve to the same records."""

    uri: str
    index: CaptureIndex

    @classmethod
    def open(cls, spark: SparkSession, location: Location) -> WebArchive:
        """Open an existing archive by reading its manifest."""
        folder = Folder(spark, location)
        parts = [
            IndexPart(*part) for part in json.loads(folder.read_note(MANIFEST))["index"]
        ]
        return cls(folder.uri, CaptureIndex((folder / "index").uri, parts))

    def get(self, url: str | None) -> Iterator[Record]:
        """Return the records for one URL using a few range reads, without running a Spark job."""
        return self._records(location for _, *location in self.index.captures_of(url))

    def fetch(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Look up URLs in bulk and return each matching record once, using ``RECORD_SCHEMA``."""
        locations = self.index.find(urls.select(col(url_col).cast("string"))).drop(
            "key"
        )
        by_file = locations.repartition(
            get_shuffle_partitions(urls.sparkSession), "filename"
        )
        sorted_locations = by_file.sortWithinPartitions("filename", "offset")
        return map_rows(sorted_locations, self._records, RECORD_SCHEMA)

    def _records(self, locations: Rows) -> Iterator[Record]:
        return (
            parse_record(member)
            for _, member in read_ranges(f"{self.uri}/warc", locations)
        )


def measure_payloads(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, ``payload_bytes``.

    A revisit gets the size of its response, or null if that response is not in ``records``.
    """
    with_size, n_records = materialize_and_count(
        records.withColumn("size", length("payload").cast("long")).drop("payload")
    )
    by_payload = detect_hot_keys(with_size, ["payload_digest"], n_records)
    return by_payload.attach(
        with_size, "payload_bytes", F.max("size"), ["page_id"]
    ).drop("size")


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload and their ``original``. Payloads are not shuffled."""
    eligible = payloads.filter(
        F.col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    pages, n_pages = materialize_and_count(eligible.drop("payload"))
    first_page = F.min(
        struct(F.col("page_id").alias("first_id"), F.col("url").alias("first_url"))
    )
    return materialize(
        detect_hot_keys(pages, ["content"], n_pages)
        .attach(pages, "original", first_page, ["page_id"])
        .filter("page_id != original.first_id")
        .select("page_id", "content", "original")
        .distinct()
    )


def _write_records(folder_uri: str, date: str, rows: Rows) -> Rows:
    file_name = attempt_file_name(".warc.gz")
    offset = 0
    with create_file(folder_uri, file_name) as file:
        for page_id, url, sha1, payload, first_id, first_url in rows:
            page = Page(page_id, url, sha1)
            if first_id is None:
                record = build_response_record(page, payload, date)
            else:
                record = build_revisit_record(
                    page, Page(first_id, first_url, sha1), len(payload), date
                )
            yield url_key(url), file_name, offset, len(record), target_uri(url)
            offset += file.write(record)
