"""Tests for WARC archives and their capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from solerow.llm import capture_index
from solerow.llm.capture_index import url_key
from solerow.llm.warc import WebArchive, measure_payloads, write_archive
from solerow.llm.warc_records import Page, parse_record, build_response_record
from tests.comparison import assert_same_rows, values
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
NOON = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://Docs.Example.org/A?b=c#top", "org,example,docs)/A?b=c"),
        ("http://user@www.example.org:80", "org,example)/"),
        ("example.org:8080/a b\n", "org,example:8080)/a%20b%0A"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@pytest.mark.usefixtures("split_keys")
def test_edge_case_pages_round_trip(table, tmp_path):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "https://a.example/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n é"),
        (4, "https://é.example/ ü", generate_text("long", 50_000)),
        (4, "https://é.example/ ü", generate_text("long", 50_000)),
        *[(i, f"https://b.example/{i % 3}", "copy") for i in range(30, 10, -1)],
    ]
    pages_df = table([*rows, (None, "https://c.example/", "copy")], PAGE_SCHEMA)
    archive = write_archive(
        with_conflicting_columns(pages_df), tmp_path / "an archive", NOON
    )
    records_df = archive.fetch(pages_df)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in (None, original_id):
            return page_id, "response", digest, None, len(payload)
        return page_id, "revisit", digest, original_id, len(payload)

    expected = [
        build_expected_row(page_id, html) for page_id, _, html in pages_df.collect()
    ]
    assert_same_rows(measure_payloads(records_df).drop("url"), expected)
    stored_payloads = dict(
        records_df.filter("page_id IN (1, 3, 4)").select("page_id", "payload").collect()
    )
    assert stored_payloads == {1: b"", 3: rows[2][2].encode(), 4: rows[3][2].encode()}


def test_small_payloads_do_not_produce_revisit_records(table, tmp_path):
    pages_df = table(
        [(1, "a", "xx"), (2, "b", "xx"), (3, "c", "xxx"), (4, "d", "xxx")], PAGE_SCHEMA
    )
    records_df = write_archive(
        pages_df, tmp_path / "a", NOON, min_revisit_bytes=3
    ).fetch(pages_df)
    assert values(records_df.filter("record_type = 'revisit'"), "page_id") == [4]


def test_lookup_reads_only_index_blocks_for_its_key(
    spark, table, tmp_path, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    urls = [f"https://h{i % 7}.example/{i}" for i in range(300)]
    urls[::3] = ["https://h3.example/"] * 100
    pages_df = table([(i, url, str(i)) for i, url in enumerate(urls)], PAGE_SCHEMA)
    write_archive(pages_df, tmp_path / "a", NOON, block_lines=4)
    archive = WebArchive.open(spark, tmp_path / "a")

    index_paths = [
        tmp_path / f"a/index/{part.name}.cdx.gz" for part in archive.index.parts
    ]
    lines = (
        b"".join(gzip.decompress(path.read_bytes()) for path in index_paths)
        .decode()
        .splitlines()
    )
    assert [line.split()[0] for line in lines] == sorted(map(url_key, urls))
    assert values(archive.fetch(pages_df), "page_id") == list(range(300))
    assert sorted(record.page_id for record in archive.get(urls[0])) == list(
        range(0, 300, 3)
    )
    assert not [
        *archive.get("https://a.aaa/"),
        *archive.get(urls[1] + "x"),
        *archive.get("z.zzz"),
    ]

    block_reads = []
    read_block = capture_index._read_block
    monkeypatch.setattr(
        capture_index,
        "_read_block",
        lambda *args: block_reads.append(args) or read_block(*args),
    )
    assert [record.payload for record in archive.get(urls[100])] == [b"100"]
    assert len(block_reads) <= 2


def test_record_follows_warc_format_and_has_checksum():
    page = Page(1, "https://a.example/", bytes(20))
    gzip_member = build_response_record(page, b"<p>", "2024-05-06T12:00:00Z")
    header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    assert body.startswith(b"HTTP/1.1 200 OK") and body.endswith(b"<p>\r\n\r\n")
    # Deliberately corrupt the gzip checksum.
    with pytest.raises(zlib.error):
        parse_record(gzip_member[:-8] + bytes(4) + gzip_member[-4:])


def test_empty_archive(table, tmp_path):
    archive = write_archive(table([], PAGE_SCHEMA), tmp_path / "a", NOON)
    assert (
        measure_payloads(archive.fetch(table([("a",)], "url STRING"))).collect() == []
    )
