"""Build and parse WARC 1.1 records, each stored as an independently readable gzip member."""

import base64
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

GZIP_FORMAT = 31
GZIP_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"
UNKNOWN_URL = "about:blank"
# The profile that the WARC standard defines for a revisit of an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Page(NamedTuple):
    """A page's id, its URL, and the SHA-1 of its payload."""

    page_id: int | None
    url: str | None
    sha1: bytes


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references the page that stores it."""

    page_id: int | None
    url: str
    record_type: str
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII without spaces, safe for headers and index lines."""
    return quote(url or UNKNOWN_URL, safe=string.punctuation)


def build_response_record(page: Page, payload: bytes, date: str) -> bytes:
    """Build a response record containing the page's payload."""
    return _build_record(
        "response", page, date, {}, _build_http_header(len(payload)) + payload
    )


def build_revisit_record(
    page: Page, original: Page, payload_size: int, date: str
) -> bytes:
    """Build a revisit record for a page whose payload is stored with ``original``."""
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(
        "revisit", page, date, revisit_fields, _build_http_header(payload_size)
    )


def parse_record(member: bytes) -> Record:
    """Parse one record. Corrupt data fails the gzip checksum and raises ``zlib.error``."""
    header, _, body = zlib.decompress(member, GZIP_FORMAT).partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return Record(
        page_id=page_id and int(page_id),
        url=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        refers_to=refers_to and int(refers_to),
        payload=(
            block.partition(BLANK_LINE)[2]
            if fields["WARC-Type"] == "response"
            else None
        ),
    )


def gzip_member(content: bytes) -> bytes:
    """Compress bytes into one gzip member. Concatenated members form a valid gzip file."""
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_FORMAT)
    return compressor.compress(content) + compressor.flush()


def _build_record(
    record_type: str, page: Page, date: str, extra_fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page.sha1).decode()}",
        "Page-ID": page.page_id,
        **extra_fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return gzip_member(
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def _record_id(page: Page) -> str:
    name = f"{target_uri(page.url)} {page.page_id} {page.sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_http_header(payload_size: int) -> bytes:
    prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return f"{prefix}{payload_size}".encode() + BLANK_LINE
