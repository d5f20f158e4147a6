"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

import gzip
import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

# Standard WARC profile for a revisit record whose payload is identical to the original's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names. The payload is the HTTP body, or the whole block if not HTTP."""

    headers: dict[str, str]
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Headers set to None are omitted."""
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse one record, optionally gzipped. Chunked transfer encoding is decoded; content encoding is preserved."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, zlib.MAX_WBITS | 16)
    if not data.startswith(b"WARC/"):
        raise ValueError("no WARC record starts here")
    headers, body = _split_message(data)
    content_length = int(headers.get("content-length", -1))
    if not 0 <= content_length <= len(body):
        raise ValueError("the WARC record has no length or is cut off")
    payload = body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_message(payload)
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked_body(payload)
    return WarcRecord(headers, payload)


def format_index_line(url: str, date: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line: a SURT-style key that sorts by site, a 14-digit timestamp, and `fields` as JSON."""
    host, path = re.match(r"(?:\w+://([^/?#]*))?(.*)", url.lower()).groups()
    url_key = (
        f"{','.join(reversed(host.removeprefix('www.').split('.')))}){path or '/'}"
        if host
        else url
    )
    return f"{url_key} {re.sub('[^0-9]', '', date)[:14]} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Return the JSON fields of a CDXJ line, or None for a blank or metadata line."""
    if not line.strip() or line.startswith(b"!"):
        return None
    return json.loads(line.split(b" ", 2)[-1])


def _split_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers and body, skipping the start line and unfolding multiline headers."""
    header_bytes, _, body = data.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers store it already decoded but keep the header; it is then returned as is."""
    chunks = []
    pos = 0
    chunk_header_pattern = re.compile(rb"([0-9a-fA-F]+)(?:;[^\r\n]*)?\r\n")
    while chunk_header := chunk_header_pattern.match(body, pos):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        chunks.append(body[chunk_header.end() : chunk_header.end() + chunk_size])
        pos = min(chunk_header.end() + chunk_size + 2, len(body))
    return body
