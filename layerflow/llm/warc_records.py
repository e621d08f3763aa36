"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from layerflow.errors import DataError

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
"""Standard profile URI for a revisit record whose payload is identical to another record's."""

BLANK_LINE = b"\r\n\r\n"


def format_labelled_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def digest_to_hex(labelled_digest: str) -> str:
    """Convert a ``sha1:<base32>`` digest to lowercase hex."""
    return base64.b32decode(labelled_digest.removeprefix("sha1:")).hex()


def escape_header_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, defaulting to ``about:blank`` if missing."""
    return quote(url or "about:blank", safe=string.punctuation)


def build_http_headers(content_type: str, payload_bytes: int) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        f"Content-Type: {content_type}",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def build_compressed_record(
    headers: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Build a gzipped record, adding the block digest and length and omitting null headers."""
    digest = format_labelled_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(header + BLANK_LINE + block + BLANK_LINE, level, mtime=0)


def parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase field name."""
    fields = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block from an uncompressed stream, validating digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise DataError(f"a WARC record starts with {version[:20]!r}")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = parse_header_fields(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        digest = format_labelled_digest(hashlib.sha1(block).digest())
        if (
            stream.read(4) != BLANK_LINE
            or headers.get("warc-block-digest", digest) != digest
        ):
            raise DataError(f"WARC record {headers.get('warc-record-id')} is damaged")
        yield headers, block
