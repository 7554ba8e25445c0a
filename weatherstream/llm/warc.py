"""Serialise and parse WARC 1.1 (ISO 28500) records. Each record is compressed separately."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_RECORD = b"\r\n\r\n"


class CorruptArchive(ValueError):
    """Raised when a WARC file is malformed or a record fails digest validation."""


def digest(content: bytes) -> str:
    """Return the conventional WARC digest of `content`: its Base32 SHA-1, prefixed with `sha1:`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialise_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as one gzip member, omitting empty headers and adding digest and length."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    record = f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _END_OF_RECORD
    return gzip.compress(record, compression_level, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block, verifying SHA-1 digests."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise CorruptArchive(f"a record begins with {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise CorruptArchive(
                f"{headers.get('warc-record-id')} hasn't its declared length"
            )
        expected_digest = headers.get("warc-block-digest", "")
        if expected_digest.startswith("sha1:") and expected_digest != digest(block):
            raise CorruptArchive(
                f"{headers.get('warc-record-id')} doesn't match its digest"
            )
        yield headers, block
