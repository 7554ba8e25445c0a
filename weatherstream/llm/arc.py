"""Reader for versions 1 and 2 of the ARC web archive format.

A record consists of a header line, content of the declared length, and a newline. The first
record, `filedesc://...`, sets the version, which determines the header fields:

    1: URL IP-address Archive-date Content-type Archive-length
    2: URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename
       Archive-length
"""

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Tolerate old crawlers, which left spaces in URLs and content types and truncated dates.
_COMMON_HEADER_PATTERN = (
    rb"(?P<url>\w[\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>.*?)"
)
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_HEADER_PATTERN + rb" (?P<length>\d+)\r?\n"),
    2: re.compile(
        _COMMON_HEADER_PATTERN
        + rb" \S+ (?P<checksum>\S+) \S+ [\d-]+ \S+ (?P<length>\d+)\r?\n"
    ),
}
_VERSION_BLOCK = b"filedesc:"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_MD5 = re.compile(rb"[0-9a-f]{32}")
_BYTES_PER_READ = 2**20


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record starting at byte `offset` of the uncompressed file."""

    offset: int
    url: bytes
    ip_address: str
    date: datetime
    content_type: str
    content: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this record is a version block rather than crawled content."""
        return self.url.startswith(_VERSION_BLOCK)


@dataclass(frozen=True)
class CorruptRecord:
    """Data at byte `offset` that could not be read as a valid record."""

    offset: int
    problem: str


def read_records(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield the records of one or more concatenated ARC files.

    After a corrupt record, parsing resumes at the next valid header line.
    """
    offset, version, in_sync = 0, 1, True
    try:
        while line := stream.readline(_BYTES_PER_READ):
            record_offset, offset = offset, offset + len(line)
            if line.startswith(_VERSION_BLOCK):
                version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
            if header := _HEADER_PATTERNS[version].fullmatch(line):
                content = _read_up_to(stream, int(header["length"]))
                offset, in_sync = offset + len(content), True
                # Some writers use the other version's header format for the version block.
                if line.startswith(_VERSION_BLOCK) and content.startswith(
                    (b"1 ", b"2 ")
                ):
                    version = int(content[:1])
                yield _validate_record(record_offset, header.groupdict(), content)
            elif line.strip() and in_sync:
                in_sync = False
                yield CorruptRecord(
                    record_offset, f"not a version {version} header line"
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptRecord(offset, "broken compression")


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the status and blank lines) and payload.

    Content without headers, such as HTTP 0.9 or another protocol, is treated entirely as payload.
    """
    separator = (
        _END_OF_HTTP_HEADERS.search(content) if content.startswith(b"HTTP/") else None
    )
    return (
        (content[: separator.end()], content[separator.end() :])
        if separator
        else (b"", content)
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length isn't allocated up front."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_PER_READ))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _validate_record(
    offset: int, header: dict[str, bytes], content: bytes
) -> ArcRecord | CorruptRecord:
    if len(content) < int(header["length"]):
        return CorruptRecord(offset, "shorter than its declared length")
    checksum = header.get("checksum", b"").lower()
    if _MD5.fullmatch(checksum) and not _matches_md5(content, checksum.decode()):
        return CorruptRecord(offset, "checksum doesn't match")
    digits = header["date"].decode().ljust(14, "0")
    try:
        date = datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return CorruptRecord(offset, "impossible date")
    ip_address = header["ip"].decode("latin-1")
    content_type = header["type"].decode("latin-1")
    return ArcRecord(offset, header["url"], ip_address, date, content_type, content)


def _matches_md5(content: bytes, checksum: str) -> bool:
    """Check the MD5 with and without HTTP headers, since writers differ on including them."""
    candidates = (content, split_http(content)[1])
    return any(
        hashlib.md5(data, usedforsecurity=False).hexdigest() == checksum
        for data in candidates
    )
