"""Read and write token id files in the Zstandard seekable format.

    frame of document 1 | ... | frame of document n | directory | seek table

Each document is an independent Zstandard frame of little-endian token ids. The directory is a
skippable frame holding the token id width in bytes and the document ids. The seek table records
each frame's compressed size, uncompressed size and checksum. `zstd -d` decompresses the file to
the raw token id stream.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, flag and layouts of the seekable format.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_TABLE_ENTRY = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Appends documents to a stream. Call `finish` to finalise the file."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the directory and the seek table."""
        directory = bytes([self._id_bytes]) + np.array(self.doc_ids, "<i8").tobytes()
        self._write_frame(
            _pack_skippable_frame(
                _DIRECTORY_MAGIC, directory + _directory_digest(directory)
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _SEEK_TABLE_ENTRY).tobytes()
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Random-access reader that loads only the trailing metadata and the requested frames.

    `doc_ids` lists the documents in file order, and `starts` holds each document's token offset.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._entries = self._read_seek_table()
        frame_sizes = self._entries["compressed"].astype(np.int64)
        self._offsets = np.cumsum(frame_sizes) - frame_sizes
        payload = self._read_frame(-1)[struct.calcsize(_SKIPPABLE_HEADER) :]
        directory = payload[:-8]
        if payload[-8:] != _directory_digest(directory):
            raise CorruptTokenFile("the directory doesn't match its checksum")
        self._id_bytes = directory[0]
        self.doc_ids = np.frombuffer(directory[1:], "<i8")
        token_counts = self._entries["plain"][:-1].astype(np.int64) // self._id_bytes
        self.starts = np.cumsum(token_counts) - token_counts

    def read(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at `frame_index`."""
        try:
            uncompressed = zstandard.decompress(self._read_frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"frame {frame_index} can't be decompressed"
            ) from error
        if _checksum(uncompressed) != self._entries["checksum"][frame_index]:
            raise CorruptTokenFile(f"frame {frame_index} doesn't match its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _read_seek_table(self) -> np.ndarray:
        self._file.seek(0, 2)
        footer_size = struct.calcsize(_FOOTER)
        table_end = self._file.tell() - footer_size
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read_at(table_end, footer_size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptTokenFile("the file doesn't end with a seek table")
        table_size = num_frames * _SEEK_TABLE_ENTRY.itemsize
        return np.frombuffer(
            self._read_at(table_end - table_size, table_size), _SEEK_TABLE_ENTRY
        )

    def _read_frame(self, frame_index: int) -> bytes:
        return self._read_at(
            int(self._offsets[frame_index]),
            int(self._entries["compressed"][frame_index]),
        )

    def _read_at(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFile("the file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(uncompressed: bytes) -> int:
    return xxhash.xxh64_intdigest(uncompressed) & 0xFFFFFFFF


def _directory_digest(directory: bytes) -> bytes:
    return xxhash.xxh64_digest(directory)
