"""Reader and writer for the Zstandard seekable format: independent frames, then a table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from shapescan.llm.buffers import lengths_to_offsets

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)

_READ_BYTES = 4 << 20


class CorruptFileError(OSError):
    """Raised when a file is truncated or malformed, or a frame does not match its checksum."""


class SeekableWriter:
    """Appends compressed frames to ``sink``, keeping only their sizes and checksums in memory."""

    def __init__(self, sink: BinaryIO, level: int = 3) -> None:
        self._sink, self._entries = sink, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` as a skippable frame, which standard decoders ignore, followed by the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._append(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(compressed)) + compressed, b""
        )
        table = self._entries + struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_BYTES, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._sink.write(struct.pack(_HEADER, _TABLE_MAGIC, len(table)) + table)

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Reads a file's seek table and metadata (``note``) eagerly, and its data frames on demand."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        entries = self._seek_table()
        self._offsets = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        self.sizes = entries[:-1, 1].astype(np.int64)
        self._decompressor = zstandard.ZstdDecompressor()
        self.note = self._decompress(
            self._read(self._offsets[-2] + _HEADER_BYTES, self._offsets[-1])
        )

    def frames(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the checksum-verified contents of the frames at ``indices``, which must be ascending.

        Only the requested frames are fetched, and reads of adjacent frames are coalesced.
        """
        is_boundary = (np.diff(indices) != 1) | (
            np.diff(self._offsets[indices] // _READ_BYTES) != 0
        )
        for run in filter(len, np.split(indices, np.flatnonzero(is_boundary) + 1)):
            base = self._offsets[run[0]]
            data = memoryview(self._read(base, self._offsets[run[-1] + 1]))
            for index in run.tolist():
                content = self._decompress(
                    data[self._offsets[index] - base : self._offsets[index + 1] - base]
                )
                if (len(content), _checksum(content)) != (
                    self.sizes[index],
                    self._checksums[index],
                ):
                    raise CorruptFileError(f"Frame {index} does not match its checksum")
                yield content

    def _seek_table(self) -> np.ndarray:
        end = self._source.size() - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(end, end + _FOOTER_BYTES)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        start = end - n_frames * _ENTRY_BYTES
        entries = np.frombuffer(self._read(start, end), "<u4").reshape(n_frames, 3)
        if entries[:, 0].sum(dtype=np.int64) != start - _HEADER_BYTES:
            raise CorruptFileError("The seek table does not cover the file")
        return entries

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is cut short")
        return self._source.read_at(int(end - start), int(start))

    def _decompress(self, frame: bytes | memoryview) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"A frame cannot be decompressed: {error}"
            ) from error


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
