"""Read multi-member gzip files, with support for resuming after a corrupt member."""

from __future__ import annotations

import io
import re
import zlib
from contextlib import suppress
from typing import BinaryIO

# Every member starts with the two magic bytes and the deflate compression method ID (RFC 1952).
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 16


class GzipMemberReader(io.RawIOBase):
    """Decompress gzip members from the current position of ``source`` until EOF or the first corrupt data."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._pending = b""
        self._member = zlib.decompressobj(_GZIP_WBITS)
        self.last_start = source.tell()
        self.is_damaged = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.is_damaged:
            if self._member.eof:
                self._pending, self._member = (
                    self._member.unused_data,
                    zlib.decompressobj(_GZIP_WBITS),
                )
                self.last_start = self._source.tell() - len(self._pending)
            compressed = self._pending or self._source.read(_READ_BYTES)
            try:
                content = self._member.decompress(compressed, len(buffer))
            except zlib.error:
                self.is_damaged = True
                break
            self._pending = self._member.unconsumed_tail
            if content or not compressed:
                buffer[: len(content)] = content
                return len(content)
        return 0


def seek_member(source: BinaryIO, start: int, prefix: bytes) -> bool:
    """Seek to the first member at or after ``start`` whose content begins with ``prefix``; return whether found."""
    while len(window := _read_at(source, start)) >= len(GZIP_MAGIC):
        for match in re.finditer(re.escape(GZIP_MAGIC), window):
            offset = start + match.start()
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(_GZIP_WBITS).decompress(
                        _read_at(source, offset), len(prefix)
                    )
                    == prefix
                ):
                    source.seek(offset)
                    return True
        start += len(window) - len(GZIP_MAGIC) + 1
    return False


def _read_at(source: BinaryIO, start: int) -> bytes:
    source.seek(min(start, source.seek(0, io.SEEK_END)))
    return source.read(_READ_BYTES)
