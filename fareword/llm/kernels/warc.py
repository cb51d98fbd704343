"""Locate records in a byte range of a plain or record-gzipped WARC file, tolerating corruption."""

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

_PLAIN_START = b"WARC/"
_GZIP_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_FIELD_PATTERNS = [
    re.compile(rb"\r\n" + name + rb":[ \t]*([^\r\n]*)", re.IGNORECASE)
    for name in (b"WARC-Record-ID", b"WARC-Target-URI")
]

_WINDOW_BYTES = 1 << 22
_HEADER_BYTES = 1 << 16
_STEP_BYTES = 1 << 13


class Extent(NamedTuple):
    """A record's stored byte range or, if not ``readable``, corrupt bytes up to the next record."""

    offset: int
    length: int
    sha256: str
    readable: bool
    record_id: str | None
    target_uri: str | None


class WarcFile:
    """A buffered reader for a WARC file of ``size`` bytes, backed by ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], size: int, gzipped: bool):
        self._read_at = read_at
        self._size = size
        self._gzipped = gzipped
        self._window, self._window_at = b"", 0

    def extents(self, start: int, stop: int) -> Iterator[Extent]:
        """Yield extents for records starting in ``[start, stop)`` and corrupt bytes after them."""
        offset = self._next_record(start, stop) if start else 0
        if offset >= stop:
            return
        while offset < self._size:
            record = self._record_at(offset)
            if record and offset >= stop:
                return
            end, header = record or (self._next_record(offset + 1, self._size), b"")
            matches = (pattern.search(header) for pattern in _HEADER_FIELD_PATTERNS)
            fields = (
                match and match[1].decode(errors="replace").strip() for match in matches
            )
            yield Extent(
                offset, end - offset, self._sha256(offset, end), bool(record), *fields
            )
            offset = end

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if not self._window_at <= offset <= self._window_at + len(self._window) - size:
            self._window, self._window_at = (
                self._read_at(max(size, _WINDOW_BYTES), offset),
                offset,
            )
        return self._window[offset - self._window_at : offset - self._window_at + size]

    def _record_at(self, offset: int) -> tuple[int, bytes] | None:
        """Return the end offset and header of the record at ``offset``, or None if invalid."""
        if self._gzipped:
            return self._member_at(offset)
        header, length = _parse_header(self._read(offset, _HEADER_BYTES))
        if (
            header
            and self._read(offset + length - len(_BLANK_LINE), len(_BLANK_LINE))
            == _BLANK_LINE
        ):
            return offset + length, header
        return None

    def _member_at(self, offset: int) -> tuple[int, bytes] | None:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        prefix = b""
        while not decompressor.eof:
            if not (chunk := self._read(offset, _STEP_BYTES)):
                return None
            try:
                prefix += decompressor.decompress(chunk)[: _HEADER_BYTES - len(prefix)]
            except zlib.error:
                return None
            offset += len(chunk)
        header, _ = _parse_header(prefix)
        return (offset - len(decompressor.unused_data), header) if header else None

    def _next_record(self, start: int, stop: int) -> int:
        """Return the offset of the first valid record in ``[start, stop)``, or ``stop`` if none."""
        magic = _GZIP_START if self._gzipped else _PLAIN_START
        for offset in range(start, stop, _STEP_BYTES):
            for match in re.finditer(
                magic, self._read(offset, _STEP_BYTES + len(magic))
            ):
                if offset + match.start() < stop and self._record_at(
                    offset + match.start()
                ):
                    return offset + match.start()
        return stop

    def _sha256(self, start: int, stop: int) -> str:
        digest = hashlib.sha256()
        for offset in range(start, stop, _WINDOW_BYTES):
            digest.update(self._read(offset, min(_WINDOW_BYTES, stop - offset)))
        return digest.hexdigest()


def _parse_header(data: bytes) -> tuple[bytes, int]:
    """Return the header at the start of ``data`` and the record length, or ``(b"", 0)`` if none."""
    header = data[: data.find(_BLANK_LINE) + len(_BLANK_LINE)]
    if not header.startswith(_PLAIN_START) or not (
        length_match := _CONTENT_LENGTH_PATTERN.search(header)
    ):
        return b"", 0
    return header, len(header) + int(length_match[1]) + len(_BLANK_LINE)
