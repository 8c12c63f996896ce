"""Serialize and parse WARC 1.1 records, either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 8 << 10


@dataclass(frozen=True)
class Record:
    """A WARC record with header ``fields`` and a content ``block``."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self, gzip_level: int | None) -> bytes:
        """Serialize the record, compressing it unless ``gzip_level`` is None."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        data = b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])
        return (
            data
            if gzip_level is None
            else zlib.compress(data, gzip_level, _GZIP_FORMAT)
        )

    @classmethod
    def parse(cls, data: bytes) -> "Record | None":
        """Parse exactly one uncompressed record, lowercasing its field names. Return None if it is malformed."""
        if _parse_record_length(data) != len(data) or not data.endswith(_BLANK_LINE):
            return None
        header, _, rest = data.partition(_BLANK_LINE)
        lines = (
            line.partition(":")
            for line in _HEADER_CONTINUATION.sub(
                " ", header.decode(errors="replace")
            ).split("\r\n")[1:]
        )
        return cls(
            {name.lower(): value.strip(" \t") for name, _, value in lines},
            rest[: -len(_BLANK_LINE)],
        )


def _parse_record_length(prefix: bytes) -> int | None:
    """Return an uncompressed record's total length, or None if ``prefix`` does not start with a complete header."""
    header_end = prefix.find(_BLANK_LINE) + len(_BLANK_LINE)
    if prefix.startswith(_MAGIC) and (
        length_match := _CONTENT_LENGTH.search(prefix, 0, header_end)
    ):
        return header_end + int(length_match[1]) + len(_BLANK_LINE)
    return None


class Split:
    """A byte range of an archive, buffered in memory. Records that extend past its end are read in full."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int, compressed: bool):
        self._file = file
        self._start = start
        self._stop = stop
        self._compressed = compressed
        self._size = file.size()
        self._held = file.read_at(stop - start + len(_MAGIC), start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each possible record that starts in this split."""
        for match in re.finditer(
            re.escape(_GZIP_MAGIC if self._compressed else _MAGIC), self._held
        ):
            if (offset := self._start + match.start()) < self._stop and (
                next_offset := self._successor(offset)
            ):
                yield offset, next_offset

    def record_at(self, offset: int) -> tuple[Record | None, int | None]:
        """Return the record at ``offset`` (None if invalid) and the offset of the next record."""
        parts = []
        if (next_offset := self._successor(offset, parts)) is None:
            return None, None
        return (
            Record.parse(
                b"".join(parts)
                if self._compressed
                else self._read(offset, next_offset - offset)
            ),
            next_offset,
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        n_bytes = min(n_bytes, self._size - offset)
        buffer_offset = offset - self._start
        if n_bytes <= 0:
            return b""
        buffered = self._held[buffer_offset : buffer_offset + n_bytes]
        return (
            buffered
            if len(buffered) == n_bytes
            else self._file.read_at(n_bytes, offset)
        )

    def _successor(
        self, offset: int, output_chunks: list[bytes] | None = None
    ) -> int | None:
        return (
            self._end_of_member(offset, output_chunks)
            if self._compressed
            else self._end_of_plain(offset)
        )

    def _end_of_plain(self, offset: int) -> int | None:
        prefix = self._read(offset, _READ_BYTES)
        if _BLANK_LINE not in prefix:
            prefix = self._read(offset, _MAX_HEADER_BYTES)
        length = _parse_record_length(prefix)
        is_terminated = (
            length
            and self._read(offset + length - len(_BLANK_LINE), len(_BLANK_LINE))
            == _BLANK_LINE
        )
        return offset + length if is_terminated else None

    def _end_of_member(
        self, offset: int, output_chunks: list[bytes] | None
    ) -> int | None:
        """Find a gzip member's end, which requires decompressing it. Append the data to ``output_chunks`` if given."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        while not decompressor.eof:
            if not (chunk := self._read(offset, _READ_BYTES)):
                return None
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if output_chunks is not None:
                output_chunks.append(decompressed)
            offset += len(chunk)
        return offset - len(decompressor.unused_data)
