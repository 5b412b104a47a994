"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member each."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" (skip lengths) extra field holds the compressed and uncompressed sizes.
_MEMBER_HEADER = "<4s6x6sII"
_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER)
_GZIP_FEXTRA_PREFIX = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS_HEADER = b"\x0c\x00sl\x08\x00"

_MAX_LINE_BYTES = 2**24
_PEEK_BYTES = 512
_CHUNK_BYTES = 2**16
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record. Line breaks are percent-encoded so they cannot end a field early."""
    lines = (
        f"{name}: {value}".translate(_LINE_BREAK_ESCAPES)
        for name, value in fields.items()
    )
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + _RECORD_TERMINATOR


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standard gzip member, with lengths so ``read_records`` can skip it."""
    body = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _HEADER_BYTES + len(body) + len(trailer)
    header = struct.pack(
        _MEMBER_HEADER, _GZIP_FEXTRA_PREFIX, _SKIP_LENGTHS_HEADER, size, len(record)
    )
    return header + body + trailer


def read_records(
    file: io.BufferedReader,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's header fields (lowercase names) and a function that reads its block.

    A block that is not read before advancing to the next record is skipped. Raises ``ValueError``
    on corrupt input.
    """
    stream = (
        _GzipStream(file)
        if file.peek(2).startswith(_GZIP_MAGIC)
        else _PlainStream(file)
    )
    remaining_bytes = 0

    def read_block() -> bytes:
        nonlocal remaining_bytes
        data = stream.read(remaining_bytes)
        if len(data) < remaining_bytes or not data.endswith(_RECORD_TERMINATOR):
            raise ValueError("a record does not end where its length says")
        remaining_bytes = 0
        return data[: -len(_RECORD_TERMINATOR)]

    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = _read_fields(stream.readline)
            remaining_bytes = int(fields["content-length"]) + len(_RECORD_TERMINATOR)
            yield fields, read_block
            stream.skip(remaining_bytes)
        elif line.strip():
            raise ValueError(f"expected a record, found {line[:40]!r}")


def _read_fields(readline: Callable[[], bytes]) -> dict[str, str]:
    fields, name = {}, None
    while line := readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return fields


def _checked_seek(file: BinaryIO, position: int) -> None:
    file.seek(position - 1)
    if not file.read(1):
        raise ValueError("the file ends within a record")


class _PlainStream:
    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self.read = file.read

    def readline(self) -> bytes:
        return self._file.readline(_MAX_LINE_BYTES)

    def skip(self, n_bytes: int) -> None:
        _checked_seek(self._file, self._file.tell() + n_bytes)


class _GzipStream:
    """A gzip stream that decompresses lazily. A member may contain any number of records."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = None
        self._packed = self._ready = b""
        # The member's end offset (if its header has skip lengths) and remaining uncompressed bytes.
        self._member_end, self._member_rest = None, 0

    def readline(self) -> bytes:
        while b"\n" not in self._ready and len(self._ready) < _MAX_LINE_BYTES:
            if not (chunk := self._inflate(len(self._ready) + _PEEK_BYTES)):
                break
            self._ready += chunk
        line, newline, self._ready = self._ready.partition(b"\n")
        return line + newline

    def read(self, n_bytes: int) -> bytes:
        return b"".join(self._chunks(n_bytes))

    def skip(self, n_bytes: int) -> None:
        if (
            n_bytes
            and self._member_end
            and n_bytes == len(self._ready) + self._member_rest
        ):
            _checked_seek(self._file, self._member_end)
            self._inflater, self._packed, self._ready = None, b"", b""
        elif sum(map(len, self._chunks(n_bytes))) < n_bytes:
            raise ValueError("the file ends within a record")

    def _chunks(self, n_bytes: int) -> Iterator[bytes]:
        while n_bytes and (
            data := self._ready or self._inflate(min(n_bytes, _CHUNK_BYTES))
        ):
            chunk, self._ready = data[:n_bytes], data[n_bytes:]
            n_bytes -= len(chunk)
            yield chunk

    def _inflate(self, max_bytes: int) -> bytes:
        while (self._inflater and not self._inflater.eof) or self._open_member():
            compressed = self._packed or self._file.read(min(max_bytes, _CHUNK_BYTES))
            try:
                data = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise ValueError(str(error)) from error
            self._packed = self._inflater.unused_data or self._inflater.unconsumed_tail
            self._member_rest -= len(data)
            if data:
                return data
            if not compressed and not self._inflater.eof:
                raise ValueError("the file ends within a gzip member")
        return b""

    def _open_member(self) -> bool:
        start = self._file.seek(-len(self._packed), io.SEEK_CUR)
        self._packed = self._file.read(_HEADER_BYTES)
        header = self._packed.ljust(_HEADER_BYTES)
        flags, extra_field, size, self._member_rest = struct.unpack(
            _MEMBER_HEADER, header
        )
        has_lengths = (flags, extra_field) == (
            _GZIP_FEXTRA_PREFIX,
            _SKIP_LENGTHS_HEADER,
        )
        self._member_end = start + size if has_lengths else None
        self._inflater = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if self._packed else None
        )
        return bool(self._packed)
