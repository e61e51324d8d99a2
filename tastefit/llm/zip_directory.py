"""Locate and read ZIP members by byte range, without extracting the archive."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

ZIP64_EXTRA_ID = 1
ZIP64_SENTINEL = 0xFFFFFFFF
ENCRYPTED, UTF8_NAME = 1 << 0, 1 << 11
MAX_COMMENT_LENGTH = 0xFFFF


class ZipStructure(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` format of the fields to read."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(f"damaged ZIP structure {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(file.read_at(self.size, offset))


END_OF_CENTRAL_DIRECTORY = ZipStructure(b"PK\x05\x06", "<12xLLH")
ZIP64_LOCATOR = ZipStructure(b"PK\x06\x07", "<8xQ4x")
ZIP64_END_OF_CENTRAL_DIRECTORY = ZipStructure(b"PK\x06\x06", "<40xQQ")
DIRECTORY_ENTRY = ZipStructure(b"PK\x01\x02", "<8xHH8xLLHHH8xL")
LOCAL_HEADER = ZipStructure(b"PK\x03\x04", "<26xHH")


class Member(NamedTuple):
    """A file in a ZIP archive: ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory; raise ValueError if it is missing or corrupt."""
    directory = file.read_at(*_locate_central_directory(file))
    offset = 0
    while offset < len(directory):
        fields = DIRECTORY_ENTRY.parse(directory, offset)
        offset = offset + DIRECTORY_ENTRY.size
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = fields
        name = directory[offset : offset + name_length].decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        extra = directory[offset + name_length : offset + name_length + extra_length]
        offset += name_length + extra_length + comment_length
        if flags & ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        # The local header repeats the name, and its extra field may differ from the central one.
        start = (
            header_offset
            + LOCAL_HEADER.size
            + sum(LOCAL_HEADER.read(file, header_offset))
        )
        yield Member(name, method, start, size)


def open_range(
    file: pa.NativeFile, member: Member, offset: int, length: int
) -> BinaryIO:
    """Stream a byte range of a member (all of it if deflated), decompressing ``.gz`` members."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} is neither stored nor deflated")
    if min(offset, length) < 0 or offset + length > member.size:
        raise ValueError(f"{length} bytes at {offset} lie outside {member.name}")
    stream = file.get_stream(member.start + offset, length)
    if member.method == DEFLATED:
        stream = _InflatingReader(stream)
    if member.name.endswith(".gz"):
        stream = pa.CompressedInputStream(stream, "gzip")
    return io.BufferedReader(stream, 1 << 16)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    tail_length = min(
        file.size(),
        ZIP64_LOCATOR.size + END_OF_CENTRAL_DIRECTORY.size + MAX_COMMENT_LENGTH,
    )
    tail = file.read_at(tail_length, file.size() - tail_length)
    offset = max(
        tail_length
        - END_OF_CENTRAL_DIRECTORY.size
        + len(END_OF_CENTRAL_DIRECTORY.signature),
        0,
    )
    while (offset := tail.rfind(END_OF_CENTRAL_DIRECTORY.signature, 0, offset)) >= 0:
        size, start, comment_length = END_OF_CENTRAL_DIRECTORY.parse(tail, offset)
        # The signature may also appear in the comment; the real record and its comment end at EOF.
        if offset + END_OF_CENTRAL_DIRECTORY.size + comment_length != tail_length:
            continue
        locator = tail[max(offset - ZIP64_LOCATOR.size, 0) : offset]
        if locator.startswith(ZIP64_LOCATOR.signature):
            return ZIP64_END_OF_CENTRAL_DIRECTORY.read(
                file, *ZIP64_LOCATOR.parse(locator)
            )
        return size, start
    raise ValueError("no central directory; not a ZIP file, or cut short")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


class _InflatingReader(io.RawIOBase):
    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(1 << 16)
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data:
                raise ValueError("a deflated member is cut short")
        buffer[: len(data)] = data
        return len(data)
