"""Locate the members of a ZIP file through its central directory, using a few range reads.

Record layouts follow the ZIP file format specification (APPNOTE.TXT, section 4.3). Unused fields are
skipped as padding.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
MAX_COMMENT_BYTES = 0xFFFF
ZIP64_SENTINEL = 0xFFFFFFFF
ZIP64_EXTRA_ID = 1
ENCRYPTED, UTF8_NAME = 0x1, 0x800
READ_BYTES = 2**20


class RecordLayout(NamedTuple):
    name: str
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(f"the ZIP file's {self.name} is damaged")
        return struct.unpack_from(self.fields, data, offset + len(self.signature))

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(file.read_at(self.size, offset))


END_RECORD = RecordLayout("end record", b"PK\x05\x06", "<8xIIH")
ZIP64_LOCATOR = RecordLayout("ZIP64 locator", b"PK\x06\x07", "<4xQ4x")
ZIP64_END_RECORD = RecordLayout("ZIP64 end record", b"PK\x06\x06", "<36xQQ")
DIRECTORY_ENTRY = RecordLayout("central directory", b"PK\x01\x02", "<4xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout("local header", b"PK\x03\x04", "<22xHH")


class Member(NamedTuple):
    """A ZIP member compressed with `method`, whose data occupies `length` bytes at file offset `start`."""

    name: str
    method: int
    start: int
    length: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """List all members in central directory order. Raises `ValueError` if the file is corrupt or encrypted."""
    length, start = _find_directory(file)
    directory = file.read_at(length, start)
    offset = 0
    members = []
    while offset < length:
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = DIRECTORY_ENTRY.parse(directory, offset)
        name_offset = offset + DIRECTORY_ENTRY.size
        extra_offset = name_offset + name_size
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        if flags & ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[extra_offset : extra_offset + extra_size],
        )
        # The local header has its own name and extra field, whose sizes may differ from the central directory's.
        members.append(
            Member(
                name,
                method,
                header_offset
                + LOCAL_HEADER.size
                + sum(LOCAL_HEADER.read(file, header_offset)),
                compressed_size,
            )
        )
        offset = extra_offset + extra_size + comment_size
    return members


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} is packed by the unsupported method {member.method}"
        )
    end = member.start + member.length
    chunks = (
        file.read_at(min(READ_BYTES, end - offset), offset)
        for offset in range(member.start, end, READ_BYTES)
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the length and start offset of the central directory."""
    tail_start = max(
        file.size() - MAX_COMMENT_BYTES - END_RECORD.size - ZIP64_LOCATOR.size, 0
    )
    tail = file.read_at(file.size() - tail_start, tail_start)
    offset = len(tail)
    while (offset := tail.rfind(END_RECORD.signature, 0, offset)) >= 0:
        # The signature can also appear in the archive comment. The real end record's comment ends exactly at EOF.
        if offset + END_RECORD.size <= len(
            tail
        ) and offset + END_RECORD.size + END_RECORD.parse(tail, offset)[2] == len(tail):
            locator_offset = offset - ZIP64_LOCATOR.size
            if locator_offset >= 0 and tail.startswith(
                ZIP64_LOCATOR.signature, locator_offset
            ):
                return ZIP64_END_RECORD.read(
                    file, *ZIP64_LOCATOR.parse(tail, locator_offset)
                )
            return END_RECORD.parse(tail, offset)[:2]
    raise ValueError("this is no ZIP file, or it is cut off")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, which stores only those values."""
    offset = 0
    num_overflowed = values.count(ZIP64_SENTINEL)
    while num_overflowed and offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflowed}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        offset += 4 + size
    return values
