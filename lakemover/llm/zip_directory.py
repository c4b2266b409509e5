"""Locate ZIP members from the central directory using range reads, without extracting them."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8

# ZIP record formats (APPNOTE 6.3) as (signature, struct) pairs. Only the fields needed here are unpacked.
_EOCD = b"PK\x05\x06", struct.Struct("<4xH6xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16xI20xQQ")
_CENTRAL_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_ZIP64_EXTRA, _IN_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


class InvalidArchiveError(ValueError):
    """Raised when a package or record is corrupt, or its layout does not support range reads."""


class ZipMember(NamedTuple):
    """A ZIP member whose stored data occupies `size` bytes at offset `start` in the package."""

    name: str
    method: int
    start: int
    size: int


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def read_members(package: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the package's members in central directory order."""
    directory_size, directory_offset = _find_central_directory(package)
    directory = package.read_at(directory_size, directory_offset)
    pos = 0
    while pos < directory_size:
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack_record(_CENTRAL_ENTRY, directory, pos)
        name_pos = pos + _CENTRAL_ENTRY[1].size
        extra_pos = name_pos + name_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise InvalidArchiveError(f"The member {name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            (uncompressed_size, compressed_size, header_offset),
            directory[extra_pos : extra_pos + extra_size],
        )
        # The local header's name and extra field lengths can differ from those in the central directory.
        header_size = _LOCAL_HEADER[1].size
        data_offset = (
            header_offset
            + header_size
            + sum(
                _unpack_record(
                    _LOCAL_HEADER, package.read_at(header_size, header_offset)
                )
            )
        )
        yield ZipMember(name, method, data_offset, compressed_size)
        pos = extra_pos + extra_size + comment_size


def _find_central_directory(package: pa.NativeFile) -> tuple[int, int]:
    """Return the directory's size and offset from the end of central directory (EOCD) or ZIP64 EOCD record."""
    (signature, eocd_struct), locator_size = _EOCD, _ZIP64_LOCATOR[1].size
    tail_size = min(
        package.size(), locator_size + eocd_struct.size + _MAX_COMMENT_BYTES
    )
    tail = package.read_at(tail_size, package.size() - tail_size)
    # The signature can also appear in the ZIP comment, so look for the record whose comment ends at EOF.
    pos = tail.rfind(
        signature, 0, max(0, tail_size - eocd_struct.size + len(signature))
    )
    while (
        pos >= 0
        and pos + eocd_struct.size + _unpack_record(_EOCD, tail, pos)[-1] != tail_size
    ):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise InvalidArchiveError("There is no end record of a ZIP directory")
    disk_number, size, offset, _ = _unpack_record(_EOCD, tail, pos)
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (zip64_eocd_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, pos - locator_size)
        disk_number, size, offset = _unpack_record(
            _ZIP64_EOCD, package.read_at(_ZIP64_EOCD[1].size, zip64_eocd_offset)
        )
    if disk_number or offset + size > package.size():
        raise InvalidArchiveError("The ZIP directory lies outside this file")
    return size, offset


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    pos = 0
    while _IN_ZIP64 in values and pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64 else value for value in values
            ]
        pos += 4 + size
    return list(values)


def _unpack_record(
    record_format: tuple[bytes, struct.Struct], buffer: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, record_struct = record_format
    if (
        not buffer.startswith(signature, offset)
        or len(buffer) < offset + record_struct.size
    ):
        raise InvalidArchiveError(
            f"A ZIP record with the signature {signature!r} is missing or cut short"
        )
    return record_struct.unpack_from(buffer, offset)
