"""List and read the members of a zip archive one at a time.

``ZipFile`` loads the entire central directory on open, so every task reading a large archive would
pay that cost for all members. This module streams the central directory once, split across tasks
if it is large, and reads each member directly by its offset.
"""

import io
import re
import struct
from collections.abc import Iterator
from contextlib import suppress
from heapq import heappop, heappush
from itertools import pairwise
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipExtFile, ZipInfo


class _ZipRecord:
    def __init__(self, signature: bytes, fields: str):
        self._layout = struct.Struct(f"<{len(signature)}x{fields}")
        self.signature, self.size = signature, self._layout.size

    def read(self, archive: BinaryIO) -> tuple[int, ...]:
        data = archive.read(self.size)
        if len(data) < self.size or not data.startswith(self.signature):
            raise BadZipFile(f"the record {self.signature!r} is missing or cut off")
        return self._layout.unpack(data)


# Zip record types, each with its signature and the struct format of the fields used here.
_EOCD = _ZipRecord(b"PK\x05\x06", "8xII2x")
_ZIP64_EOCD = _ZipRecord(b"PK\x06\x06", "36xQQ")
_ZIP64_EOCD_LOCATOR = _ZipRecord(b"PK\x06\x07", "16x")
_CENTRAL_DIRECTORY_ENTRY = _ZipRecord(b"PK\x01\x02", "4xHH4xIIIHHH8xI")
_LOCAL_FILE_HEADER = _ZipRecord(b"PK\x03\x04", "2xH18xHH")

_MAX_COMMENT_SIZE = 0xFFFF
_MAX_ENTRY_SIZE = _CENTRAL_DIRECTORY_ENTRY.size + 3 * 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_IS_ENCRYPTED, _IS_UTF8 = 0x1, 0x800


class Member(NamedTuple):
    """The location and compression metadata of a file in an archive."""

    size: int
    stored_size: int
    offset: int
    method: int
    crc32: int


class DirectorySplit(NamedTuple):
    """A byte range of the central directory, aligned to entry boundaries.

    ``shift`` is the number of bytes prepended to the archive.
    """

    start: int
    stop: int
    shift: int


def split_central_directory(archive: BinaryIO, split_size: int) -> list[DirectorySplit]:
    """Divide the central directory into splits of about ``split_size`` bytes.

    The directory is only read near the split boundaries.
    """
    start, stop, shift = _find_central_directory(archive)
    boundaries = [start]
    while boundaries[-1] + split_size + _MAX_ENTRY_SIZE < stop:
        boundaries.append(
            _find_entry_boundary(archive, boundaries[-1] + split_size, stop)
        )
    return [DirectorySplit(*bounds, shift) for bounds in pairwise([*boundaries, stop])]


def list_members(
    archive: BinaryIO, stretch: DirectorySplit | None = None
) -> Iterator[tuple[bytes, Member]]:
    """Yield the name and metadata of each file member. Raise ``BadZipFile`` on corrupt data."""
    start, stop, shift = stretch or _find_central_directory(archive)
    archive.seek(start)
    while archive.tell() < stop:
        flags, method, crc32, stored_size, size, *lengths, offset = (
            _CENTRAL_DIRECTORY_ENTRY.read(archive)
        )
        name, extra, _ = map(archive.read, lengths)
        size, stored_size, offset = _resolve_zip64_fields(
            [size, stored_size, offset], extra
        )
        if not name.endswith(b"/"):
            name = name if flags & _IS_UTF8 else name.decode("cp437").encode()
            yield name, Member(size, stored_size, offset + shift, method, crc32)
    if archive.tell() > stop:
        raise BadZipFile("an entry reaches beyond the directory")


def open_member(archive: BinaryIO, member: Member) -> BinaryIO:
    """Open a member's content as a stream. The CRC is verified at end of file."""
    archive.seek(member.offset)
    flags, *lengths = _LOCAL_FILE_HEADER.read(archive)
    if flags & _IS_ENCRYPTED:
        raise PermissionError("the member is encrypted")
    archive.seek(sum(lengths), io.SEEK_CUR)
    info = ZipInfo()
    info.file_size, info.compress_size = member.size, member.stored_size
    info.compress_type, info.CRC = member.method, member.crc32
    return ZipExtFile(archive, "r", info)


def _find_entry_boundary(archive: BinaryIO, offset: int, stop: int) -> int:
    """Return an entry boundary at or shortly after an arbitrary central directory offset.

    File names and comments can contain false signatures. However, at least one signature within
    the maximum entry size is real, and every entry that follows it parses correctly. Each
    candidate is therefore advanced entry by entry until the others fail or converge with it.
    """
    archive.seek(offset)
    window = archive.read(_MAX_ENTRY_SIZE + len(_CENTRAL_DIRECTORY_ENTRY.signature))
    candidates = [
        offset + match.start()
        for match in re.finditer(_CENTRAL_DIRECTORY_ENTRY.signature, window)
    ]
    while len(candidates) > 1:
        if archive.seek(heappop(candidates)) != candidates[0]:
            with suppress(BadZipFile):
                *_, name_len, extra_len, comment_len, _ = _CENTRAL_DIRECTORY_ENTRY.read(
                    archive
                )
                heappush(
                    candidates,
                    min(archive.tell() + name_len + extra_len + comment_len, stop),
                )
    return candidates[0] if candidates else stop


def _find_central_directory(archive: BinaryIO) -> DirectorySplit:
    zip64_trailer_size = _ZIP64_EOCD.size + _ZIP64_EOCD_LOCATOR.size
    tail_offset = max(
        0,
        archive.seek(0, io.SEEK_END)
        - _MAX_COMMENT_SIZE
        - _EOCD.size
        - zip64_trailer_size,
    )
    archive.seek(tail_offset)
    tail = archive.read()
    eocd_pos = tail.rfind(
        _EOCD.signature, 0, len(tail) - _EOCD.size + len(_EOCD.signature)
    )
    if eocd_pos < 0:
        raise BadZipFile("the archive has no directory")
    is_zip64 = eocd_pos >= zip64_trailer_size and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, eocd_pos - _ZIP64_EOCD_LOCATOR.size
    )
    stop = archive.seek(
        tail_offset + eocd_pos - (zip64_trailer_size if is_zip64 else 0)
    )
    size, declared_start = (_ZIP64_EOCD if is_zip64 else _EOCD).read(archive)
    if size + declared_start > stop:
        raise BadZipFile("the archive's beginning is missing")
    return DirectorySplit(stop - size, stop, stop - size - declared_start)


def _resolve_zip64_fields(values: list[int], extra: bytes) -> list[int]:
    """Replace ZIP64 sentinels with the 64-bit values from the entry's extra field."""
    while len(extra) >= 4 and _ZIP64_SENTINEL in values:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
