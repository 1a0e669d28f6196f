"""Encode and parse WARC records (ISO 28500), with a scanner that recovers from corruption.

An archive is a sequence of records, each either uncompressed or inside a gzip member. When one
fails validation, the scanner resynchronizes at the next member or version line that passes every
check. Every byte of the archive therefore belongs to either a record or a corrupt range. Members
and records may be of any size.
"""

import base64
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from functools import cache
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_BYTES = len(b"WARC/0.18\r\n")
_HEADER_TERMINATOR = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20


class Record(NamedTuple):
    """A valid WARC record. Header field names are lowercased.

    Inside a gzip member, ``offset`` and ``length`` describe the member, while ``inner_offset`` and
    ``inner_length`` locate the record in the decompressed bytes. ``block`` is None if it exceeds
    the size limit. The payload is the last ``payload_bytes`` bytes of the block.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes | None
    http_header: bytes
    payload_bytes: int
    payload_sha1: str
    inner_offset: int | None = None
    inner_length: int | None = None


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and its first failed check. Offsets follow ``Record``."""

    offset: int
    length: int
    damage: str
    inner_offset: int | None = None
    inner_length: int | None = None


class Digest(NamedTuple):
    """A parsed digest field. ``value`` is empty if it can't be decoded."""

    algorithm: str
    value: bytes


class _CorruptDataError(Exception):
    pass


def format_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(field: str) -> Digest | None:
    """Parse a hex or base32 digest field. Return None if the algorithm is unknown."""
    algorithm, _, value = field.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    try:
        if "=" not in value and len(value) == 2 * hashlib.new(algorithm).digest_size:
            return Digest(algorithm, bytes.fromhex(value))
        return Digest(
            algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
        )
    except ValueError:
        return Digest(algorithm, b"")


def encode_gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding its length and digest and omitting None fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, level, _GZIP_WBITS
    )


def scan(
    file: BinaryIO, max_bytes: int, byte_range: tuple[int, int] | None = None
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of an archive, or of a byte range within it, in order.

    Blocks larger than ``max_bytes`` are not kept in memory.
    """
    size = file.seek(0, io.SEEK_END)
    return _scan_records(file, size, max_bytes, byte_range or (0, size), members=True)


def find_split_range(
    file: BinaryIO, max_bytes: int, part_index: int, part_bytes: int
) -> tuple[int, int] | None:
    """Return the (start, stop) of the split that one part of an archive can scan independently.

    The split runs from the first valid member or record that begins in the part, if any, until the
    scan reaches the first one of a later part. The start may be a false positive inside another
    record, but the contiguous splits from offset 0 give exactly the same result as a full scan.
    """
    size = file.seek(0, io.SEEK_END)

    def iter_valid_starts(offset: int, end: int) -> Iterator[int]:
        while offset < end:
            try:
                _, stop, _ = _read_at(file, offset, size, max_bytes, members=True)
                yield offset
            except _CorruptDataError:
                stop = _find_next_start(file, offset + 1, end)
            offset = stop

    @cache
    def find_first_start(index: int) -> int | None:
        return next(
            iter_valid_starts(index * part_bytes, min((index + 1) * part_bytes, size)),
            None,
        )

    if (start := find_first_start(part_index) if part_index else 0) is None:
        return None
    later_starts = (
        offset
        for offset in iter_valid_starts(start, size)
        if offset // part_bytes > part_index
    )
    sync_points = (
        offset
        for offset in later_starts
        if offset == find_first_start(offset // part_bytes)
    )
    return start, next(sync_points, size)


def _scan_records(
    file: BinaryIO,
    size: int,
    max_bytes: int,
    byte_range: tuple[int, int],
    members: bool,
) -> Iterator[Record | CorruptRange]:
    (offset, end), corrupt_range = byte_range, None
    while offset < end:
        try:
            entries, stop, corruption = _read_at(file, offset, size, max_bytes, members)
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_start(file, offset + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset = stop
        corrupt_range = corruption and CorruptRange(stop, 0, corruption)
    if corrupt_range:
        yield corrupt_range._replace(length=end - corrupt_range.offset)


def _read_at(
    file: BinaryIO, offset: int, size: int, max_bytes: int, members: bool
) -> tuple[Iterator[Record | CorruptRange], int, str | None]:
    """Read the gzip member or uncompressed record at ``offset``; see ``_read_member``."""
    file.seek(offset)
    if members and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        return _read_member(file, offset, max_bytes)
    record = _read_record(file, offset, size, max_bytes)
    return iter([record]), offset + record.length, None


def _find_next_start(file: BinaryIO, offset: int, size: int) -> int:
    for chunk_offset in range(offset, size, _CHUNK_BYTES):
        file.seek(chunk_offset)
        if match := _START_PATTERN.search(file.read(_CHUNK_BYTES + _MAX_START_BYTES)):
            return chunk_offset + match.start()
    return size


class _GzipMemberReader(io.RawIOBase):
    """A seekable stream of a gzip member's decompressed bytes, up to its end or first corruption.

    ``damage`` holds the corruption type, if any. Seeking backwards decompresses again from a
    checkpoint saved while reading.
    """

    def __init__(self, archive: BinaryIO, offset: int):
        self.damage, self.consumed_to = None, offset
        self._archive = archive
        self._position = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._start = offset
        self._saved = deque(maxlen=256)

    def readable(self) -> bool:
        return True

    seekable = readable

    def readinto(self, buffer: memoryview) -> int:
        data = self.inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def tell(self) -> int:
        return self._position

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        if position < self._position:
            while self._saved and self._saved[-1][0] > position:
                self._saved.pop()
            state = (
                self._saved[-1]
                if self._saved
                else (0, self._start, zlib.decompressobj(_GZIP_WBITS))
            )
            self._position, self.consumed_to, self._inflater = (
                *state[:2],
                state[2].copy(),
            )
        while self._position < position and self.inflate(position - self._position):
            pass
        return self._position

    def inflate(self, limit: int = _BUFFER_BYTES) -> bytes:
        """Decompress up to ``limit`` bytes. At the end, check the CRC and length and return b""."""
        if self._position >= (self._saved[-1][0] if self._saved else 0) + _BUFFER_BYTES:
            self._saved.append(
                (self._position, self.consumed_to, self._inflater.copy())
            )
        data, read_size = b"", _CHUNK_BYTES
        while not data and not self._inflater.eof:
            self._archive.seek(self.consumed_to)
            if not (chunk := self._archive.read(read_size)):
                self.damage = "cut_off" if read_size else "bad_member"
                break
            inflater = self._inflater.copy()
            try:
                data = inflater.decompress(chunk, min(limit, _BUFFER_BYTES))
            except zlib.error:
                # zlib discards the whole chunk's output on error, so bisect to find the bad byte.
                read_size = len(chunk) // 2
                continue
            unread = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            self._inflater, self.consumed_to = inflater, self.consumed_to + len(
                chunk
            ) - len(unread)
        self._position += len(data)
        return data


def _read_member(
    file: BinaryIO, offset: int, max_bytes: int
) -> tuple[Iterator[Record | CorruptRange], int, str | None]:
    """Return a gzip member's entries, the end of its usable bytes, and any corruption after it."""
    member, content = _GzipMemberReader(file, offset), io.BytesIO()
    for data in iter(member.inflate, b""):
        if member.tell() <= _BUFFER_BYTES:
            content.write(data)
    size, stop, corruption = member.tell(), member.consumed_to, member.damage
    if size > _BUFFER_BYTES:
        content = io.BufferedReader(_GzipMemberReader(file, offset), _BUFFER_BYTES)
    if corruption:
        if not (size := _find_recoverable_size(content, size, max_bytes, corruption)):
            raise _CorruptDataError(corruption)
        member.seek(size)
        stop = member.consumed_to
    entries = (
        entry._replace(
            offset=offset,
            length=stop - offset,
            inner_offset=entry[0],
            inner_length=entry[1],
        )
        for entry in _scan_records(content, size, max_bytes, (0, size), members=False)
    )
    return entries, stop, corruption


def _find_recoverable_size(
    content: BinaryIO, size: int, max_bytes: int, corruption: str
) -> int:
    """Return the length of the prefix of a corrupt member that consists of valid records.

    Each record must be followed by the start of another. Unless the member is only truncated, any
    of its bytes may be corrupt, so each record must also have a digest.
    """
    valid_size = 0
    while True:
        try:
            record = _read_record(content, valid_size, size, max_bytes)
        except _CorruptDataError:
            return valid_size
        next_bytes = content.read(len(b"WARC/"))
        is_trusted = corruption == "cut_off" or _get_declared_digest(record.fields)
        if not (is_trusted and next_bytes and b"WARC/".startswith(next_bytes)):
            return valid_size
        valid_size += record.length


def _read_record(file: BinaryIO, offset: int, size: int, max_bytes: int) -> Record:
    file.seek(offset)
    if not _VERSION_LINE.fullmatch(file.readline(_MAX_START_BYTES)):
        raise _CorruptDataError("no_version_line")
    fields = _read_fields(file, max(max_bytes, _BUFFER_BYTES))
    length = int(fields["content-length"])
    if file.tell() + length + len(_HEADER_TERMINATOR) > size:
        raise _CorruptDataError("cut_off")

    head = file.read(length if length <= max_bytes else min(length, _BUFFER_BYTES))
    http_header, payload = _split_block(fields, head)
    declared = _get_declared_digest(fields)
    payload_hasher = hashlib.sha1(payload)
    digest_input = head if "warc-block-digest" in fields else payload
    hashers = (
        [payload_hasher, hashlib.new(declared.algorithm, digest_input)]
        if declared
        else [payload_hasher]
    )
    for bytes_read in range(len(head), length, _BUFFER_BYTES):
        chunk = file.read(min(length - bytes_read, _BUFFER_BYTES))
        for hasher in hashers:
            hasher.update(chunk)
    if file.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
        raise _CorruptDataError("bad_length")
    if declared and hashers[-1].digest() != declared.value:
        raise _CorruptDataError("bad_digest")
    block = head if length <= max_bytes else None
    payload_bytes = length - len(head) + len(payload)
    contents = fields, block, http_header, payload_bytes, payload_hasher.hexdigest()
    return Record(offset, file.tell() - offset, *contents)


def _split_block(fields: dict[str, str], block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header (empty for non-HTTP content) and its payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return b"", block
    header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return header, b"".join(payload)


def _read_fields(file: BinaryIO, max_bytes: int) -> dict[str, str]:
    fields, name = {}, None
    while (line := file.readline(max_bytes)) != b"\r\n":
        text = line.decode(errors="replace")
        max_bytes = max_bytes - len(line)
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip(" \t\r\n")
            continue
        match = re.fullmatch(r"([!-9;-~]+):(.*)\r\n", text)
        # A truncated header runs into the next one, which shows up as duplicate mandatory fields.
        if (
            not match
            or (name := match[1].lower()) in _MANDATORY_FIELDS
            and name in fields
        ):
            raise _CorruptDataError("bad_header")
        fields[name] = match[2].strip(" \t")
    if _MANDATORY_FIELDS - {*fields} or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptDataError("bad_header")
    return fields


def _get_declared_digest(fields: dict[str, str]) -> Digest | None:
    """Return the block digest, or else the payload digest if the record has the full payload."""
    if "warc-block-digest" in fields:
        return parse_digest(fields["warc-block-digest"])
    if fields["warc-type"] == "revisit" or {"warc-truncated", "warc-segment-number"} & {
        *fields
    }:
        return None
    return parse_digest(fields.get("warc-payload-digest", ""))
