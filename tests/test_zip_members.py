"""Tests for the streaming ZIP reader, using archives written by the standard library."""

import io
import struct
import tracemalloc
import zipfile
from zipfile import BadZipFile, ZipFile, ZipInfo

import pytest

from repolink.sources import storage
from repolink.sources.zip_members import (
    split_central_directory,
    list_members,
    open_member,
)
from tests.support import assert_rows

FILES = {"a.c": b"int a;\n" * 500, "empty": b"", "док/.hidden": b"\x00\xffPK\x05\x06"}


def packed(files, method=zipfile.ZIP_DEFLATED, comment=b""):
    with ZipFile(buffer := io.BytesIO(), "w", method) as archive:
        archive.comment = comment
        for name, content in files.items():
            with archive.open(name, "w", force_zip64=True) as member:
                member.write(content)
    return buffer.getvalue()


def extract_members(zip_bytes):
    archive = io.BytesIO(zip_bytes)
    members = list(list_members(archive))
    return {
        name.decode(): open_member(archive, member).read() for name, member in members
    }


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
@pytest.mark.parametrize("is_64", [False, True])
@pytest.mark.parametrize("padding", [b"", b"#" * 0xFFFF], ids=["bare", "padded"])
def test_round_trip_preserves_all_files(monkeypatch, method, is_64, padding):
    if is_64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    assert (
        extract_members(padding + packed(FILES | {"folder/": b""}, method, padding))
        == FILES
    )


def test_empty_archive_has_no_members():
    assert extract_members(packed({})) == {}


def test_corrupt_archive_raises_bad_zip_file():
    zip_bytes = packed(FILES, zipfile.ZIP_STORED)
    # Simulate corruption by overwriting bytes and truncating the archive.
    overwritten = [
        zip_bytes.replace(marker, b"X" * 4, 1)
        for marker in (b"PK\1\2", b"PK\3\4", b"int ")
    ]
    for corrupted in [b"", zip_bytes[:-1], zip_bytes[1:], *overwritten]:
        with pytest.raises(BadZipFile):
            extract_members(corrupted)


def test_memory_is_bounded_for_large_central_directory():
    archive = io.BytesIO(packed({f"src/{i}.c": b"" for i in range(20_000)}))
    tracemalloc.start()
    try:
        assert sum(1 for _ in list_members(archive)) == 20_000
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 500_000


def build_fake_entry(name_length):
    """Build a fake central directory header that claims `name_length` more bytes follow it."""
    return b"PK\1\2" + struct.pack("<24xH16x", name_length)


def build_zip_with_comment(comment, n_members):
    with ZipFile(buffer := io.BytesIO(), "w") as archive:
        for i in range(n_members):
            info = ZipInfo(f"{i:06d}")
            info.comment = comment
            archive.writestr(info, str(i))
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("comment", "n_members", "can_be_cut"),
    [
        (b"", 20_000, True),
        (b"PK\1\2" * 9, 20_000, True),
        (build_fake_entry(0) * 1424, 30, True),
        (build_fake_entry(0xFFFF), 20_000, True),
        (build_fake_entry(46 + 6), 10_000, False),
    ],
    ids=[
        "plain",
        "signatures",
        "joining chains",
        "long jumps",
        "a second chain throughout",
    ],
)
def test_directory_splits_list_each_member_exactly_once(comment, n_members, can_be_cut):
    archive = io.BytesIO(b"foreign bytes" + build_zip_with_comment(comment, n_members))
    parts = [
        list(list_members(archive, split))
        for split in split_central_directory(archive, 50_001)
    ]
    actual = [(name.decode(), member.offset) for part in parts for name, member in part]
    assert actual == [
        (info.filename, info.header_offset) for info in ZipFile(archive).infolist()
    ]
    assert (max(map(len, parts)) < n_members / 2) == can_be_cut


def test_large_central_directory_is_listed_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_DIRECTORY_BYTES_PER_TASK", 1000)
    (archive := tmp_path / "tree.zip").write_bytes(
        build_zip_with_comment(build_fake_entry(0), 12_000)
    )
    expected = [(f"{i:06d}", b"%d" % i) for i in range(12_000)]
    assert_rows(storage.scan_folder(spark, str(archive)), expected)
    listing_df = storage.list_folder(spark, str(archive)).selectExpr(
        "input_file_name() task"
    )
    assert (
        max(n_files for _, n_files in listing_df.groupBy("task").count().collect())
        < 6000
    )
