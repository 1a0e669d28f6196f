"""Tests for WARC reading, writing and recovery. All archives and corruptions are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import PythonException

from repolink.errors import InvalidInput
from repolink.llm import queries, warc, warc_format
from repolink.llm.warc_format import CorruptRange, Record
from tests.llm.rows import LONG_TEXT, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df, collect_row_counts

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_BLOCKS = [
    f"record {number} ".encode() * (number * 40 + 1) for number in range(6)
]


def member(block):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return warc_format.encode_gzip_member(headers, block, level=6)


def plain(block):
    return gzip.decompress(member(block))


def scan(data, max_bytes=1 << 20):
    """Return recovered blocks and corrupt ranges, asserting they cover the archive contiguously."""
    entries = list(warc_format.scan(io.BytesIO(data), max_bytes))
    byte_ranges = dict.fromkeys(
        (entry.offset, entry.offset + entry.length) for entry in entries
    )
    assert list(byte_ranges) == list(
        pairwise([*(start for start, _ in byte_ranges), len(data)])
    )
    assert not data or entries[0].offset == 0
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry[:3] for entry in entries if isinstance(entry, CorruptRange)]


@pytest.mark.parametrize("form", [member, plain])
def test_corruption_loses_only_the_affected_record(form):
    records = list(map(form, RECORD_BLOCKS))
    rng = random.Random(2)
    offsets = [0, *accumulate(map(len, records))]
    for _ in range(300):
        corrupt_idx = rng.randrange(len(records))
        tail_offset = rng.randrange(
            offsets[corrupt_idx + 1] - 12, offsets[corrupt_idx + 1]
        )
        data = bytearray(b"".join(records))
        data[rng.choice([tail_offset, offsets[corrupt_idx] + rng.randrange(3)])] ^= 0x55
        blocks, corrupt_ranges = scan(bytes(data))
        assert blocks == RECORD_BLOCKS[:corrupt_idx] + RECORD_BLOCKS[corrupt_idx + 1 :]
        assert [entry[:2] for entry in corrupt_ranges] == [
            (offsets[corrupt_idx], len(records[corrupt_idx]))
        ]


@pytest.mark.parametrize("form", [member, plain])
def test_recovers_records_after_truncation_at_any_offset(form):
    first, second, third = map(form, RECORD_BLOCKS[:3])
    for truncated_length in range(1, len(second)):
        blocks, corrupt_ranges = scan(first + second[:truncated_length] + third)
        assert blocks == [RECORD_BLOCKS[0], RECORD_BLOCKS[2]]
        assert [entry[:2] for entry in corrupt_ranges] == [
            (len(first), truncated_length)
        ]


@pytest.mark.parametrize("length", range(8180, 8200))
def test_resync_handles_false_record_markers_and_chunk_boundaries(length):
    junk = (b"\x1f\x8b\x08junk WARC/1.1\r\nno fields\r\n").ljust(length + 8, b"?")
    assert scan(junk + plain(b"a") + member(b"b")) == (
        [b"a", b"b"],
        [(0, len(junk), "bad_member")],
    )


@pytest.mark.parametrize(
    ("old", "new", "damage"),
    [
        (b"WARC/1.1", b"WARP/1.1", "no_version_line"),
        (b"WARC-Date", b"WARC-Fate", "bad_header"),
        (b"Length: 5", b"Length: x", "bad_header"),
        (b"Length: 5", b"Length: 50", "bad_length"),
        (b"Length: 5", b"Length: 5000", "cut_off"),
        (b"Length: 5", b"Length: 5000000", "cut_off"),
        (b"hello", b"jello", "bad_digest"),
    ],
)
def test_corrupt_range_reports_failed_check(old, new, damage):
    corrupt_record = plain(b"hello").replace(old, new)
    assert scan(corrupt_record + plain(b"next")) == (
        [b"next"],
        [(0, len(corrupt_record), damage)],
    )


def test_reads_format_variants_from_other_writers():
    digest = hashlib.sha256(b"body").hexdigest().encode()
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n\t<urn:y>\r\nWARC-Date: 2024\r\n"
        b"WARC-Payload-Digest: sha256:%b\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        % digest
    )
    single_member = gzip.compress(record + record.replace(b"body", b"bodo") + record)
    assert scan(single_member) == (
        [b"body"] * 2,
        [(0, len(single_member), "bad_digest")],
    )
    assert scan(plain(plain(b"nested"))) == ([plain(b"nested")], [])
    assert scan(b"") == ([], [])


def test_scans_large_gzip_member_in_bounded_memory():
    records = [plain(bytes([number]) * 300_000) for number in range(200)]
    records[150] = records[150].replace(b"Length: 300000", b"Length: 3000000")
    archive = io.BytesIO(gzip.compress(b"".join(records)) + member(b"a"))
    tracemalloc.start()
    actual = [
        entry[2:] if isinstance(entry, CorruptRange) else entry.block[0]
        for entry in warc_format.scan(archive, 1 << 20)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    corrupt_range = ("bad_length", 150 * len(records[0]), len(records[150]))
    assert (
        actual == [*range(150), corrupt_range, *range(151, 200), ord("a")]
        and peak_bytes < 12 << 20
    )


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("sequel", [[], [b"next"]])
def test_truncated_member_yields_complete_records_exactly_once(level, sequel):
    blocks = [b"record %d" % number for number in range(1000)]
    truncated = gzip.compress(b"".join(map(plain, blocks)), level)[:-20]
    recovered, ((offset, length, _),) = scan(truncated + b"".join(map(member, sequel)))
    assert recovered == blocks[:-1] + sequel
    assert offset + length == len(truncated) and length < len(plain(blocks[-1]))


@pytest.mark.parametrize("form", [member, plain])
def test_oversized_record_is_validated_and_keeps_metadata(form):
    block = bytes(range(256)) * 10_000
    large, small = warc_format.scan(io.BytesIO(form(block) + form(b"a")), 10_000)
    assert (large.block, large.payload_bytes, small.block) == (None, len(block), b"a")
    assert large.payload_sha1 == hashlib.sha1(block).hexdigest()
    corrupt_record = plain(block)[:-5] + b"?\r\n\r\n"
    assert scan(corrupt_record, 10_000) == (
        [],
        [(0, len(corrupt_record), "bad_digest")],
    )


def test_round_trip_matches_reference_on_duplicate_pages(spark, tmp_path):
    bodies = [None, "x" * 999, "é" * 500, "y" * 1000, LONG_TEXT]
    pages = [(page_id, None, bodies[page_id % 5]) for page_id in range(-3, 14)]
    create_df(spark, pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(page[0] for page in pages if page[2] == html)
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id < canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)

    archives = warc.write_archives(
        create_df(spark, pages, PAGES_SCHEMA), f"{tmp_path}/archives"
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_rows(warc.read_archives(archives, max_record_bytes=500), expected, *columns)


def test_round_trip_matches_sql(spark, sample):
    result = queries.warc_round_trip(spark, sample).toArrow()
    assert_matches_sql(result, queries.WARC_ROUND_TRIP_SQL, sample)


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    nested = "\r\n\r\nWARC/1.1\r\n\r\n"
    url = "http://example.org/"
    pages = [
        *[(page_id, url, large) for page_id in (1, 1, 3, 3, None, -2)],
        *[(page_id, url, small) for page_id in (4, 5)],
        (6, None, None),
        (7, "http://example.org/a b\r\nWARC-Type: forged", nested),
        (8, url, LONG_TEXT),
    ]
    pages_df = with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)).coalesce(
        2
    )
    archives = warc.write_archives(pages_df, str(tmp_path / "a b%20"), file_bytes=900)
    assert archives.count() > 2
    records = warc.read_archives(archives)
    canonical_ids = [3, 3, None, None, 3, 3, None, None, None, None, None]
    expected = [
        (
            page_id,
            "revisit" if canonical_id else "response",
            canonical_id,
            payload,
            len(payload),
        )
        + (hashlib.sha1(payload).hexdigest(),)
        for (page_id, _, html), canonical_id in zip(pages, canonical_ids)
        for payload in [(html or "").encode()]
    ]
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert_rows(warc.resolve_revisits(records), expected, *columns)
    escaped_url = "http://example.org/a%20b%0D%0AWARC-Type:%20forged"
    assert set(collect_row_counts(records, "url")) == {
        (url,),
        ("about:blank",),
        (escaped_url,),
    }


def test_salvage_stores_records_and_logs_corrupt_ranges(spark, tmp_path):
    (tmp_path / "in/crawl/1").mkdir(parents=True)
    (tmp_path / "in/crawl/notes").write_text("no archive")
    (tmp_path / "in/crawl/1/_a.warc.gz").write_bytes(
        member(b"a") + b"noise" + member(b"b")
    )
    (tmp_path / "in/b.warc").write_bytes(plain(b"c") + plain(b"d")[:-1])
    (tmp_path / "in/empty.warc").touch()
    archives = warc.list_archives(spark, str(tmp_path / "in"))
    duplicated_archives = archives.union(archives).union(
        create_df(spark, [(None,)], "path string")
    )
    records, corrupt_ranges = warc.salvage_archives(
        duplicated_archives, str(tmp_path / "out")
    )
    assert_rows(records, [(b"a",), (b"b",), (b"c",)], "payload")
    record_size = len(plain(b"c"))
    expected = [
        (len(member(b"a")), 5, "no_version_line"),
        (record_size, record_size - 1, "cut_off"),
    ]
    assert_rows(corrupt_ranges, expected, "offset", "length", "damage")


def test_lists_only_committed_archives(spark, tmp_path):
    pages = create_df(spark, [(1, "u", "text")], PAGES_SCHEMA)
    (tmp_path / "of-a-lost-task.warc.gz").write_bytes(member(b"stale"))
    warc.write_archives(pages, str(tmp_path))
    assert_rows(
        warc.read_archives(warc.list_archives(spark, str(tmp_path))), [(1,)], "page_id"
    )
    with pytest.raises(InvalidInput):
        warc.write_archives(pages, str(tmp_path))


def test_missing_file_raises_instead_of_reporting_corruption(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        warc.read_archives(
            create_df(spark, [(f"file:{tmp_path}/gone",)], "path string")
        ).collect()


def test_empty_input_yields_no_records(spark, tmp_path):
    assert warc.read_archives(
        warc.write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    ).isEmpty()
