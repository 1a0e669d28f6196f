"""Tests that splitting a large archive across tasks gives the same result as a sequential scan."""

import gzip
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from repolink.llm import warc, warc_format
from tests.support import assert_rows, collect_row_counts

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}


def member(block):
    """Encode an uncompressed gzip member, so nested records still look like record starts."""
    return warc_format.encode_gzip_member(WARC_HEADERS, block, level=0)


def plain(block):
    return gzip.decompress(member(block))


def wrappings(inner):
    concatenated = st.lists(inner, min_size=1, max_size=3).map(b"".join)
    truncated = inner.flatmap(
        lambda data: st.integers(0, len(data)).map(lambda size: data[:size])
    )
    return (
        concatenated.map(member)
        | concatenated.map(plain)
        | concatenated.map(gzip.compress)
        | truncated
    )


# Synthetic data: valid records, random bytes, truncated records and archives nested in records.
BLOCK_STRATEGY = st.binary(max_size=20)
FRAGMENT_STRATEGY = st.recursive(
    BLOCK_STRATEGY.map(member) | BLOCK_STRATEGY.map(plain) | BLOCK_STRATEGY,
    wrappings,
    max_leaves=6,
)


@settings(deadline=None, max_examples=200)
@given(st.lists(FRAGMENT_STRATEGY, max_size=8).map(b"".join), st.integers(20, 900))
def test_consecutive_splits_match_sequential_scan(archive, part_bytes):
    file = io.BytesIO(archive)
    split_indices = range(len(archive) // part_bytes + 1)
    end_by_start = dict(
        filter(
            None,
            (
                warc_format.find_split_range(file, 99, n, part_bytes)
                for n in split_indices
            ),
        )
    )
    entries, start = [], 0
    while start < len(archive):
        entries += warc_format.scan(file, 99, (start, end_by_start[start]))
        start = end_by_start[start]
    assert entries == list(warc_format.scan(file, 99))


def test_large_archive_is_read_in_parallel_without_spurious_records(spark, tmp_path):
    pages = [member(b"page %d" % number) for number in range(30)]
    nested = plain(b"".join(member(b"only a payload") for _ in range(20)))
    # Inject synthetic corruption: a truncated record followed by zero bytes.
    large_archive = b"".join(
        [*pages[:10], nested, pages[10][:-30], bytes(2500), *pages[11:]]
    )
    (tmp_path / "large.warc").write_bytes(large_archive)
    (tmp_path / "small.warc").write_bytes(pages[0])
    archives = warc.list_archives(spark, str(tmp_path))
    columns = ("path", "offset", "length")

    expected = collect_row_counts(
        warc.read_archives(archives), *columns, "damage", "payload"
    )
    split_records = warc.read_archives(archives, part_bytes=1000)
    split_records = split_records.withColumn("task", spark_partition_id()).toArrow()
    assert_rows(split_records, expected, *columns, "damage", "payload")
    assert (
        len(expected) == 32
        and max(collect_row_counts(split_records, "task").values()) < 12
    )
