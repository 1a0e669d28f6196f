"""Tests for version ordering against a pure-Python reference comparator."""

import re
from functools import cmp_to_key
from itertools import zip_longest
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from repolink.functions.versions import version_sort_key
from repolink.operators.releases import latest_release, rank_versions
from tests.support import assert_rows, create_df, collect_row_counts, spark_settings

VERSION_FRAGMENTS = [
    *"0019.-~+_#|!:; \n",
    "a",
    "Z",
    "rc",
    ".tar",
    ".~",
    "é",
    "я",
    "😀",
    "３",
    "\0",
    "0" * 30,
]


def compare_runs(left: str, right: str) -> int:
    def get_sort_weight(byte: int | None) -> int:
        if byte is None:
            return 0
        return (
            -1 if byte == ord("~") else byte if bytes([byte]).isalpha() else byte + 256
        )

    runs = [
        re.findall(rb"([^0-9]*)([0-9]*)", version.encode()) for version in (left, right)
    ]
    for (text, digits), (other_text, other_digits) in zip_longest(
        *runs, fillvalue=(b"", b"")
    ):
        for byte, other_byte in zip_longest(text, other_text):
            if difference := get_sort_weight(byte) - get_sort_weight(other_byte):
                return difference
        if difference := int(digits or 0) - int(other_digits or 0):
            return difference
    return 0


def compare_versions(left: str, right: str) -> int:
    stems = [
        re.sub(r"(\.[A-Za-z~][A-Za-z0-9~]*)+\Z", "", version)
        for version in (left, right)
    ]
    bytewise_cmp = (left.encode() > right.encode()) - (left.encode() < right.encode())
    return compare_runs(*stems) or compare_runs(left, right) or bytewise_cmp


def test_latest_release_on_known_cases(spark):
    cases = [
        (["1.9.0", "1.10.0", "tip"], "1.10.0"),
        (["9.0.0", "v1.0.0"], "v1.0.0"),
        (["2.0.0", "2.0.0-rc2", "2.0.0-rc10"], "2.0.0-rc10"),
        (["2.0.0", "2.0.0~rc1"], "2.0.0"),
        (["1.2.3", "1.2.3.4", "1.2.3.final"], "1.2.3.4"),
        (["1.01.0", "1.1.0"], "1.1.0"),
        (["1.0." + "9" * 40, "1.0.1" + "0" * 40], "1.0.1" + "0" * 40),
        (["1.0.0", "1.0.0" + ".a" * 20_000], "1.0.0" + ".a" * 20_000),
        (["1.2", "V1.2.3", "release-1.2.3", "x\n1.2.3", "1.2.３"], None),
    ]
    rows = [(str(n), tag) for n, (tags, _) in enumerate(cases) for tag in tags]
    expected = [(str(n), latest) for n, (_, latest) in enumerate(cases) if latest]
    assert_rows(latest_release(create_df(spark, rows, "repo_tags")), expected)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.sets(
        st.lists(st.sampled_from(VERSION_FRAGMENTS), max_size=8).map("".join),
        min_size=20,
    )
)
def test_sort_key_matches_reference_comparator(spark, suffixes):
    prefixes = ["0.0.0", "v0.0.0", "1.9.1", "1.10.1", "01.10.", "10.0.0", "v1.0.0"]
    tags = {
        f"{prefix}{digit}{suffix}"
        for prefix in prefixes
        for digit in "01"
        for suffix in suffixes
    }
    tags_df = create_df(spark, [(tag,) for tag in tags], "tag string")
    sorted_rows = sorted(
        collect_row_counts(
            tags_df.select(version_sort_key(col("tag")).cast("binary"), "tag")
        )
    )
    assert [tag for _, tag in sorted_rows] == sorted(
        tags, key=cmp_to_key(compare_versions)
    )


def test_ranks_are_contiguous_across_partitions_of_skewed_repository(spark):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot"] * 9 + ["", "a", "z"]),
            rng.choice(["1.2.3", "v1.2.3", "1.02.3"])
            + "".join(rng.choices(VERSION_FRAGMENTS, k=n % 5)),
        )
        for n in range(5000)
    ]
    expected = [
        (root_url, tag, rank)
        for root_url in ("hot", "", "a", "z")
        for rank, tag in enumerate(
            sorted(
                {t for r, t in rows if r == root_url}, key=cmp_to_key(compare_versions)
            )[::-1],
            1,
        )
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(rank_versions(create_df(spark, rows, "repo_tags")), expected)
