import zlib
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from repolink.errors import InvalidSetting
from repolink.llm import best_fit, queries, sharding
from tests.llm.rows import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows, collect_row_counts, spark_settings

SIZES_STRATEGY = st.lists(st.integers(1, 60), max_size=150)


def reference_best_fit(sizes, capacity):
    """Return each item's bin, largest item first, using brute-force best-fit decreasing."""
    free_space, bins = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(capacity)
        bins.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[bins[-1]] -= size
    return bins


def build_size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


@given(SIZES_STRATEGY, st.integers(1, 130))
@settings(max_examples=300, deadline=None)
def test_pack_matches_reference_best_fit(sizes, capacity):
    runs = best_fit.pack(build_size_histogram(sizes), capacity)
    bins = [run.bin for run in runs for _ in range(run.first, run.stop)]
    assert bins == reference_best_fit(sizes, capacity)


def reference_balanced_loads(sizes, n_bins):
    loads = [0] * n_bins
    target_load = best_fit.compute_target_load(build_size_histogram(sizes), n_bins)
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in loads if load + size <= target_load]
        loads[loads.index(max(candidates, default=min(loads)))] += size
    return loads


@given(SIZES_STRATEGY, st.integers(1, 20))
@example([100] * 17, 16)
@example([100] * 33, 16)
@example([100] * 100, 16)
@settings(max_examples=500, deadline=None)
def test_pack_evenly_uses_all_bins_and_balances_loads_within_one_item(sizes, n_bins):
    loads = [0] * n_bins
    sorted_sizes = sorted(sizes, reverse=True)
    for run in best_fit.pack_evenly(build_size_histogram(sizes), n_bins):
        loads[run.bin] += sum(sorted_sizes[run.first : run.stop])
    assert loads == reference_balanced_loads(sizes, n_bins)
    assert loads.count(0) == max(0, n_bins - len(sizes))
    assert max(loads) - min(loads) <= max(sizes, default=0)


def test_oversized_item_does_not_skew_other_bins():
    runs = best_fit.pack_evenly([(10_000, 1), (1, 300)], 4)
    assert runs == [(0, 1, 0), (1, 101, 1), (101, 201, 2), (201, 301, 3)]


def test_equal_size_documents_are_spread_across_all_shards(spark):
    docs = documents(spark, [(doc_id, f"{doc_id:099d}") for doc_id in range(33)])
    counts = collect_row_counts(sharding.assign_shards(docs, n_shards=16), "shard")
    assert sorted(counts.values()) == [2] * 15 + [3]


def test_tree_stays_shallow_when_bins_are_inserted_in_sorted_order():
    histogram = [(size, 1) for size in range(19_999, 0, -1) if size != 10_000]
    assert max(run.bin for run in best_fit.pack(histogram, 20_000)) == 9998


def test_query_returns_sixteen_balanced_shards_with_contiguous_slots(
    spark, sample, texts
):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = queries.balanced_shards(spark, sample).toPandas()
    encoded = rows.doc_id.map(texts).str.encode("utf-8")
    assert sorted(rows.doc_id) == list(texts)
    assert rows["size"].equals(encoded.map(len) + 1)
    assert rows.text_crc32.equals(encoded.map(zlib.crc32))
    assert (rows.groupby(encoded).shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )

    loads = reference_balanced_loads(rows.groupby(encoded)["size"].sum().tolist(), 16)
    assert rows.groupby("shard")["size"].sum().tolist() == loads
    assert max(loads) < 1.02 * min(loads)


def test_edge_case_documents_are_written_to_their_assigned_shards(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    output_dir = str(tmp_path / "shards")
    assignments = sharding.assign_shards(docs, capacity=90).toArrow()
    expected = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(assignments, expected, "doc_id", "size")
    assert set(assignments["shard"].to_pylist()) == {0, 1, 2, 3}
    loads = assignments.to_pandas().groupby("shard")["size"].agg(["sum", "count"])
    assert loads["count"][0] == 1 and (loads["sum"][1:] <= 90).all()

    sharding.write_shards(docs, output_dir, capacity=90)
    written_df = spark.read.parquet(output_dir)
    assert set(written_df.columns) == set(docs.columns)
    assert_rows(
        written_df,
        collect_row_counts(assignments, "doc_id", "shard"),
        "doc_id",
        "shard",
    )


def test_supports_custom_group_column(spark):
    docs = documents(
        spark, [(1, "aaa", "x"), (2, "bb", "x"), (3, "c", None), (4, "", None)]
    )
    assignments = sharding.assign_shards(docs, n_shards=4, group="lang")
    assert_rows(
        assignments,
        [(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1)],
        "doc_id",
        "shard",
        "slot",
    )


def test_empty_input(spark):
    assert sharding.assign_shards(documents(spark, []), n_shards=16).isEmpty()


def test_capacity_and_n_shards_are_mutually_exclusive(spark):
    with pytest.raises(InvalidSetting):
        sharding.assign_shards(documents(spark, []), capacity=10, n_shards=2)
