import math
import random

import pytest
from pyspark.errors import PythonException

from repolink.llm import queries, search
from tests.llm.rows import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df, spark_settings


def create_vectors_df(spark, rows, element_type="bigint"):
    return with_conflicting_columns(
        create_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def reference_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        neg_scores = [
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "peak", [1, 10**4, 10**9], ids=["ties", "over_float", "over_double"]
)
def test_tiled_search_with_multilevel_merge_matches_brute_force(spark, peak):
    rng = random.Random(peak)
    rows = [
        (vec_id, [rng.randint(-peak, peak) for _ in range(4)])
        for vec_id in range(-20, 130)
    ]
    options = {"block_values": 50, "batch_values": 500, "fan_in": 2}
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        top_k_df = search.search_top_k(
            create_vectors_df(spark, rows[::3]),
            create_vectors_df(spark, rows),
            k=7,
            **options,
        )
    assert_rows(top_k_df, reference_top_k(rows[::3], rows, 7))


def test_query_matches_reference_sql(spark, sample):
    result = queries.nearest_vectors(spark, sample).toArrow()
    assert_matches_sql(result, queries.NEAREST_VECTORS_SQL, sample)


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [1.0, 1.0]),
        (4, [-1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows, "float")
    top_k_df = search.search_top_k(
        vectors_df.filter("vec_id = 1 OR vec_id > 4"), vectors_df, k=10
    )
    assert_rows(
        top_k_df, [(1, 1, 4, 3.0), (1, 2, 2, 0.5), (1, 3, 3, 0.0), (1, 4, 4, -1.0)]
    )


def test_query_quantizes_with_floor(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        (vec_id, [rng.randint(-999, 999) / 512 for _ in range(3)])
        for vec_id in range(-20, 41)
    ]
    create_vectors_df(spark, rows, "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = [(vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows]
    assert_rows(
        queries.nearest_vectors(spark, str(tmp_path)),
        reference_top_k(rows[::20], rows, 20),
    )


def test_bigint_overflow_raises_only_for_top_k_scores(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**62]), (2, [-(2**63)]), (3, [1])])
    assert_rows(
        search.search_top_k(vectors_df.filter("vec_id = 1"), vectors_df, k=1),
        [(1, 1, 3, 2**62)],
    )
    with pytest.raises(PythonException, match="too large for a bigint"):
        search.search_top_k(
            vectors_df.filter("vec_id = 1"), vectors_df, k=1, skip_own_id=False
        )


def test_returns_no_rows_for_empty_input_or_self_match_only(spark):
    single_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    for query_df, candidate_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert search.search_top_k(query_df, candidate_df, k=3).isEmpty()
