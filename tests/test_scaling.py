"""Tests that physical plans scale to large and skewed inputs."""

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, when

from repolink.catalog import all_queries
from repolink.operators import closure
from repolink.plans.work_trees import prepare_work_trees
from repolink.scaling import (
    anti_join,
    prefilter,
    salted_join,
    side_by_side,
    skew_join,
    with_match_flag,
)
from repolink.settings import STANDARD_DOCS
from tests.support import assert_rows, collect_row_counts, spark_settings

# Spark's broadcast and skew join thresholds, scaled down to the size of the test data.
SMALL_CLUSTER_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan_of(spark, data_dir):
    settings = SMALL_CLUSTER_CONFIG | {"spark.sql.maxMetadataStringLength": "1000"}
    with spark_settings(spark, settings):
        yield lambda name: get_executed_plan(
            all_queries()[name](spark, str(data_dir / "sf0.001"))
        )


@pytest.mark.parametrize(
    ("join", "is_split"),
    [
        (lambda left_df, right_df: left_df.join(right_df, "key"), False),
        (lambda left_df, right_df: skew_join(left_df, right_df, "key"), True),
        (lambda left_df, right_df: anti_join(left_df, right_df, "key"), True),
        (
            lambda left_df, right_df: with_match_flag(
                left_df, right_df, "key", "found"
            ),
            True,
        ),
    ],
    ids=["plain", "skew_join", "anti_join", "with_match_flag"],
)
def test_skewed_partition_is_split_when_joining_an_aggregate(spark, join, is_split):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with spark_settings(spark, SMALL_CLUSTER_CONFIG):
        joined_df = join(skewed_df, skewed_df.groupBy("key").count())
        result_df = joined_df.groupBy("key").agg(F.max(struct(*joined_df.columns)))
        result_df.toArrow()
    assert ("skew=true" in get_executed_plan(result_df)) == is_split


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="differ"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_salted_join_distributes_hot_key_across_tasks(spark):
    left_df = spark.range(600).selectExpr(
        "if(id < 400, 0, nullif(id, 599)) AS key", "id AS a"
    )
    right_df = spark.range(500).selectExpr("if(id < 50, 0, id) AS key", "id AS b")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(left_df, right_df, "key", share=10)
        result = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert_rows(
        result, collect_row_counts(left_df.join(right_df, "key")), "key", "a", "b"
    )
    assert max(collect_row_counts(result, "task").values()) < result.num_rows / 3


def measure_task_skew(df):
    """Return the fraction of rows in the largest partition and the total row count."""
    partition_counts_df = df.groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    return max_rows / total_rows, total_rows


@pytest.mark.parametrize("sizes", [(1000, 20_000), (20_000, 1000)])
def test_salted_join_splits_hot_key_whichever_side_is_larger(spark, sizes):
    left_df, right_df = (
        spark.range(size, numPartitions=1).selectExpr("0 AS key", f"id AS id_{size}")
        for size in sizes
    )
    max_fraction, total_rows = measure_task_skew(salted_join(left_df, right_df, "key"))
    assert max_fraction < 1 / 3 and total_rows == 20_000_000


def test_shortest_paths_distributes_hub_node_across_tasks(spark):
    edges_df = spark.range(1, 2001).selectExpr(
        "if(id % 2 = 0, id, 0) AS source", "if(id % 2 = 0, 0, id) AS target"
    )
    joined_dfs = []

    def salted_join_spy(*args):
        joined_dfs.append(salted_join(*args))
        return joined_dfs[-1]

    with patch.object(closure, "salted_join", salted_join_spy):
        assert closure.shortest_paths(edges_df).count() == 1_002_000
    assert measure_task_skew(joined_dfs[0])[0] < 1 / 3


def test_shared_tree_fans_out_across_tasks_with_readme_only_on_front_pages(spark):
    tree_key_exprs = "'r' AS root_url", "'1' AS tag"
    orders_df = spark.range(1000, numPartitions=1).selectExpr(
        "string(id) AS identifier",
        *tree_key_exprs,
        "'doxygen' AS generator",
        "'' AS title",
        "'' AS footer",
    )
    files_df = spark.range(2000, numPartitions=1).selectExpr(
        *tree_key_exprs,
        "if(id = 0, 'tool', 'checkout') AS origin",
        "CASE id WHEN 0 THEN 'html/index.html' WHEN 1 THEN 'README' ELSE string(id) END AS path",
        "binary(string(id)) AS content",
    )
    trees_df = prepare_work_trees(orders_df, files_df, STANDARD_DOCS)
    max_fraction, total_rows = measure_task_skew(trees_df.select("identifier"))
    assert max_fraction < 1 / 3 and total_rows == 2_001_000
    other_files_plan, front_pages_plan = re.split(
        r"\n {3,6}:- ", get_executed_plan(trees_df)
    )[1:3]
    assert "readme#" in front_pages_plan and "readme#" not in other_files_plan


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    row_counts = collect_row_counts(
        prefilter(spark.range(100_000), spark.range(1000), "id")
    )
    assert {(key,) for key in range(1000)} <= row_counts.keys() and len(
        row_counts
    ) < 1100


@pytest.mark.parametrize(
    "name",
    [
        "broken_links",
        "mislinked_links",
        "blocked_candidates",
        "build_orders",
        "select_source_files",
        "overlay_settings",
        "splice_readmes",
        "dead_doc_links",
    ],
)
def test_checks_and_edits_use_equi_joins_without_python_udfs(plan_of, name):
    assert not re.findall(
        "Cartesian|NestedLoop|Broadcast|Python|SinglePartition", plan_of(name)
    )


def test_latest_release_uses_partial_aggregation_and_single_shuffle(plan_of):
    plan = plan_of("latest_release")
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan
    assert "ReadSchema: struct<root_url:string,tag:string>" in plan


def test_single_file_edit_pushes_down_path_filter_without_shuffle(plan_of):
    plan = plan_of("patch_stylesheets")
    assert "Exchange" not in plan and "EqualTo(path,html/doxygen.css)" in plan


def test_build_orders_prunes_content_column(plan_of):
    (scan,) = [
        line for line in plan_of("build_orders").splitlines() if "repo_files" in line
    ]
    assert "content" not in scan


def test_concurrent_steps_preserve_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("night", "monday")
    try:
        steps = [lambda: sc.getLocalProperty("night"), spark.range(3).count]
        assert side_by_side(spark, steps) == ["monday", 3]
    finally:
        sc.setLocalProperty("night", None)


def test_salted_join_with_known_output_size_bounds_rows_per_task(spark):
    n_rows = 400 * spark.sparkContext.defaultParallelism
    key = when(col("id") < n_rows // 2, 0).otherwise(col("id")).alias("key")
    left_df = spark.range(n_rows).select(key, "id")
    right_df = spark.range(n_rows).toDF("key")
    joined_df = salted_join(left_df, right_df, "key", share=100, n_pairs=n_rows)
    rows = joined_df.select("id", spark_partition_id().alias("task")).collect()
    assert sorted(row.id for row in rows) == list(range(n_rows))
    assert max(Counter(row.task for row in rows).values()) <= 600
