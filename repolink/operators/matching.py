"""Maximum bipartite matching, which gives the maximum number of links possible for each name.

Projects are matched to pools. Each claim is an edge, and a pool's capacity is its number of paths.
A matching is maximum when no augmenting path exists, that is, when no unmatched project can be
matched by reassigning matched ones to other pools.

A name with too many claims for one task is first reduced by applying forced matches, which usually
removes most of its claims. If it is still too large, it is solved with distributed joins.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    to_json,
    xxhash64,
)

from repolink.scaling import (
    TASK_ROWS,
    anti_join,
    materialize,
    materialize_counted,
    semi_join,
    skew_join,
    union_all,
    with_match_flag,
    with_position,
)

# Keep applying forced matches while each round leaves at most this fraction of the claims.
_SHRINK_RATIO_THRESHOLD = 0.95


def compute_max_matching_sizes(
    claims: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute the exact maximum matching size, ``n_possible``, for each ``name``.

    Args:
        claims: One row per name, pool and project_id, with the pool's ``n_paths``.
        task_rows: The maximum number of claims per name to solve in a single task.
    """
    pool_key = to_json(array("name", "pool")).alias("pool")
    claims = claims.select("name", pool_key, "project_id", "n_paths")
    partial_counts, n_remaining = [], math.inf
    while True:
        claims = materialize(claims, "seats")
        name_stats = claims.groupBy("name").agg(
            count("*").alias("size"),
            least(count("*"), F.max("n_paths")).alias("n_possible"),
            (F.min("pool") == F.max("pool")).alias("one_pool"),
        )
        multi_pool_names = name_stats.filter(~col("one_pool"))
        small_names = multi_pool_names.filter(col("size") <= task_rows)
        large_names = multi_pool_names.filter(col("size") > task_rows)
        partial_counts += [
            name_stats.filter("one_pool"),
            _match_in_tasks(semi_join(claims, small_names, "name")),
        ]

        n_previous = n_remaining
        n_remaining = large_names.agg(F.sum("size")).first()[0]
        if not n_remaining:
            break
        claims = materialize(semi_join(claims, large_names, "name"), "seats")
        if n_remaining > _SHRINK_RATIO_THRESHOLD * n_previous:
            partial_counts.append(_match_across_tasks(claims))
            break
        forced_counts, claims = _apply_forced_matches(claims)
        partial_counts.append(forced_counts)
    return (
        union_all(partial_counts)
        .groupBy("name")
        .agg(F.sum("n_possible").alias("n_possible"))
    )


def _apply_forced_matches(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply matches that preserve optimality; return their counts by name and the remaining claims.

    A project can be matched to a pool that has capacity for all its claims, and a project with a
    single pool can be matched to it while capacity remains (Karp and Sipser, 1981).
    """
    has_capacity = (count("*") <= F.max("n_paths")).alias("has_room")
    uncontended_pools = claims.groupBy("pool").agg(has_capacity).filter("has_room")
    projects = (
        with_match_flag(claims, uncontended_pools, "pool", "is_safe")
        .groupBy("name", "project_id")
        .agg(
            count("*").alias("n_claims"),
            *[F.max(column).alias(column) for column in ("is_safe", "pool", "n_paths")],
        )
    )
    resolved = materialize(
        projects.filter(col("is_safe") | (col("n_claims") == 1)), "decided"
    )
    used_capacity = (
        resolved.filter(~col("is_safe"))
        .groupBy("name", "pool")
        .agg(least(count("*"), F.max("n_paths")).alias("n_possible"))
    )
    unresolved = skew_join(claims, resolved, "project_id", "left_anti")
    remaining = skew_join(
        unresolved, used_capacity.drop("name"), "pool", "left"
    ).withColumn("n_paths", col("n_paths") - coalesce("n_possible", lit(0)))
    match_counts = union_all(
        [used_capacity, resolved.filter("is_safe").withColumn("n_possible", lit(1))]
    )
    return match_counts, remaining.filter(col("n_paths") > 0).select(*claims.columns)


def _match_in_tasks(claims: DataFrame) -> DataFrame:
    """Solve each name by depth-first search. The caller must ensure that each fits in one task."""

    def compute_matching_size(rows: Iterable[dict]) -> int:
        pools_by_project = defaultdict(list)
        spare_capacity = {}
        matching = {}
        for row in rows:
            pools_by_project[row["project_id"]].append(row["pool"])
            spare_capacity[row["pool"]] = row["n_paths"]

        def get_alternative_pools(project: int) -> list[str]:
            """Return the project's other pools as a stack, with the most spare capacity on top."""
            return sorted(
                (p for p in pools_by_project[project] if p != matching.get(project)),
                key=spare_capacity.get,
            )

        def try_augment(project: int, unvisited: dict[str, list[int]]) -> bool:
            stack = [(project, get_alternative_pools(project))]
            while stack:
                pools = stack[-1][1]
                if not pools:
                    stack.pop()
                elif spare_capacity[pools[-1]]:
                    spare_capacity[pools[-1]] -= 1
                    matching.update(
                        (project_id, candidates[-1]) for project_id, candidates in stack
                    )
                    return True
                elif unvisited[pools[-1]]:
                    next_project = unvisited[pools[-1]].pop()
                    stack.append((next_project, get_alternative_pools(next_project)))
                else:
                    pools.pop()
            return False

        while True:
            projects_by_pool = defaultdict(list)
            for project, pool in matching.items():
                projects_by_pool[pool].append(project)
            if not sum(
                try_augment(p, projects_by_pool)
                for p in pools_by_project
                if p not in matching
            ):
                return len(matching)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, lambda row: row["name"])
        sizes = (
            {"name": name, "n_possible": compute_matching_size(group)}
            for name, group in groups
        )
        for chunk in batched(sizes, 10_000):
            yield pa.RecordBatch.from_pylist(chunk)

    partitioned = claims.repartition("name").sortWithinPartitions("name")
    return partitioned.mapInArrow(solve_partition, "name string, n_possible bigint")


def _match_across_tasks(claims: DataFrame) -> DataFrame:
    """Solve names of any size with joins, in phases that each apply many augmenting paths.

    Each phase runs a breadth-first search from all unmatched projects at once. Then, starting at
    the deepest layer, each pool fills its spare capacity with projects that reached it. This frees
    capacity in the previous layer, until the unmatched projects in the first layer are matched.
    """
    matched, n_matched = claims.limit(0), 0
    while True:
        for layer in reversed(_build_bfs_layers(claims, matched)):
            new_matches = _fill_spare_capacity(layer, matched)
            unchanged = matched.join(new_matches, "project_id", "left_anti")
            matched = materialize(unchanged.unionByName(new_matches), "seated")
        n_previous, n_matched = n_matched, matched.count()
        if n_matched == n_previous:
            return matched.groupBy("name").agg(count("*").alias("n_possible"))


def _build_bfs_layers(claims: DataFrame, matched: DataFrame) -> list[DataFrame]:
    """Return the claims that first reach each pool, grouped by distance from unmatched projects."""
    layers = []
    layer = skew_join(claims, matched, "project_id", "left_anti")
    while True:
        layer, n_claims = materialize_counted(layer, "layer")
        if not n_claims:
            return layers
        layers.append(layer)
        claims = materialize(anti_join(claims, layer, "pool"), "unreached")
        frontier = semi_join(matched, layer, "pool")
        layer = skew_join(claims, frontier, "project_id", "left_semi")


def _fill_spare_capacity(layer: DataFrame, matched: DataFrame) -> DataFrame:
    """Select at most one claim per project from a layer, within each pool's spare capacity."""
    used_capacity = matched.groupBy("pool").agg(count("*").alias("taken"))
    spare_capacity = col("n_paths") - coalesce("taken", lit(0))
    claims_with_capacity = skew_join(layer, used_capacity, "pool", "left").withColumn(
        "spare", spare_capacity
    )
    # Choosing by hash distributes the projects across their candidate pools.
    preference = struct(
        xxhash64("project_id", "pool"), "pool", "name", "n_paths", "spare"
    )
    proposals = (
        claims_with_capacity.filter(col("spare") > 0)
        .groupBy("project_id")
        .agg(F.min(preference).alias("wish"))
        .select("project_id", "wish.*")
    )
    ranked = with_position(proposals, ["pool"], ["project_id"])
    return ranked.filter(col("position") < col("spare")).select(*layer.columns)
