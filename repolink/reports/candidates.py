"""Reports on repository link eligibility and the impact of alternative matching rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from repolink.operators.assignment import assign_first_come
from repolink.operators.forges import Forge, HashedForge, NamedForge
from repolink.operators.links import explode_link_paths
from repolink.operators.matching import compute_max_matching_sizes
from repolink.operators.pools import CandidatePools
from repolink.scaling import TASK_ROWS, skew_join, union_all, with_match_flag


def blocked_candidates(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``state`` to each (project_id, path) pair, and the lowest link_id that causes it."""
    link_paths = explode_link_paths(links)
    blockers = {
        "linked": (link_paths, ["project_id", "path"]),
        "path_taken": (link_paths, ["path"]),
        "project_taken": (links.withColumnRenamed("id", "link_id"), ["project_id"]),
    }
    annotated = candidates
    for state, (blocking_links, join_keys) in blockers.items():
        min_link_ids = blocking_links.groupBy(*join_keys).agg(
            F.min("link_id").alias(state)
        )
        annotated = skew_join(annotated, min_link_ids, join_keys, "left")
    states = [when(isnotnull(state), state) for state in blockers]
    return annotated.select(
        *candidates.columns,
        coalesce(*states, lit("free")).alias("state"),
        coalesce(*blockers).alias("link_id"),
    )


def attach_diagnosis(forge: Forge) -> DataFrame:
    """Return each repository's path and name, with its first failed check as ``verdict``."""
    membership_status = forge.memberships.groupBy("email", "name").agg(
        bool_or(isnotnull("role_name")).alias("has_role")
    )
    repos = with_match_flag(forge.owned_repos, forge.addresses, "email", "has_user")
    repos = with_match_flag(repos, forge.projects, "name", "has_project")
    checks = (
        col("has_user"),
        col("has_project"),
        isnotnull("has_role"),
        col("has_role"),
    )
    verdicts = ("no_user", "no_project", "not_member", "no_role")
    failures = [
        when(~bool_or(check), verdict) for check, verdict in zip(checks, verdicts)
    ]
    return (
        skew_join(repos, membership_status, ["email", "name"], "left")
        .groupBy("path")
        .agg(
            F.min("name").alias("name"),
            coalesce(*failures, lit("eligible")).alias("verdict"),
        )
    )


def unentitled_links(forge: Forge) -> DataFrame:
    """Find links between a project and a same-named repository that current roles don't allow.

    Returns the link_id, path, project_id and identifier of each.
    """
    projects = forge.all_projects.select(
        col("id").alias("project_id"), "identifier", "name"
    )
    project_links = skew_join(
        explode_link_paths(forge.snapshot["repo_links"]), projects, "project_id"
    )
    owners = skew_join(
        project_links.select("project_id", "path", "name").distinct(),
        forge.owned_repos,
        ["path", "name"],
    )
    unentitled_pairs = (
        with_match_flag(owners, forge.grants, ["email", "project_id"], "entitled")
        .groupBy("project_id", "path")
        .agg(bool_or("entitled").alias("entitled"))
        .filter(~col("entitled"))
    )
    return skew_join(
        project_links, unentitled_pairs, ["project_id", "path"], "left_semi"
    ).select("link_id", "path", "project_id", "identifier")


def case_blind_candidates(case_sensitive: Forge, case_insensitive: Forge) -> DataFrame:
    """Return case-insensitive (project_id, path) matches with an ``exact_match`` flag."""
    all_candidates = union_all(
        forge.candidates.withColumn("exact", lit(forge is case_sensitive))
        for forge in (case_sensitive, case_insensitive)
    )
    return all_candidates.groupBy("project_id", "path").agg(
        bool_or("exact").alias("exact_match")
    )


def forge_contention(pools: CandidatePools, links: DataFrame) -> DataFrame:
    """Return projects with candidates on both forges, and which forge their links come from."""
    is_hashed, is_named = (
        col("forge") == forge.label for forge in (HashedForge, NamedForge)
    )
    linked_pools = skew_join(
        explode_link_paths(links), pools.repos.select("path", "pool").distinct(), "path"
    )
    claims = pools.sized_claims()
    claims = with_match_flag(
        claims, linked_pools, ["project_id", "pool"], "held", unique=True
    )
    contested_projects = (
        claims.groupBy("project_id", "name")
        .agg(
            F.sum(when(is_hashed, col("n_paths"))).alias("n_hashed"),
            F.sum(when(is_named, col("n_paths"))).alias("n_named"),
            F.min(when(is_hashed, col("first_path"))).alias("hashed_first"),
            F.min(when(is_named, col("first_path"))).alias("named_first"),
            bool_or(is_hashed & col("held")).alias("by_hashed"),
            bool_or(is_named & col("held")).alias("by_named"),
        )
        .dropna(subset=["n_hashed", "n_named"])
    )
    held_by = (
        when(col("by_hashed") & col("by_named"), "both")
        .when(col("by_hashed"), HashedForge.label)
        .when(col("by_named"), NamedForge.label)
        .when(col("has_link"), "other")
        .otherwise("none")
    )
    return (
        with_match_flag(
            contested_projects, links, "project_id", "has_link", unique=True
        )
        .withColumn("held_by", held_by)
        .drop("by_hashed", "by_named", "has_link")
    )


def role_removal_impact(pools: CandidatePools, roles: tuple[str, ...]) -> DataFrame:
    """Per forge and allowed role, count the candidates it supports and those that require it."""
    # A claim's roles are a subset of the allow-list, so this grouping has low cardinality.
    candidates_by_roles = (
        pools.sized_claims()
        .groupBy("forge", sort_array("roles").alias("roles"))
        .agg(F.sum("n_paths").alias("n_candidates"))
    )
    projects_by_roles = (
        pools.claims.select("forge", "project_id", explode("roles").alias("role"))
        .groupBy("forge", "project_id")
        .agg(sort_array(collect_set("role")).alias("roles"))
        .groupBy("forge", "roles")
        .agg(count("*").alias("n_projects"))
    )
    per_role = union_all([candidates_by_roles, projects_by_roles]).withColumn(
        "role_name", explode("roles")
    )
    # Include every (forge, role) pair so that unused roles are reported too.
    forge_role_pairs = (
        candidates_by_roles.sparkSession.range(1, numPartitions=1)
        .select(explode(lit([HashedForge.label, NamedForge.label])).alias("forge"))
        .withColumn("role_name", explode(lit(list(roles))))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    is_only_role = size("roles") == 1
    return (
        union_all([per_role, forge_role_pairs])
        .groupBy("forge", "role_name")
        .agg(
            sum_if("n_candidates", lit(True)).alias("n_supported"),
            sum_if("n_candidates", is_only_role).alias("n_lost"),
            sum_if("n_projects", is_only_role).alias("n_projects_lost"),
        )
    )


def compute_assignment_shortfall(
    pools: CandidatePools, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compare first-come, first-served link counts with the maximum matching per contested name."""
    dfs_by_metric = {
        "n_projects": pools.claims.select("name", "project_id").distinct(),
        "n_paths": pools.claimed_repos().select("name", "path").distinct(),
        "n_assigned": assign_first_come(pools, task_rows=task_rows),
    }
    indicator_dfs = [
        df.select("name", lit(1).alias(metric)) for metric, df in dfs_by_metric.items()
    ]
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*dfs_by_metric, "n_possible")
    ]
    return (
        union_all(
            [
                *indicator_dfs,
                compute_max_matching_sizes(pools.sized_claims(), task_rows),
            ]
        )
        .groupBy("name")
        .agg(*sums)
        .filter(greatest("n_projects", "n_paths") > 1)
        .withColumn("shortfall", col("n_possible") - col("n_assigned"))
    )
