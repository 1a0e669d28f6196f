"""Reports on links that flap, conflict or are inconsistent with storage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
)

from repolink.functions.paths import without_trailing_slashes
from repolink.operators.components import find_connected_groups
from repolink.operators.links import broken_links, explode_link_paths
from repolink.plans.links import build_new_link_rows
from repolink.scaling import TASK_ROWS, skew_join, union_all, with_match_flag


def flapping_links(plan: DataFrame, dirs: DataFrame, family: str) -> DataFrame:
    """Return the project_id and path of each insert that the same sync would prune on its next run.

    ``already_flapping`` is true if this plan both prunes and reinserts the link.
    """
    broken_new_links = broken_links(build_new_link_rows(plan), dirs, (family,))
    pruned_links = plan.filter(col("reason") == "broken")
    inserts = broken_new_links.select("project_id", col("url").alias("path"))
    return with_match_flag(
        inserts, pruned_links, ["project_id", "path"], "already_flapping"
    )


def storage_reconciliation(
    repos: DataFrame, dirs: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each repository path in the forges, storage or links, and which sources contain it."""
    path = col("path")
    store_dirs = dirs.filter(path.endswith(".git") | path.endswith("/.hg"))
    store_path = without_trailing_slashes(regexp_replace(path, r"/\.hg\z", ""))
    paths_by_source = {
        "forge": repos.select(without_trailing_slashes(path).alias("path")),
        "store": store_dirs.select(store_path.alias("path")),
        "folder": dirs.select("path"),
        "link": explode_link_paths(links, without_trailing_slashes),
    }
    source = col("source")
    return (
        union_all(
            df.withColumn("source", lit(name)) for name, df in paths_by_source.items()
        )
        .dropna(subset="path")
        .groupBy("path")
        .agg(
            bool_or(source != "folder").alias("is_repository"),
            bool_or(source == "forge").alias("in_forge"),
            bool_or(source.isin("store", "folder")).alias("on_disk"),
            count("link_id").alias("n_links"),
            count_distinct("project_id").alias("n_projects"),
        )
        .filter("is_repository")
        .drop("is_repository")
    )


def link_conflict_groups(links: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return links that share a project or path, with their connected component's id and size."""
    project_edges = links.select("id", lit("project"), col("project_id").cast("string"))
    path_edges = explode_link_paths(links).select("link_id", lit("path"), "path")
    components = find_connected_groups(
        project_edges.union(path_edges).toDF("node", "kind", "value"), task_rows
    )

    kind = col("kind")
    group_sizes = (
        union_all([components.nodes, components.keys])
        .groupBy("group_id")
        .agg(
            count("node").alias("n_links"),
            count_if(kind == "project").alias("n_projects"),
            count_if(kind == "path").alias("n_paths"),
        )
        .filter(col("n_links") > 0)
    )
    return skew_join(components.nodes, group_sizes, "group_id").select(
        col("node").alias("link_id"), *group_sizes.columns
    )
