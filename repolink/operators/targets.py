"""Select the projects to document and check whether their published docs are up to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from repolink.functions.scm import GIT, is_scm_family
from repolink.operators.links import with_readable_flag
from repolink.scaling import skew_join, with_match_flag


def has_module(module: str) -> Column:
    """Return a predicate that is true if the project has ``module`` enabled."""
    return coalesce(array_contains("modules", module), lit(False))


def get_first_link_per_project(links: DataFrame) -> DataFrame:
    """Return each project's oldest link (link_id, type, root_url) and its count, ``n_links``."""
    link = struct(col("id").alias("link_id"), "type", "root_url")
    return (
        links.groupBy("project_id")
        .agg(min_by(link, "id").alias("link"), count("*").alias("n_links"))
        .select("project_id", "link.*", "n_links")
    )


def get_doc_targets(projects: DataFrame, links: DataFrame, module: str) -> DataFrame:
    """Return linked projects of any status that enable ``module``, each with its oldest link."""
    enabled_projects = projects.filter(has_module(module))
    project_names = enabled_projects.select(
        col("id").alias("project_id"), "identifier", "name"
    )
    return project_names.join(get_first_link_per_project(links), "project_id")


def doc_enabled_links(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all links of the targets. ``is_source`` flags the link that docs are built from."""
    source_links = targets.select("project_id", "identifier", "link_id")
    return skew_join(links, source_links, "project_id").select(
        col("id").alias("link_id"),
        "identifier",
        "type",
        "root_url",
        "is_default",
        (col("id") == col("link_id")).alias("is_source"),
    )


def find_orphan_docs(
    published: DataFrame, projects: DataFrame, links: DataFrame, module: str
) -> DataFrame:
    """Return the published entries that have no matching target, each with its ``cause``."""
    project_flags = projects.select(
        col("id").alias("project_id"), "identifier", has_module(module).alias("enabled")
    )
    project_flags = with_match_flag(project_flags, links, "project_id", "linked")
    cause = (
        when(isnull("project_id"), "no_project")
        .when(~col("enabled"), "module_off")
        .when(~col("linked"), "no_link")
    )
    classified = published.join(project_flags, "identifier", "left").withColumn(
        "cause", cause
    )
    return classified.filter(isnotnull("cause")).select(*published.columns, "cause")


def with_latest_tag(
    targets: DataFrame, latest_tags: DataFrame, dirs: DataFrame, stored: bool = False
) -> DataFrame:
    """Add a ``readable`` flag to each target, and the latest ``tag`` to the readable ones.

    Set ``stored`` if the targets are materialized. They are then read twice, to prefilter the
    directories before the shuffle.
    """
    flagged = with_readable_flag(targets, dirs, "root_url", few=stored)
    tagged = skew_join(flagged, latest_tags, "root_url", "left")
    return tagged.withColumn("tag", when(col("readable"), col("tag")))


def release_status() -> Column:
    """Derive a target's action from its type, readable, tag and marker columns.

    The marker is compared for equality only, so withdrawing a release rebuilds the previous one.
    """
    return (
        when(is_scm_family(col("type"), GIT) & ~col("readable"), "unreachable")
        .when(isnull("tag"), "no_tags")
        .when(col("tag") == col("marker"), "up_to_date")
        .otherwise("build")
    )
