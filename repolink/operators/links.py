"""Validation and repair of the tracker's project-to-repository links.

A link has two paths, ``url`` and ``root_url``, and either may match. Spark would plan such an
OR condition as a nested loop join, so every check is written as equi-joins instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    nullif,
    rank,
    when,
)

from repolink.functions.paths import non_empty
from repolink.functions.scm import (
    GIT,
    MERCURIAL,
    MERCURIAL_STORE,
    is_scm_family,
    store_directory,
)
from repolink.scaling import anti_join, prefilter, semi_join, skew_join, with_match_flag

PATH_COLUMNS = ("url", "root_url")


def filter_links_by_family(links: DataFrame, *families: str) -> DataFrame:
    """Return the links in the given SCM families, accepting either spelling of the type."""
    return links.filter(is_scm_family(col("type"), *families))


def explode_link_paths(
    links: DataFrame, normalize: Callable[[Column], Column] = non_empty
) -> DataFrame:
    """Return one row per link_id, project_id and distinct non-null ``path`` after ``normalize``."""
    url, root_url = (normalize(col(column)) for column in PATH_COLUMNS)
    paths = explode(array(url, when(~root_url.eqNullSafe(url), root_url)))
    exploded = links.select(
        col("id").alias("link_id"), "project_id", paths.alias("path")
    )
    return exploded.filter(isnotnull("path"))


def get_required_dirs(links: DataFrame) -> DataFrame:
    """Return each directory ``path`` needed to validate a link, with its link count."""
    store_paths = explode_link_paths(
        links, lambda path: store_directory(col("type"), path)
    )
    return store_paths.groupBy("path").agg(count("*").alias("n_links"))


def probe_link_paths(links: DataFrame, dirs: DataFrame) -> DataFrame:
    """Return ``get_required_dirs`` with a ``present`` flag for directories in the inventory."""
    flagged = with_match_flag(
        get_required_dirs(links), dirs, "path", "present", unique=True
    )
    return flagged.select("path", "present", "n_links")


def broken_links(
    links: DataFrame, dirs: DataFrame, families: tuple[str, ...] = (GIT, MERCURIAL)
) -> DataFrame:
    """Return the links in the given SCM families where neither path points to a repository."""
    if GIT not in families:
        dirs = dirs.filter(col("path").endswith(MERCURIAL_STORE))
    broken = filter_links_by_family(links, *families)
    for column in PATH_COLUMNS:
        keyed = broken.withColumn("path", store_directory(col("type"), col(column)))
        broken = anti_join(keyed, dirs, "path")
    return broken.select(*links.columns)


def with_readable_flag(
    repos: DataFrame, dirs: DataFrame, path_column: str, few: bool = False
) -> DataFrame:
    """Add ``readable``: whether a Git or Mercurial repository of the row's type is at the path.

    Set ``few`` when ``repos`` is small to prefilter the inventory before the shuffle.
    """
    keyed = repos.withColumn("store", store_directory(col("type"), col(path_column)))
    stores = dirs.select(col("path").alias("store"))
    if few:
        stores = prefilter(stores, keyed, "store")
    return with_match_flag(keyed, stores, "store", "readable").drop("store")


def find_path_repairs(links: DataFrame, dirs: DataFrame) -> DataFrame:
    """Find the links that have exactly one readable path.

    Returns the link ``id``, the name of the column to fix (``repaired``), that column's
    ``old_path``, and the readable ``live_path``.
    """
    flagged = filter_links_by_family(links, GIT, MERCURIAL).filter(
        ~links.url.eqNullSafe(links.root_url)
    )
    for column in PATH_COLUMNS:
        flagged = with_readable_flag(flagged, dirs, column)
        flagged = flagged.withColumnRenamed("readable", f"{column}_is_live")

    def choose_by_live_column(if_url: Column, if_root_url: Column) -> Column:
        return when(col("url_is_live"), if_url).otherwise(if_root_url)

    return flagged.filter(col("url_is_live") != col("root_url_is_live")).select(
        "id",
        choose_by_live_column(lit("root_url"), lit("url")).alias("repaired"),
        choose_by_live_column(col("root_url"), col("url")).alias("old_path"),
        choose_by_live_column(col("url"), col("root_url")).alias("live_path"),
    )


def apply_repairs(links: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return all links, setting both paths to ``live_path`` for those in ``find_path_repairs``."""
    repaired_columns = {
        column: coalesce("live_path", column) for column in PATH_COLUMNS
    }
    return (
        links.join(repairs, "id", "left")
        .withColumns(repaired_columns)
        .select(*links.columns)
    )


def mislinked_links(
    links: DataFrame, projects: DataFrame, repos: DataFrame
) -> DataFrame:
    """Find links that attach a repository to an existing project with a different name.

    Returns one row per link_id and path, with project_id, project_name and a mismatched
    ``repo_name``: the minimum name at that path if it differs, otherwise the maximum.
    """
    # If any of a path's names differs from the project name, so does the minimum or the maximum.
    # Two names per path are therefore enough, and the join never fans out.
    name_bounds = repos.groupBy("path").agg(
        F.min("name").alias("lowest"), F.max("name").alias("highest")
    )
    mismatched_names = (
        nullif(column, "project_name") for column in ("lowest", "highest")
    )
    project_names = projects.select(
        col("id").alias("project_id"), col("name").alias("project_name")
    )
    return (
        skew_join(
            skew_join(explode_link_paths(links), name_bounds, "path"),
            project_names,
            "project_id",
        )
        .withColumn("repo_name", coalesce(*mismatched_names))
        .dropna(subset=["project_name", "repo_name"])
        .select("link_id", "path", "project_id", "project_name", "repo_name")
    )


def get_two_lowest_names(repos: DataFrame) -> DataFrame:
    """Keep the two lowest names per path, so ``mislinked_links`` reports the lowest mismatch."""
    name_window = Window.partitionBy("path").orderBy("name")
    # Spark pushes the rank limit below the window's shuffle, keeping only two names per path.
    ranked = (
        repos.select("path", "name")
        .distinct()
        .withColumn("n", rank().over(name_window))
    )
    return ranked.filter(col("n") <= 2)


def filter_unlinked_repos(repos: DataFrame, links: DataFrame) -> DataFrame:
    """Return the rows whose ``path`` is not referenced by a link of any type."""
    return anti_join(repos, explode_link_paths(links), "path")


def filter_unlinked_projects(df: DataFrame, links: DataFrame) -> DataFrame:
    """Return the rows whose ``project_id`` has no link of any type."""
    return anti_join(df, links, "project_id")


def get_readable_roots(links: DataFrame, dirs: DataFrame) -> DataFrame:
    """Return each link's ``root_url`` if its repository is readable there, keeping duplicates."""
    store_path = store_directory(col("type"), col("root_url"))
    return semi_join(
        links.select("root_url", store_path.alias("path")), dirs, "path"
    ).select("root_url")
