"""Plan a documentation refresh: entries to purge, projects to build and artifact names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from repolink.functions.paths import repo_basename
from repolink.functions.scm import MERCURIAL, is_scm_family
from repolink.operators.doc_text import build_title
from repolink.operators.files import CHECKOUT_ORIGIN, TREE_KEYS, is_file
from repolink.operators.manifests import (
    MANIFEST_PATH,
    PACKAGE_FLAG,
    read_manifests,
    find_source_files,
)
from repolink.operators.releases import latest_release
from repolink.operators.targets import get_doc_targets, release_status, with_latest_tag
from repolink.scaling import (
    materialize,
    prefilter,
    salted_join,
    semi_join,
    union_all,
    with_match_flag,
    with_position,
)
from repolink.settings import DocSettings
from repolink.sources.published import get_published_markers
from repolink.sources.snapshot import Snapshot

DOC_PLAN_SCHEMA = (
    "identifier string, action string, tag string, marker string, "
    "project_id bigint, name string, type string, root_url string"
)
BUILD_ORDERS_SCHEMA = (
    "identifier string, root_url string, tag string, generator string, "
    "stem string, title string, pdf string, footer string"
)
MANIFEST_ORDERS_SCHEMA = "identifier string, root_url string, tag string, kind string, position bigint, value string"
DOC_ACTIONS = ("purge", "unreachable", "no_tags", "up_to_date", "build")
PURGE = "purge"
BUILD = "build"

MANIFEST_GENERATOR = "valadoc"
DEFAULT_GENERATOR = "doxygen"
MANIFEST_OPTION = "--no-protected"


def plan_refresh(
    snapshot: Snapshot,
    settings: DocSettings,
    published: DataFrame | None = None,
    thinned: bool = True,
) -> DataFrame:
    """Return one ``DOC_PLAN_SCHEMA`` row per identifier among the targets and published entries.

    Args:
        snapshot: The input tables.
        settings: Specifies the module that a project must enable to be a target.
        published: The snapshot's published entries, if the caller has already scanned them.
        thinned: Whether to materialize the targets and broadcast a bounded filter of them to
            prefilter tags and directories. If false, the plan is lazy, uses only equi-joins and
            shuffles both tables in full.
    """
    snapshot.require("tracker_projects", "repo_links", "storage_dirs", "repo_tags")
    if published is None:
        published = get_published_markers(snapshot)
    targets = get_doc_targets(
        snapshot["tracker_projects"], snapshot["repo_links"], settings.module
    )
    if thinned:
        targets = materialize(targets, "targets")
    # The prefilter's few false positives are dropped by the join with the targets below.
    filter_fn = prefilter if thinned else semi_join
    latest_tags = latest_release(filter_fn(snapshot["repo_tags"], targets, "root_url"))
    action = when(isnull("project_id"), PURGE).otherwise(release_status())
    return (
        with_latest_tag(targets, latest_tags, snapshot["storage_dirs"], stored=thinned)
        .join(get_markers(published), "identifier", "full")
        .withColumn("action", action)
        .select(
            "identifier",
            "action",
            "tag",
            "marker",
            "project_id",
            "name",
            "type",
            "root_url",
        )
    )


def get_markers(published: DataFrame) -> DataFrame:
    """Return the identifier and ``marker`` of each published entry."""
    return published.select("identifier", col("tag").alias("marker"))


def get_pending_builds(plan: DataFrame) -> DataFrame:
    """Return the plan rows for the projects to build."""
    return plan.filter(col("action") == BUILD)


def get_entries_to_purge(plan: DataFrame) -> DataFrame:
    """Return the identifier of each entry to purge."""
    return plan.filter(col("action") == PURGE).select("identifier")


def with_generator(builds: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``generator`` column, based on whether the source tree contains a manifest."""
    flagged = with_match_flag(
        builds,
        files.filter(is_file(CHECKOUT_ORIGIN, MANIFEST_PATH)),
        TREE_KEYS,
        "generator",
    )
    generator = when(col("generator"), MANIFEST_GENERATOR).otherwise(DEFAULT_GENERATOR)
    return flagged.withColumn("generator", generator)


def with_artifact_names(builds: DataFrame) -> DataFrame:
    """Add the stem, title, pdf and footer columns to each build.

    Mercurial builds are named after the repository. Git builds are named after the project,
    because a Git repository's directory name may be a hash.
    """
    is_mercurial = is_scm_family(col("type"), MERCURIAL)
    stem = when(is_mercurial, repo_basename(col("root_url"))).otherwise(
        col("identifier")
    )
    return (
        builds.withColumns(
            {"stem": stem, "title": build_title(col("name"), col("tag"))}
        )
        .withColumn("pdf", format_string("%s-%s.pdf", "stem", "tag"))
        .withColumn("footer", format_string('<hr /><a href="%s">%s</a>', "pdf", "pdf"))
    )


def build_orders(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Return one ``BUILD_ORDERS_SCHEMA`` row per project to build."""
    orders = with_artifact_names(with_generator(get_pending_builds(plan), files))
    return orders.select(
        "identifier", *TREE_KEYS, "generator", "stem", "title", "pdf", "footer"
    )


def manifest_orders(
    orders: DataFrame, files: DataFrame, fallbacks: Sequence[str]
) -> DataFrame:
    """Return the arguments of each manifest build as ``MANIFEST_ORDERS_SCHEMA`` rows.

    ``orders`` should be materialized. Each build has one ``output`` row, one ``option`` row and
    any number of ``basedir``, ``package`` and ``source`` rows, numbered from 1 within each kind.
    Values are literal. Rows are computed once per source tree, even if several projects share it,
    and are sorted by project within each partition.
    """
    orders = orders.filter(col("generator") == MANIFEST_GENERATOR)
    candidate_files = prefilter(files, orders, TREE_KEYS)
    manifests = materialize(read_manifests(candidate_files, fallbacks), "manifests")

    def explode_args(df: DataFrame, kind: str, values: Column | str) -> DataFrame:
        exploded = posexplode(values).alias("position", "value")
        return df.select("*", lit(kind).alias("kind"), exploded)

    package_flags = transform("packages", lambda name: concat(lit(PACKAGE_FLAG), name))
    sources = with_position(
        find_source_files(candidate_files, manifests).drop("n_bytes"),
        TREE_KEYS,
        ["path"],
    )
    tree_args = union_all(
        [
            explode_args(manifests, "basedir", "basedirs"),
            explode_args(manifests, "package", package_flags),
            sources.withColumns({"kind": lit("source"), "value": col("path")}),
        ]
    ).select(*TREE_KEYS, "kind", "position", "value")
    arg_dfs = [
        explode_args(orders, "output", array(concat_ws("-", "stem", "tag"))),
        explode_args(orders, "option", lit([MANIFEST_OPTION])),
        salted_join(orders, tree_args, TREE_KEYS),
    ]
    position = (col("position") + 1).alias("position")
    build_args = union_all(arg_dfs).select(
        "identifier", *TREE_KEYS, "kind", position, "value"
    )
    return build_args.sortWithinPartitions("identifier")
