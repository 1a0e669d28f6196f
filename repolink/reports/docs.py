"""Reports on the coverage and integrity of the published documentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    try_divide,
    when,
)

from repolink.functions.charsets import decode_utf8
from repolink.functions.paths import resolve_relative
from repolink.functions.scm import get_scm_family
from repolink.operators.doc_text import INDEX_PAGE_PATH
from repolink.operators.files import TOOL_ORIGIN, TREE_KEYS, is_file
from repolink.operators.links import broken_links
from repolink.operators.targets import get_first_link_per_project
from repolink.plans.docs import BUILD
from repolink.scaling import skew_join, union_all, with_match_flag

ALL = "all"


def coverage_report(
    projects: DataFrame, links: DataFrame, dirs: DataFrame, plan: DataFrame
) -> DataFrame:
    """Count projects by status and repository family, with subtotals under ``all``."""
    family = when(isnull("link_id"), "none").otherwise(
        coalesce(get_scm_family(col("type")), lit("other"))
    )
    project_facts = (
        projects.select(col("id").alias("project_id"), col("status").cast("string"))
        .join(get_first_link_per_project(links), "project_id", "left")
        .join(plan.select("project_id", "action"), "project_id", "left")
        .withColumn("family", family)
    )
    broken = broken_links(links, dirs)
    project_facts = with_match_flag(
        project_facts, broken, "project_id", "has_broken", unique=True
    )

    action = col("action")
    metrics = {
        "n_projects": count("*"),
        "n_with_broken": count_if("has_broken"),
        "n_targets": count("action"),
        "n_current": count_if(action == "up_to_date"),
        "n_due": count_if(action == BUILD),
    }
    cube = project_facts.cube("status", "family").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    # A cube over empty input has no rows, so add a placeholder to always report the grand total.
    placeholder_total = projects.sparkSession.range(1, numPartitions=1).select()
    return (
        union_all([cube, placeholder_total])
        .fillna(ALL, ["status", "family"])
        .fillna(0)
        .groupBy("status", "family")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumn("current_share", try_divide("n_current", "n_targets"))
    )


def failed_builds(builds: DataFrame, files: DataFrame) -> DataFrame:
    """Return builds that produce no site and so stay pending on every run, with their ``cause``."""
    is_index_page = is_file(TOOL_ORIGIN, INDEX_PAGE_PATH)
    cause = (
        when(~bool_or(is_file(TOOL_ORIGIN)), "no_tool_output")
        .when(~bool_or(is_index_page), "no_front_page")
        .when(bool_or(is_index_page & isnull("content")), "unreadable_front_page")
        .otherwise("none")
    )
    causes_by_tree = files.groupBy(*TREE_KEYS).agg(cause.alias("cause"))
    return (
        skew_join(builds, causes_by_tree, TREE_KEYS, "left")
        .fillna("no_tree", "cause")
        .filter(col("cause") != "none")
        .select("identifier", *TREE_KEYS, "marker", "cause")
    )


def dead_doc_links(doc_files: DataFrame) -> DataFrame:
    """Count dead relative links per ``page`` and missing ``target``, as ``n_links``."""
    href_path_pattern = lit(r'href="([^"#?]*+)[^"]*+"')
    hrefs = regexp_extract_all(decode_utf8(col("content")), href_path_pattern, 1)
    link = col("link")
    relative_links = (
        doc_files.filter(col("path").endswith(".html"))
        .select(col("path").alias("page"), explode(hrefs).alias("link"))
        .filter((link != "") & ~link.startswith("/") & ~link.contains(":"))
        .select("page", resolve_relative(col("page"), link).alias("target"))
    )
    existing_targets = doc_files.select(col("path").alias("target"))
    dead_links = skew_join(relative_links, existing_targets, "target", "left_anti")
    return dead_links.groupBy("page", "target").agg(count("*").alias("n_links"))
