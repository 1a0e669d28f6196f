"""Compute the documentation root and markers that result from a refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    substr,
    when,
)

from repolink.functions.paths import first_segment, parent_folders
from repolink.operators.doc_text import (
    INDEX_PAGE_PATH,
    LATEX_PDF_PATH,
    PDF_TRIGGER_PATH,
)
from repolink.operators.files import CHECKOUT_ORIGIN, TOOL_ORIGIN, TREE_KEYS, is_file
from repolink.plans.docs import BUILD, PURGE
from repolink.scaling import anti_join, semi_join, skew_join, union_all, with_match_flag
from repolink.sources.published import (
    MARKER_FILE,
    SITE_FOLDER,
    get_entry_files,
    is_generated,
)
from repolink.sources.snapshot import Snapshot

BUILD_RESULTS_SCHEMA = "identifier string, tag string, succeeded boolean, pdf string"
MARKERS_SCHEMA = "identifier string, previous_tag string, tag string, outcome string"
REQUEUED_SCHEMA = "identifier string, tag string, cause string, marker_at timestamp, page_at timestamp"


def build_results(orders: DataFrame, files: DataFrame) -> DataFrame:
    """Return each order's result. A build ``succeeded`` if its tree has a readable index page.

    ``pdf`` is null unless the release requests a PDF and the build generated one.
    """
    has_site = is_file(TOOL_ORIGIN, INDEX_PAGE_PATH) & isnotnull("content")
    pdf_requested = is_file(CHECKOUT_ORIGIN, PDF_TRIGGER_PATH)
    has_pdf = is_file(TOOL_ORIGIN, LATEX_PDF_PATH)
    tree_flags = (
        files.filter(has_site | pdf_requested | has_pdf)
        .groupBy(*TREE_KEYS)
        .agg(
            bool_or(has_site).alias("has_site"),
            (bool_or(pdf_requested) & bool_or(has_pdf)).alias("has_pdf"),
        )
    )
    return skew_join(orders, tree_flags, TREE_KEYS, "left").select(
        "identifier",
        "tag",
        coalesce("has_site", lit(False)).alias("succeeded"),
        when(col("has_pdf"), col("pdf")).alias("pdf"),
    )


def get_rebuilt_entries(results: DataFrame) -> DataFrame:
    """Return the ``identifier`` of the top-level entry that each successful build writes to."""
    return results.filter("succeeded").select(
        first_segment(col("identifier")).alias("identifier")
    )


def get_files_to_merge(
    snapshot: Snapshot, purged: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the existing files of rebuilt entries that may have content to retain.

    A stored root records which entries a build fully overwrites, so most are never read.
    """
    excluded = purged
    if snapshot.stored_root:
        bare_entries = snapshot.stored_root.doc_entries.filter("is_bare")
        excluded = union_all(
            [
                excluded,
                results.filter("succeeded").join(
                    bare_entries, "identifier", "left_semi"
                ),
            ]
        )
    return get_entry_files(
        snapshot, anti_join(get_rebuilt_entries(results), excluded, "identifier")
    )


def is_nested() -> Column:
    """Return a predicate that is true if the identifier's site is nested in another entry."""
    return col("identifier").contains("/")


def publish_docs(
    old_files: DataFrame,
    results: DataFrame,
    work_trees: DataFrame,
    any_nested: bool = True,
) -> DataFrame:
    """Return all files of the rebuilt entries, with a new site and marker per successful build.

    Files added manually alongside a site are preserved. On a path conflict, a nested identifier
    takes precedence over any shorter one.

    Args:
        old_files: The output of ``get_files_to_merge``.
        any_nested: Set to False to skip two joins when no build satisfies ``is_nested``.
    """
    successful_builds = results.filter("succeeded")
    is_replaced = col("is_built") & is_generated(col("inner_path"))
    retained_files = with_match_flag(
        old_files, successful_builds, "identifier", "is_built"
    ).filter(~is_replaced)

    markers = successful_builds.select(
        "identifier",
        _entry_path(MARKER_FILE).alias("path"),
        concat("tag", lit("\n")).cast("binary").alias("content"),
    )
    files = union_all(
        [retained_files, _get_site_files(successful_builds, work_trees), markers]
    )
    nested_builds = successful_builds.filter(is_nested())
    return (
        _exclude_shadowed_files(files, nested_builds) if any_nested else files
    ).select("path", "content")


def find_changed_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``identifier`` of entries added, removed or changed in digest between two roots."""
    digest_counts = union_all([old, new]).groupBy("identifier", "digest").count()
    return digest_counts.filter(col("count") == 1).select("identifier")


def get_run_outcomes(
    plan: DataFrame, results: DataFrame, published: DataFrame
) -> DataFrame:
    """Return the outcome of each planned purge or build, joined to the post-run entries."""
    succeeded = col("succeeded")
    outcome = when(succeeded, "built").when(~succeeded, "failed").otherwise("purged")
    return (
        plan.filter(col("action").isin(PURGE, BUILD))
        .join(results.select("identifier", succeeded), "identifier", "left")
        .select(
            "identifier", outcome.alias("outcome"), col("marker").alias("previous_tag")
        )
        .join(published, "identifier", "left")
    )


def find_unfinished_sites(
    plan: DataFrame, doc_files: DataFrame, file_times: DataFrame
) -> DataFrame:
    """Find projects marked up to date for which no build finished after the marker was written.

    Returns ``REQUEUED_SCHEMA`` rows. ``cause`` is ``no_front_page`` if the index page is missing
    or unreadable, and ``old_site`` if it is older than the marker. A missing timestamp is not
    treated as stale.
    """
    listing = doc_files.select("path", isnotnull("content").alias("is_readable"))

    def with_file_status(
        df: DataFrame, inner_path: str, timestamp_col: str
    ) -> DataFrame:
        file_status = listing.filter(col("path").endswith(f"/{inner_path}")).join(
            file_times, "path", "left"
        )
        expected_files = df.drop("is_readable").withColumn(
            "path", _entry_path(inner_path)
        )
        return expected_files.join(
            file_status.withColumnRenamed("modified_at", timestamp_col), "path", "left"
        )

    up_to_date = plan.filter(col("action") == "up_to_date")
    cause = when(~col("is_readable").eqNullSafe(True), "no_front_page").when(
        col("page_at") < col("marker_at"), "old_site"
    )
    return (
        with_file_status(
            with_file_status(up_to_date, MARKER_FILE, "marker_at"),
            INDEX_PAGE_PATH,
            "page_at",
        )
        .select("identifier", "tag", cause.alias("cause"), "marker_at", "page_at")
        .dropna(subset="cause")
    )


def commit_markers(
    markers: DataFrame, purged: DataFrame, results: DataFrame
) -> DataFrame:
    """Upsert build results into the (identifier, tag) markers, returning ``MARKERS_SCHEMA`` rows.

    A failed build keeps its previous marker, so it is retried in the next run.
    """
    retained_markers = markers.select(
        "identifier", col("tag").alias("previous_tag")
    ).join(purged, "identifier", "left_anti")
    succeeded = col("succeeded")
    return retained_markers.join(results, "identifier", "full").select(
        "identifier",
        "previous_tag",
        when(succeeded, col("tag")).otherwise(col("previous_tag")).alias("tag"),
        when(succeeded, "built")
        .when(~succeeded, "failed")
        .otherwise("kept")
        .alias("outcome"),
    )


def _get_site_files(successful_builds: DataFrame, work_trees: DataFrame) -> DataFrame:
    """Return the path and content of each new site file. The PDF replaces any file at its path."""
    path = col("path")
    pdf_path = concat(lit(SITE_FOLDER), "pdf")
    is_pdf = path == LATEX_PDF_PATH
    outputs = work_trees.filter(
        is_file(TOOL_ORIGIN) & (is_pdf | path.startswith(SITE_FOLDER))
    )
    target_path = when(is_pdf, pdf_path).when(~path.eqNullSafe(pdf_path), path)
    return (
        skew_join(outputs, successful_builds.select("identifier", "pdf"), "identifier")
        .select("identifier", _entry_path(target_path).alias("path"), "content")
        .filter(isnotnull("path"))
    )


def _exclude_shadowed_files(files: DataFrame, nested_builds: DataFrame) -> DataFrame:
    """Drop files whose path belongs to the site or marker of a more deeply nested identifier."""
    path, folder = col("path"), col("folder")
    relative_path = substr(path, length(folder) + 2)
    candidates = files.withColumn("folder", explode(parent_folders(path))).filter(
        (length(folder) > length("identifier")) & is_generated(relative_path)
    )
    shadowed = semi_join(
        candidates, nested_builds.select(col("identifier").alias("folder")), "folder"
    )
    return files.join(shadowed, ["identifier", "path"], "left_anti")


def _entry_path(inner_path: Column | str) -> Column:
    return concat("identifier", lit("/"), lit(inner_path))
