"""Text pre- and post-processing for the external documentation tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, count, lit, when

from repolink.functions.charsets import decode_as, detect_encoding, decode_utf8
from repolink.operators import doc_text
from repolink.operators.files import (
    CHECKOUT_ORIGIN,
    TOOL_ORIGIN,
    TREE_KEYS,
    is_file,
    is_visible_source,
)
from repolink.operators.rules import matches_any_rule, apply_rules, edit_files
from repolink.plans.docs import DEFAULT_GENERATOR
from repolink.scaling import (
    materialize_measured,
    prefilter,
    salted_join,
    skew_join,
    union_all,
)
from repolink.scaling.joins import PAIRS_PER_TASK
from repolink.settings import DocSettings

WORK_TREES_SCHEMA = (
    "identifier string, root_url string, tag string, origin string, path string, "
    "content binary, encoding string"
)
_PAGES_PER_TASK = 10_000


def prepare_work_trees(
    build_requests: DataFrame, files: DataFrame, settings: DocSettings
) -> DataFrame:
    """Return an edited copy of the release tree per requested project, in ``WORK_TREES_SCHEMA``.

    ``encoding`` is the detected encoding for visible checkout files, and null for other files.
    Rows are sorted by project within each partition, so stored output can be read by project.

    Files of trees with no pending build are filtered out before any shuffle, and a README is joined
    only to its index page. Large runs use enough tasks to bound the rows that each task sorts.
    """
    pending_files = prefilter(files, build_requests, TREE_KEYS)
    wants_pdf = bool_or(is_file(CHECKOUT_ORIGIN, doc_text.PDF_TRIGGER_PATH)).alias(
        "wants_pdf"
    )
    tree_stats = pending_files.groupBy(*TREE_KEYS).agg(
        wants_pdf, count("*").alias("n_files")
    )
    # Materialize the builds so that Spark knows their size. In a typical nightly run they are small
    # enough to broadcast, which avoids shuffling the files.
    builds, row_counts = materialize_measured(
        skew_join(build_requests, tree_stats, TREE_KEYS),
        "builds",
        pages=count("*"),
        files=F.sum("n_files"),
    )
    builds = builds.withColumn("is_styled", col("generator") == DEFAULT_GENERATOR)

    def join_builds(df: DataFrame, metric: str, rows_per_task: int) -> DataFrame:
        """Join ``df`` to the builds, skipping hot key detection if the output fits in one task."""
        if (row_counts[metric] or 0) <= rows_per_task:
            return skew_join(df, builds, TREE_KEYS)
        return salted_join(df, builds, TREE_KEYS, rows_per_task, row_counts[metric])

    is_index_page = is_file(TOOL_ORIGIN, doc_text.INDEX_PAGE_PATH)
    footers = builds.filter("is_styled").withColumns(
        {
            "origin": lit(TOOL_ORIGIN),
            "path": lit(doc_text.FOOTER_PATH),
            "text": concat("footer", lit("\n")),
        }
    )
    index_pages = join_builds(
        _prepare_index_pages(
            pending_files.filter(is_index_page), pending_files, settings
        ),
        "pages",
        _PAGES_PER_TASK,
    )
    index_html = doc_text.front_page(col("text"), when(col("is_styled"), col("readme")))
    output_dfs = [
        _prepare_other_files(
            join_builds(pending_files.filter(~is_index_page), "files", PAIRS_PER_TASK),
            settings,
        ),
        index_pages.withColumn("text", index_html),
        footers,
    ]
    content = coalesce(col("text").cast("binary"), "content").alias("content")
    return (
        union_all(output_dfs)
        .select("identifier", *TREE_KEYS, "origin", "path", content, "encoding")
        .sortWithinPartitions("identifier")
    )


def _prepare_index_pages(
    index_pages: DataFrame, files: DataFrame, settings: DocSettings
) -> DataFrame:
    """Add the ``readme`` and edited ``text`` (null if unchanged) to each tree's index page."""
    readmes = doc_text.extract_readme_texts(files, settings.fallback_charsets).select(
        *TREE_KEYS,
        doc_text.render_readme_html(col("text"), settings.escape_html).alias("readme"),
    )
    return edit_files(index_pages, settings.script).join(
        readmes, list(TREE_KEYS), "left"
    )


def _prepare_other_files(build_files: DataFrame, settings: DocSettings) -> DataFrame:
    """Add the ``encoding`` and new ``text`` (null if unchanged) to the remaining build files."""
    text = col("text")
    content = col("content")
    is_styled = col("is_styled")
    is_config = is_file(TOOL_ORIGIN, doc_text.CONFIG_PATH)
    is_stylesheet = is_file(TOOL_ORIGIN, doc_text.STYLESHEET_PATH)
    is_latex_file = is_file(
        TOOL_ORIGIN, doc_text.LATEX_MAKEFILE_PATH, doc_text.LATEX_SOURCE_PATH
    )
    needs_edit = (
        when(is_config | is_stylesheet, is_styled)
        .when(is_latex_file, col("wants_pdf"))
        .otherwise(is_file(TOOL_ORIGIN) & matches_any_rule(settings.script))
    )
    encoding = detect_encoding(content, settings.fallback_charsets)
    decoded_files = build_files.filter(
        ~(is_styled & is_file(TOOL_ORIGIN, doc_text.FOOTER_PATH))
    ).withColumns(
        {
            "text": when(needs_edit, decode_utf8(content)),
            "encoding": when(is_visible_source(), encoding),
        }
    )
    final_text = (
        when(
            is_config,
            doc_text.build_site_config(text, col("title"), settings.overrides),
        )
        .when(is_file(TOOL_ORIGIN), text)
        .otherwise(decode_as(content, col("encoding"), settings.fallback_charsets))
    )
    return apply_rules(decoded_files, settings.script).withColumn("text", final_text)
