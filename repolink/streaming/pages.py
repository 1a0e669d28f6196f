"""A streaming job that builds front pages from release files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from repolink.functions.charsets import decode_utf8
from repolink.operators.doc_text import INDEX_PAGE_PATH, front_page, render_readme_html
from repolink.operators.files import (
    TOOL_ORIGIN,
    TREE_KEYS,
    is_file,
    is_readme,
    with_decoded_text,
)
from repolink.settings import DocSettings
from repolink.sources.snapshot import Snapshot
from repolink.streaming.base import UpsertJob


class FrontPages(UpsertJob):
    """Maintains each tree's front page with its README inserted, regardless of arrival order.

    The state holds each tree's original page and its preferred README so far. The page is rebuilt
    from these on every change, so a README is never duplicated or left stale.
    """

    table = "repo_files"
    schema = "root_url string, tag string, readme_path string, text string"
    key = TREE_KEYS

    def __init__(self, snapshot: Snapshot, folder: str, settings: DocSettings):
        super().__init__(snapshot, folder)
        self.settings = settings

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_index_page = is_file(TOOL_ORIGIN, INDEX_PAGE_PATH)
        return (
            stream_df.filter(is_index_page | is_readme())
            .groupBy(*TREE_KEYS)
            .agg(
                F.max(when(is_index_page, decode_utf8(col("content")))).alias("page"),
                F.min(when(~is_index_page, struct("path", "content"))).alias("readme"),
            )
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        pages = batch_df.dropna(subset="page").select(*TREE_KEYS, "page", "readme.*")
        readme_html = render_readme_html(col("text"), self.settings.escape_html)
        return with_decoded_text(pages, self.settings.fallback_charsets).select(
            *TREE_KEYS,
            col("path").alias("readme_path"),
            front_page(col("page"), readme_html).alias("text"),
        )
