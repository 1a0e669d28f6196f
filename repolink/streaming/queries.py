"""Backfill queries that replay snapshot tables through a streaming job in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from repolink.scaling import scratch_path
from repolink.settings import STANDARD_DOCS, STANDARD_SYNC, DocSettings, SyncSettings
from repolink.sources.snapshot import Snapshot
from repolink.streaming.doc_plan import DocPlan
from repolink.streaming.links import HashedAttach, LinkChecks
from repolink.streaming.pages import FrontPages
from repolink.streaming.tags import ReleaseActivity, ReleaseQueue, TagCatalog


def stream_release_changes(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return the queue of projects whose latest release differs from their marker."""
    return ReleaseQueue(
        Snapshot(spark, folder), scratch_path(spark, "queue"), docs
    ).replay()


def stream_doc_plan(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Build the documentation plan from the link and tag streams."""
    return DocPlan(Snapshot(spark, folder), scratch_path(spark, "plan"), docs).replay()


def stream_tag_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per tag with its creation, first-seen and last-seen timestamps."""
    return TagCatalog(Snapshot(spark, folder), scratch_path(spark, "catalog")).replay()


def stream_release_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily release counts, including how many releases polling detected late."""
    return ReleaseActivity(
        Snapshot(spark, folder), scratch_path(spark, "activity")
    ).replay()


def stream_hashed_attach(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return the links produced by attaching hashed-forge repositories in creation order."""
    return HashedAttach(
        Snapshot(spark, folder), scratch_path(spark, "attach"), sync
    ).replay()


def stream_link_checks(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return each link's validation result: ``ok``, ``unchecked`` or the quarantine reason."""
    return LinkChecks(
        Snapshot(spark, folder), scratch_path(spark, "checks"), sync
    ).replay()


def stream_front_pages(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Build front pages with their READMEs from files that arrive in any order."""
    return FrontPages(
        Snapshot(spark, folder), scratch_path(spark, "pages"), docs
    ).replay()
