"""Predefined queries that clean and validate the raw tables of a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from repolink.jobs.link_sync import store_export
from repolink.jobs.workspace import Run
from repolink.operators import links, releases
from repolink.scaling import union_all
from repolink.sources.named_export import parse_export
from repolink.sources.published import get_published_entries
from repolink.sources.snapshot import Snapshot
from repolink.sources.validation import find_violations

JOB = "scan"


def parse_named_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct line of the named forge's export as a typed record or a reject."""
    records, rejects = store_export(
        Run.trial(spark), parse_export(Snapshot(spark, folder)["named_export"])
    )
    accepted = isnull("reason").alias("accepted")
    return union_all([records, rejects]).select(
        "line", "copies", accepted, "name", "path", "type", "email"
    )


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Report dangling foreign keys and unusable email addresses, which the syncs skip silently."""
    return Run.trial(spark).store(
        "violations", JOB, find_violations(Snapshot(spark, folder))
    )


def probe_link_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each directory used by link checks exists, to help detect a missing mount."""
    snapshot = Snapshot(spark, folder)
    return links.probe_link_paths(snapshot["repo_links"], snapshot["storage_dirs"])


def scan_linked_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated tags of all readable linked repositories."""
    snapshot = Snapshot(spark, folder)
    tags = releases.linked_tags(
        snapshot["repo_tags"], snapshot["repo_links"], snapshot["storage_dirs"]
    )
    return Run.trial(spark).store("linked_tags", JOB, tags)


def scan_published(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visible entry of the documentation root with its last published tag."""
    entries = get_published_entries(Snapshot(spark, folder))
    return Run.trial(spark).store("published", JOB, entries)
