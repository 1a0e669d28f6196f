"""Entry points for training on a snapshot folder. Models are saved in a scratch workspace."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from repolink.jobs.training import (
    train_charset_model,
    train_letter_model,
    train_suggestion_model,
)
from repolink.jobs.workspace import Run
from repolink.learning.charsets import CHARSETS
from repolink.operators.files import TREE_KEYS, conversion_failure_reason
from repolink.operators.forges import HashedForge
from repolink.settings import STANDARD_DOCS, STANDARD_SYNC, DocSettings, SyncSettings
from repolink.sources.snapshot import Snapshot

_CYRILLIC_DOC_SETTINGS = replace(STANDARD_DOCS, fallback_charsets=CHARSETS)


def detect_file_charsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return every legacy Cyrillic source file with its predicted charset and decoded text."""
    return train_charset_model(
        Run.trial(spark), Snapshot(spark, folder)["repo_files"]
    ).drop("label")


def transcode_any_encoding(
    spark: SparkSession, folder: str, doc_settings: DocSettings = _CYRILLIC_DOC_SETTINGS
) -> DataFrame:
    """Decode every visible source file as UTF-8, UTF-16, UTF-32 or the most likely fallback.

    No labels are used. A file that can't be decoded has a ``problem`` instead of a ``text``.
    """
    files = Snapshot(spark, folder)["repo_files"]
    converted = train_letter_model(
        Run.trial(spark), files, doc_settings.fallback_charsets
    ).transcode(files)
    failure_reason = conversion_failure_reason().alias("problem")
    return converted.select(*TREE_KEYS, "path", "encoding", "text", failure_reason)


def suggest_repo_projects(
    spark: SparkSession, folder: str, sync_settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Suggest the most likely project for each hashed-forge repository, even if names differ."""
    return train_suggestion_model(
        Run.trial(spark), HashedForge(Snapshot(spark, folder), sync_settings)
    )
