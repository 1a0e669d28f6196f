"""Convert plans to audit log entries with a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

AUDIT_LOG_SCHEMA = (
    "run_id string, job string, action string, subject string, detail string"
)
DOCS_JOB = "docs"


def build_link_entries(plan: DataFrame) -> DataFrame:
    """Return one entry per link change. The subject is the deleted link or newly linked project."""
    return plan.select(
        col("reason").alias("action"),
        coalesce("link_id", "project_id").cast("string").alias("subject"),
        col("path").alias("detail"),
    )


def build_repair_entries(repairs: DataFrame) -> DataFrame:
    """Return one entry per repaired link, with the overwritten path as its detail."""
    return repairs.select(
        concat(lit("repaired_"), "repaired").alias("action"),
        col("id").cast("string").alias("subject"),
        col("old_path").alias("detail"),
    )


def doc_entries(plan: DataFrame) -> DataFrame:
    """Return one entry per row, built from its identifier, action and tag columns."""
    return plan.select(
        "action", col("identifier").alias("subject"), col("tag").alias("detail")
    )


def build_failure_entries(results: DataFrame) -> DataFrame:
    """Return one entry per build that failed to produce a site."""
    return doc_entries(
        results.filter(~col("succeeded")).withColumn("action", lit("failed"))
    )
