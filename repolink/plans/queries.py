"""Predefined dry-run queries over a snapshot folder. Plans are written to a scratch workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from repolink.jobs.doc_refresh import DocRefresh
from repolink.jobs.link_sync import store_sync_plan
from repolink.jobs.workspace import Run
from repolink.operators.forges import HashedForge, NamedForge, build_forges
from repolink.operators.links import broken_links
from repolink.plans import audit, guard
from repolink.plans import docs as doc_plans
from repolink.plans import links as link_plans
from repolink.scaling import union_all
from repolink.settings import STANDARD_DOCS, STANDARD_SYNC, DocSettings, SyncSettings
from repolink.sources.published import get_published_markers
from repolink.sources.snapshot import Snapshot


def plan_hashed_sync(
    spark: SparkSession, folder: str, sync_settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return each link that the hashed-forge sync would delete or create, with the reason."""
    return store_sync_plan(
        Run.trial(spark), HashedForge(Snapshot(spark, folder), sync_settings)
    ).rows


def plan_named_sync(
    spark: SparkSession, folder: str, sync_settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return each link that the named-forge sync would delete or create, with the reason."""
    return store_sync_plan(
        Run.trial(spark), NamedForge(Snapshot(spark, folder), sync_settings)
    ).rows


def plan_doc_refresh(
    spark: SparkSession, folder: str, doc_settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return the entries a refresh would purge, and each target's build action or skip reason."""
    refresh = DocRefresh(Run.trial(spark), Snapshot(spark, folder), doc_settings)
    return refresh.plan.select("identifier", "action", "tag")


def build_orders(
    spark: SparkSession, folder: str, doc_settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return one build order per stale project, with its checkout, generator and artifact names."""
    snapshot = Snapshot(spark, folder)
    plan = doc_plans.plan_refresh(snapshot, doc_settings, thinned=False)
    return doc_plans.build_orders(plan, snapshot["repo_files"])


def manifest_build_orders(
    spark: SparkSession, folder: str, doc_settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return each pending manifest build's output, option, basedir, package and source arguments."""
    return DocRefresh(
        Run.trial(spark), Snapshot(spark, folder), doc_settings
    ).manifest_orders


def delete_batches(spark: SparkSession, folder: str, n_batches: int = 64) -> DataFrame:
    """Return the ids of broken links as comma-separated lists, one per bulk delete."""
    snapshot = Snapshot(spark, folder)
    broken = broken_links(snapshot["repo_links"], snapshot["storage_dirs"])
    return link_plans.delete_batches(broken, n_batches).select(
        "batch",
        size("ids").cast("bigint").alias("n_ids"),
        array_join(col("ids").cast("array<string>"), ",").alias("ids"),
    )


def run_counts_guard(
    spark: SparkSession,
    folder: str,
    sync_settings: SyncSettings = STANDARD_SYNC,
    doc_settings: DocSettings = STANDARD_DOCS,
) -> DataFrame:
    """Return each job's pending action counts and whether it would exceed its deletion limit."""
    snapshot = Snapshot(spark, folder)
    sync_plans, doc_plan = _build_all_plans(snapshot, sync_settings, doc_settings)
    counts = {
        job: guard.count_sync_actions(
            plan, snapshot["repo_links"], sync_settings.max_delete_fraction
        )
        for job, plan in sync_plans.items()
    }
    published = get_published_markers(snapshot)
    counts[audit.DOCS_JOB] = guard.count_refresh_actions(
        doc_plan, published, doc_settings.max_purge_fraction
    )
    return union_all(
        df.select(lit(job).alias("job"), "*") for job, df in counts.items()
    )


def audit_log(
    spark: SparkSession,
    folder: str,
    sync_settings: SyncSettings = STANDARD_SYNC,
    doc_settings: DocSettings = STANDARD_DOCS,
) -> DataFrame:
    """Return a combined audit log of the actions all three jobs plan on the unmodified snapshot."""
    run = Run.trial(spark)
    sync_plans, doc_plan = _build_all_plans(
        Snapshot(spark, folder), sync_settings, doc_settings
    )
    for job, plan in sync_plans.items():
        run.log(job, audit.build_link_entries(plan))
    run.log(audit.DOCS_JOB, audit.doc_entries(doc_plan))
    return run.workspace.log.read().drop("run_id")


def _build_all_plans(
    snapshot: Snapshot, sync_settings: SyncSettings, doc_settings: DocSettings
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the link plans by forge and the documentation plan, each computed independently."""
    sync_plans = link_plans.plan_syncs(build_forges(snapshot, sync_settings))
    return sync_plans, doc_plans.plan_refresh(snapshot, doc_settings)
