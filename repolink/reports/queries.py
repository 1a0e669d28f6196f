"""Entry points that run each report against a snapshot directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from repolink.operators import similarity
from repolink.operators.forges import Forge, build_forges, union_per_forge
from repolink.operators.pools import build_combined_pools, build_pools_by_forge
from repolink.operators.releases import latest_release
from repolink.operators.targets import get_doc_targets
from repolink.plans.docs import get_pending_builds, plan_refresh
from repolink.plans.links import plan_syncs
from repolink.reports import candidates, identities, links, releases, trees
from repolink.reports import docs as doc_reports
from repolink.settings import STANDARD_DOCS, STANDARD_SYNC, DocSettings, SyncSettings
from repolink.sources.published import get_published_markers
from repolink.sources.snapshot import Snapshot


def blocked_candidates(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Classify each candidate pair as linked, free or blocked, with the link responsible."""
    snapshot = Snapshot(spark, snapshot_dir)
    candidate_pairs = union_per_forge(
        build_forges(snapshot, settings),
        lambda forge: forge.candidates.select("project_id", "path").distinct(),
    )
    return candidates.blocked_candidates(candidate_pairs, snapshot["repo_links"])


def attach_diagnosis(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Report why a sync can or can't attach each repository to a project."""
    return union_per_forge(
        build_forges(Snapshot(spark, snapshot_dir), settings),
        candidates.attach_diagnosis,
    )


def unentitled_links(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Find links that the syncs keep but would no longer create, e.g. after a role is revoked."""
    unentitled = union_per_forge(
        build_forges(Snapshot(spark, snapshot_dir), settings),
        candidates.unentitled_links,
    )
    return unentitled.select("link_id", "forge", "path", "project_id", "identifier")


def case_blind_candidates(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return case-insensitive candidates, flagging those that also match exactly."""
    snapshot = Snapshot(spark, snapshot_dir)

    def compare_case_modes(case_sensitive: Forge) -> DataFrame:
        case_insensitive = type(case_sensitive)(
            snapshot, replace(settings, ignore_case=True)
        )
        return candidates.case_blind_candidates(case_sensitive, case_insensitive)

    return union_per_forge(
        build_forges(snapshot, replace(settings, ignore_case=False)), compare_case_modes
    )


def forge_contention(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Find projects with candidates on both forges, where the result depends on sync order."""
    snapshot = Snapshot(spark, snapshot_dir)
    pools = build_pools_by_forge(build_forges(snapshot, settings))
    return candidates.forge_contention(pools, snapshot["repo_links"])


def role_removal_impact(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Count the candidates and projects lost by removing each role from the allow-list."""
    pools = build_pools_by_forge(build_forges(Snapshot(spark, snapshot_dir), settings))
    return candidates.role_removal_impact(pools, settings.roles)


def assignment_shortfall(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Compare first-come, first-served link counts with the maximum matching per contested name."""
    return candidates.compute_assignment_shortfall(
        build_combined_pools(build_forges(Snapshot(spark, snapshot_dir), settings))
    )


def flapping_links(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Find links that every sync run deletes and recreates because their directory is missing."""
    snapshot = Snapshot(spark, snapshot_dir)
    forges = build_forges(snapshot, settings)
    dirs = snapshot["storage_dirs"]
    plans = plan_syncs(forges)
    return union_per_forge(
        forges,
        lambda forge: links.flapping_links(plans[forge.label], dirs, forge.family),
    )


def storage_reconciliation(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Reconcile forge records, storage and links by path to find orphaned or missing entries."""
    snapshot = Snapshot(spark, snapshot_dir)
    repos = union_per_forge(build_forges(snapshot, settings), lambda forge: forge.repos)
    return links.storage_reconciliation(
        repos, snapshot["storage_dirs"], snapshot["repo_links"]
    )


def link_conflict_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group links that share projects or paths, so that each group can be repaired as a whole."""
    return links.link_conflict_groups(Snapshot(spark, snapshot_dir)["repo_links"])


def identity_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group tracker accounts connected by shared emails, which make ownership ambiguous."""
    snapshot = Snapshot(spark, snapshot_dir)
    return identities.identity_groups(
        snapshot["tracker_users"], snapshot["hashed_users"], snapshot["hashed_repos"]
    )


def similar_project_names(
    spark: SparkSession, snapshot_dir: str, settings: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Suggest project names for unmatched repositories, within an edit distance of two."""
    snapshot = Snapshot(spark, snapshot_dir)
    repos = union_per_forge(build_forges(snapshot, settings), lambda forge: forge.repos)
    return similarity.similar_project_names(repos, snapshot["tracker_projects"])


def release_lag(
    spark: SparkSession, snapshot_dir: str, settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Count how many releases each project's published documentation is behind its repository."""
    snapshot = Snapshot(spark, snapshot_dir)
    targets = get_doc_targets(
        snapshot["tracker_projects"], snapshot["repo_links"], settings.module
    )
    published = get_published_markers(snapshot)
    return releases.release_lag(targets, published, snapshot["repo_tags"])


def retagged_releases(
    spark: SparkSession, snapshot_dir: str, settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Find published releases whose tag was recreated, which the marker alone can't reveal."""
    snapshot = Snapshot(spark, snapshot_dir)
    targets = get_doc_targets(
        snapshot["tracker_projects"], snapshot["repo_links"], settings.module
    )
    published = get_published_markers(snapshot)
    return releases.retagged_releases(targets, published, snapshot["repo_tags"])


def version_order_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find repositories where a suffixed or older ``v`` tag outranks the highest plain release."""
    return releases.version_order_conflicts(Snapshot(spark, snapshot_dir)["repo_tags"])


def approx_releasing_repos(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the number of repositories with a release per month and per trailing 12 months."""
    return releases.estimate_releasing_repos(Snapshot(spark, snapshot_dir)["repo_tags"])


def coverage_report(
    spark: SparkSession, snapshot_dir: str, settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Count linked, broken and documented projects by status and repository type."""
    snapshot = Snapshot(spark, snapshot_dir)
    return doc_reports.coverage_report(
        snapshot["tracker_projects"],
        snapshot["repo_links"],
        snapshot["storage_dirs"],
        plan_refresh(snapshot, settings),
    )


def failed_builds(
    spark: SparkSession, snapshot_dir: str, settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return projects whose build stays pending after a refresh, with the cause of the failure."""
    snapshot = Snapshot(spark, snapshot_dir)
    builds = get_pending_builds(plan_refresh(snapshot, settings))
    return doc_reports.failed_builds(builds, snapshot["repo_files"])


def dead_doc_links(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find links on published pages to missing files, such as a PDF that was never built."""
    return doc_reports.dead_doc_links(Snapshot(spark, snapshot_dir)["doc_files"])


def release_tree_changes(
    spark: SparkSession, snapshot_dir: str, settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return the source files that changed between each published release and the pending one."""
    snapshot = Snapshot(spark, snapshot_dir)
    builds = get_pending_builds(plan_refresh(snapshot, settings))
    return trees.release_tree_changes(builds, snapshot["repo_files"])


def package_closure(
    spark: SparkSession, snapshot_dir: str, settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return each manifest-driven build's dependencies, direct or through hosted bindings."""
    snapshot = Snapshot(spark, snapshot_dir)
    latest_releases = latest_release(snapshot["repo_tags"])
    return trees.package_closure(
        snapshot["repo_files"], latest_releases, settings.fallback_charsets
    )


def approx_file_sizes(
    spark: SparkSession, snapshot_dir: str, settings: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Profile the transcoding workload by encoding and file extension."""
    return trees.profile_file_sizes(
        Snapshot(spark, snapshot_dir)["repo_files"], settings.fallback_charsets
    )
