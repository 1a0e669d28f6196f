"""Predefined queries that run individual job steps against a snapshot folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, isnotnull

from repolink.functions.scm import get_scm_family
from repolink.functions.wide_charsets import BINARY
from repolink.jobs.workspace import Run
from repolink.operators import (
    doc_text,
    entitlement,
    files,
    links,
    manifests,
    releases,
    rules,
    targets,
)
from repolink.operators.assignment import assign_first_come
from repolink.operators.files import TREE_KEYS
from repolink.operators.forges import (
    Forge,
    HashedForge,
    NamedForge,
    build_forges,
    union_per_forge,
)
from repolink.operators.pools import build_combined_pools, build_candidate_pools
from repolink.settings import STANDARD_DOCS, STANDARD_SYNC, DocSettings, SyncSettings
from repolink.sources.snapshot import Snapshot

_LOCALISING_SETTINGS = replace(STANDARD_DOCS, rules=doc_text.LOCALISING_RULES)
_NO_SCRIPT_SETTINGS = replace(STANDARD_DOCS, rules=(), block_deletions=())


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Git and Mercurial links whose repository no longer exists in storage."""
    snapshot = Snapshot(spark, folder)
    family = get_scm_family(col("type")).alias("family")
    return links.broken_links(snapshot["repo_links"], snapshot["storage_dirs"]).select(
        col("id").alias("link_id"), "project_id", family, "url", "root_url"
    )


def mislinked_links(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return the links that attach a forge's repository to a project with a different name."""
    snapshot = Snapshot(spark, folder)

    def find_mislinked(forge: Forge) -> DataFrame:
        repos = links.get_two_lowest_names(forge.policed_repos)
        return links.mislinked_links(snapshot["repo_links"], forge.all_projects, repos)

    mislinked = union_per_forge(build_forges(snapshot, sync), find_mislinked)
    return mislinked.select(
        "link_id", "forge", "path", "repo_name", "project_id", "project_name"
    )


def resolve_repo_owners(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Resolve the owner of every repository on both forges to tracker users."""
    owners = union_per_forge(
        build_forges(Snapshot(spark, folder), sync),
        lambda forge: entitlement.resolve_owners(forge.owned_repos, forge.addresses),
    )
    return owners.select("forge", "path", "email", "user_id")


def match_projects(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Count the projects with each repository's name, to identify unmatched and ambiguous ones."""
    return union_per_forge(
        build_forges(Snapshot(spark, folder), sync),
        lambda forge: entitlement.match_projects(forge.repos, forge.projects),
    )


def authorized_pairs(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return the users authorized to link repositories to each project, with their roles."""
    snapshot = Snapshot(spark, folder)
    members = snapshot["member_roles"]
    roles = snapshot["tracker_roles"]
    return entitlement.authorized_pairs(
        entitlement.get_role_holders(members, roles, sync.roles)
    )


def hashed_candidates(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return hashed-forge repositories whose owner has an allowed role in a same-named project."""
    return HashedForge(Snapshot(spark, folder), sync).candidates


def named_candidates(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return the named forge's link candidates; both the owner and the project must be active."""
    return NamedForge(Snapshot(spark, folder), sync).candidates


def unlinked_candidates(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Return the projects that each forge could link without deleting any existing link.

    Each row includes the count and the minimum of the unlinked paths available to the project.
    """
    snapshot = Snapshot(spark, folder)
    forges = build_forges(snapshot, sync)
    existing_links = snapshot["repo_links"]
    repos = links.filter_unlinked_repos(
        union_per_forge(forges, lambda forge: forge.owned_repos), existing_links
    )
    grants = links.filter_unlinked_projects(
        union_per_forge(forges, lambda forge: forge.grants), existing_links
    )
    claims = build_candidate_pools(repos, grants, apart_by=("forge",)).sized_claims()
    return claims.groupBy("forge", "name", "project_id").agg(
        F.sum("n_paths").alias("n_paths"), F.min("first_path").alias("first_path")
    )


def assign_links(
    spark: SparkSession, folder: str, sync: SyncSettings = STANDARD_SYNC
) -> DataFrame:
    """Build a link table from scratch: one repository from either forge per project, in order."""
    pools = build_combined_pools(build_forges(Snapshot(spark, folder), sync))
    return assign_first_come(pools).drop("turn")


def doc_targets(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return the projects to build documentation for, each with its source repository."""
    snapshot = Snapshot(spark, folder)
    return targets.get_doc_targets(
        snapshot["tracker_projects"], snapshot["repo_links"], docs.module
    )


def doc_enabled_links(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return all links of documented projects, showing which are skipped for an older link."""
    all_links = Snapshot(spark, folder)["repo_links"]
    return targets.doc_enabled_links(all_links, doc_targets(spark, folder, docs))


def rank_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each repository's releases from newest to oldest."""
    return releases.rank_versions(Snapshot(spark, folder)["repo_tags"])


def latest_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's latest release, from which its documentation is built."""
    return releases.latest_release(Snapshot(spark, folder)["repo_tags"])


def backfill_release_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill which release each nightly run would have selected, and how many were skipped."""
    history = releases.release_history(Snapshot(spark, folder)["repo_tags"])
    return Run.trial(spark).store("release_history", "backfill", history)


def transcode_files(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Transcode every visible source file to UTF-8; the text is null if conversion fails."""
    run = Run.trial(spark)
    converted = files.transcode_files(_files(spark, folder), docs.fallback_charsets)
    stored = run.store(
        "text_files",
        "transcode",
        converted.withColumn("problem", files.conversion_failure_reason()),
    )
    run.store("unconverted_files", "transcode", stored.filter(isnotnull("problem")))
    return stored.drop("problem")


def decode_wide_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode UTF-16 and UTF-32 source files. Other files with NUL bytes are treated as binary."""
    run = Run.trial(spark)
    stored = run.store(
        "wide_files", "decode", files.decode_wide_files(_files(spark, folder))
    )
    binaries = stored.filter(col("encoding") == BINARY).withColumnRenamed(
        "encoding", "problem"
    )
    run.store("unconverted_files", "decode", binaries)
    return stored


def extract_manifests(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Extract each release's manifest base directories and package flags, skipping unsafe lines."""
    return manifests.read_manifests(
        _files(spark, folder), docs.fallback_charsets
    ).select(
        *TREE_KEYS,
        array_join("basedirs", ",").alias("basedirs"),
        array_join("packages", " ").alias("pkgs"),
        manifests.package_flags(col("packages")).alias("package_flags"),
    )


def ignored_manifest_lines(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Report the manifest settings that a build ignores and why, so that authors can fix them."""
    return manifests.find_ignored_lines(_files(spark, folder), docs.fallback_charsets)


def select_source_files(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Return the input files of the manifest-driven tool for each release."""
    repo_files = _files(spark, folder)
    return manifests.find_source_files(
        repo_files, manifests.read_manifests(repo_files, docs.fallback_charsets)
    )


def overlay_settings(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Apply the site's overrides and the project title to every generated tool config."""
    target_projects = doc_targets(spark, folder, docs)
    return doc_text.overlay_configs(
        _files(spark, folder), target_projects, docs.overrides
    )


def rewrite_text(
    spark: SparkSession, folder: str, docs: DocSettings = _LOCALISING_SETTINGS
) -> DataFrame:
    """Apply a site's custom rules to the matching generated files, and count the edits."""
    generated = _files(spark, folder).filter(files.is_file(files.TOOL_ORIGIN))
    edited = rules.rewrite_text(generated, docs.rules)
    return Run.trial(spark).store("edited_files", "edit", edited).drop("n_blocks")


def run_edit_script(
    spark: SparkSession, folder: str, docs: DocSettings = _NO_SCRIPT_SETTINGS
) -> DataFrame:
    """Run a site's edit script on matching generated files, counting deletions and replacements.

    Without a script, remove menus from all pages and stylesheets, and link calls to their symbols.
    """
    generated = _files(spark, folder).filter(files.is_file(files.TOOL_ORIGIN))
    path = col("path")
    if docs.script:
        edited = rules.rewrite_text(generated, docs.script)
    else:
        web_files = generated.filter(path.endswith(".html") | path.endswith(".css"))
        edited = rules.edit_files(
            web_files, doc_text.build_symbol_link_script(generated)
        )
    return Run.trial(spark).store("edited_files", "edit", edited)


def patch_stylesheets(spark: SparkSession, folder: str) -> DataFrame:
    """Patch every generated stylesheet so that it does not affect the tracker's own page."""
    return doc_text.patch_stylesheets(_files(spark, folder))


def patch_latex_files(spark: SparkSession, folder: str) -> DataFrame:
    """Patch the LaTeX sources of releases that request a PDF to build non-interactively."""
    return doc_text.patch_print_files(_files(spark, folder))


def render_readmes(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Render each release's README as HTML, both with and without escaping its markup."""
    return doc_text.extract_readme_texts(
        _files(spark, folder), docs.fallback_charsets
    ).select(
        *TREE_KEYS,
        "path",
        doc_text.render_readme_html(col("text"), escape=False).alias("html"),
        doc_text.render_readme_html(col("text"), escape=True).alias("escaped_html"),
    )


def splice_readmes(
    spark: SparkSession, folder: str, docs: DocSettings = STANDARD_DOCS
) -> DataFrame:
    """Insert each release's README into its generated front page."""
    return doc_text.splice_readmes(
        _files(spark, folder), docs.fallback_charsets, docs.escape_html
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder)["repo_files"]
