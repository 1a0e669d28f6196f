"""Streaming jobs that process new repositories and new links.

Each batch first filters the static tables to the join keys it contains. Small batches are
broadcast for this, so the large tables are scanned but not shuffled on every batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    instr,
    isnotnull,
    isnull,
    lit,
    substr,
    when,
)

from repolink.functions.scm import get_scm_family
from repolink.operators.assignment import assign_first_come
from repolink.operators.entitlement import get_project_names
from repolink.operators.forges import HashedForge, build_forges, union_per_forge
from repolink.operators.links import (
    broken_links,
    explode_link_paths,
    mislinked_links,
    get_required_dirs,
    filter_unlinked_projects,
)
from repolink.operators.pools import build_candidate_pools
from repolink.plans.links import classify_link_faults
from repolink.scaling import (
    anti_join,
    materialize,
    materialize_counted,
    semi_join,
    skew_join,
    union_all,
)
from repolink.settings import SyncSettings
from repolink.sinks.tables import AppendTable
from repolink.sources.snapshot import Snapshot
from repolink.streaming.base import StreamJob


class HashedAttach(StreamJob):
    """Attaches each new hashed-forge repository to the eligible unlinked project with the lowest ID.

    Repositories must arrive in ID order. Attachments are append-only. Repositories that share a
    path are each evaluated by their own name and owner until one of them is attached.
    """

    table = "hashed_repos"

    def __init__(self, snapshot: Snapshot, folder: str, settings: SyncSettings):
        super().__init__(snapshot, folder)
        self.settings = settings
        schema = "repo_id bigint, project_id bigint, path string"
        self.attachments = AppendTable(
            self.spark, f"{folder}/attachments", schema, compact_after=32
        )

    def prepare(self) -> None:
        links = self.snapshot["repo_links"]
        grants = HashedForge(self.snapshot, self.settings).grants
        self._open_grants = materialize(
            filter_unlinked_projects(grants, links), "grants"
        )
        hashed_links = explode_link_paths(links).filter(
            col("path").startswith(self.settings.hashed_root)
        )
        self._linked_paths = materialize(hashed_links.select("path"), "paths")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.attachments.append(label, lambda: self._attach(batch_df))

    def result(self) -> DataFrame:
        return self.attachments.read()

    def replay_batch(self, df: DataFrame, n_batches: int) -> Column:
        """Assign rows to batches by equal-width ID ranges, in ascending order."""
        min_id, max_id = (
            bound or 0 for bound in df.agg(F.min("id"), F.max("id")).first()
        )
        upper_bounds = [
            min_id + (max_id - min_id) * n // n_batches for n in range(1, n_batches)
        ]
        return sum(((col("id") > bound).cast("int") for bound in upper_bounds), lit(0))

    def _attach(self, batch_df: DataFrame) -> DataFrame:
        forge = HashedForge(
            self.snapshot.replacing(hashed_repos=self.stored(batch_df)), self.settings
        )
        prior_attachments = self.attachments.read()
        used_paths = union_all([self._linked_paths, prior_attachments])
        repos = anti_join(
            forge.owned_repos, semi_join(used_paths, forge.repos, "path"), "path"
        )
        grants = semi_join(self._open_grants, forge.repos, "name")
        return _attach_repos_in_order(
            repos, skew_join(grants, prior_attachments, "project_id", "left_anti")
        )


class LinkChecks(StreamJob):
    """Validates new links and quarantines those that are broken, mislinked or have no project."""

    table = "repo_links"

    VERDICTS = "link_id bigint, project_id bigint, verdict string"
    PASSING = ("ok", "unchecked")

    def __init__(self, snapshot: Snapshot, folder: str, settings: SyncSettings):
        super().__init__(snapshot, folder)
        self.forges = build_forges(snapshot, settings)
        self.accepted = AppendTable(self.spark, f"{folder}/accepted", self.VERDICTS)
        self.quarantine = AppendTable(self.spark, f"{folder}/quarantine", self.VERDICTS)

    def prepare(self) -> None:
        repos = union_per_forge(
            self.forges, lambda forge: forge.policed_repos.select("path", "name")
        )
        self._policed_repos = materialize(repos, "policed")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        verdicts = materialize(self._judge(self.stored(batch_df)), "verdicts")
        is_accepted = col("verdict").isin(*self.PASSING)
        self.accepted.append(label, verdicts.filter(is_accepted))
        self.quarantine.append(label, verdicts.filter(~is_accepted))

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())

    def _judge(self, links: DataFrame) -> DataFrame:
        project_ids = links.select(col("project_id").alias("id"))
        projects = semi_join(self.forges[0].all_projects, project_ids, "id")
        dirs = semi_join(
            self.snapshot["storage_dirs"], get_required_dirs(links), "path"
        )
        repos = semi_join(self._policed_repos, explode_link_paths(links), "path")
        faults = classify_link_faults(
            broken_links(links, dirs), mislinked_links(links, projects, repos)
        )
        verdict = (
            when(isnotnull("fault"), col("fault"))
            .when(isnull("name"), "no_project")
            .when(get_scm_family(col("type")).isNull(), "unchecked")
            .otherwise("ok")
        )
        links_with_faults = links.join(faults, "id", "left")
        return skew_join(
            links_with_faults, get_project_names(projects), "project_id", "left"
        ).select(col("id").alias("link_id"), "project_id", verdict.alias("verdict"))


def _attach_repos_in_order(repos: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each attachment's repo_id, project_id and path, as if assigned sequentially.

    Repositories are first assigned as if every path were unique. Removing one candidate never
    causes another to lose its attachment, so once a path is attached, all later repositories with
    that path can be dropped. This repeats until no path is attached twice, which takes a single
    iteration when paths are unique.
    """
    unique_path = concat_ws(":", "repo_id", "path")
    original_path = substr("path", instr("path", ":") + 1).alias("path")
    while True:
        pools = build_candidate_pools(repos.withColumn("path", unique_path), grants)
        assigned = assign_first_come(pools, queue_by="repo_id").withColumnRenamed(
            "turn", "repo_id"
        )
        attached = materialize(
            assigned.select("repo_id", "project_id", original_path), "attached"
        )
        path_stats = attached.groupBy("path").agg(F.min("repo_id"), count("*"))
        duplicates = path_stats.toDF("path", "first_id", "n_repos").filter(
            col("n_repos") > 1
        )
        duplicates, n_duplicates = materialize_counted(duplicates, "doubled")
        if not n_duplicates:
            return attached
        should_keep = isnull("first_id") | (col("repo_id") <= col("first_id"))
        remaining_repos = skew_join(repos, duplicates, "path", "left").filter(
            should_keep
        )
        repos = materialize(remaining_repos.select(*repos.columns), "rivals")
