"""Maintain the documentation plan incrementally from the link and tag streams.

A stream-stream join would keep every tag observation in state indefinitely and could not retract a
match when an older link arrives. Instead, both streams feed one aggregation whose state is the
oldest link per project and the latest release per repository. Each batch's changes on one side are
then joined with the stored rows of the other. The documentation root's history can be consumed as
a third stream.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamReader

from repolink.folders import Folder
from repolink.functions.versions import version_sort_key
from repolink.operators.links import with_readable_flag
from repolink.operators.releases import filter_release_tags
from repolink.operators.targets import has_module, release_status
from repolink.plans.docs import PURGE, get_markers
from repolink.scaling import materialize, side_by_side, skew_join, union_all
from repolink.settings import DocSettings
from repolink.sinks.tables import AppendTable, KeyedTable
from repolink.sources.published import filter_visible_entries, get_published_markers
from repolink.sources.schemas import SCHEMAS
from repolink.sources.snapshot import Snapshot
from repolink.streaming.base import StreamJob
from repolink.streaming.state import choose_partition_count

_PLAN_SCHEMA = (
    "identifier string, marker string, link_id bigint, type string, root_url string, "
    "readable boolean, tag string"
)


class DocPlan(StreamJob):
    """Tracks the planned refresh action for each project and published entry, without publishing.

    Rows arrive in the ``repo_tags`` and ``repo_links`` directories in any order. All other tables
    are static. An entry is marked for purging only until a link arrives for its project.
    """

    tables = ("repo_tags", "repo_links")

    def __init__(self, snapshot: Snapshot, folder: str, settings: DocSettings):
        super().__init__(snapshot, folder)
        self.settings = settings
        self.plan = KeyedTable(
            self.spark, f"{folder}/plan", _PLAN_SCHEMA, ["identifier"]
        )
        self.releases = KeyedTable(
            self.spark,
            f"{folder}/releases",
            "root_url string, tag string",
            ["root_url"],
        )

    def prepare(self) -> None:
        markers = materialize(
            get_markers(get_published_markers(self.snapshot)), "markers"
        )
        projects = self._enabled_projects()
        self._projects = materialize(
            projects.join(markers, "identifier", "left"), "projects"
        )
        self.plan.upsert("published", union_all([markers, self.plan.read().limit(0)]))

    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        link = struct(col("id").alias("link_id"), "type", "root_url").alias("link")
        release = struct(version_sort_key(col("tag")).alias("key"), "tag").alias(
            "release"
        )
        tags, links = (
            self._stream(reader, landing_dir, table) for table in DocPlan.tables
        )
        streams = [
            links.select("project_id", link),
            filter_release_tags(tags).select("root_url", release),
        ]
        return union_all(streams)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("project_id", "root_url").agg(
            *_link_and_release_aggregates()
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.apply(self.stored(batch_df), label)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Update the plan for projects whose link or release changed in a materialized batch."""
        if self.plan.has(label):
            return
        release_updates = batch_df.dropna(subset="tag")
        self.releases.upsert(label, release_updates)

        links = batch_df.dropna(subset="link").select("project_id", "link.*")
        link_updates = links.join(self._projects, "project_id")
        existing_targets = self.plan.look_up(release_updates.select("root_url")).drop(
            "tag"
        )
        affected_dfs = [
            with_readable_flag(
                link_updates, self.snapshot["storage_dirs"], "root_url", few=True
            ),
            existing_targets.join(link_updates, "identifier", "left_anti"),
        ]
        targets = materialize(union_all(affected_dfs), "targets")
        latest_releases = self.releases.look_up(targets.select("root_url"))
        self.plan.upsert(label, skew_join(targets, latest_releases, "root_url", "left"))

    def result(self) -> DataFrame:
        return _with_actions(self.plan.read())

    def replay(self, n_batches: int = 3) -> DataFrame:
        """Replay the snapshot's tables, each lagging the previous table by one batch."""
        landing_dir = f"{self.folder}/landing"
        if self.state_partitions is None:
            self.state_partitions = choose_partition_count(
                self.spark, self.snapshot["repo_tags"].count()
            )

        def write_input_batch(table: str, batch_id: int) -> None:
            source_df = self.snapshot[table]
            batch_df = source_df.filter(
                self.replay_batch(source_df, n_batches) == batch_id
            )
            landing_table = AppendTable(
                self.spark, f"{landing_dir}/{table}", SCHEMAS[table]
            )
            landing_table.append(f"replay-{batch_id}-of-{n_batches}", batch_df)

        for step in range(n_batches + len(self.tables) - 1):
            write_tasks = [
                partial(write_input_batch, table, step - lag)
                for lag, table in enumerate(self.tables)
                if 0 <= step - lag < n_batches
            ]
            side_by_side(self.spark, [self._prepare_once, *write_tasks])
            self.catch_up(landing_dir)
        return self.result()

    def _enabled_projects(self) -> DataFrame:
        projects = self.snapshot["tracker_projects"].filter(
            has_module(self.settings.module)
        )
        return projects.select(col("id").alias("project_id"), "identifier")

    def _stream(
        self, reader: DataStreamReader, landing_dir: str, table: str
    ) -> DataFrame:
        Folder(self.spark, f"{landing_dir}/{table}").create(exist_ok=True)
        return reader.schema(SCHEMAS[table]).parquet(f"{landing_dir}/{table}")


class DocBacklog(DocPlan):
    """A ``DocPlan`` that accounts for concurrent refreshes, so completed work is no longer pending.

    Markers come from ``DocRoot.history`` instead of the snapshot. History rows arrive in the
    ``doc_history`` directory and may be out of order or duplicated. Only each entry's highest
    version is used, so a late row cannot restore a purged entry, and a site rolled back to an old
    release becomes pending again.
    """

    tables = (*DocPlan.tables, "doc_history")

    def __init__(self, snapshot: Snapshot, folder: str, settings: DocSettings):
        super().__init__(snapshot, folder, settings)
        self.markers = KeyedTable(
            self.spark,
            f"{folder}/markers",
            "identifier string, marker string",
            ["identifier"],
        )

    def prepare(self) -> None:
        projects = self._enabled_projects().withColumn(
            "marker", lit(None).cast("string")
        )
        self._projects = materialize(projects, "projects")

    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        is_deleted = (col("change") == "removed").alias("deleted")
        entry = struct("version", is_deleted, col("tag").alias("marker")).alias("entry")
        entries = self._stream(reader, landing_dir, "doc_history").select(
            "identifier", entry
        )
        return union_all(
            [super().arrivals(reader, landing_dir), filter_visible_entries(entries)]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped = stream_df.groupBy("project_id", "root_url", "identifier")
        return grouped.agg(
            *_link_and_release_aggregates(), F.max("entry").alias("entry")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.markers.upsert(
            label, batch_df.dropna(subset="entry").select("identifier", "entry.*")
        )
        super().apply(batch_df, label)

    def result(self) -> DataFrame:
        targets = self.plan.read().drop("marker")
        return _with_actions(targets.join(self.markers.read(), "identifier", "full"))


def _link_and_release_aggregates() -> list[Column]:
    return [F.min("link").alias("link"), F.max("release")["tag"].alias("tag")]


def _with_actions(plan_df: DataFrame) -> DataFrame:
    action = when(isnull("link_id"), PURGE).otherwise(release_status()).alias("action")
    masked_df = plan_df.withColumn("tag", when(col("readable"), col("tag")))
    return masked_df.select("identifier", action, "tag", "link_id", "root_url")
