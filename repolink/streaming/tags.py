"""Streaming jobs that process tag observations.

Late data is never dropped, so there are no watermarks and state grows without bound.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    max_by,
    when,
)

from repolink.functions.times import is_late, release_date
from repolink.functions.versions import version_sort_key
from repolink.operators.links import with_readable_flag
from repolink.operators.releases import latest_release, filter_release_tags
from repolink.operators.targets import get_doc_targets
from repolink.plans.docs import get_markers
from repolink.scaling import materialize, prefilter, semi_join, skew_join
from repolink.settings import DocSettings
from repolink.sinks.tables import KeyedTable
from repolink.sources.published import get_published_markers
from repolink.sources.snapshot import Snapshot
from repolink.streaming.base import UpsertJob


class ReleaseQueue(UpsertJob):
    """Maintains a queue of the projects whose latest release differs from their marker.

    The state is one tag per watched repository, and links are static. Use ``DocPlan`` to also
    stream new links, or ``LiveReleases`` for a feed that includes tag withdrawals.
    """

    table = "repo_tags"
    schema = "identifier string, root_url string, tag string, marker string"
    key = ("identifier",)

    def __init__(self, snapshot: Snapshot, folder: str, settings: DocSettings):
        super().__init__(snapshot, folder)
        self.settings = settings

    def prepare(self) -> None:
        tables = self.snapshot
        module = self.settings.module
        targets = get_doc_targets(
            tables["tracker_projects"], tables["repo_links"], module
        )
        readable = with_readable_flag(
            targets, tables["storage_dirs"], "root_url"
        ).filter("readable")
        markers = get_markers(get_published_markers(tables))
        watched = readable.select("identifier", "root_url").join(
            markers, "identifier", "left"
        )
        self._watched = materialize(watched, "watched")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_release(prefilter(stream_df, self._watched, "root_url"))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        updates = skew_join(self._watched, self.stored(batch_df), "root_url")
        return updates.withColumn("deleted", col("tag").eqNullSafe(col("marker")))


class LiveReleases(UpsertJob):
    """Maintains each repository's latest live release from observation and withdrawal events.

    An observed tag is live unless it was withdrawn after it was last seen, regardless of arrival
    order. Falling back to the next highest release requires all of a repository's other releases,
    which Spark's state store could only provide as a single group. Event timestamps are therefore
    kept in a keyed table, from which the repositories in each batch are re-aggregated across any
    number of tasks.
    """

    table = "tag_events"
    schema = "root_url string, tag string, highest_tag string, n_live bigint, n_withdrawn bigint"
    key = ("root_url",)

    def __init__(self, snapshot: Snapshot, folder: str):
        super().__init__(snapshot, folder)
        self.times = KeyedTable(
            self.spark,
            f"{folder}/times",
            "root_url string, tag string, seen_at timestamp, withdrawn_at timestamp",
            key=["root_url", "tag"],
            merge={"seen_at": F.max, "withdrawn_at": F.max},
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_release_tags(stream_df)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        is_withdrawn = col("withdrawn")
        event_time = col("at")
        tag_times = batch_df.groupBy("root_url", "tag").agg(
            F.max(when(~is_withdrawn, event_time)).alias("seen_at"),
            F.max(when(is_withdrawn, event_time)).alias("withdrawn_at"),
        )
        tag_times = self.stored(tag_times)
        self.times.upsert(label, tag_times)
        super().write_batch(tag_times, label)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        seen_tags = self.times.read_ranges(batch_df.select("root_url")).dropna(
            subset="seen_at"
        )
        is_live = coalesce(col("withdrawn_at") <= col("seen_at"), lit(True))
        releases = (
            seen_tags.withColumn("key", version_sort_key(col("tag")))
            .groupBy("root_url")
            .agg(
                max_by("tag", when(is_live, col("key"))).alias("tag"),
                max_by("tag", "key").alias("highest_tag"),
                count_if(is_live).alias("n_live"),
                count_if(~is_live).alias("n_withdrawn"),
            )
        )
        return semi_join(releases, batch_df, "root_url")


class TagCatalog(UpsertJob):
    """Maintains each tag's creation, first-seen and last-seen times and its observation count."""

    table = "repo_tags"
    schema = (
        "root_url string, tag string, tagged_at timestamp, first_seen timestamp, "
        "last_seen timestamp, sightings bigint"
    )
    key = ("root_url", "tag")
    merge = {
        "tagged_at": F.min,
        "first_seen": F.min,
        "last_seen": F.max,
        "sightings": F.sum,
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # A duplicate poll is not a new observation, but it may still have an earlier tagged_at.
        by_poll = _with_batch_time(stream_df).groupBy(*self.key, "seen_at")
        return by_poll.agg(
            F.min("tagged_at").alias("tagged_at"),
            _is_first_seen_in_batch().alias("is_new"),
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self.key).agg(
            F.min("tagged_at").alias("tagged_at"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count_if("is_new").alias("sightings"),
        )


class ReleaseActivity(UpsertJob):
    """Maintains daily counts of releases, repositories with releases, and releases only seen late."""

    table = "repo_tags"
    schema = "release_date date, n_releases bigint, n_repos bigint, n_late bigint"
    key = ("release_date",)
    merge = {"n_releases": F.sum, "n_repos": F.sum, "n_late": F.sum}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Streaming aggregations don't support distinct counts, so the state tracks what has been
        # counted for each day: one key per release, plus one per repository with a null tag.
        is_on_time = ~is_late(col("tagged_at"), col("seen_at"))
        return (
            _with_batch_time(filter_release_tags(stream_df))
            .withColumn("release_date", release_date(col("tagged_at"), col("seen_at")))
            .withColumn("tag", explode(array("tag", lit(None))))
            .groupBy("release_date", "root_url", "tag")
            .agg(
                _is_first_seen_in_batch().alias("is_new"),
                _is_first_seen_in_batch(is_on_time).alias("is_newly_punctual"),
            )
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        # A release counts as late until an on-time row for it arrives, in this or a later batch.
        is_release = isnotnull("tag")
        n_releases = count_if(is_release & col("is_new"))
        return batch_df.groupBy("release_date").agg(
            n_releases.alias("n_releases"),
            count_if(~is_release & col("is_new")).alias("n_repos"),
            (n_releases - count_if(is_release & col("is_newly_punctual"))).alias(
                "n_late"
            ),
        )


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the batch timestamp, which is constant within a micro-batch and stable across retries."""
    return stream_df.withColumn("batch_time", current_timestamp())


def _is_first_seen_in_batch(condition: Column | bool = True) -> Column:
    """Return an aggregate that is true if only the current batch has rows matching ``condition``.

    ``dropDuplicates`` would shuffle every duplicate to the one task that holds its state, whereas
    partial aggregation deduplicates rows before the shuffle.
    """
    batch_time = when(lit(condition), col("batch_time"))
    now = current_timestamp()
    return (F.min(batch_time) == now) & (F.max(batch_time) == now)
