"""Identify release tags and find each repository's latest release."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, lit, max_by, struct

from repolink.functions.times import utc_date
from repolink.functions.versions import is_release, version_sort_key
from repolink.operators.links import get_readable_roots
from repolink.scaling import semi_join, with_position


def filter_release_tags(tags: DataFrame) -> DataFrame:
    """Return the rows whose tag is a release."""
    return tags.filter(is_release(col("tag")))


def linked_tags(tags: DataFrame, links: DataFrame, dirs: DataFrame) -> DataFrame:
    """Return each distinct root_url and tag of linked, readable repos, with ``is_release``."""
    distinct_tags = tags.select("root_url", "tag").distinct()
    readable_tags = semi_join(
        distinct_tags, get_readable_roots(links, dirs), "root_url"
    )
    return readable_tags.withColumn("is_release", is_release(col("tag")))


def latest_release(tags: DataFrame) -> DataFrame:
    """Return the highest release ``tag`` per root_url. Supports batch and streaming input.

    Partial aggregation keeps one tag per repository in each task, so the rest are never shuffled.
    """
    keyed = filter_release_tags(tags).select(
        "root_url", "tag", version_sort_key(col("tag")).alias("key")
    )
    return keyed.groupBy("root_url").agg(max_by("tag", "key").alias("tag"))


def get_latest_releases_per_period(
    tags: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the highest release ``tag`` per root_url in each period delimited by ``cutoffs``.

    Each row's ``seen_at`` falls within its period, so ``latest_release`` gives the same result on
    these rows as on the full table, both before any cutoff and over all time.
    """
    period = sum(((col("seen_at") >= cutoff).cast("int") for cutoff in cutoffs), lit(0))
    keyed = filter_release_tags(tags).withColumns(
        {"period": period, "key": version_sort_key(col("tag"))}
    )
    aggregations = max_by("tag", "key").alias("tag"), F.max("seen_at").alias("seen_at")
    return keyed.groupBy("root_url", "period").agg(*aggregations).drop("period")


def rank_versions(tags: DataFrame) -> DataFrame:
    """Return each distinct root_url and release tag with a ``version_rank`` (1 is the latest)."""
    releases = filter_release_tags(tags).select("root_url", "tag").distinct()
    keyed = releases.withColumn("key", version_sort_key(col("tag")))
    ranked = with_position(keyed, ["root_url"], [desc("key")])
    return ranked.select("root_url", "tag", (col("position") + 1).alias("version_rank"))


def release_history(tags: DataFrame) -> DataFrame:
    """Return each root_url and ``tag`` that was the latest known release at the end of a UTC day.

    ``valid_from`` and ``valid_to`` give the validity interval; ``valid_to`` is null for the current
    release. ``n_passed_over`` counts the other releases first seen in that interval. Only a
    repository's highest release per day is sorted, so its window has at most one row per day.
    """
    day, best_release = col("day"), col("best")
    daily_releases = (
        filter_release_tags(tags)
        .groupBy("root_url", "tag")
        .agg(utc_date(F.min("seen_at")).alias("day"))
        .withColumn("release", struct(version_sort_key(col("tag")).alias("key"), "tag"))
        .groupBy("root_url", day)
        .agg(F.max("release").alias("best"), count("*").alias("n_new"))
    )
    day_window = Window.partitionBy("root_url").orderBy(day)
    return (
        daily_releases.withColumns(
            {
                "best": F.max(best_release).over(day_window),
                "next": lead(day).over(day_window),
            }
        )
        .groupBy("root_url", best_release["tag"].alias("tag"))
        .agg(
            F.min(day).alias("valid_from"),
            max_by("next", day).alias("valid_to"),
            (F.sum("n_new") - 1).alias("n_passed_over"),
        )
    )
