"""Reports on release activity and the freshness of published releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
)

from repolink.functions.times import release_date
from repolink.functions.versions import (
    is_plain_release,
    numeric_version_sort_key,
    version_sort_key,
)
from repolink.operators.releases import rank_versions, filter_release_tags
from repolink.plans.docs import get_markers
from repolink.scaling import materialize, semi_join, skew_join

# 2**14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_BITS = 14


def release_lag(targets: DataFrame, published: DataFrame, tags: DataFrame) -> DataFrame:
    """For each target with releases, return its marker, latest tag and count of releases behind."""
    target_markers = targets.join(get_markers(published), "identifier", "left")
    target_markers = materialize(
        target_markers.select("identifier", "root_url", "marker"), "targets"
    )
    ranked_tags = rank_versions(semi_join(tags, target_markers, "root_url"))
    rank = col("version_rank")
    latest_tags = ranked_tags.filter(rank == 1).select(
        "root_url", col("tag").alias("latest_tag")
    )
    state = (
        when(isnull("marker"), "unpublished")
        .when(rank == 1, "current")
        .when(rank > 1, "behind")
        .otherwise("unknown")
    )
    with_latest = skew_join(target_markers, latest_tags, "root_url")
    marker_ranks = ranked_tags.withColumnRenamed("tag", "marker")
    return skew_join(with_latest, marker_ranks, ["root_url", "marker"], "left").select(
        "identifier",
        "marker",
        "latest_tag",
        state.alias("state"),
        (rank - 1).alias("releases_behind"),
    )


def retagged_releases(
    targets: DataFrame, published: DataFrame, tags: DataFrame
) -> DataFrame:
    """Find targets whose marker refers to a tag with more than one ``tagged_at`` value.

    A refresh compares only tag names, so such a site may show code that the tag no longer
    points to. Delete its marker to force a rebuild.
    """
    recreated_tags = (
        tags.groupBy("root_url", "tag")
        .agg(
            F.min("tagged_at").alias("first_made"),
            F.max("tagged_at").alias("last_made"),
        )
        .filter(col("first_made") < col("last_made"))
    )
    published_targets = targets.join(published, "identifier")
    return skew_join(published_targets, recreated_tags, ["root_url", "tag"]).select(
        "identifier", *recreated_tags.columns
    )


def version_order_conflicts(tags: DataFrame) -> DataFrame:
    """Find repositories whose latest release, in version order, is not their highest plain one.

    The ``cause`` is ``prefix`` if a ``v`` prefix outranks a higher version number, and ``suffix``
    if a suffix such as ``-rc1`` outranks the final release.
    """
    tag = col("tag")
    keyed_tags = filter_release_tags(tags).withColumns(
        {"key": version_sort_key(tag), "numbers": numeric_version_sort_key(tag)}
    )
    keyed_tags = keyed_tags.withColumn(
        "plain_key", when(is_plain_release(tag), concat("numbers", tag))
    )
    release = struct("tag", "numbers", isnull("plain_key").alias("has_suffix"))
    highest_releases = keyed_tags.groupBy("root_url").agg(
        max_by(release, "key").alias("chosen"),
        max_by(release, "plain_key").alias("plain"),
    )
    chosen, plain = col("chosen"), col("plain")
    cause = when(plain.numbers > chosen.numbers, "prefix").when(
        chosen.has_suffix & (plain.numbers == chosen.numbers), "suffix"
    )
    return highest_releases.select(
        "root_url",
        chosen.tag.alias("chosen_tag"),
        plain.tag.alias("plain_tag"),
        cause.alias("cause"),
    ).dropna(subset="cause")


def estimate_releasing_repos(tags: DataFrame) -> DataFrame:
    """Estimate monthly releases, and releasing repositories per month and per trailing year.

    The tags are scanned once into monthly HyperLogLog sketches. Each trailing-year estimate is
    the union of twelve monthly sketches.
    """
    month = trunc(release_date(col("tagged_at"), col("seen_at")), "month")
    monthly_sketches = (
        filter_release_tags(tags)
        .groupBy(month.alias("month"))
        .agg(
            hll_sketch_agg(xxhash64("root_url"), SKETCH_BITS).alias("repos"),
            hll_sketch_agg(xxhash64("root_url", "tag"), SKETCH_BITS).alias("releases"),
        )
    )
    is_reporting_month = col("age") == 0
    return (
        monthly_sketches.withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month", "age").alias("month_start"))
        .agg(
            F.max(when(is_reporting_month, hll_sketch_estimate("repos"))).alias(
                "n_repos"
            ),
            hll_sketch_estimate(hll_union_agg("repos")).alias("n_repos_year"),
            F.max(when(is_reporting_month, hll_sketch_estimate("releases"))).alias(
                "n_releases"
            ),
        )
        .dropna(subset="n_repos")
    )
