"""Reports on release trees: diffs between releases, package dependencies and file sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    left,
    length,
    lit,
    percentile_approx,
    sha2,
    when,
)

from repolink.functions.paths import extension, last_segment
from repolink.operators.closure import shortest_paths
from repolink.operators.files import (
    CHECKOUT_ORIGIN,
    TREE_KEYS,
    is_file,
    transcode_files,
)
from repolink.operators.manifests import BINDING_SUFFIX, read_manifests
from repolink.scaling import (
    materialize,
    prefilter,
    salted_join,
    semi_join,
    skew_join,
    union_all,
    with_match_flag,
)

SIZE_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def release_tree_changes(builds: DataFrame, files: DataFrame) -> DataFrame:
    """Return the checkout files that differ between each build's ``marker`` and ``tag`` trees.

    Files are compared by SHA-256, so no content is shuffled, and each pair of trees is compared
    once, however many projects share it. Builds missing either tree produce no rows.
    """
    checkout_files = files.filter(is_file(CHECKOUT_ORIGIN))
    trees = checkout_files.select(*TREE_KEYS)
    old_trees = trees.withColumnRenamed("tag", "marker")
    comparable_builds = semi_join(
        semi_join(builds, trees, TREE_KEYS), old_trees, ["root_url", "marker"]
    )
    upgrades = comparable_builds.select(
        "identifier", "root_url", "marker", col("tag").alias("due")
    )
    upgrades = materialize(upgrades, "upgrades")

    pair_keys = ["root_url", "marker", "due"]
    pair_tags = (
        upgrades.select(*pair_keys)
        .distinct()
        .withColumn("tag", explode(array("marker", "due")))
    )
    digests = prefilter(checkout_files, pair_tags, TREE_KEYS).select(
        *TREE_KEYS,
        "path",
        length("content").cast("bigint").alias("size"),
        coalesce(sha2("content", 256), lit("unreadable")).alias("digest"),
    )

    def get_value_for_tag(tag_column: str, value_column: str) -> Column:
        return F.max(when(col("tag") == col(tag_column), col(value_column)))

    old_digest = get_value_for_tag("marker", "digest")
    new_digest = get_value_for_tag("due", "digest")
    change_type = (
        when(old_digest.isNull(), "added")
        .when(new_digest.isNull(), "removed")
        .when(old_digest != new_digest, "modified")
    )
    changes = (
        salted_join(digests, pair_tags, TREE_KEYS)
        .groupBy(*pair_keys, "path")
        .agg(
            change_type.alias("change"),
            get_value_for_tag("marker", "size").alias("old_bytes"),
            get_value_for_tag("due", "size").alias("new_bytes"),
        )
        .dropna(subset="change")
    )
    return salted_join(upgrades, materialize(changes, "changes"), pair_keys).drop(
        *pair_keys
    )


def package_closure(
    files: DataFrame, latest_releases: DataFrame, fallback_charsets: Sequence[str]
) -> DataFrame:
    """Return each latest release's direct and transitive dependencies at their minimum ``depth``.

    A repository provides the packages that it has bindings for, and depending on one of those
    pulls in all of the provider's dependencies. The graph is traversed between packages, not
    repositories, so the dependencies of a popular package are resolved only once.
    """
    latest_releases = materialize(latest_releases, "latest")
    manifests = read_manifests(files, fallback_charsets).join(
        latest_releases, list(TREE_KEYS), "left_semi"
    )
    direct_deps = manifests.select(
        "root_url", explode(array_distinct("packages")).alias("package")
    )
    direct_deps = materialize(direct_deps, "needs")

    file_name = last_segment(col("path"))
    bindings = files.filter(
        is_file(CHECKOUT_ORIGIN) & col("path").endswith(BINDING_SUFFIX)
    ).select(
        *TREE_KEYS,
        left(file_name, length(file_name) - len(BINDING_SUFFIX)).alias("package"),
    )
    providers = semi_join(
        skew_join(bindings, latest_releases, TREE_KEYS, "left_semi"),
        direct_deps,
        "package",
    )
    providers = materialize(
        providers.select("root_url", "package").distinct(), "provides"
    )

    edges = salted_join(providers, direct_deps.toDF("root_url", "target"), "root_url")
    dependency_paths = shortest_paths(edges.withColumnRenamed("package", "source"))
    reachable_packages = dependency_paths.withColumnRenamed("target", "package")
    transitive_deps = salted_join(
        direct_deps.toDF("root_url", "source"), reachable_packages, "source"
    )
    all_deps = (
        union_all([direct_deps.withColumn("hops", lit(0)), transitive_deps])
        .groupBy("root_url", "package")
        .agg((F.min("hops") + 1).alias("depth"))
    )
    flagged_deps = with_match_flag(all_deps, providers, "package", "provided")
    return flagged_deps.select(*all_deps.columns, "provided")


def profile_file_sizes(files: DataFrame, fallback_charsets: Sequence[str]) -> DataFrame:
    """Summarize readable sources by encoding and extension: counts, bytes and approx. quantiles."""
    sizes = transcode_files(files.dropna(subset="content"), fallback_charsets).select(
        "encoding",
        extension(col("path")).alias("extension"),
        length("content").cast("bigint").alias("size"),
    )
    quantiles = percentile_approx("size", list(SIZE_QUANTILES.values()), accuracy=1000)
    return sizes.groupBy("encoding", "extension").agg(
        count("*").alias("n_files"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        *[quantiles[i].alias(name) for i, name in enumerate(SIZE_QUANTILES)],
    )
