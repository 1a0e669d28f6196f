"""Plan a link sync and compute the resulting link table."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from repolink.functions.scm import get_scm_family, store_directory
from repolink.operators.assignment import assign_first_come
from repolink.operators.forges import Forge
from repolink.operators.links import (
    broken_links,
    explode_link_paths,
    filter_links_by_family,
    mislinked_links,
    filter_unlinked_projects,
    filter_unlinked_repos,
    with_readable_flag,
)
from repolink.operators.pools import build_candidate_pools
from repolink.scaling import materialize, prefilter, side_by_side, union_all

LINK_PLAN_SCHEMA = "action string, reason string, link_id bigint, project_id bigint, path string, type string"
LINK_REASONS = ("broken", "mislinked", "new")
DELETE = "delete"
INSERT = "insert"

# Number of interleaved id sequences for new links. Avoids assigning all ids in a single task.
_ID_SEQUENCES = 1024


def plan_sync(forge: Forge) -> DataFrame:
    """Return the deletes and inserts needed to sync the snapshot's links with the forge.

    Broken links are deleted first, then mislinked ones. Inserts are planned last, so a project or
    path freed by a delete can be relinked in the same run.
    """
    forge.snapshot.require("repo_links", "storage_dirs", *forge.tables)
    deletes = materialize(plan_deletes(forge), "deletes")
    inserts = plan_inserts(
        forge, get_remaining_links(forge.snapshot["repo_links"], deletes)
    )
    return union_all([deletes, inserts])


def plan_syncs(forges: tuple[Forge, ...]) -> dict[str, DataFrame]:
    """Plan each forge's sync independently and return the plans keyed by forge label."""
    plan_fns = [partial(plan_sync, forge) for forge in forges]
    plans = side_by_side(forges[0].snapshot.spark, plan_fns)
    return {forge.label: plan for forge, plan in zip(forges, plans)}


def plan_deletes(forge: Forge) -> DataFrame:
    """Return plan rows for the links to delete. Broken takes precedence over mislinked."""
    links = forge.snapshot["repo_links"]
    # Most directories have no link, so prefilter them to reduce the shuffle.
    family_links = filter_links_by_family(links, forge.family)
    link_paths = explode_link_paths(family_links, partial(store_directory, col("type")))
    dirs = prefilter(forge.snapshot["storage_dirs"], link_paths, "path")
    broken = broken_links(links, dirs, (forge.family,))
    mislinked = mislinked_links(links, forge.all_projects, forge.policed_repos)
    return links.join(classify_link_faults(broken, mislinked), "id").select(
        lit(DELETE).alias("action"),
        col("fault").alias("reason"),
        col("id").alias("link_id"),
        "project_id",
        col("url").alias("path"),
        "type",
    )


def classify_link_faults(broken: DataFrame, mislinked: DataFrame) -> DataFrame:
    """Return one ``fault`` per faulty link ``id``, preferring ``broken`` over ``mislinked``."""
    faulty_links = broken.select("id", lit(True).alias("is_broken")).unionByName(
        mislinked.select(col("link_id").alias("id"), lit(False).alias("is_broken"))
    )
    fault = when(bool_or("is_broken"), "broken").otherwise("mislinked")
    return faulty_links.groupBy("id").agg(fault.alias("fault"))


def plan_inserts(forge: Forge, links: DataFrame) -> DataFrame:
    """Return plan rows for new links between projects and paths not already in ``links``."""
    repos = filter_unlinked_repos(forge.owned_repos, links)
    if forge.settings.require_present:
        flagged = with_readable_flag(repos, forge.snapshot["storage_dirs"], "path")
        repos = flagged.filter(col("readable") | get_scm_family(col("type")).isNull())
    pools = build_candidate_pools(repos, filter_unlinked_projects(forge.grants, links))
    return assign_first_come(pools).select(
        lit(INSERT).alias("action"),
        lit("new").alias("reason"),
        "project_id",
        "path",
        "type",
    )


def get_deleted_ids(plan: DataFrame) -> DataFrame:
    """Return the ``id`` of each link that the plan deletes."""
    return plan.filter(col("action") == DELETE).select(col("link_id").alias("id"))


def get_remaining_links(links: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the links that the plan does not delete."""
    return links.join(get_deleted_ids(plan), "id", "left_anti")


def build_new_link_rows(plan: DataFrame) -> DataFrame:
    """Convert the plan's inserts to link table rows, without assigning ids."""
    return plan.filter(col("action") == INSERT).select(
        "project_id",
        col("path").alias("url"),
        col("path").alias("root_url"),
        "type",
        lit("").alias("path_encoding"),
        lit(True).alias("is_default"),
    )


def link_stock(links: DataFrame) -> tuple[int, int]:
    """Return the link count and the maximum id (at least 0), above which new ids are assigned."""
    return tuple(links.agg(count("*"), greatest(F.max("id"), lit(0))).first())


def apply_link_plan(
    links: DataFrame, plan: DataFrame, max_id: int | None = None
) -> DataFrame:
    """Return the link table with the plan applied.

    ``old_id`` holds the id of a retained link and is null for a new one. New ids are greater than
    all ids in ``links``, including deleted ones. They may have gaps but are deterministic, so a
    retried task produces the same ids. Callers that have already run ``link_stock`` can pass
    ``max_id`` to avoid recomputing it.
    """
    if max_id is None:
        _, max_id = link_stock(links)
    sequence = pmod(xxhash64("project_id"), lit(_ID_SEQUENCES))
    row_index = (
        row_number().over(Window.partitionBy(sequence).orderBy("project_id")) - 1
    )
    new_id = row_index.cast("bigint") * _ID_SEQUENCES + sequence + max_id + 1
    remaining_links = get_remaining_links(links, plan).withColumn("old_id", col("id"))
    return union_all(
        [remaining_links, build_new_link_rows(plan).withColumn("id", new_id)]
    )


def delete_batches(ids: DataFrame, n_batches: int) -> DataFrame:
    """Group link ids into numbered, non-empty batches, each with a sorted ``ids`` array.

    Each batch is a single row, so ``n_batches`` should scale with the number of ids.
    """
    batch = pmod("id", lit(n_batches)).cast("int").alias("batch")
    return ids.groupBy(batch).agg(sort_array(collect_list("id")).alias("ids"))
