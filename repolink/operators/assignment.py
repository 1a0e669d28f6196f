"""Greedy first-come, one-to-one assignment of repositories to projects.

Projects are processed in ascending id order, and each gets its first eligible unassigned path.
This is equivalent to assigning each path in order to the lowest eligible unassigned project, or to
scanning all candidate pairs in order. The algorithm is sequential, but only competing candidates
affect each other, and those share a name. The work is therefore partitioned into independent
conflict groups, identified by the ``contest`` column:

* Uncontested groups, the common case, are resolved with an aggregation.
* Groups of up to ``task_rows`` rows are processed sequentially within a single task.
* Larger groups are split into chunks of projects that run in parallel (``_assign_in_chunks``).
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import batched, count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from repolink.operators.components import find_connected_groups
from repolink.operators.pools import CandidatePools
from repolink.scaling import (
    TASK_ROWS,
    materialize,
    materialize_counted,
    materialize_measured,
    semi_join,
    skew_join,
    union_all,
    with_match_flag,
    with_position,
)

_RESULT_COLUMNS = ("name", "project_id", "path", "type", "turn")


def assign_first_come(
    pools: CandidatePools, queue_by: str = "path", task_rows: int = TASK_ROWS
) -> DataFrame:
    """Assign at most one path to each project and at most one project to each path.

    Args:
        pools: The candidate pools.
        queue_by: The column of ``pools.repos`` to order the paths by.
        task_rows: The row count above which a conflict group is split across multiple tasks.

    Returns:
        The name, project_id, path and type of each link to create, with the path's
        ``queue_by`` value as ``turn``.
    """
    entries, metrics = materialize_measured(
        _entries(pools, queue_by),
        "entries",
        all=F.count("*"),
        tied=count_if("shares_path"),
    )
    is_contested = ~col("walkover")
    is_large = col("size") > task_rows
    if metrics["tied"]:
        entries = _merge_connected_names(entries, pools.repos.where("shares_path"))
    groups, n_large = _summarize(entries), 0
    if metrics["all"] > task_rows:
        groups, n_large = materialize_counted(
            groups, "contests", is_contested & is_large
        )
    small_groups = groups.where(is_contested & ~is_large)
    large_groups = groups.where(is_contested & is_large)

    assignments = [
        _assign_uncontested(groups),
        _play(semi_join(entries, small_groups, "contest")),
    ]
    if n_large:
        assignments.append(
            _assign_in_chunks(semi_join(entries, large_groups, "contest"), task_rows)
        )
    return union_all(assignments).select(*_RESULT_COLUMNS)


def _entries(pools: CandidatePools, queue_by: str) -> DataFrame:
    """Union the claims (project_id set) and the queued paths (project_id null) of every name."""
    min_columns = {
        "turn": queue_by,
        "name": "name",
        "type": "type",
        "shares_path": "shares_path",
    }
    paths = (
        pools.claimed_repos()
        .groupBy("pool", "path")
        .agg(*[F.min(column).alias(name) for name, column in min_columns.items()])
    )
    # Hash collisions are harmless here: merging conflict groups never changes the result.
    entries = union_all([paths, pools.claims.drop("roles")])
    return entries.withColumns({"contest": xxhash64("name"), "chunk": lit(0)})


def _merge_connected_names(entries: DataFrame, tied: DataFrame) -> DataFrame:
    """Merge the conflict groups of names connected by shared paths of ``tied`` repositories."""
    components = find_connected_groups(
        tied.select(xxhash64("name").alias("node"), "path")
    ).nodes
    merged = skew_join(
        entries, components.withColumnRenamed("node", "contest"), "contest", "left"
    )
    return merged.withColumn("contest", coalesce("group_id", "contest")).drop(
        "group_id"
    )


def _summarize(entries: DataFrame) -> DataFrame:
    """Aggregate each conflict group to its size, first claim and first path.

    ``walkover`` flags uncontested groups, whose only link is the first project to the first path.
    """
    has_one_pool, has_one_project, has_one_path = (
        F.min(column) == F.max(column) for column in ("pool", "project_id", "path")
    )
    is_claim = isnotnull("project_id")
    return entries.groupBy("contest").agg(
        F.count("*").alias("size"),
        (has_one_pool & (has_one_project | has_one_path)).alias("walkover"),
        F.min(when(is_claim, struct("project_id", "name", "type"))).alias("claim"),
        F.min(when(~is_claim, struct("turn", "path", "type"))).alias("offer"),
    )


def _assign_uncontested(groups: DataFrame) -> DataFrame:
    link_type = coalesce("claim.type", "offer.type").alias("type")
    uncontested = groups.where("walkover")
    return uncontested.select(
        "claim.name", "claim.project_id", "offer.path", link_type, "offer.turn"
    )


def _play(entries: DataFrame) -> DataFrame:
    """Run the greedy assignment within each chunk. A task holds one chunk in memory at a time."""

    def assign_chunk(rows: Iterator[dict]) -> Iterator[dict]:
        queues = defaultdict(deque)
        for project_id, project_rows in groupby(rows, lambda row: row["project_id"]):
            if project_id is None:
                for rank, repo in enumerate(project_rows):
                    queues[repo["pool"]].append((rank, repo))
            elif open_claims := [
                claim for claim in project_rows if queues[claim["pool"]]
            ]:
                claim = min(open_claims, key=lambda claim: queues[claim["pool"]][0][0])
                _, repo = queues[claim["pool"]].popleft()
                link_type = repo["type"] if claim["type"] is None else claim["type"]
                yield claim | {
                    "path": repo["path"],
                    "type": link_type,
                    "turn": repo["turn"],
                }

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        chunks = groupby(rows, lambda row: (row["contest"], row["chunk"]))
        links = (link for _, chunk in chunks for link in assign_chunk(chunk))
        for link_batch in batched(links, 10_000):
            yield pa.RecordBatch.from_pylist(link_batch, arrow_schema)

    entries = entries.select("contest", "chunk", "pool", *_RESULT_COLUMNS)
    arrow_schema = to_arrow_schema(entries.schema)
    return (
        entries.repartition("contest", "chunk")
        .sortWithinPartitions("contest", "chunk", asc_nulls_first("project_id"), "turn")
        .mapInArrow(assign_partition, entries.schema)
    )


def _assign_in_chunks(entries: DataFrame, task_rows: int) -> DataFrame:
    """Assign large conflict groups in parallel chunks of consecutive projects.

    The result is identical to a sequential run. A chunk depends on earlier chunks only through its
    start offset in each pool's queue. Every chunk runs from estimated offsets, which are then
    corrected from the number of paths consumed. Only chunks with a wrong estimate are recomputed.
    The first chunk is correct immediately and each iteration finalizes at least one more; in
    practice the offsets converge within a few iterations.
    """
    entries = materialize(entries, "entries")
    is_claim = isnotnull("project_id")
    ranked_paths = with_position(entries.where(~is_claim), ["pool"], ["turn"])
    queues = materialize(
        ranked_paths.select("pool", "position", "turn", "path", "type"), "queues"
    )
    claims = materialize(
        _split_into_chunks(entries.where(is_claim), task_rows), "chunks"
    )

    chunk_keys = ["contest", "chunk"]
    zero = lit(0).cast("bigint")
    results = []
    offsets = claims.select(*chunk_keys, "pool").distinct()
    offsets = offsets.withColumns(
        {"position": zero, "taken": zero, "last_pass": lit(0)}
    )
    prior_chunks = (
        Window.partitionBy("pool")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for iteration in count():
        is_pending = col("last_pass") == iteration
        assigned = materialize(
            _play(
                _build_chunk_entries(
                    claims, queues, offsets.where(is_pending), task_rows
                )
            ),
            "pass",
        )
        results.append(assigned.withColumn("last_pass", lit(iteration)))
        corrected = (
            offsets.join(
                assigned.groupBy("pool", "chunk").count(), ["pool", "chunk"], "left"
            )
            .withColumn("taken", when(is_pending, col("count")).otherwise(col("taken")))
            .withColumnRenamed("position", "guess")
            .withColumn("position", coalesce(F.sum("taken").over(prior_chunks), zero))
        )
        is_changed = col("guess") != col("position")
        corrected, n_changed = materialize_counted(
            corrected.drop("count"), "starts", is_changed
        )
        if not n_changed:
            return semi_join(union_all(results), corrected, [*chunk_keys, "last_pass"])
        next_pass = when(col("again"), iteration + 1).otherwise(col("last_pass"))
        flagged = with_match_flag(
            corrected, corrected.where(is_changed), chunk_keys, "again"
        )
        offsets = flagged.withColumn("last_pass", next_pass).drop("again", "guess")


def _split_into_chunks(claims: DataFrame, task_rows: int) -> DataFrame:
    """Split claims into chunks of about ``task_rows`` rows, keeping each project in one chunk."""
    claims = claims.select("contest", "pool", "name", "project_id", "type")
    numbered = with_position(claims, ["contest"], ["project_id", "pool"])
    chunk_id = floor(F.min("position") / task_rows)
    return skew_join(
        claims,
        numbered.groupBy("project_id").agg(chunk_id.alias("chunk")),
        "project_id",
    )


def _build_chunk_entries(
    claims: DataFrame, queues: DataFrame, offsets: DataFrame, task_rows: int
) -> DataFrame:
    """Return each chunk's open claims and as many paths from each queue as it could consume."""
    queue_heads = skew_join(offsets, queues, ["pool", "position"]).select(
        "pool", "chunk", col("position").alias("start"), "turn"
    )
    # A project follows fewer than task_rows others in its chunk, each consuming from one queue.
    # At least one of its top task_rows queues is therefore intact, so the rest can be pruned.
    ranked = with_position(
        claims.join(queue_heads, ["pool", "chunk"]), ["project_id"], ["turn"]
    )
    open_claims = ranked.where(col("position") < task_rows)

    claim_counts = open_claims.groupBy("contest", "chunk", "pool", "start").count()
    positions = sequence("start", col("start") + col("count") - 1)
    required_positions = claim_counts.select(
        "contest", "chunk", "pool", explode(positions).alias("position")
    )
    return union_all(
        [open_claims, skew_join(required_positions, queues, ["pool", "position"])]
    )
