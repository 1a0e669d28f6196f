"""Connected components of nodes that are linked, directly or transitively, by shared keys.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration removes a constant fraction of the nodes regardless of topology,
so a chain of a billion nodes takes a few dozen iterations, each on less data than the last.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from repolink.scaling import TASK_ROWS, materialize, materialize_counted, skew_join


class ConnectedGroups(NamedTuple):
    """The result of ``find_connected_groups``. Each group_id is the group's minimum node id.

    Attributes:
        nodes: The node and group_id of every node that shares a key with another node.
        keys: Every key with its group_id, including the keys of isolated nodes.
    """

    nodes: DataFrame
    keys: DataFrame


def find_connected_groups(
    node_keys: DataFrame, task_rows: int = TASK_ROWS
) -> ConnectedGroups:
    """Find the groups of nodes that share keys, directly or transitively.

    Args:
        node_keys: A bigint ``node`` column. All other columns form the key and must be non-null.
        task_rows: The edge count at or below which the contracted graph is labeled in one task.
    """
    key_columns = [column for column in node_keys.columns if column != "node"]
    hubs = node_keys.groupBy(*key_columns).agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = materialize(hubs, "hubs")
    # Link each node to its key's minimum node (a star graph) to avoid generating all pairs.
    spokes = skew_join(node_keys, hubs.filter(col("hub") != col("last")), key_columns)
    edges = materialize(_build_edges(spokes, "node", "hub"), "edges")

    labels = materialize(label_components(edges, task_rows), "labels")
    group_ids = labels.groupBy("label").agg(F.min("node").alias("group_id"))
    nodes = materialize(skew_join(labels, group_ids, "label").drop("label"), "groups")

    keys = skew_join(hubs.withColumnRenamed("hub", "node"), nodes, "node", "left")
    return ConnectedGroups(
        nodes, keys.select(*key_columns, coalesce("group_id", "node").alias("group_id"))
    )


def label_components(edges: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return each ``node`` of the materialized edges (a, b) with its component's unique ``label``."""
    contractions = []
    for seed in count():
        leaders = materialize(_choose_leaders(edges, seed), "leaders")
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint
            )
        edges, n_edges = materialize_counted(
            _build_edges(edges, "leader_a", "leader_b"), "edges"
        )
        if n_edges <= task_rows:
            break

    labels = _union_find(edges)
    for leaders in reversed(contractions):
        labeled = skew_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labeled.select("node", coalesce("label", "leader").alias("label"))
    return labels


def _build_edges(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    edges = pairs.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    )
    return edges.filter(col("a") != col("b")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader``: the node with the lowest hash among it and its neighbors."""

    def seeded_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = (
        when(seeded_hash("a") < seeded_hash("b"), col("a"))
        .otherwise(col("b"))
        .alias("winner")
    )
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return candidates.groupBy("node").agg(
        min_by("winner", seeded_hash("winner")).alias("leader")
    )


def _union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find in one task. The caller must ensure the graph is small."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "label": [find_root(n) for n in parent]}
            )

    return edges.coalesce(1).mapInArrow(label_partition, "node bigint, label bigint")
