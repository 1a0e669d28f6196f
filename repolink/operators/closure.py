"""Transitive closure of a directed graph, with all-pairs shortest path lengths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from repolink.scaling import materialize_counted, salted_join, union_all


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return one row per ``source`` and reachable ``target``, with the minimum ``hops``.

    Only the frontier (the longest paths found so far) is extended. A small frontier, as in a
    chain, is joined with all known paths, which doubles the depth per iteration. For a large
    frontier, as in a dense graph, that would produce many duplicate pairs, so it is extended by
    one edge instead. Each iteration materializes only the new pairs. A node reaches itself only
    through a cycle.
    """
    edges = edges.select("source", "target").distinct().withColumn("hops", lit(1))
    edges, n_edges = materialize_counted(edges, "edges")
    paths = edges
    frontier = edges
    n_frontier = n_edges
    depth = 1
    while n_frontier:
        steps, stride = (paths, depth) if n_frontier <= 2 * n_edges else (edges, 1)
        next_steps = steps.toDF("target", "next_target", "next_hops")
        extended_paths = (
            salted_join(frontier, next_steps, "target")
            .groupBy("source", col("next_target").alias("target"))
            .agg(F.min(col("hops") + col("next_hops")).alias("hops"))
        )
        depth += stride
        is_frontier = col("hops") == depth
        new_paths = extended_paths.join(paths, ["source", "target"], "left_anti")
        new_paths, n_frontier = materialize_counted(new_paths, "paths", is_frontier)
        paths = union_all([paths, new_paths])
        frontier = new_paths.filter(is_frontier)
    return paths
