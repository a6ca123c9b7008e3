"""Transitive closure of a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join, tiled_join
from quayside.session import is_broadcastable
from quayside.workspace import scoped_stages, stage


@scoped_stages
def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the shortest path length, ``hops``, for each pair of distinct nodes where ``src`` reaches ``dst``.

    ``edges`` must have no duplicates or self-loops. Extra columns are attributes of ``src`` and are preserved.
    Each iteration extends the frontier (the farthest pairs) by known paths. While the frontier is no larger
    than the edge set, the distance doubles, so a 1,000-edge chain takes ten iterations. High-degree nodes
    enlarge the frontier and would produce many duplicate pairs, so the stride shrinks to as little as one edge.
    """
    src_cols = [name for name in edges.columns if name != "dst"]
    one_hop = stage(edges.withColumn("hops", F.lit(1)))
    layers = [one_hop.rows]
    max_hops = 1
    frontier_size = one_hop.count
    while frontier_size:
        stride = max(1, min(max_hops, max_hops * one_hop.count // frontier_size))
        known_paths = union_by_name(layers)
        frontier = (
            layers[-1]
            .where(f"hops = {max_hops}")
            .drop("hops")
            .withColumnRenamed("dst", "via")
        )
        extensions = known_paths.where(f"hops <= {stride}").selectExpr(
            "src AS via", "dst", "hops"
        )
        # Most sources converge within a few iterations, so avoid shuffling their paths again.
        sources = frontier.select("src").distinct()
        active_paths = (
            known_paths
            if is_broadcastable(known_paths)
            else salted_join(known_paths, sources, ["src"], "semi")
        )
        new_paths = (
            tiled_join(frontier, extensions, ["via"])
            .where("src <> dst")
            .groupBy(*src_cols, "dst")
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(active_paths, ["src", "dst"], "anti")
        )
        max_hops += stride
        layer = stage(new_paths, farthest=f"hops = {max_hops}")
        layers.append(layer.rows)
        frontier_size = layer.matches["farthest"]
    return union_by_name(layers)
