"""Topological layering of a possibly cyclic directed graph, avoiding the potentially quadratic transitive closure.

A *bound* is the constraint ``layer(node) >= layer(after) + gap``, or ``layer(node) >= gap`` if ``after``
is null. Each edge defines a bound, and bounds are substituted into each other until they are constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import (
    join_endpoint_values,
    describe_components,
    strong_components,
)
from quayside.operators.joins import salted_join
from quayside.workspace import Stage, materialize, scoped_stages, stage

# Gaps on a cycle are meaningless and double in each iteration; cap them to prevent overflow.
_MAX_GAP = 2**30 - 1


@scoped_stages
def dependency_layers(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``group``, whether it is on a cycle (``in_ring``), and its ``layer``.

    A group is a strongly connected component, identified by its smallest node. Its layer is the length
    of the longest path to it in the condensed graph. ``edges`` (``src``, ``dst``) must have no self-loops
    and should be cheap to read. Cycle detection only runs on nodes whose layer is blocked by a cycle.
    """
    layers = _solve_layers(_edges_to_bounds(edges))
    blocked_edges = stage(
        join_endpoint_values(edges, layers)
        .where("of_dst IS NULL")
        .selectExpr("src", "dst", "of_src AS above")
    )
    if not blocked_edges.count:
        return layers.selectExpr("node", "node AS group", "false AS in_ring", "layer")

    groups = materialize(
        layers.join(
            _find_cycles(blocked_edges.rows.where("above IS NULL")), "node", "left"
        ).selectExpr(
            "node",
            "coalesce(least_node, node) AS group",
            "least_node IS NOT NULL AS in_ring",
            "layer",
        )
    )
    # Condense each component into one node, then solve the remaining layers from the known upstream ones.
    condensed_edges = join_endpoint_values(
        blocked_edges.rows, groups.select("node", "group")
    ).where("of_src <> of_dst")
    bounds = condensed_edges.selectExpr(
        "of_dst", "IF(above IS NULL, of_src, NULL)", "zeroifnull(above) + 1"
    ).union(groups.where("layer IS NULL").selectExpr("group", "NULL", "0"))
    group_layers = _solve_layers(materialize(bounds.toDF("node", "after", "gap"))).toDF(
        "group", "later_layer"
    )
    return salted_join(groups, group_layers, ["group"], "left").selectExpr(
        "node", "group", "in_ring", "coalesce(layer, later_layer) AS layer"
    )


def _find_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its component's ``least_node``, first pruning nodes that reach no cycle."""
    nodes_reaching_cycles = _solve_layers(
        _edges_to_bounds(edges.selectExpr("dst AS src", "src AS dst"))
    ).where("layer IS NULL")
    candidate_edges = salted_join(
        edges, nodes_reaching_cycles.selectExpr("node AS dst"), ["dst"], "semi"
    )
    return describe_components(strong_components(candidate_edges)).where("size > 1")


def _edges_to_bounds(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, dst, src, 1, src, NULL, 0) AS (node, after, gap)")


def _solve_layers(bounds: DataFrame) -> DataFrame:
    """Return the minimum ``layer`` that satisfies the bounds of each ``node``; null on or downstream of a cycle.

    Each iteration replaces a bound with the bounds of the node it references, if that node has at most
    two unresolved dependencies. This halves every chain while avoiding fan-out at high in-degree nodes.
    Iteration stops when no bound references a known layer or no new layer has been resolved.
    """
    bound = F.struct("after", "gap")
    is_relative = F.isnotnull("after")
    # The constant bound plus the min and max relative bounds: the full set if at most two are relative.
    node_bounds = F.array(
        F.max(F.when(~is_relative, bound)),
        F.min(F.when(is_relative, bound)),
        F.max(F.when(is_relative, bound)),
    )
    node_aggs = F.array_compact(node_bounds).alias("its_bounds"), F.count(
        "after"
    ).alias("waits_for")
    bound_aggs = (
        F.expr(f"least(max(base + gap), {_MAX_GAP}) AS gap"),
        F.expr("any(waits_for = 0 AND was_open) AS is_resolved"),
        F.expr("any(waits_for = 0 AND NOT was_open) AS was_known"),
    )

    def substitute_bounds(df: DataFrame) -> Stage:
        substitutable = (
            df.groupBy("node")
            .agg(*node_aggs)
            .where("waits_for <= 2")
            .withColumnRenamed("node", "about")
        )
        # A constant bound needs no substitution. Join it to its own node so that known layers can be counted.
        keyed_bounds = df.selectExpr(
            "node", "after", "gap", "coalesce(after, node) AS about"
        )
        substituted = salted_join(
            keyed_bounds, substitutable, ["about"], "left"
        ).selectExpr(
            "node",
            "gap AS base",
            "waits_for",
            "after IS NOT NULL AS was_open",
            "inline(IF(after IS NULL OR its_bounds IS NULL, array(struct(after, 0 AS gap)), its_bounds))",
        )
        return stage(
            substituted.groupBy("node", "after").agg(*bound_aggs),
            resolved="is_resolved",
            known="was_known",
        )

    state, known_count = substitute_bounds(bounds), 0
    while state.matches["resolved"] and state.matches["known"] > known_count:
        previous = state
        known_count = state.matches["known"]
        state = substitute_bounds(state.rows)
        previous.discard()
    return state.rows.groupBy("node").agg(
        F.expr("IF(count(after) = 0, max(gap), NULL) AS layer")
    )
