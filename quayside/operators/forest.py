"""Resolve the root of each node in a parent-child hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join
from quayside.workspace import scoped_stages, stage

_IS_FINISHED = "isnotnull(is_dangling)"


@scoped_stages
def resolve_roots(links: DataFrame) -> DataFrame:
    """Return ``root``, ``depth`` and ``is_dangling`` for each node, given (``node``, ``parent``) links.

    Traversal stops at a node whose parent is null or does not exist (``is_dangling``). All three
    columns are null if it never terminates. Each iteration replaces a node's ancestor with that
    ancestor's ancestor (pointer jumping), so depth d takes log2(d) iterations. Once an iteration
    resolves no new nodes, the remaining ones are on a cycle or lead to one.
    """
    nodes_as_parents = links.selectExpr("node AS parent", "true AS has_parent")
    initial_pointers = salted_join(
        links, nodes_as_parents, ["parent"], "left"
    ).selectExpr(
        "node",
        "IF(has_parent, parent, node) AS root",
        "IF(has_parent, 1L, 0L) AS depth",
        "IF(has_parent, NULL, parent IS NOT NULL) AS is_dangling",
    )
    state = stage(initial_pointers, finished=_IS_FINISHED)
    resolved: list[DataFrame] = []
    while 0 < state.matches["finished"] < state.count:
        ancestors = union_by_name([*resolved, state.rows]).selectExpr(
            "node AS root", "struct(*) AS above"
        )
        resolved.append(state.rows.where(_IS_FINISHED))
        next_pointers = salted_join(
            state.rows.where(f"NOT {_IS_FINISHED}"), ancestors, ["root"]
        ).selectExpr(
            "node", "above.root", "depth + above.depth AS depth", "above.is_dangling"
        )
        state = stage(next_pointers, finished=_IS_FINISHED)
    return union_by_name([*resolved, state.rows]).selectExpr(
        "node",
        f"IF({_IS_FINISHED}, root, NULL) AS root",
        f"IF({_IS_FINISHED}, depth, NULL) AS depth",
        "is_dangling",
    )
