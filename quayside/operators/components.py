"""Connected and strongly connected components of a graph given as a (``src``, ``dst``) edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join
from quayside.workspace import Stage, materialize, scoped_stages, stage


@scoped_stages
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` connected to another node, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the
    lowest-hash node in its neighbourhood, which shrinks the graph by a constant fraction per
    iteration regardless of its diameter. The label mappings are then composed in reverse order.
    """
    mappings: list[DataFrame] = []
    graph = stage(_to_undirected_edges(edges, "src", "dst"))
    while graph.count:
        symmetric_edges = graph.rows.union(graph.rows.select("dst", "src"))
        # Use each ordering for two iterations, which collapses a star graph of any size.
        seed = len(mappings) // 2
        representative = F.min(
            F.least(_random_sort_key("src", seed), _random_sort_key("dst", seed))
        )["name"]
        mappings.append(
            materialize(
                symmetric_edges.groupBy("src")
                .agg(representative)
                .toDF("node", "component")
            )
        )
        previous = graph
        graph = stage(
            _to_undirected_edges(
                join_endpoint_values(graph.rows, mappings[-1]), "of_src", "of_dst"
            )
        )
        previous.discard()

    labels = mappings.pop() if mappings else graph.rows.toDF("node", "component")
    for mapping in reversed(mappings):
        composed = salted_join(
            mapping, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = materialize(
            composed.selectExpr("node", "coalesce(later, component) AS component")
        )
    return labels


@scoped_stages
def strong_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with its strongly connected ``component``; others are omitted or singletons.

    Under a random ordering, each node is labelled with its highest-ranked upstream and downstream nodes.
    Nodes whose two labels are the same node form that node's component. Nodes on a common cycle always
    share both labels, so edges between differently labelled nodes are dropped and the rest is searched again.
    """
    graph = stage(edges.select("src", "dst"))
    components = [graph.rows.toDF("node", "component").where("false")]
    while graph.count:
        labels = (
            _propagate_max_nodes(graph.rows, seed=len(components))
            .groupBy("node")
            .agg(
                F.expr(
                    "named_struct('up', max_by(top, is_forward), 'down', min_by(top, is_forward)) AS top"
                )
            )
        )
        components.append(
            labels.where("top.up = top.down").selectExpr("node", "top.up AS component")
        )
        remaining_edges = join_endpoint_values(graph.rows, labels).where(
            "of_src = of_dst AND of_src.up <> of_src.down"
        )
        graph = stage(remaining_edges.select("src", "dst"))
    return union_by_name(components)


def describe_components(labels: DataFrame) -> DataFrame:
    """Replace each node's ``component`` label with the component's ``least_node`` and ``size``."""
    summaries = labels.groupBy("component").agg(
        F.min("node").alias("least_node"), F.count("*").alias("size")
    )
    return salted_join(labels, summaries, ["component"]).drop("component")


def join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Inner-join (node, value) rows to both endpoints of each edge, adding ``of_src`` and ``of_dst``."""
    joined = edges
    for endpoint in ("src", "dst"):
        joined = salted_join(
            joined,
            node_values.toDF(endpoint, f"of_{endpoint}"),
            [endpoint],
            sample_from=edges,
        )
    return joined


def _propagate_max_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Find the highest-ranked node (``top``) reaching each ``node`` over forward (``is_forward``) and reversed edges.

    In each iteration a node receives labels from its neighbours and from its current ``top``.
    This pointer jumping speeds up convergence on long chains.
    """
    arcs = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (is_forward, source, node)"
    )
    max_label = F.max(
        F.struct(_random_sort_key("top", seed).alias("top"), "is_held")
    ).alias("best")

    def update_labels(current: DataFrame, candidates: DataFrame) -> Stage:
        combined = current.selectExpr("*", "true AS is_held").union(
            candidates.selectExpr("*", "false")
        )
        aggregated = combined.groupBy("is_forward", "node").agg(max_label)
        labels = aggregated.selectExpr(
            "is_forward", "node", "best.top.name AS top", "best.is_held"
        )
        return stage(labels, changed="NOT is_held")

    state = update_labels(
        current=arcs.selectExpr(
            "is_forward", "stack(2, source, source, node, node) AS (node, top)"
        ),
        candidates=arcs.select("is_forward", "node", "source"),
    )
    while state.matches["changed"]:
        message_arcs = arcs.union(state.rows.select("is_forward", "top", "node"))
        messages = salted_join(
            message_arcs,
            state.rows.withColumnRenamed("node", "source"),
            ["is_forward", "source"],
        )
        previous = state
        state = update_labels(
            state.rows.drop("is_held"), messages.select("is_forward", "node", "top")
        )
        previous.discard()
    return state.rows


def _random_sort_key(node_col: str, seed: int) -> Column:
    """Return a struct that sorts nodes in pseudorandom order, with the node in its ``name`` field."""
    return F.expr(
        f"named_struct('hash', xxhash64({node_col}, {seed}), 'name', {node_col})"
    )


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Normalize edges so that ``src < dst``, removing duplicates and self-loops."""
    endpoints = F.least(src_col, dst_col).alias("src"), F.greatest(
        src_col, dst_col
    ).alias("dst")
    return edges.where(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
