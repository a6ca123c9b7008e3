"""Tests that compare the graph and set operators with brute-force implementations."""

import random
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest

from quayside.operators import layering, set_similarity
from quayside.operators.closure import shortest_hops
from quayside.operators.components import connected_components, describe_components
from quayside.operators.forest import resolve_roots
from quayside.operators.set_similarity import similar_sets
from quayside.workspace import Stage
from tests.support import to_multiset, make_df


def make_complex_graph_edges():
    """Return edges for a long chain with a shortcut, linked cycles, a hub and a random subgraph."""
    rng = random.Random(3)
    chain = [*pairwise(range(100, 140)), (100, 135)]
    cycles = [
        edge
        for start in (200, 210, 220)
        for edge in pairwise([*range(start, start + 7), start, start + 13])
    ]
    hub = [edge for n in range(20) for edge in ((300 + n, 350), (350, 400 + n))]
    random_edges = [rng.sample(range(40), 2) for _ in range(55)]
    return sorted(
        {
            (str(src), str(dst))
            for src, dst in [
                *chain,
                *cycles,
                *hub,
                *random_edges,
                (139, 203),
                (233, 300),
            ]
        }
    )


parametrize_graphs = pytest.mark.parametrize(
    "edges", [[], make_complex_graph_edges()], ids=["empty", "tangled"]
)


def shortest_path_lengths(edges):
    """Return the minimum hop count from each node to every reachable node, including itself."""
    distances = {node: {node: 0} for edge in edges for node in edge}
    for hops in distances.values():
        while frontier := {
            dst: hops[src] + 1 for src, dst in edges if src in hops and dst not in hops
        }:
            hops.update(frontier)
    return distances


@parametrize_graphs
def test_shortest_hops(spark, edges):
    expected = [
        (src, dst, hops)
        for src, distances in shortest_path_lengths(edges).items()
        for dst, hops in distances.items()
        if hops
    ]
    assert to_multiset(
        shortest_hops(make_df(spark, "src string, dst string", edges))
    ) == to_multiset(expected)


@parametrize_graphs
def test_connected_components(spark, edges):
    reachable = shortest_path_lengths([*edges, *((dst, src) for src, dst in edges)])
    dirty_edges_df = make_df(
        spark,
        "src string, dst string",
        [*edges, *edges[:5], ("loop", "loop"), ("half", None)],
    )
    expected = [
        (node, min(members), len(members)) for node, members in reachable.items()
    ]
    assert to_multiset(
        describe_components(connected_components(dirty_edges_df))
    ) == to_multiset(expected)


@parametrize_graphs
def test_dependency_layers(spark, edges):
    reachable = shortest_path_lengths(edges)
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    condensed_edges = {
        (min(scc_by_node[src]), min(scc_by_node[dst]))
        for src, dst in edges
        if dst not in scc_by_node[src]
    }
    layers = dict.fromkeys(reachable, 0)
    for _ in reachable:
        for src, dst in condensed_edges:
            layers[dst] = max(layers[dst], layers[src] + 1)
    expected = [
        (node, min(scc), len(scc) > 1, layers[min(scc)])
        for node, scc in scc_by_node.items()
    ]
    layers_df = layering.dependency_layers(
        make_df(spark, "src string, dst string", edges)
    )
    assert to_multiset(
        layers_df.select("node", "group", "in_ring", "layer")
    ) == to_multiset(expected)


def test_layering_long_chain_with_side_inputs_takes_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(layering, "stage", Mock(wraps=layering.stage))
    edges = [*pairwise(range(500)), *((-n, n) for n in range(1, 500))]
    layers_df = layering.dependency_layers(make_df(spark, "src int, dst int", edges))
    assert dict(layers_df.select("node", "layer").collect()) == {
        n: max(n, 0) for n in range(-499, 500)
    }
    assert layering.stage.call_count < 15


def test_resolve_roots_handles_deep_trees_missing_parents_and_cycles(
    spark, without_broadcasts
):
    rng = random.Random(4)
    parents = {n: rng.choice([None, 999, *range(60)]) for n in range(60)}
    parents |= {100: None, 200: 200, 201: 200, 300: 999, 301: 300} | {
        n + 1: n for n in range(100, 170)
    }

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth, parents[node] is not None
            node = parents[node]
        return None, None, None

    roots_df = resolve_roots(make_df(spark, "node int, parent int", parents.items()))
    assert to_multiset(roots_df) == to_multiset(
        (node, *find_root(node)) for node in parents
    )


@pytest.mark.parametrize("crowded_bucket", [1, set_similarity.CROWDED_BUCKET])
def test_similar_sets(spark, monkeypatch, crowded_bucket):
    monkeypatch.setattr(set_similarity, "CROWDED_BUCKET", crowded_bucket)
    rng = random.Random(5)
    base_sets = [
        set(rng.sample(range(1, 60), size)) for size in (1, 2, 3, 7, 10, 10, 25)
    ]
    variants = [
        items ^ set(rng.sample(range(1, 60), edits))
        for items in base_sets
        for edits in (0, 0, 1, 2, 3)
    ]
    sets = [
        *({0, *items} for items in variants),
        set(range(100, 107)),
        set(range(100, 110)),
        {200},
        {200},
    ]
    rows = [(set_id, str(item)) for set_id, items in enumerate(sets) for item in items]
    expected = [
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if 100 * len(set_a & set_b) >= 70 * len(set_a | set_b)
    ]
    assert to_multiset(
        similar_sets(make_df(spark, "set_id int, item string", rows + rows[:9]), 70)
    ) == to_multiset(expected)


def test_bucket_skewed_by_common_items_produces_no_candidate_pairs(spark, monkeypatch):
    for name in ("_split_crowded", "tiled_join"):
        monkeypatch.setattr(
            set_similarity, name, Mock(wraps=getattr(set_similarity, name))
        )
    monkeypatch.setattr(Stage, "discard", Mock())
    items = spark.range(20_000).selectExpr(
        "id div 10 AS set_id", "string(IF(id % 10 < 8, id % 10, id)) AS item"
    )
    assert similar_sets(items, 70).isEmpty()

    pre_split_counts = (
        set_similarity._split_crowded.call_args.args[0].groupBy("bucket").count()
    )
    smaller_df, larger_df, join_on = set_similarity.tiled_join.call_args_list[0].args
    pair_count = (
        smaller_df.join(larger_df, join_on).where("family_a <> family_b").count()
    )
    bucket_sizes = [size for _, size in pre_split_counts.where("count > 1").collect()]
    assert max(bucket_sizes) > 1_000
    assert pair_count == sum(
        size * (size - 1)
        for size in bucket_sizes
        if size <= set_similarity.CROWDED_BUCKET
    )
