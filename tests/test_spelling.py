"""Tests for fuzzy matching against a brute-force pairwise comparison. All names and streets are synthetic."""

import random
from itertools import combinations

import pytest

from quayside.customers import spelling
from quayside.customers.spelling import find_similar_pairs
from tests.support import to_multiset, make_df, largest_task_share

TRAITS_SCHEMA = "n int, traits struct<name: string, street: string>"


def variants(traits):
    prefixes = [
        (field_index, text[:16]) for field_index, text in enumerate(traits) if text
    ]
    variant_specs = [
        (field_index, text, max(len(text) - deletions, 0))
        for field_index, text in prefixes
        for deletions in range(3)
    ]
    return {
        (field_index, variant)
        for field_index, text, length in variant_specs
        for variant in combinations(text, length)
    }


def paired(spark, left, right):
    input_dfs = (
        make_df(spark, TRAITS_SCHEMA, enumerate(records)) for records in (left, right)
    )
    return find_similar_pairs(*input_dfs, ["name", "street"]).selectExpr(
        "left.n AS one", "right.n AS other"
    )


@pytest.mark.parametrize("tile_rows", [spelling.TILE_ROWS, 300])
def test_returns_each_similar_pair_exactly_once(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(spelling, "TILE_ROWS", tile_rows)
    rng = random.Random(0)

    def make_random_text():
        return "".join(rng.choices("aß𠀀1", [6, 3, 1, 1], k=rng.randrange(20))) or None

    left, right = (
        [(make_random_text(), make_random_text()) for _ in range(300)] for _ in range(2)
    )
    left_entries, right_entries = (
        list(enumerate(map(variants, records))) for records in (left, right)
    )
    expected = [
        (i, j)
        for i, left_variants in left_entries
        for j, right_variants in right_entries
        if left_variants & right_variants
    ]
    assert to_multiset(paired(spark, left, right)) == to_multiset(expected)


def test_skewed_name_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE_ROWS", 40)
    pairs_df = paired(spark, *[[("aaaaaaaa", None)] * 200] * 2)
    assert pairs_df.count() == 200**2
    assert largest_task_share(pairs_df) < 0.4


def test_returns_no_pairs_when_one_side_is_empty(spark):
    assert paired(spark, [], [("ab", "cd")]).collect() == []
