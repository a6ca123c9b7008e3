"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quayside.expected_sql import expected_sql
from quayside.llm import near_duplicates, queries
from quayside.llm.blocks import TextBlock
from quayside.llm.minhash import (
    SIGNATURE_SIZE,
    LshFilter,
    build_shingle_sets,
    compute_signatures,
)
from quayside.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_placeholder_columns,
)
from tests.support import assert_matches_sql, to_multiset


def brute_force_clusters(texts, threshold):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and len(shingle_sets[i] & shingle_sets[j]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[i] | shingle_sets[j]):
            merged_ids = {cluster_ids[i], cluster_ids[j]}
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (n, len(shingle_sets[n]), cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(texts))
    ]


def distinct_words(prefix, count):
    return " ".join(f"{prefix}x{n}" for n in range(count))


def test_clusters_match_brute_force(spark):
    boundary_text = distinct_words("e", 104)
    chain_text = distinct_words("c", 200)
    long_text = generate_text("long", 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        boundary_text,
        " ".join(
            boundary_text.split()[:89]
        ),  # 85 of 100 shingles: exactly at the threshold
        " ".join(
            boundary_text.split()[16:]
        ),  # 84 of 100 shingles: just below the threshold
        boundary_text.upper().replace(" ", "\n\t"),
        *(
            replace_words(chain_text, range(10, 20 * steps, 10), "chain")
            for steps in range(8)
        ),
        long_text,
        replace_words(long_text, range(0, 150_000, 100), "long"),
        *(generate_text(n, 60) for n in range(30)),
    ]
    clusters_df = near_duplicate_groups(documents(spark, texts), 0.85)
    assert (
        clusters_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert to_multiset(clusters_df) == to_multiset(brute_force_clusters(texts, 0.85))


def test_finds_all_matches_in_large_buckets(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 4)
    base = distinct_words("b", 120)
    boilerplate = distinct_words("p", 100)
    rng = random.Random(0)
    variants = [
        replace_words(base, rng.sample(range(120), rng.randint(1, 4)), n)
        for n in range(70)
    ]
    boilerplate_texts = [f"{boilerplate} {distinct_words(n, 22)}" for n in range(50)]
    texts = [
        *variants,
        *boilerplate_texts,
        *(f"{text} more" for text in variants[:25] + boilerplate_texts[:10]),
    ]
    texts += [
        f"{' '.join(base.split()[:90])} {distinct_words(f'tail{n}', n)}"
        for n in (0, 10, 14, 15, 16)
    ]
    rng.shuffle(texts)
    assert to_multiset(
        near_duplicate_groups(documents(spark, texts), 0.85)
    ) == to_multiset(brute_force_clusters(texts, 0.85))


def test_avoids_all_pairs_comparison_for_documents_just_below_threshold(
    spark, monkeypatch
):
    original_screen = near_duplicates._screen
    tile_row_counts = []

    def screen_spy(tiles, lsh_filter):
        tile_row_counts.append(tiles.count())
        return original_screen(tiles, lsh_filter)

    monkeypatch.setattr(near_duplicates, "_screen", screen_spy)
    base = distinct_words("b", 140)
    rng = random.Random(0)
    texts = [
        base,
        *(replace_words(base, rng.sample(range(5, 135, 5), 3), n) for n in range(600)),
    ]
    assert (
        near_duplicate_groups(documents(spark, texts), 0.85).where("kept").count()
        == 601
    )
    assert tile_row_counts[1] < 10 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    unrelated_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, unrelated_text),
        (9, None),
        (10, None),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    docs = with_placeholder_columns(docs, "kept", "component_id", "signature", "tile")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "the caller's") for doc_id in (3, None, 8, 9, 10)
    )


def test_distinct_texts_with_same_id_get_separate_rows(spark):
    text = generate_text(1, 200)
    clusters_df = near_duplicate_groups(
        documents(
            spark, [text, f"{text} more", None, generate_text(2, 9)], [1, 2, 2, 2]
        )
    )
    assert to_multiset(clusters_df.select("doc_id")) == to_multiset(zip([1, 2, 2, 2]))
    assert to_multiset(
        clusters_df.where("n_shingles > 100").select("component_id")
    ) == to_multiset(zip([1, 1]))


def test_empty_corpus_returns_no_clusters(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_signature_match_counts_follow_binomial_distribution():
    texts = []
    for n in range(400):
        full_text = distinct_words(n, 104)
        texts += [full_text.encode(), " ".join(full_text.split()[:74]).encode()]
    signatures = compute_signatures(build_shingle_sets(TextBlock(texts), 5))
    match_counts = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() / SIGNATURE_SIZE == pytest.approx(0.7, abs=0.01)
    assert match_counts.std() == pytest.approx(
        math.sqrt(SIGNATURE_SIZE * 0.7 * 0.3), rel=0.15
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_filter_bounds_false_negative_rate_and_prunes_dissimilar_pairs(threshold):
    lsh_filter = LshFilter.for_threshold(threshold, 1e-5)

    def compute_pass_probability(similarity):
        batch_pmf = [
            math.comb(32, m) * similarity**m * (1 - similarity) ** (32 - m)
            for m in range(33)
        ]
        probabilities = np.ones(1)
        for min_matches in lsh_filter.least_matches:
            probabilities = np.convolve(probabilities, batch_pmf)
            probabilities[:min_matches] = 0
        return probabilities.sum()

    assert (1 - threshold**lsh_filter.band_size) ** lsh_filter.bands <= 1e-5
    assert 1 - compute_pass_probability(threshold) <= 1e-5
    assert compute_pass_probability(threshold - 0.25) < 0.01


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=85)


def test_report_matches_expected_sql(spark, sample_zone):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_zone),
        sample_zone,
        expected_sql("near_duplicates"),
    )
