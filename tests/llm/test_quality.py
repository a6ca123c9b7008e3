"""Tests for the quality classifier on held-out rows. The low-quality texts are deliberately corrupted test data."""

import zlib

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.blocks import TextBlock
from quayside.llm.network import fit_network, fit_temperature
from quayside.llm.quality import drop_low_quality, score_quality, train_quality_model
from quayside.llm.word_vectors import DIMENSIONS, train_word_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_placeholder_columns,
)
from tests.support import to_multiset, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed):
    return [
        generate_text(seed, 80).replace(" ", " $$$ "),
        " ".join([generate_text(seed, 3)] * 30),
    ][seed % 2]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        make_low_quality_text(n) if n % 3 == 0 else generate_text(n, 40 + n)
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(300)),
        (1, 1),
        (2, 0),
        (4, None),
        (None, 1),
        (999, 0),
    ]
    return documents(spark, [*texts, *EDGE_CASE_TEXTS]), make_df(
        spark, LABELS_SCHEMA, labels
    )


def test_words_with_same_context_get_same_vector(spark):
    texts = ["we drink tea daily", "we drink milk daily", "red cars stop here", "tea"]
    vectors = train_word_vectors(documents(spark, texts))
    tea, milk, cars = vectors.pool(TextBlock([b"tea", b"milk", b"cars"]))[
        :, :DIMENSIONS
    ]
    assert tea @ milk == pytest.approx(1)
    assert tea @ cars < 0.5


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_drops_unseen_low_quality_documents_and_scores_edge_cases(spark, labelled):
    model = train_quality_model(*labelled)
    unseen_texts = [generate_text(n, 100) for n in range(1000, 1020)] + [
        make_low_quality_text(n) for n in range(1000, 1020)
    ]
    docs = with_placeholder_columns(documents(spark, unseen_texts), "score", "label")
    filtered_df = drop_low_quality(docs, model)
    assert to_multiset(filtered_df.select("doc_id", "score")) == to_multiset(
        (n, "the caller's") for n in range(20)
    )

    edge_case_df = documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 300_000)])
    scores = dict(
        score_quality(edge_case_df, model).select("doc_id", "score").collect()
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == scores[2]


def test_training_on_capped_sample_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    model, repartitioned_model = (
        train_quality_model(df, labels, max_labels=100)
        for df in (docs, docs.repartition(5))
    )
    assert (
        model.network.hidden_weights == repartitioned_model.network.hidden_weights
    ).all()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["a", "b c"][: len(labels)])
    model = train_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    scored_df = score_quality(documents(spark, ["a", None]), model)
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)
    assert score_quality(documents(spark, []), model).collect() == []


def test_report_is_accurate_on_held_out_documents(spark, sample_zone):
    true_labels = dict(
        queries.read_table(spark, sample_zone, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    report = queries.quality_scores(spark, sample_zone).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in report
    )
    assert all(row.predicted == (row.score >= 0.7) for row in report)
    eval_rows = [row for row in report if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows]) >= 0.93
    )
