"""Tests for source mixing, checked against a reference implementation that sorts each source in memory."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.mixing import Inventory, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    with_placeholder_columns,
)
from tests.support import to_multiset, make_df

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def corpus(spark, sizes_by_source):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_df(spark, DOCS_SCHEMA, [(n, *row) for n, row in enumerate(rows)])


def weights(spark, *rows):
    return make_df(spark, "source string, weight double", rows)


def reference_capped_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in capped and source_weights[s] * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, source_weights[source] * scale)
                for source in sources
            }
        capped |= newly_capped


def pareto_sample(docs, target):
    full_epochs, remaining = divmod(target, sum(doc.size for doc in docs))
    candidates = [doc for doc in docs if 0 < doc.size <= 2 * remaining]
    scale = remaining / max(sum(doc.size**2 for doc in candidates), 1)
    copies = {doc.doc_id: full_epochs * (doc.size > 0) for doc in docs}
    for doc in sorted(
        candidates,
        key=lambda doc: doc.draw
        / (1 - doc.draw)
        * (1 / min(doc.size * scale, 1 - 1e-12) - 1),
    ):
        if doc.size / 2 > remaining:
            break
        copies[doc.doc_id] += 1
        remaining -= doc.size
    return copies


def test_targets_and_copies_match_reference(spark, without_broadcasts):
    rng = random.Random(0)
    doc_counts = {
        "hot": 1500,
        "B": 3,
        "a": 200,
        "": 40,
        None: 90,
        "\uffff": 20,
        "😀": 300,
    }
    sizes = {
        source: [int(rng.lognormvariate(3, 1)) for _ in range(count)]
        for source, count in doc_counts.items()
    }
    mix = queries.build_standard_mix(corpus(spark, sizes))
    targets = reference_capped_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    docs_by_source = defaultdict(list)
    for doc in mix.inventory.sizes.collect():
        docs_by_source[doc.source].append(doc)
    expected_copies = {
        doc_id: count
        for source, docs in docs_by_source.items()
        for doc_id, count in pareto_sample(docs, targets[source]).items()
    }

    rows = mix.allocation().collect()
    sampled_words = Counter()
    assert {row.doc_id: row.copies for row in rows} == expected_copies
    for row in rows:
        assert (row.source_size, row.target) == (
            sum(sizes[row.source]),
            pytest.approx(targets[row.source]),
        )
        sampled_words[row.source] += row.size * row.copies
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source]) / 2
        for source in sizes
    )
    assert max(expected_copies.values()) == 3


def test_sampling_is_weighted_by_priority_and_deterministic_per_seed(spark):
    docs = corpus(spark, {"a": [1] * 4000, "unweighted": [1] * 1000})
    priority = F.expr(
        "CASE doc_id % 4 WHEN 0 THEN NULL WHEN 1 THEN 1 WHEN 2 THEN 3 ELSE 6 END"
    )

    def sample_doc_ids(df, seed):
        mix = mix_sources(
            Inventory.of(df, priority, seed),
            weights(spark, ("a", 1.0), ("absent", 9.0)),
            share=0.2,
        )
        return {row.doc_id for row in mix.documents().collect()}

    sampled_ids = sample_doc_ids(docs, 0)
    assert len(sampled_ids) == 1000 and max(sampled_ids) < 4000
    assert [
        sum(doc_id % 4 == group for doc_id in sampled_ids) for group in range(4)
    ] == pytest.approx([0, 100, 300, 600], abs=35)
    assert (
        sample_doc_ids(docs.repartition(7), 0) == sampled_ids != sample_doc_ids(docs, 1)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *((n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, None, "x y"),
        (None, None, "x y"),
    ]
    rows += [(20, "wordless", None), (21, "z", "w " * 300_000)]
    docs = with_placeholder_columns(
        make_df(spark, DOCS_SCHEMA, rows),
        "size",
        "key",
        "row",
        "target",
        "copies",
        "pos",
        "copy_no",
    )
    mix = queries.build_standard_mix(docs)
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    expected = [
        (doc_id, copy_no)
        for doc_id in (3, 4, 5, 6, None, None)
        for copy_no in (1, 2, 3)
    ] + [(21, 1)]
    assert to_multiset(mixed_df.select("doc_id", "copy_no")) == to_multiset(expected)
    assert to_multiset(mixed_df.select("size", "row").distinct()) == to_multiset(
        [("the caller's",) * 2]
    )
    assert mix.allocation().count() == len(rows)


def test_empty_corpus_returns_empty_mix(spark):
    assert (
        queries.build_standard_mix(make_df(spark, DOCS_SCHEMA, []))
        .documents()
        .collect()
        == []
    )


def test_report_sampled_word_count_approximates_corpus_size(spark, sample_zone):
    report = queries.source_mix(spark, sample_zone)
    assert_no_python_udfs(report)
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
        "bigint",
    ]
    total_words, sampled_words = report.agg(F.sum("size"), F.sum("taken")).first()
    assert sampled_words == pytest.approx(total_words, rel=0.02)
