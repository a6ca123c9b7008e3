"""Tests for repeated span removal, checked against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import queries, repeated_spans
from quayside.llm.repeated_spans import remove_repeated_spans
from quayside.llm.suffixes import compute_bucket_pointers, rank_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_placeholder_columns,
)
from tests.support import to_multiset


def brute_force_repeated_spans(rows, window_size):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[n : n + window_size]
        for _, text in encoded_rows
        for n in range(len(text) - window_size + 1)
    )
    for doc_id, text in encoded_rows:
        repeated_mask = bytearray(len(text))
        for n in range(len(text) - window_size + 1):
            if window_counts[text[n : n + window_size]] > 1:
                repeated_mask[n : n + window_size] = b"\1" * window_size
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeated_mask, strict=True)
            if not is_repeated
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", repeated_mask)
        ], retained_bytes


@given(st.text("ab\0", max_size=120).map(str.encode), st.integers(1, 40))
def test_windows_are_ranked_in_byte_order(data, depth):
    windows = [data[n : n + depth] for n in range(len(data) - depth + 1)]
    ranked_windows = sorted(
        set(
            zip(
                rank_windows(data, np.arange(len(windows)), depth).tolist(),
                windows,
                strict=True,
            )
        )
    )
    assert [window for _, window in ranked_windows] == sorted(set(windows))
    assert len(dict(ranked_windows)) == len(ranked_windows)


@given(st.text("ab", max_size=20), st.integers(1, 12), st.text("abc", max_size=60))
def test_full_depth_bucket_pointers_yield_suffix_array(pattern, repeats, tail):
    data = (pattern * repeats + tail).encode()
    assert np.argsort(compute_bucket_pointers(data, len(data))).tolist() == sorted(
        range(len(data)), key=lambda n: data[n:]
    )


def test_ranks_sampled_windows_of_near_duplicate_passages():
    passage = generate_text("passage", 200)
    data = " ".join(
        replace_words(passage, [n, 7 * n % 200], n) for n in range(60)
    ).encode()
    starts = np.flatnonzero(np.random.default_rng(0).random(len(data) - 199) < 0.4)
    windows = [data[n : n + 200] for n in starts]
    expected_ranks = {
        window: rank for rank, window in enumerate(sorted(set(windows)), 1)
    }
    assert rank_windows(data, starts, 200).tolist() == [
        expected_ranks[window] for window in windows
    ]


def test_removed_spans_match_brute_force(spark):
    passage = generate_text("passage", 100)
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"({passage[210:409]})",
        f"!{passage[210:409]}?",
        "x" * 200,
        "y" * 201,
        "abc" * 500,
        "z" * 1_000_000,
        "ä" + "é" * 99 + "-ö",
        "Ĥ" + "é" * 99 + "-ü",
        long_text,
        replace_words(long_text, range(0, 60_000, 70), "long")[40_000:200_000],
        long_text[:100],
        long_text[100:200],
        passage[:200] + long_text[500:700],
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(1, 70)),
        (None, generate_text(2, 70)),
        (0, generate_text(3, 70)),
        *[(99, generate_text(4, 70))] * 2,
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    result_df = remove_repeated_spans(
        with_placeholder_columns(docs, "kept", "row_id", "version", "unique", "bytes")
    )
    assert to_multiset(result_df) == to_multiset(brute_force_repeated_spans(rows, 200))


@pytest.mark.parametrize("length", [16, 50, 200])
def test_passage_repeated_in_many_contexts_is_split_across_buckets(
    spark, monkeypatch, without_broadcasts, length
):
    monkeypatch.setattr(repeated_spans, "MAX_BUCKET_BYTES", 8 * length)
    rng = random.Random(length)
    passage = generate_text("passage", 100)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(length)))

    texts = [
        generate_noise()
        + passage[: rng.choice([length - 8, length, 2 * length])]
        + generate_noise()
        for _ in range(120)
    ]
    texts += texts[:5]
    assert to_multiset(
        remove_repeated_spans(documents(spark, texts), length)
    ) == to_multiset(brute_force_repeated_spans(enumerate(texts), length))


def test_empty_corpus_returns_no_spans(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    rows = queries.read_table(spark, corpus_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeated_spans(rows, 200)
    ]
    report = queries.repeated_spans(spark, corpus_dir)
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 4 + ["string"]
    assert to_multiset(report) == to_multiset(expected)
