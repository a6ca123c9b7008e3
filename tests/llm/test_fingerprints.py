"""Test scaled sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from quayside.llm.fingerprints import (
    Sketcher,
    sketch_to_hex,
    estimate_corpus_containment,
    fingerprint_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    replace_words,
    generate_text,
    with_placeholder_columns,
)
from tests.support import make_df, get_query_plan


def shingles(text):
    tokens = text.split()
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}


def fingerprint_pairs(spark, pairs, sketcher=None):
    df = make_df(spark, "text string, other string", pairs)
    return fingerprint_documents(df, {"other": "other"}, sketcher).collect()


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 0), (8, 0.08)])
def test_estimates_approximate_exact_jaccard_and_containment(spark, scale, tolerance):
    book = generate_text("book", 100_000)
    chapter = generate_text("chapter", 3000)
    pairs = [
        (chapter, replace_words(chapter, range(0, 3000, 25), "a")),
        (chapter, f"{book} {chapter}"),
        (chapter, f"{chapter[: len(chapter) // 2]} {book}"),
        (chapter, generate_text("unrelated", 3000)),
    ]
    for row in fingerprint_pairs(spark, pairs, Sketcher(scale)):
        left = shingles(row.text)
        right = shingles(row.other)
        assert len(row.other_sketch) == pytest.approx(
            len(right) / scale, rel=2 * tolerance
        )
        assert row.near_other == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance
        )
        assert row.within_other == pytest.approx(
            len(left & right) / len(left), abs=tolerance
        )


def test_edge_case_texts_match_only_when_tokens_are_equal(spark):
    def tokenize(text):
        return (text or "").lower().encode().split()

    for row in fingerprint_pairs(
        spark, [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    ):
        assert (
            row.near_other
            == row.within_other
            == (tokenize(row.text) == tokenize(row.other))
        )


def test_merged_sketches_of_overlapping_parts_equal_full_sketch(spark):
    sketcher = Sketcher()
    token_lists = [
        generate_text(n, size).split()
        for n, size in enumerate([6, 6, 6, 7, 8, 12, 500])
    ]
    splits = [
        (" ".join(tokens), " ".join(tokens[:5]), " ".join(tokens[1:]))
        for tokens in token_lists
    ]
    merged = sketcher.merge(sketcher.sketch("head"), sketcher.sketch("tail"))
    df = make_df(spark, "text string, head string, tail string", splits)
    assert all(
        expected == actual
        for expected, actual in df.select(sketcher.sketch(), merged).collect()
    )


def test_hex_encoding_is_lossless(spark):
    [row] = (
        fingerprint_documents(documents(spark, [generate_text(1, 300)]))
        .select("sketch", sketch_to_hex(F.col("sketch")))
        .collect()
    )
    assert bytes.fromhex(row[1]) == b"".join(
        value.to_bytes(8, signed=True) for value in row.sketch
    )


def test_estimates_containment_in_merged_corpus(spark):
    text_a = generate_text(1, 2000)
    text_b = generate_text(2, 2000)
    unseen_text = generate_text(3, 2000)
    docs = documents(
        spark, [f"{text_a} {text_b}", f"{text_a} {unseen_text}", unseen_text, None]
    )
    results = (
        estimate_corpus_containment(docs, documents(spark, [text_a, text_b, text_b]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contained for row in results] == pytest.approx([1, 0.5, 0, 0], abs=0.07)


def test_fingerprinting_preserves_columns_without_shuffle(spark, sample_zone):
    docs = with_placeholder_columns(
        spark.read.parquet(f"{sample_zone}/documents.parquet"), "sketch", "sketches"
    )
    result_df = fingerprint_documents(docs)
    assert result_df.columns == docs.columns
    assert (result_df.first().sketches, dict(result_df.dtypes)["sketch"]) == (
        "the caller's",
        "array<bigint>",
    )
    assert "Exchange" not in get_query_plan(result_df)
    assert_no_python_udfs(result_df)
    assert fingerprint_documents(documents(spark, [])).collect() == []
