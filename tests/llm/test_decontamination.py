"""Test benchmark leak detection against brute-force references. The benchmark and its leaks are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import decontamination, queries
from quayside.llm.blocks import TextBlock
from quayside.llm.decontamination import (
    ItemIndex,
    LeakRules,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from quayside.llm.latent import (
    TERMS,
    LatentSpace,
    Passages,
    TfIdf,
    fit_latent_space,
    tokenize_alphanumeric,
    compute_idf,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_repeated_word_texts,
    generate_text,
    projection_ratios,
    with_placeholder_columns,
)
from tests.support import to_multiset, make_df, get_query_plan

BENCHMARK_ITEMS = [generate_text(("item", n), 14 + n % 50) for n in range(120)]
LOW_DIM_RULES = LeakRules(dimensions=64)
IDF = np.linspace(0, 9, TERMS, dtype=np.float32)
REPETITIVE_TEXTS = st.lists(
    st.builds(str.__mul__, st.text("abc ", max_size=80), st.integers(1, 20)), max_size=4
)


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def embed_in_prose(seed, text):
    return f"{generate_text((seed, 'before'), 50 + seed % 16)} {text} {generate_text((seed, 'after'), 60)}"


def collect_leak_kinds(df):
    return {
        row.doc_id: [(leak.item_id, leak.kind) for leak in row.leaks]
        for row in df.collect()
        if row.leaks
    }


def extract_terms(texts):
    return Passages.of(
        tokenize_alphanumeric(TextBlock([text.encode() for text in texts]))
    ).terms


def reference_tfidf_vectors(terms, idf):
    counts = np.zeros((len(terms), TERMS))
    np.add.at(counts, (np.arange(len(terms))[:, None], terms), 1)
    weights = np.sqrt(counts) * idf**2
    return weights / np.linalg.norm(weights, axis=1, keepdims=True)


class RowCountingMatrix(np.ndarray):
    rows_fetched = 0

    def take(self, rows, **kwargs):
        self.rows_fetched += rows.size
        return np.asarray(self).take(rows, **kwargs)


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for n, right_token in enumerate(right):
            row.append(
                prev_row[n] + 1
                if right_token == left_token
                else max(prev_row[n + 1], row[n])
            )
    assert lcs_length(left, right) == row[-1]


def test_randomized_svd_matches_exact_singular_values(spark):
    texts = [generate_text(n % 12, 30) + f" own{n}" for n in range(90)]
    docs = documents(spark, texts).repartition(3)
    idf, passage_count = compute_idf(docs)
    basis = fit_latent_space(docs, docs.where("false"), idf, dimensions=12).basis
    terms = Passages.of(
        tokenize_alphanumeric(TextBlock([text.encode() for text in texts]))
    ).terms
    matrix = np.zeros((len(terms), TERMS))
    np.add.at(
        matrix, (np.arange(len(terms))[:, None], terms), TfIdf.of(terms, idf).weights
    )
    assert passage_count == 90
    assert basis.T @ basis == pytest.approx(np.eye(12), abs=1e-4)
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        np.linalg.svdvals(matrix)[:12], rel=1e-3
    )


@pytest.mark.parametrize("words", [3, 272, 1000])
def test_tiled_gram_product_matches_dense_product(words):
    rng = np.random.default_rng(0)
    terms = Passages.of(
        tokenize_alphanumeric(TextBlock([generate_text("tiles", words).encode()]))
    ).terms
    vectors = TfIdf.of(terms, 1 + rng.random(TERMS, np.float32))
    matrix = rng.standard_normal((TERMS, 5), np.float32)
    total = np.ones((TERMS, 5), np.float32)
    dense = np.zeros((len(terms), TERMS))
    np.add.at(dense, (np.arange(len(terms))[:, None], terms), vectors.weights)
    vectors.add_gram_product(matrix, total)
    np.testing.assert_allclose(total, 1 + dense.T @ (dense @ matrix), atol=1e-4)


@settings(deadline=None, max_examples=50)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS)
def test_tfidf_products_and_cosines_match_dense_reference(left_texts, right_texts):
    left = TfIdf.of(extract_terms(left_texts), IDF)
    right = TfIdf.of(extract_terms(right_texts), IDF)
    left_dense = reference_tfidf_vectors(left.terms, IDF)
    right_dense = reference_tfidf_vectors(right.terms, IDF)
    matrix = np.random.default_rng(0).standard_normal((TERMS, 3), np.float32)
    total = np.zeros((TERMS, 3), np.float32)
    left.add_gram_product(matrix, total)
    left_idx, right_idx = np.indices((len(left_dense), len(right_dense))).reshape(2, -1)
    np.testing.assert_allclose(left.times(matrix), left_dense @ matrix, atol=1e-5)
    np.testing.assert_allclose(total, left_dense.T @ (left_dense @ matrix), atol=1e-4)
    np.testing.assert_allclose(
        left.cosines(left_idx, right, right_idx),
        (left_dense @ right_dense.T).ravel(),
        atol=1e-5,
    )


def test_gram_product_accumulates_term_across_thousands_of_passages():
    terms = extract_terms(make_repeated_word_texts(1, 40_000))
    total = np.zeros((TERMS, 2), np.float32)
    TfIdf.of(terms, IDF).add_gram_product(np.ones((TERMS, 2), np.float32), total)
    assert total[terms[0, 0]] == pytest.approx([len(terms)] * 2, rel=1e-5)


def test_embedding_looks_up_each_token_once_across_overlapping_passages():
    basis = np.ones((TERMS, 4), np.float32).view(RowCountingMatrix)
    LatentSpace(IDF, basis).embed(
        TfIdf.of(extract_terms([generate_text("long", 20_000)]), IDF)
    )
    assert 0 < basis.rows_fetched <= 1.1 * 20_000


def test_gram_product_updates_each_distinct_term_once():
    terms = extract_terms([generate_text("long", 20_000)])
    total = np.zeros((TERMS, 4), np.float32).view(RowCountingMatrix)
    TfIdf.of(terms, IDF).add_gram_product(np.ones((TERMS, 4), np.float32), total)
    assert total.rows_fetched == len(np.unique(terms))


def test_text_is_hashed_once_for_all_ngram_lengths(monkeypatch):
    texts = [generate_text(("short", n), 16 + 2 * n) for n in range(6)]
    items = pa.table({"item_id": range(6), "text": texts, "answer": [""] * 6})
    index = ItemIndex.build(
        items, LatentSpace(IDF, np.zeros((TERMS, 4), np.float32)), LeakRules()
    )
    recorded_hashes = []
    original_run_hashes = decontamination._run_hashes

    def hash_and_record(*args):
        recorded_hashes.append(original_run_hashes(*args))
        return recorded_hashes[-1]

    monkeypatch.setattr(decontamination, "_run_hashes", hash_and_record)
    [leaks] = index.leaks(
        TextBlock([" ".join([generate_text("long", 20_000), *texts]).encode()])
    )
    assert [leak.item_id for leak in leaks] == list(range(6))
    assert sum(map(len, recorded_hashes)) <= 1.1 * 20_000


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark, latent_spaces):
    texts = make_repeated_word_texts(60, 16_000)
    find_leaks(documents(spark, texts), benchmark(spark, [(0, BENCHMARK_ITEMS[0])]))
    [space] = latent_spaces
    assert projection_ratios(space, texts).min() == pytest.approx(1, abs=1e-3)


def test_detects_injected_items_without_false_positives(spark):
    rng = random.Random(0)

    def paraphrase_item(n):
        word_count = len(BENCHMARK_ITEMS[n].split())
        return replace_words(
            BENCHMARK_ITEMS[n],
            rng.sample(range(word_count - 4), word_count * 3 // 10),
            n,
        )

    copies = [
        embed_in_prose(n, item.upper().replace(" ", ", "))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    texts = [
        *copies,
        *(embed_in_prose(n, paraphrase_item(n)) for n in range(120)),
        *(generate_text(n, 300) for n in range(300)),
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_leaks(
        documents(spark, texts), benchmark(spark, enumerate(BENCHMARK_ITEMS))
    )
    leaks_by_doc = collect_leak_kinds(result_df)
    assert {n: leaks_by_doc.get(n) for n in range(120)} == {
        n: [(n, "copy")] for n in range(120)
    }
    assert (
        sum(leaks_by_doc.get(120 + n, [[None]])[0][0] == n for n in range(120))
        >= 0.9 * 120
    )
    assert max(leaks_by_doc) < 240
    assert "Exchange" not in get_query_plan(result_df)


def test_handles_large_benchmark_with_skewed_matches(spark):
    items = [generate_text(("many", n), 14 + n % 40) for n in range(3000)]
    texts = [embed_in_prose(n, items[n if n % 2 else 0]) for n in range(1000)]
    leaks_by_doc = collect_leak_kinds(
        find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
    )
    assert leaks_by_doc == {n: [(n if n % 2 else 0, "copy")] for n in range(1000)}


def test_detects_all_minimum_length_verbatim_leaks(spark):
    items = [
        generate_text(("sizes", n), (8 + n % 5, 14, 30 + n % 40)[n % 3])
        for n in range(3000)
    ]
    spans = [slice(None), slice(11), slice(9, 22)]
    texts = [
        embed_in_prose(n, " ".join(items[n].split()[spans[n % 3]])) for n in range(600)
    ]
    result_df = find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
    assert collect_leak_kinds(result_df) == {
        n: [(n, "excerpt" if n % 3 == 2 else "copy")] for n in range(600)
    }
    assert result_df.where("NOT abs(leaks[0].cosine) <= 1").isEmpty()


def test_weak_match_is_flagged_only_when_answer_is_present(spark):
    question = generate_text("question", 40)
    long_item = generate_text("long item", 400)
    weak_match = replace_words(question, range(0, 40, 3), "loose")
    items = [
        (1, question, "forty two"),
        (2, long_item, None),
        (3, "too short", None),
        (4, None, None),
    ]
    texts = [
        embed_in_prose(0, f"{weak_match} Answer: Forty-two."),
        embed_in_prose(1, weak_match),
        f"{generate_text('long', 100_000)} {' '.join(long_item.split()[100:140])}",
        "too short",
    ]
    result_df = find_leaks(
        documents(spark, texts),
        make_df(spark, "item_id int, text string, answer string", items),
        LOW_DIM_RULES,
    )
    assert collect_leak_kinds(result_df) == {
        0: [(1, "paraphrase")],
        2: [(2, "excerpt")],
    }


def test_multi_block_benchmark_finds_same_leaks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 700)
    items = [
        *enumerate(BENCHMARK_ITEMS[:8]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[8]),
    ]
    result_df = find_leaks(
        documents(spark, [" ".join(BENCHMARK_ITEMS[:9]), generate_text(1, 500)]),
        benchmark(spark, items),
        LOW_DIM_RULES,
    )
    assert collect_leak_kinds(result_df) == {
        0: [(n, "copy") for n in (None, *range(8))]
    }


def test_blocks_stage_only_matches_and_join_them_to_all_duplicates(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 700)
    texts = [*[" ".join(BENCHMARK_ITEMS[:6])] * 3, generate_text(1, 50), "", None]
    ids = [1, 1, None, 1, 2, None]
    docs = with_placeholder_columns(
        documents(spark, texts, ids), "leaks", "digest", "row"
    )
    result_df = find_leaks(
        docs, benchmark(spark, enumerate(BENCHMARK_ITEMS[:6])), LOW_DIM_RULES
    )
    assert result_df.columns == docs.columns
    expected = [
        (doc_id, count, "the caller's")
        for doc_id, count in zip(ids, [6, 6, 6, 0, 0, 0], strict=True)
    ]
    assert to_multiset(
        result_df.selectExpr("doc_id", "size(leaks)", "digest")
    ) == to_multiset(expected)
    staged_df = spark.read.parquet(*result_df.inputFiles())
    assert (staged_df.columns, staged_df.count()) == (["digest", "leaks"], 1)


def test_drop_contaminated_preserves_columns_and_handles_duplicates_consistently(spark):
    docs = documents(
        spark,
        [*[BENCHMARK_ITEMS[20]] * 3, generate_text(1, 50), generate_text(1, 50), None],
        [1, 1, None, 2, 2, None],
    )
    docs = with_placeholder_columns(docs, "leaks", "mass", "item_id")
    cleaned_df = drop_contaminated(
        docs, benchmark(spark, [(0, BENCHMARK_ITEMS[20])]), LOW_DIM_RULES
    )
    assert cleaned_df.columns == docs.columns
    assert to_multiset(cleaned_df.select("doc_id", "leaks")) == to_multiset(
        (doc_id, "the caller's") for doc_id in (2, 2, None)
    )


def test_handles_empty_inputs(spark):
    assert (
        collect_leak_kinds(
            find_leaks(
                documents(spark, BENCHMARK_ITEMS[:2]),
                benchmark(spark, []),
                LOW_DIM_RULES,
            )
        )
        == {}
    )
    assert (
        find_leaks(
            documents(spark, []),
            benchmark(spark, enumerate(BENCHMARK_ITEMS[:2])),
            LOW_DIM_RULES,
        ).collect()
        == []
    )


def test_report_flags_sample_documents_containing_benchmark_items(spark, sample_zone):
    items = [
        row.text
        for row in queries.read_table(spark, sample_zone, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample_zone).collect()
    contaminated_ids = {
        doc.doc_id
        for doc in docs
        if any(item.lower() in doc.text.lower() for item in items)
    }
    report = queries.benchmark_leaks(spark, sample_zone).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert contaminated_ids and contaminated_ids <= flagged_ids
    assert len(flagged_ids - contaminated_ids) <= 1
