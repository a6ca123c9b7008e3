"""Tests for each stage of the corpus pipeline. The injected documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.queries import read_table
from quayside.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_repeated_word_texts,
    generate_text,
    projection_ratios,
    with_placeholder_columns,
)
from tests.support import to_multiset, make_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


def run_stages(spark, docs, corpus_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, corpus_dir))
    return results


def test_each_stage_removes_its_injected_defects(spark, corpus):
    docs = read_table(spark, corpus)
    labels = read_table(spark, corpus, "labels")
    high_quality_df = (
        docs.join(labels.where("quality = 1"), "doc_id")
        .where("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
    )
    # Reverse the word order to keep the vocabulary without duplicating an existing document.
    text_a, text_b, text_c = (
        " ".join(reversed(row.text.split()))
        for row in high_quality_df.dropDuplicates(["text"]).take(3)
    )
    benchmark_text = (
        read_table(spark, corpus, "benchmark").where("item_id = 5").first().text
    )
    injected_texts = {
        -1: text_a.replace(" ", "### "),
        -2: f"{text_a} the",
        -3: text_a,
        -4: f"{text_b} {benchmark_text}",
        -5: f"{text_c}\nFooter",
    }
    injected_texts |= {
        -10 - n: f"{text_c[n * 100 :][:1000]}\nfooter" for n in range(12)
    }
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_texts.items()
    ]
    rows += [rows[2], *((None, text, None, None, None) for text in EDGE_CASE_TEXTS)]
    docs = with_placeholder_columns(
        docs.union(make_df(spark, DOCS_SCHEMA, rows)), "score", "leaks", "kept", "size"
    )

    results = run_stages(spark, docs, corpus)

    def get_injected_ids(stage):
        return sorted(
            row.doc_id
            for row in results[stage].where("doc_id BETWEEN -5 AND -1").collect()
        )

    assert [result.dtypes for result in results.values()] == [docs.dtypes] * 4 + [
        [*docs.dtypes, ("copy_no", "int")]
    ]
    assert (
        get_injected_ids("quality_classifier")
        == get_injected_ids("line_dedup")
        == [-5, -4, -3, -3, -2]
    )
    assert results["line_dedup"].where("doc_id = -5").select(
        "text", "n_chars"
    ).first() == (text_c, len(text_c))
    assert get_injected_ids("minhash_near_dedup") == [-5, -4, -3]
    assert get_injected_ids("benchmark_decontamination") == [-5, -3]
    decontaminated_df = results["benchmark_decontamination"]
    mixed_df = results["source_mixing"]
    assert set(to_multiset(mixed_df.drop("copy_no"))) < set(
        to_multiset(decontaminated_df)
    )
    assert mixed_df.agg(F.max("copy_no")).first()[0] > 1
    positive_labels = labels.where("quality = 1")
    assert (
        positive_labels.join(results["quality_classifier"], "doc_id", "semi").count()
        >= 0.95 * positive_labels.count()
    )


def test_decontamination_fits_latent_space_on_all_documents(
    spark, tmp_path, latent_spaces
):
    benchmark_text = generate_text("item", 40)
    texts = make_repeated_word_texts(60, 16_000)
    make_df(spark, "item_id bigint, text string", [(0, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    decontaminated_df = corpus_pipeline.decontaminate(
        spark, documents(spark, [*texts, benchmark_text]), str(tmp_path)
    )
    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(60))
    [latent_space] = latent_spaces
    assert projection_ratios(latent_space, texts).min() == pytest.approx(1, abs=1e-3)


def test_all_stages_handle_empty_input(spark, corpus):
    assert (
        run_stages(spark, make_df(spark, DOCS_SCHEMA, []), corpus)[
            "source_mixing"
        ].collect()
        == []
    )


def test_full_run_matches_stage_by_stage_run(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    expected_df = run_stages(spark, read_table(spark, corpus_dir), corpus_dir)[
        "source_mixing"
    ]
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        expected_df
    )
