"""Test common line removal against a reference implementation, and round-trip the perfect hash table."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.expected_sql import expected_sql
from quayside.llm import common_lines, perfect_hash, queries
from quayside.llm.common_lines import count_lines, drop_common_lines
from quayside.llm.perfect_hash import CountTable
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_placeholder_columns
from tests.support import assert_matches_sql, to_multiset, make_df, get_query_plan


def remove_common_lines_reference(texts, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    counts = Counter(
        key
        for text in texts
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    common = {key for key, count in counts.items() if count >= min_documents}
    return [
        text
        and "\n".join(
            line for line in text.split("\n") if normalize(line) not in common
        )
        for text in texts
    ]


@pytest.mark.parametrize(("keys", "keys_per_shard"), [(5000, 2048), (40, 1), (0, 2048)])
def test_count_table_has_one_slot_per_key_and_ignores_unknown_keys(
    spark, monkeypatch, keys, keys_per_shard
):
    monkeypatch.setattr(perfect_hash, "KEYS_PER_SHARD", keys_per_shard)
    hashes, fingerprints = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, keys + 1000)
    )
    hashes[1::2] = hashes[0::2]
    counts = np.append(np.arange(1, keys + 1), np.zeros(1000, int))
    df = make_df(
        spark,
        "hash long, fingerprint long, count long",
        zip(hashes, fingerprints, counts, strict=True),
    )
    table = CountTable.build(df.where("count > 0"))
    arrays = table.fetch()
    assert len(arrays.counts) == len(arrays.fingerprints) == keys
    assert arrays.lookup(hashes, fingerprints).tolist() == counts.tolist()
    assert to_multiset(table.route(df.drop("count"))) == to_multiset(
        df.where("count > 0")
    )


@pytest.mark.parametrize("sent_bytes", [common_lines.MAX_SENT_BYTES, 0])
def test_removes_common_lines_from_all_documents(
    spark, monkeypatch, without_broadcasts, sent_bytes
):
    monkeypatch.setattr(common_lines, "MAX_SENT_BYTES", sent_bytes)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(
            "\n".join(f"line {int(200 ** rng.random())}" for _ in range(6))
            for _ in range(60)
        ),
        *[
            "  Menu\t\r\nkept 1\n",
            "MENU\n\nmenu",
            "\x0bmenu\x0c",
            "\xa0menu",
            "É\né",
            "É",
            "é",
        ],
        "twice\ntwice\ntwice",
        "\n".join(f"own {n}\nmenu" for n in range(60_000)),
    ]
    ids = [None, None, 7, 7, *range(len(texts) - 4)][::-1]
    docs = with_placeholder_columns(
        documents(spark, texts, ids), "common_lines", "owner", "row", "lines", "hash"
    )
    docs = docs.withColumn("n_chars", F.lit(0).cast("long"))
    cleaned_df = drop_common_lines(docs, min_documents=3)
    assert cleaned_df.dtypes == docs.dtypes
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "n_chars", "common_lines")
    ) == to_multiset(
        (doc_id, text, None if text is None else len(text), "the caller's")
        for doc_id, text in zip(
            ids, remove_common_lines_reference(texts, 3), strict=True
        )
    )


def test_count_table_is_reusable_with_higher_thresholds_and_other_documents(spark):
    counts = count_lines(documents(spark, ["a\nb\nc", "a\nb", "a"]))
    docs = documents(spark, ["a\nb\nc\nd"])
    assert [
        drop_common_lines(docs, min_docs, counts).first().text for min_docs in (1, 2, 3)
    ] == ["d", "c\nd", "b\nc\nd"]


def test_empty_corpus_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_report_matches_expected_sql_without_shuffle(spark, sample_zone):
    report = queries.common_lines(spark, sample_zone)
    assert "Exchange" not in get_query_plan(report)
    assert_matches_sql(report, sample_zone, expected_sql("common_lines"))
