"""Tests for token attribution, checked against ``tokenizers`` offsets and a per-character reference count."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_section_tokens,
    split_lead_body_footer,
)
from quayside.llm.vocabularies import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_placeholder_columns,
)
from tests.support import make_df, get_query_plan

SECTIONED_TEXT_SCHEMA = "text string, sections array<struct<start: int, end: int>>"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_counts(token_offsets, sections, rule):
    valid_indices = [
        n
        for n, section in enumerate(sections)
        if section and None not in tuple(section)
    ]
    section_by_offset = {}
    for section_index in sorted(valid_indices, key=lambda n: sections[n][0]):
        for offset in range(*sections[section_index]):
            section_by_offset.setdefault(offset, section_index)
    totals = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in token_offsets:
        overlaps = Counter(
            section_by_offset[offset]
            for offset in range(start, end)
            if offset in section_by_offset
        )
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        if overlaps and rule != "proportional":
            overlaps = Counter(
                [
                    (
                        next(iter(overlaps))
                        if rule == "first"
                        else max(overlaps, key=overlaps.get)
                    )
                ]
            )
        for section_index, n_chars in overlaps.items():
            totals[section_index] += n_chars / overlaps.total()
    return totals, n_crossing, n_outside


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocates_tokens_to_sections_by_rule(spark, vocabulary, offsets, rule):
    rng = random.Random(rule)
    texts = [
        *EDGE_CASE_TEXTS,
        "Internationalization matters. <|endoftext|> naïve café 😀😀",
    ]
    texts += [generate_text(n, 12) for n in range(30)]
    rows = [
        (text, [sorted(rng.sample(range(-2, 60), 2)) for _ in range(6)])
        for text in texts * 3
    ]
    rows = [(text, list(map(tuple, sections))) for text, sections in rows]
    rows += [
        ("no sections", None),
        ("no sections", []),
        ("odd bounds", [(None, 3), None, (8, 2), (0, 99)]),
    ]
    for row in count_section_tokens(
        make_df(spark, SECTIONED_TEXT_SCHEMA, rows), F.col("sections"), vocabulary, rule
    ).collect():
        totals, n_crossing, n_outside = reference_token_counts(
            offsets(row.text), row.sections or [], rule
        )
        assert (row.n_tokens, row.n_crossing, row.n_outside) == (
            len(offsets(row.text)),
            n_crossing,
            n_outside,
        )
        assert row.section_tokens == pytest.approx(totals)


@pytest.mark.parametrize(
    ("rule", "shares"),
    [("first", [1, 0]), ("majority", [0, 1]), ("proportional", [0.4, 0.6])],
)
def test_allocates_token_spanning_two_fields(spark, vocabulary, rule, shares):
    df = with_placeholder_columns(
        make_df(spark, "a string, b string, c string", [("he", None, "llo")]),
        "n_tokens",
        "fields",
    )
    [row] = count_field_tokens(
        df, ["a", "b", "c"], vocabulary, separator="", rule=rule
    ).collect()
    assert (row.n_tokens, row.section_tokens, row.fields) == (
        1,
        [shares[0], 0, shares[1]],
        "the caller's",
    )


@pytest.mark.parametrize(
    "file_name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_allocated_counts_match_native_tokenizer_for_each_vocabulary(spark, file_name):
    path = str(Path(os.environ["TOKENIZER_DIR"], file_name))
    if file_name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    else:
        tokenizer = SentencePieceProcessor(model_file=path)
    texts = [
        *EDGE_CASE_TEXTS,
        "🦩é  İb. <s> <|endoftext|>\nlast 🦩",
        generate_text("long", 20_000),
        "one two.\nthree",
    ]
    counts_df = count_section_tokens(
        documents(spark, texts), split_lead_body_footer(), Vocabulary.load(path)
    )
    rows = counts_df.orderBy("doc_id").collect()
    expected = [len(tokenizer.encode(text or "")) for text in texts]
    assert (
        [row.n_tokens for row in rows]
        == [sum(row.section_tokens) for row in rows]
        == expected
    )
    assert rows[-1].section_tokens == [expected[-1] - 1, 0, 1]


def test_byte_fallback_and_prefix_space_tokens_map_to_source_character():
    locate_tokens = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).locator()
    assert list(zip(*locate_tokens("🦩 a".encode()), strict=True)) == [(0, 1)] * 5 + [
        (1, 3)
    ]


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="vocab.txt"):
        Vocabulary.load("vocab.txt")


def test_counts_long_texts_without_truncation(spark, vocabulary):
    docs = documents(
        spark,
        [
            " " * 1_200_000 + "x",
            "a" * 400_000,
            "First. " + "word " * 200_000 + "\nlast",
        ],
    )
    counts = (
        count_section_tokens(docs, split_lead_body_footer(), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.section_tokens for row in counts] == [
        [1_200_000, 0, 0],
        [100_000, 0, 0],
        [2, 200_002, 1],
    ]


def test_handles_empty_input_and_rejects_unknown_rule(spark, vocabulary):
    assert (
        count_section_tokens(
            documents(spark, []), split_lead_body_footer(), vocabulary
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(
            documents(spark, []), split_lead_body_footer(), vocabulary, "last"
        )


def test_report_tokenizes_once_and_allocates_every_token(spark, data_dir, offsets):
    corpus_dir = str(data_dir / "sf0.001")
    report = queries.token_counts(spark, corpus_dir)
    texts = dict(
        queries.read_table(spark, corpus_dir).select("doc_id", "text").collect()
    )
    assert get_query_plan(report).count(") ArrowEvalPython") == 1
    assert {row.doc_id: (row.n_tokens, sum(row[2:5])) for row in report.collect()} == {
        doc_id: (len(offsets(text)),) * 2 for doc_id, text in texts.items()
    }
