"""Tests for license template matching, checked against regular expressions. Notices and holders are fictional."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.blocks import ALPHANUMERIC_TRANSLATION, TextBlock
from quayside.llm.license_templates import Automaton, Template
from quayside.llm.licenses import drop_licensed, distinct_labels, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_placeholder_columns,
)
from tests.support import to_multiset

BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: {} Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. {} Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. {}"""
LICENSES_BY_NOTICE = {
    "Released under the MIT License.": ["mit"],
    "distributed UNDER THE TERMS OF THE\n# MIT licence": ["mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction': [
        "mit"
    ],
    "Permission is hereby granted, for a fee, to any person obtaining a copy of it to deal in the work": [],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "licensed under the GNU General Public License, version 30": [],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc",
    ],
    "Available under a Creative Commons Attribution 4.0 license": ["cc-by"],
    BSD_LICENSE_TEXT.format("*", "*", "THIS SOFTWARE IS PROVIDED"): ["bsd-2-clause"],
    BSD_LICENSE_TEXT.format(
        "1.",
        "2.",
        "3. Neither the name of Made Up Ltd. nor the names of its contributors may be used to endorse or promote "
        "products derived from this software",
    ): ["bsd-3-clause"],
    "The MIT campus needs no license; thunder the mit license": [],
    "under the": [],
    "mit license": [],
}


def hashes(text):
    return TextBlock([text.encode()]).words(ALPHANUMERIC_TRANSLATION).hashes.tolist()


@given(st.text("abc", max_size=9))
def test_automaton_matches_equivalent_regex(suffix):
    automaton = Automaton("a b [c [a]] {a|b c} <any:2> [b|a a] c")
    text = "ab" + suffix
    match_lengths = [
        n
        for n in range(len(text) + 1)
        if re.fullmatch("ab(ca?)?(a|bc).{1,2}(b|aa)?c", text[:n])
    ]
    match = automaton.longest_match(hashes(" ".join(text)))
    assert (match and match[0]) == max(match_lengths, default=None)


@pytest.mark.parametrize(
    "markup",
    [
        "a b [c",
        "a b c]",
        "a b {c]",
        "a b | c",
        "a b <c>",
        "a",
        "[a] b",
        "a <x:1> b",
        "",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup)


def test_notices_match_only_with_required_wording(spark):
    scanned_df = scan_licenses(
        documents(spark, [*LICENSES_BY_NOTICE, *EDGE_CASE_TEXTS])
    )
    labels_by_text = dict(
        scanned_df.select("text", distinct_labels(scanned_df.license_matches)).collect()
    )
    assert labels_by_text == LICENSES_BY_NOTICE | {text: [] for text in EDGE_CASE_TEXTS}


def test_matches_include_offsets_and_coverage(spark):
    docs = with_placeholder_columns(
        documents(spark, [f"{generate_text(1, 200_000)} a a a b"] * 2),
        "n_words",
        "fields",
    )
    for row in scan_licenses(docs, [Template("own", "a a [b c] [b]")]).collect():
        assert (row.n_words, row.fields) == (200_004, "the caller's")
        assert to_multiset(row.license_matches) == to_multiset(
            [("own", 0, 200_000, 200_002, 0.4), ("own", 0, 200_001, 200_004, 0.6)]
        )


def test_drops_documents_with_blocked_licenses(spark):
    filtered_df = drop_licensed(
        documents(spark, ["CC BY-NC", "under the MIT license", None]),
        {"cc-by-nc", "gpl-3"},
    )
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(zip([1, 2]))
    assert scan_licenses(documents(spark, [])).collect() == []


def test_report_counts_every_key_phrase(spark, sample_zone):
    label_by_phrase = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    texts = dict(
        queries.read_table(spark, sample_zone).select("doc_id", "text").collect()
    )
    report = queries.license_notices(spark, sample_zone).collect()
    assert len(report) == len(texts)
    for row in report:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            texts[row.doc_id].encode().lower().decode(),
        )
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for size in (3, 4)
            for n in range(len(words) - size + 1)
        )
        label_by_offset = {
            n: label_by_phrase[ngram] for n, ngram in ngrams if ngram in label_by_phrase
        }
        labels = ",".join(sorted(set(label_by_offset.values())))
        assert row[1:6] == (
            len(words),
            len(label_by_offset),
            min(label_by_offset, default=None),
            max(label_by_offset, default=None),
            labels,
        )
        assert set(label_by_offset.values()) <= set(row.labels.split(","))
        assert (0 < row.score <= 1) == bool(row.labels)
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in report}
