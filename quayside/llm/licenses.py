"""Detect license notices in documents, allowing only the variations that each template declares."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.blocks import ALPHANUMERIC_TRANSLATION, TextBlock, map_blocks
from quayside.llm.columns import with_struct_fields
from quayside.llm.license_templates import KEY_PHRASES, NOTICES, Automaton, Template

TEMPLATES = (*KEY_PHRASES, *NOTICES)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "license_matches": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``license_matches``, which has one entry per matching template and start position.

    Each match has a ``label``, a ``template`` index into ``templates``, zero-based ``start`` and ``end`` word
    offsets, and ``coverage``: the number of literal words matched as a fraction of the template's maximum.
    Words are sequences of digits, letters and non-ASCII characters.

    Null or empty text has no words and no matches. Matches may overlap. Rows are processed
    independently, without a shuffle. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _match_templates(templates))


def drop_licensed(
    docs: DataFrame,
    denylist: Collection[str],
    templates: Sequence[Template] = TEMPLATES,
) -> DataFrame:
    """Drop documents containing a license notice whose label is in ``denylist``. All columns are preserved."""
    return docs.where(
        F.size(
            _match_templates([t for t in templates if t.label in denylist])[
                "license_matches"
            ]
        )
        == 0
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct license labels in ``matches``."""
    return F.sort_array(F.array_distinct(matches["label"]))


def _match_templates(templates: Sequence[Template]) -> Column:
    """Match templates against ``text``, using a bitmap prefilter to run automata only at their leading bigrams."""
    labels = [t.label for t in templates]
    automata = [Automaton(t.markup) for t in templates]
    templates_by_bigram: dict[tuple[int, int], list[int]] = defaultdict(list)
    prefilter = np.zeros((2, 2**16), bool)
    for template_idx, automaton in enumerate(automata):
        for first, second in automaton.openings:
            templates_by_bigram[first, second].append(template_idx)
            prefilter[0, first % 2**16] = prefilter[1, second % 2**16] = True

    def scan(block: TextBlock) -> list[tuple[int, list[tuple]]]:
        words = block.words(ALPHANUMERIC_TRANSLATION)
        matches: list[list[tuple]] = [[] for _ in block.texts]
        low_bits = words.hashes.astype(np.uint16)
        candidate_starts = np.flatnonzero(
            prefilter[0][low_bits[:-1]] & prefilter[1][low_bits[1:]]
        )
        rows = np.searchsorted(words.offsets, candidate_starts, "right") - 1
        for row, start in zip(
            rows.tolist(),
            (candidate_starts - words.offsets[rows]).tolist(),
            strict=True,
        ):
            remaining_words = words.of(row)[start:]
            for template_idx in templates_by_bigram.get(
                tuple(remaining_words[:2].tolist()), ()
            ):
                automaton = automata[template_idx]
                if match := automaton.longest_match(
                    remaining_words[: automaton.max_words].tolist()
                ):
                    length, n_literals = match
                    coverage = n_literals / automaton.most_literals
                    matches[row].append(
                        (
                            labels[template_idx],
                            template_idx,
                            start,
                            start + length,
                            coverage,
                        )
                    )
        return list(zip(words.counts.tolist(), matches, strict=True))

    return map_blocks(F.col("text"), _SCAN_RESULT_TYPE, scan)
