"""Count tokens per section or field by tokenizing the full text once.

Tokenizing sections separately produces different tokens than a model sees, because tokens merge across
section boundaries. Instead, each token's character span is joined to the section spans, and a token that
crosses a boundary is allocated by one of these rules:

``first``
    Assign the whole token to the first section it overlaps.
``majority``
    Assign the whole token to the section containing most of its characters; ties go to the first.
``proportional``
    Split the token across sections in proportion to the character overlap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quayside.functions.names import column
from quayside.llm.arrays import enumerate_lists, sizes_to_offsets, is_run_start
from quayside.llm.blocks import iter_text_blocks
from quayside.llm.columns import text_or_empty, with_struct_fields
from quayside.llm.vocabularies import Vocabulary

ALLOCATION_RULES = ("first", "majority", "proportional")

_COUNTS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "section_tokens": pa.list_(pa.float64()),
        "n_crossing": pa.int64(),
        "n_outside": pa.int64(),
    }
)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    rule: str = "majority",
    text: str | Column = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``section_tokens``, ``n_crossing`` and ``n_outside`` to every row.

    ``sections`` is an array of 0-based (``start``, ``end``) code point offsets, in any order, and
    ``section_tokens`` has one count per section. ``n_crossing`` counts tokens that overlap multiple sections
    and ``n_outside`` those that overlap none. The section counts plus ``n_outside`` sum to ``n_tokens``.

    Null text has no tokens, and special-token strings are treated as ordinary text. A section with a null
    bound is empty. Where sections overlap, the characters belong to the one that starts first. Rows are
    processed independently, so duplicates get the same counts. Existing columns with the output names
    are replaced.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule is one of {ALLOCATION_RULES}, not {rule!r}")

    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_token_spans = vocabulary.locator()
        for texts, spans in batches:
            bounds = spans.flatten().to_numpy()
            offsets = sizes_to_offsets(spans.value_lengths().to_numpy())
            for block in iter_text_blocks(texts):
                counts = []
                for row, data in enumerate(block.texts, block.first_row):
                    row_bounds = bounds[offsets[row] : offsets[row + 1]]
                    counts.append(
                        _allocate_tokens(
                            *get_token_spans(data),
                            row_bounds[0::2],
                            row_bounds[1::2],
                            rule,
                        )
                    )
                yield pa.array(counts, _COUNTS_TYPE)

    def get_bounds(section: Column) -> Column:
        bounds = F.when(
            section["start"] < section["end"], F.array(section["start"], section["end"])
        )
        return bounds.otherwise(F.array(F.lit(0), F.lit(0))).cast("array<long>")

    spans = F.coalesce(F.flatten(F.transform(sections, get_bounds)), F.array())
    count_tokens_udf = F.arrow_udf(count_tokens, from_arrow_type(_COUNTS_TYPE))
    return with_struct_fields(
        docs, count_tokens_udf(F.make_valid_utf8(text_or_empty(text)), spans)
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    vocabulary: Vocabulary,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Run ``count_section_tokens`` on the concatenated ``fields``, one section per field. Nulls are treated as empty."""
    values = [text_or_empty(column(field).cast("string")) for field in fields]
    sections, start = [], F.lit(0)
    for value in values:
        sections.append(_section_struct(start, start + F.length(value)))
        start += F.length(value) + len(separator)
    return count_section_tokens(
        df, F.array(*sections), vocabulary, rule, F.concat_ws(separator, *values)
    )


def split_lead_body_footer(text: str | Column = "text") -> Column:
    """Return three sections covering the text: the first sentence with its trailing space, the body and the last line."""
    text = text_or_empty(text)
    end = F.length(text)
    lead_end = F.length(F.regexp_extract(text, r"(?s)\A.*?(?:[.!?]\s|\n|\z)", 0))
    footer_start = F.when(
        text.contains("\n"), end - F.length(F.substring_index(text, "\n", -1))
    ).otherwise(end)
    return F.array(
        _section_struct(F.lit(0), lead_end),
        _section_struct(lead_end, footer_start),
        _section_struct(footer_start, end),
    )


def _section_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[int, np.ndarray, int, int]:
    """Join token spans to the sections they overlap and allocate the tokens according to ``rule``."""
    order = np.argsort(section_starts, kind="stable")
    section_starts = section_starts[order]
    section_ends = section_ends[order]
    section_starts[1:] = np.maximum(
        section_starts[1:], np.maximum.accumulate(section_ends)[:-1]
    )
    first_tokens = np.searchsorted(token_ends, section_starts, "right")
    section_idx, offsets = enumerate_lists(
        np.where(
            section_starts < section_ends,
            np.searchsorted(token_starts, section_ends) - first_tokens,
            0,
        )
    )
    token_idx = first_tokens[section_idx] + offsets
    sections_per_token = np.bincount(token_idx, minlength=len(token_starts))

    weights = np.ones(len(token_idx))
    crossing = np.flatnonzero(sections_per_token[token_idx] > 1)
    if len(crossing):
        token_idx = token_idx[crossing]
        crossed_sections = section_idx[crossing]
        overlap = np.minimum(
            token_ends[token_idx], section_ends[crossed_sections]
        ) - np.maximum(token_starts[token_idx], section_starts[crossed_sections])
        if rule == "proportional":
            weights[crossing] = overlap / np.bincount(token_idx, overlap)[token_idx]
        else:
            priority_order = np.lexsort(
                (-overlap, token_idx) if rule == "majority" else (token_idx,)
            )
            weights[crossing[priority_order]] = is_run_start(token_idx[priority_order])
    section_tokens = np.bincount(
        order[section_idx], weights, minlength=len(order)
    ).astype(np.float64)
    return (
        len(token_starts),
        section_tokens,
        np.count_nonzero(sections_per_token > 1),
        np.count_nonzero(sections_per_token == 0),
    )
