"""Remove boilerplate lines shared by many documents, such as menus, footers and notices.

The first pass computes each distinct line's document frequency and stores the common lines in a minimal
perfect hash table. The second pass looks up each document's lines in that table, avoiding a join on lines.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import let
from quayside.llm.arrays import sizes_to_offsets
from quayside.llm.blocks import TextBlock, map_blocks
from quayside.llm.columns import row_key, text_or_empty, unique_column_name
from quayside.llm.perfect_hash import CountTable
from quayside.workspace import materialize, scoped_stages, stage

# Broadcast tables up to this size (about five million lines). For larger tables, shuffle the lookup keys instead.
MAX_SENT_BYTES = 2**26

_LINE_KEY_TYPE = pa.struct({"hash": pa.int64(), "fingerprint": pa.int64()})


def count_lines(docs: DataFrame, min_documents: int = 1) -> CountTable:
    """Compute the document frequency of each line that occurs in at least ``min_documents`` rows.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    Blank lines are not counted.
    """

    def hash_distinct_lines(block: TextBlock) -> pa.Array:
        return _build_line_key_lists(
            [list(set(_normalize_lines(text)) - {b""}) for text in block.texts]
        )

    keys = docs.select(
        F.inline_outer(
            map_blocks(F.col("text"), pa.list_(_LINE_KEY_TYPE), hash_distinct_lines)
        )
    )
    counts = keys.where("hash IS NOT NULL").groupBy("hash", "fingerprint").count()
    return CountTable.build(counts.where(F.col("count") >= min_documents))


@scoped_stages
def mark_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    counts: CountTable | None = None,
    name: str = "common_lines",
) -> DataFrame:
    """Add column ``name`` with the zero-based indices of lines that occur in at least ``min_documents`` rows.

    Text is split on line feeds; null or empty text is one blank line. Each row counts once per distinct
    line, including duplicate rows and rows without a ``doc_id``. ``counts`` may be precomputed on another
    corpus or with a lower threshold. An existing column called ``name`` is replaced.
    """
    if min_documents < 1:
        raise ValueError(f"min_documents is at least 1, not {min_documents}")
    counts = counts or count_lines(docs, min_documents)
    if counts.size_in_bytes > MAX_SENT_BYTES:
        return _mark_lines_by_shuffle(docs, counts, min_documents, name)
    local_counts = counts.fetch()

    def find_common_lines(block: TextBlock) -> list[list[int]]:
        lines_per_doc = [_normalize_lines(text) for text in block.texts]
        is_common = iter(
            (local_counts.lookup(*_hash_lines(lines_per_doc)) >= min_documents).tolist()
        )
        return [list(compress(range(len(lines)), is_common)) for lines in lines_per_doc]

    return docs.withColumn(
        name, map_blocks(F.col("text"), pa.list_(pa.int32()), find_common_lines)
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, counts: CountTable | None = None
) -> DataFrame:
    """Remove common lines from ``text``, preserving all rows and columns of ``docs``. Null text stays null.

    Recomputes ``n_chars`` if that column is present.
    """
    name = unique_column_name(docs, "common_lines")
    marked = mark_common_lines(docs, min_documents, counts, name)
    cleaned = marked.withColumn("text", remove_lines(F.col("text"), F.col(name))).drop(
        name
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at the given zero-based ``indices`` from ``text``."""

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices),
            lambda i: lines[i],
        )

    return F.when(F.size(indices) == 0, text).otherwise(
        F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
    )


def line_count(text: str | Column = "text") -> Column:
    return F.size(F.split(text_or_empty(text), "\n")).cast("long")


def _mark_lines_by_shuffle(
    docs: DataFrame, counts: CountTable, min_documents: int, name: str
) -> DataFrame:
    def hash_all_lines(block: TextBlock) -> pa.Array:
        return _build_line_key_lists([_normalize_lines(text) for text in block.texts])

    join_key = F.struct(
        *(expr.alias(field) for field, expr in row_key().items())
    ).alias("owner")
    keys = F.posexplode_outer(
        map_blocks(F.col("text"), pa.list_(_LINE_KEY_TYPE), hash_all_lines)
    ).alias("line", "key")
    probes = stage(
        docs.select(join_key, "text")
        .select("owner", keys)
        .select("owner", "line", "key.*")
    )
    common_lines = counts.route(probes.rows).where(F.col("count") >= min_documents)
    line_indices = materialize(
        common_lines.groupBy("owner").agg(
            F.sort_array(F.collect_set("line")).alias("lines")
        )
    )
    joined = docs.select(F.struct("*").alias("row"), join_key).join(
        line_indices, "owner", "left"
    )
    return joined.select(
        F.col("row").withField(name, F.coalesce("lines", F.array())).alias("row")
    ).select("row.*")


def _normalize_lines(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _hash_lines(texts: list[list[bytes]]) -> np.ndarray:
    """Hash every line of every text, returning a 2 x N array of hashes (row 0) and fingerprints (row 1)."""
    digests = b"".join(
        xxhash.xxh3_128_digest(line) for lines in texts for line in lines
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy()


def _build_line_key_lists(texts: list[list[bytes]]) -> pa.Array:
    offsets = sizes_to_offsets(np.array([len(lines) for lines in texts])).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(
            list(_hash_lines(texts)), fields=list(_LINE_KEY_TYPE)
        ),
    )
