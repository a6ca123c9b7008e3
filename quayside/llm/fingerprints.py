"""FracMinHash text sketches, implemented with Spark built-in functions only.

A sketch keeps every shingle hash that falls in a fixed fraction of the hash range (Irber et al., 2022).
Sketch size therefore grows with text length, the union of sketches is the sketch of the union, and the
fraction of a short text's hashes found in a longer text estimates its containment in that text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import let, with_computed_once
from quayside.functions.names import column
from quayside.llm.columns import WORD_PATTERN, text_or_empty, unique_column_name
from quayside.operators.joins import salted_join
from quayside.workspace import materialize


@dataclass(frozen=True)
class Sketcher:
    """Samples one in ``scale`` shingles of ``shingle_words`` words. Comparing sketches requires identical settings."""

    scale: int = 8
    shingle_words: int = 5

    def sketch(self, text: str | Column = "text") -> Column:
        """Return the sampled shingle hashes in ascending order, ignoring case and whitespace differences.

        Text that is null, empty or shorter than ``shingle_words`` is treated as a single shingle. If no hash
        is below the threshold, the minimum hash is used so that short texts do not all get the same sketch.
        """
        words = F.regexp_extract_all(
            F.lower(text_or_empty(text)), F.lit(WORD_PATTERN), 0
        )

        def hash_shingles(hashes: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(hashes) - self.shingle_words, F.lit(0))
            )
            offsets = range(self.shingle_words)
            return F.transform(
                starts,
                lambda start: F.xxhash64(
                    *(F.get(hashes, start + offset) for offset in offsets)
                ),
            )

        return let(
            let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles),
            self._retained,
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a sketch of the union of their texts' shingles."""
        return let(F.concat(*sketches), self._retained)

    def _retained(self, hashes: Column) -> Column:
        threshold = 2**64 // self.scale - 2**63 - 1
        sampled = F.sort_array(
            F.array_distinct(F.filter(hashes, lambda value: value <= threshold))
        )
        return let(
            sampled,
            lambda sketch: F.when(F.size(sketch) > 0, sketch).otherwise(
                F.array(F.array_min(hashes))
            ),
        )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches."""
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` contained in ``reference``, regardless of their relative sizes."""
    return F.size(F.array_intersect(query, reference)) / F.size(query)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs: DataFrame,
    reference_cols: Mapping[str, str] | None = None,
    sketcher: Sketcher | None = None,
) -> DataFrame:
    """Add a ``sketch`` of the ``text`` column and compare it with other text columns in the same row.

    ``reference_cols`` maps labels to those column names. Each label ``x`` adds ``x_sketch``, ``near_x``
    (Jaccard similarity) and ``within_x`` (containment of ``text`` in the reference column).

    Identical texts have identical sketches, and null is treated as empty. Rows are processed
    independently, without a shuffle. Existing columns with the output names are overwritten.
    """
    sketcher, reference_cols = sketcher or Sketcher(), reference_cols or {}
    source_cols = {"sketch": "text"} | {
        f"{label}_sketch": name for label, name in reference_cols.items()
    }
    temp_col = unique_column_name(docs, "sketches")
    sketches = F.struct(
        *(
            sketcher.sketch(column(source)).alias(name)
            for name, source in source_cols.items()
        )
    )
    output_cols = {name: F.col(temp_col)[name] for name in source_cols}
    for label in reference_cols:
        output_cols[f"near_{label}"] = estimate_jaccard(
            output_cols["sketch"], output_cols[f"{label}_sketch"]
        )
        output_cols[f"within_{label}"] = estimate_containment(
            output_cols["sketch"], output_cols[f"{label}_sketch"]
        )
    return (
        with_computed_once(docs, **{temp_col: sketches})
        .withColumns(output_cols)
        .drop(temp_col)
    )


def estimate_corpus_containment(
    docs: DataFrame, corpus: DataFrame, sketcher: Sketcher | None = None
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_hashes`` and the fraction ``contained`` in the merged ``corpus`` sketch.

    The merged sketch is stored as a table of hashes, so it scales to any corpus size. Rows with the same
    ID, including null, are treated as one document. Other columns are ignored.
    """
    hash_col = F.explode_outer((sketcher or Sketcher()).sketch()).alias("hash")
    corpus_hashes = materialize(corpus.select(hash_col).distinct()).withColumn(
        "is_known", F.lit(True)
    )
    joined = salted_join(
        materialize(docs.select("doc_id", hash_col).distinct()),
        corpus_hashes,
        ["hash"],
        "left",
    )
    containment = F.count("is_known") / F.count("*")
    return joined.groupBy("doc_id").agg(
        F.count("*").alias("n_hashes"), containment.alias("contained")
    )
