"""Predefined reports on a corpus directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.columns import text_or_empty
from quayside.llm.common_lines import line_count, mark_common_lines, remove_lines
from quayside.llm.decontamination import find_leaks
from quayside.llm.license_templates import KEY_PHRASES
from quayside.llm.licenses import distinct_labels, scan_licenses
from quayside.llm.mixing import Inventory, Mix, mix_sources
from quayside.llm.near_duplicates import near_duplicate_groups
from quayside.llm.quality import QualityModel, score_quality, train_quality_model
from quayside.llm.repeated_spans import remove_repeated_spans
from quayside.llm.token_counts import count_section_tokens, split_lead_body_footer
from quayside.llm.vocabularies import Vocabulary
from quayside.session import ARROW_BATCH_BYTES, apply_default_setting
from quayside.workspace import scoped_stages
from quayside.zone import LandingZone

MIN_QUALITY = 0.7
COMMON_LINE_DOCUMENTS = 10
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table and configure the session to send text to Python in small Arrow batches."""
    apply_default_setting(spark, ARROW_BATCH_BYTES)
    return LandingZone(spark, corpus_dir).raw(name)


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir), threshold=0.85, shingle_words=5
    )


def repeated_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a hash of the remainder."""
    return remove_repeated_spans(
        read_table(spark, corpus_dir), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and by section: first sentence, body and last line."""
    docs = read_table(spark, corpus_dir)
    vocabulary = Vocabulary.load(vocabulary_file)
    return count_section_tokens(
        docs, split_lead_body_footer(), vocabulary, rule="majority"
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "bigint(section_tokens[0]) AS lead_tokens",
        "bigint(section_tokens[1]) AS body_tokens",
        "bigint(section_tokens[2]) AS footer_tokens",
        "n_crossing",
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the leak with the highest overlap in each."""
    leaks_df = find_leaks(
        read_table(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    top_leak = F.expr(
        "get(leaks, int(array_position(leaks.share, array_max(leaks.share))) - 1)"
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(top_leak["share"], F.lit(0.0)).alias("score"),
        *(top_leak[field].alias(field) for field in ("item_id", "kind", "has_answer")),
    )


@scoped_stages
def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    allocation = build_standard_mix(read_table(spark, corpus_dir)).allocation()
    return allocation.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document.

    The ``base`` columns and word positions cover key phrase matches only. ``score`` is the highest
    coverage of any match, or 0 if there are no matches.
    """
    matches = F.col("license_matches")
    base_matches = F.filter(matches, lambda match: match["template"] < len(KEY_PHRASES))
    return scan_licenses(read_table(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        F.array_join(distinct_labels(matches), ",").alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


def common_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's lines that occur in at least ten documents, and hash the remaining lines."""
    return mark_common_lines(
        read_table(spark, corpus_dir), COMMON_LINE_DOCUMENTS
    ).select(
        "doc_id",
        line_count().alias("n_lines"),
        F.size("common_lines").cast("long").alias("n_dropped"),
        F.sha2(remove_lines(text_or_empty(), F.col("common_lines")), 256).alias(
            "kept_sha256"
        ),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality. ``held_out`` labels are excluded from training, so they can be used for evaluation."""
    return score_quality(
        read_table(spark, corpus_dir), corpus_quality_model(spark, corpus_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train a quality model on the corpus's documents and three quarters of its labels."""
    train_labels = read_table(spark, corpus_dir, "labels").where(~_is_held_out())
    return train_quality_model(read_table(spark, corpus_dir), train_labels)


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with the word count of ``docs``, cycling source weights 5, 2, 1, with at most three epochs per source."""
    inventory = Inventory.of(docs)
    return mix_sources(
        inventory,
        inventory.cyclic_weights(SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=MAX_EPOCHS,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
