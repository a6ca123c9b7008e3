"""Pipeline that turns raw documents into a training data mix.

    spark-submit --py-files quayside.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

CORPUS is a directory with the tables ``documents``, ``labels`` and ``benchmark``. Each stage's output is
materialized as Parquet and read by the next, so losing an executor recomputes at most one stage.
Every stage operates on full texts, passes other columns through, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.common_lines import drop_common_lines
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.quality import drop_low_quality
from quayside.llm.queries import (
    COMMON_LINE_DOCUMENTS,
    MIN_QUALITY,
    corpus_quality_model,
    read_table,
    build_standard_mix,
)
from quayside.session import build_session
from quayside.workspace import materialize, scoped_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels.

    Only the text is scored, so duplicate rows are kept or dropped together. Null text is treated as empty.
    """
    return drop_low_quality(docs, corpus_quality_model(spark, sf_dir), MIN_QUALITY)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``.

    All rows are kept and counted, including duplicates. Text with no lines left becomes empty; null stays null.
    """
    return drop_common_lines(docs, COMMON_LINE_DOCUMENTS)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles.

    The lowest id is kept, and duplicate rows collapse to one. Rows with no id or no words are always kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item, including their duplicates. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@scoped_stages
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights: one row per copy, numbered by ``copy_no``.

    Null counts as a separate source, texts with no words are dropped, and duplicate rows get the same copy count.
    """
    return build_standard_mix(docs).documents()


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


@scoped_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the corpus in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into a training mix.")
    parser.add_argument("corpus", help="the folder with the tables")
    parser.add_argument("output", help="a new Parquet folder for the mix")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.corpus).write.parquet(options.output)
