"""Train a text quality classifier on labelled documents and use it to filter training data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.blocks import TextBlock, map_blocks
from quayside.llm.network import Network, fit_network
from quayside.llm.word_vectors import (
    POOLED_SCALES,
    POOLED_SIZE,
    WordVectors,
    train_word_vectors,
)


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier that pools word vectors per document and scores them with a neural network."""

    vectors: WordVectors
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability that quality is 1, based only on the full text. Null text is treated as empty."""
        vectors, network = self.vectors, self.network
        # Round because floating-point error in the matrix product depends on a row's position in its block.
        return map_blocks(
            text,
            pa.float64(),
            lambda block: network.probabilities(vectors.pool(block)).round(9),
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 30_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all ``docs`` and the classifier on up to ``max_labels`` labelled documents.

    ``labels`` must have ``doc_id`` and ``quality``. Sampling uses a hash of the id, so it is deterministic.
    Labels other than 0 and 1, conflicting labels and labels without a matching document are ignored,
    and duplicate rows count once. Unless both classes are present, every text gets the same score.
    """
    vectors = train_word_vectors(docs)
    sample = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .where("label = highest")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .select("doc_id", "label", F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
        .orderBy("draw")
        .limit(max_labels)
    )

    def pool_vectors(block: TextBlock) -> list[bytes]:
        return [row.tobytes() for row in vectors.pool(block)]

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(
            "draw",
            "label",
            map_blocks(F.col("text"), pa.binary(), pool_vectors).alias("pooled"),
        )
        .groupBy("draw", "label")
        .agg(F.min("pooled").alias("pooled"))
        .toArrow()
        .sort_by("draw")
    )
    features = np.frombuffer(
        b"".join(examples["pooled"].to_pylist()), np.float32
    ).reshape(-1, POOLED_SIZE)
    return QualityModel(
        vectors,
        fit_network(features, examples["label"].to_numpy(), POOLED_SCALES, seed),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite a ``score`` column with values from 0 to 1. Identical texts get the same score."""
    return docs.withColumn("score", model.score(F.col("text")))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.7
) -> DataFrame:
    """Return the documents that score at least ``min_score``, preserving all columns."""
    return docs.where(model.score(F.col("text")) >= min_score)
