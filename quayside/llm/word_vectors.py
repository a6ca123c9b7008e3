"""Train word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000) and pool them per document.

Every token has a fixed sparse random *index vector* derived from its hash. Its *context vector* is
the sum of its neighbours' index vectors across all occurrences. Since this is a plain sum over the
corpus, it takes a single pass and does not depend on task order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import is_run_start
from quayside.llm.blocks import TextBlock, HashedWords, iter_text_blocks
from quayside.llm.matrices import sum_over_partitions

# Tokens are hashed to this many context vectors, which bounds the model size for any corpus.
NUM_SLOTS = 2**15
DIMENSIONS = 64
POOLED_SIZE = 2 * DIMENSIONS + 4
# These scales give each pooled vector the same total weight as a single scalar feature.
POOLED_SCALES = 2 * np.repeat([DIMENSIONS**-0.5, 1], [2 * DIMENSIONS, 4])

_WHITESPACE, _LETTER, _SYMBOL = range(3)
_BYTE_CLASSES = bytes(
    (
        _WHITESPACE
        if char.isspace()
        else _SYMBOL if char.isascii() and not char.isalnum() else _LETTER
    )
    for char in (bytes([value]) for value in range(256))
)
# An index vector has two entries of 1 or -1. Six bits of the token's hash give the dimension and sign of each.
_ENTRY_SHIFTS = (32, 48)


@dataclass(frozen=True)
class WordVectors:
    """One unit-length context vector per hash slot. Slots not seen in the corpus have zero vectors."""

    vectors: np.ndarray

    def pool(self, block: TextBlock) -> np.ndarray:
        """Pool all tokens of each text into one feature row. Texts without tokens get zeros.

        Each row contains the mean vector of all tokens, the mean vector of the distinct tokens, and four
        statistics lost by averaging: log token count, distinct token ratio, distinct bigram ratio and
        token concentration (the sum of squared relative frequencies).
        """
        tokens = _tokenize(block)
        pooled = np.zeros((len(block.texts), POOLED_SIZE), np.float32)
        for row in np.flatnonzero(tokens.counts):
            hashes = tokens.of(row)
            slots = np.sort(_hashes_to_slots(hashes))
            unique_idx = np.flatnonzero(is_run_start(slots))
            weights = np.full((2, len(unique_idx)), 1 / len(unique_idx), np.float32)
            weights[0] = np.diff(unique_idx, append=len(slots)) / len(slots)
            n_distinct_bigrams = (
                np.count_nonzero(is_run_start(np.sort((hashes[:-1] >> 1) ^ hashes[1:])))
                + 1
            )
            pooled[row, :-4] = (
                weights @ self.vectors.take(slots[unique_idx], axis=0)
            ).ravel()
            pooled[row, -4:] = (
                np.log(len(slots)),
                len(unique_idx) / len(slots),
                n_distinct_bigrams / len(slots),
                weights[0] @ weights[0],
            )
        return pooled


def train_word_vectors(docs: DataFrame) -> WordVectors:
    """Train context vectors on all tokens in ``docs``. Left and right neighbours each use half the dimensions."""

    def sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        # Flattened array indexed by slot, side, dimension and sign.
        counts = np.zeros(NUM_SLOTS * 2 * DIMENSIONS, np.int32)
        increment = np.int32(1)
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                tokens = _tokenize(block)
                has_previous = np.ones(len(tokens.hashes) + 1, bool)
                has_previous[tokens.offsets] = False
                positions = np.flatnonzero(has_previous)
                left_hashes = tokens.hashes[positions - 1]
                right_hashes = tokens.hashes[positions]
                for side, (targets, neighbours) in enumerate(
                    [(right_hashes, left_hashes), (left_hashes, right_hashes)]
                ):
                    offsets = (
                        _hashes_to_slots(targets).astype(np.int64) * 2 + side
                    ) * DIMENSIONS
                    for shift in _ENTRY_SHIFTS:
                        np.add.at(
                            counts,
                            offsets
                            + ((neighbours.view(np.int64) >> shift) & (DIMENSIONS - 1)),
                            increment,
                        )
        return counts[0::2] - counts[1::2]

    sums = sum_over_partitions(
        docs.select("text"), sum_context_vectors, (NUM_SLOTS, DIMENSIONS)
    )
    vectors = _normalize_rows(sums)
    # All tokens co-occur with the most frequent words, so subtract the mean to remove that shared component.
    is_seen = sums.any(axis=1)
    vectors[is_seen] -= vectors.sum(axis=0) / max(is_seen.sum(), 2)
    return WordVectors(_normalize_rows(vectors))


def _tokenize(block: TextBlock) -> HashedWords:
    """Split text into alphanumeric runs and symbol runs. Case is preserved because it is a strong quality signal."""
    byte_classes = np.frombuffer(block.data.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_idx = np.flatnonzero(byte_classes[boundaries] != _WHITESPACE)
    return block.spans_as_words(
        block.data, boundaries[start_idx], boundaries[start_idx + 1]
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32) & (NUM_SLOTS - 1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-6)
    )
