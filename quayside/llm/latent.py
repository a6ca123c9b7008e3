"""Latent semantic analysis of passages: hashed TF-IDF vectors reduced by a randomised SVD on Spark.

The factorisation uses the subspace iteration from "Finding structure with randomness" (Halko, Martinsson
and Tropp, 2011). The passage matrix stays distributed; only term-by-dimension matrices are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from quayside.llm.arrays import enumerate_lists, sizes_to_offsets, is_run_start
from quayside.llm.blocks import (
    ALPHANUMERIC_TRANSLATION,
    TextBlock,
    HashedWords,
    iter_text_blocks,
)
from quayside.llm.matrices import add_sparse_product, sum_over_partitions

# Vocabulary size for feature hashing. Term 0 is reserved for padding the last passage of a text.
TERMS = 2**14
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Passages per multiplication, kept small so the working set fits in the CPU cache.
_CACHED_PASSAGES = 16
_PASSAGES_PER_ROW = 32
# Each row of the product is updated once per batch, regardless of how many passages contain its term.
_PASSAGE_BATCH_SIZE = 2**14
# Each task emits a full term-by-dimension matrix, which is about a third of the size of this many passages.
_PASSAGES_PER_TASK = 500_000
# Minimum parallelism for smaller corpora, provided each task gets enough passages.
_MIN_TASKS = 4
_MIN_PASSAGES_PER_TASK = 100_000
_OVERSAMPLING = 16
_POWER_ITERATIONS = 1

_PACKED_SCHEMA = StructType().add("passages", IntegerType()).add("terms", BinaryType())


def tokenize_alphanumeric(block: TextBlock) -> HashedWords:
    """Split texts into case-insensitive alphanumeric tokens and hash them."""
    texts = [
        text if text.isascii() else text.decode(errors="replace").lower().encode()
        for text in block.texts
    ]
    return TextBlock(texts).words(ALPHANUMERIC_TRANSLATION)


@dataclass(frozen=True)
class Passages:
    """Word windows with 50% overlap, each with ordered ``terms``, a source ``row`` and a ``start`` word offset."""

    terms: np.ndarray
    row: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, words: HashedWords) -> Passages:
        word_counts = words.counts
        passage_counts = np.maximum(-(-word_counts // STRIDE) - 1, word_counts > 0)
        offsets = sizes_to_offsets(passage_counts + 1)
        padded_terms = np.zeros(offsets[-1] * STRIDE, np.int32)
        positions = np.arange(len(words.hashes)) + np.repeat(
            offsets[:-1] * STRIDE - words.offsets[:-1], word_counts
        )
        padded_terms[positions] = np.maximum(words.hashes & np.uint64(TERMS - 1), 1)
        row, passage_idx = enumerate_lists(passage_counts)
        halves = padded_terms.reshape(-1, STRIDE).take(
            (offsets[row] + passage_idx)[:, None] + [0, 1], axis=0
        )
        return cls(halves.reshape(-1, PASSAGE_WORDS), row, passage_idx * STRIDE)


@dataclass(frozen=True)
class _PassageChain:
    """Concatenated passage ``halves``, with any half shared by adjacent passages stored only once.

    Each pair of consecutive halves forms a window. ``passages`` maps each passage to its window index.
    """

    halves: np.ndarray
    passages: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray) -> _PassageChain:
        window_idx = np.arange(len(terms))
        window_idx[1:] += np.cumsum(~_overlaps_next(terms).all(axis=1))
        n_windows = (
            window_idx.max(initial=0) // _CACHED_PASSAGES + 1
        ) * _CACHED_PASSAGES
        halves = np.zeros((n_windows + 1, STRIDE), terms.dtype)
        halves[window_idx], halves[window_idx + 1] = np.hsplit(terms, 2)
        return cls(halves.astype(np.intp), window_idx)

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """Scatter passage ``weights`` into one row per window, leaving zeros for windows that are not passages."""
        window_weights = np.zeros((len(self.halves) - 1, PASSAGE_WORDS), np.float32)
        window_weights[self.passages] = weights
        return window_weights

    def times(
        self, weights: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the weighted sum of ``matrix`` rows for each window's terms, gathering shared halves once."""
        weights = self.spread(weights)
        n_cols = matrix.shape[1]
        out = np.empty((len(weights), n_cols), np.float32) if out is None else out
        gathered = np.empty((_CACHED_PASSAGES + 1, STRIDE, n_cols), matrix.dtype)
        windows = sliding_window_view(
            gathered.reshape(-1, n_cols), PASSAGE_WORDS, axis=0
        )[::STRIDE].swapaxes(1, 2)
        for start in range(0, len(weights), _CACHED_PASSAGES):
            end = start + _CACHED_PASSAGES
            # Use mode="clip" to avoid the intermediate buffer NumPy fills in the default mode.
            matrix.take(self.halves[start : end + 1], axis=0, out=gathered, mode="clip")
            np.matmul(weights[start:end, None], windows, out=out[start:end, None])
        return out


@dataclass(frozen=True)
class TfIdf:
    """Sparse TF-IDF unit vectors with one row of ``terms`` per passage. ``lengths`` normalises ``raw_weights``."""

    terms: np.ndarray
    raw_weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, idf: np.ndarray) -> TfIdf:
        """Weight each term by ``sqrt(count) * idf**2``, storing the weight at its first occurrence in the row.

        Without squaring the IDF, common words would dominate the latent space and all passages would look alike.
        """
        weights = np.square(idf, dtype=np.float32).take(terms)
        first_idx, counts, duplicate_idx = _find_repeated_terms(terms)
        weights.ravel()[first_idx] *= np.sqrt(counts, dtype=np.float32)
        weights.ravel()[duplicate_idx] = 0
        return cls(terms, weights, _row_norms(weights))

    @cached_property
    def weights(self) -> np.ndarray:
        return self.raw_weights / self.lengths[:, None]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        chain = _PassageChain.of(self.terms)
        return chain.times(self.weights, matrix).take(chain.passages, axis=0)

    def add_gram_product(self, matrix: np.ndarray, out: np.ndarray) -> None:
        """Add ``A.T @ A @ matrix`` to ``out`` in place, where these vectors are the rows of ``A``.

        Most words have the same raw weight in both overlapping passages, so both contributions are added in one step.
        """
        chain = _PassageChain.of(self.terms)
        weights = chain.spread(self.raw_weights)
        n_windows = len(weights)
        projections_and_sums = _allocate_pooled_matrix(
            2 * n_windows - 1, matrix.shape[1]
        )
        projections = chain.times(
            self.weights / self.lengths[:, None],
            matrix,
            projections_and_sums[:n_windows],
        )
        np.add(projections[:-1], projections[1:], out=projections_and_sums[n_windows:])

        is_paired = np.zeros(weights.shape, bool)
        is_needed = weights != 0
        is_paired[:-1, STRIDE:] = _overlaps_next(weights)
        is_needed[1:, :STRIDE] &= ~is_paired[:-1, STRIDE:]
        indices = np.flatnonzero(is_needed)
        window = indices // PASSAGE_WORDS
        terms = chain.halves.take(indices - window * STRIDE)
        columns = window + n_windows * is_paired.take(indices)
        add_sparse_product(
            terms, columns, weights.take(indices), projections_and_sums, out
        )

    def cosines(
        self, rows: np.ndarray, other: TfIdf, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact cosine similarity of each of ``rows`` with its paired row in ``other``.

        The side with fewer vectors is converted to dense form.
        """
        if len(other.terms) < len(self.terms):
            return other.cosines(other_rows, self, rows)
        order = np.argsort(rows)
        rows, other_rows = rows[order], other_rows[order]
        scores = np.empty(len(rows), np.float32)
        dense = np.zeros(_CACHED_PASSAGES * TERMS + 1, np.float32)
        offsets = np.arange(len(self.terms))[:, None] % _CACHED_PASSAGES * TERMS
        # Send repeated occurrences to a dummy slot at the end so they do not overwrite the term's weight.
        dense_idx = np.where(self.raw_weights != 0, self.terms + offsets, -1)
        for start in range(0, len(self.terms), _CACHED_PASSAGES):
            chunk = slice(start, start + _CACHED_PASSAGES)
            pairs = slice(*rows.searchsorted([chunk.start, chunk.stop]))
            dense.put(dense_idx[chunk], self.weights[chunk])
            gathered = dense.take(
                other.terms.take(other_rows[pairs], axis=0) + offsets[rows[pairs]]
            )
            scores[order[pairs]] = np.einsum(
                "ij,ij->i", gathered, other.weights.take(other_rows[pairs], axis=0)
            )
            dense.put(dense_idx[chunk], 0)
        return scores


@dataclass(frozen=True)
class LatentSpace:
    """The passage-level IDF of each term and an orthonormal term-by-dimension ``basis``."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, vectors: TfIdf) -> np.ndarray:
        """Project passages into the latent space and normalise them to unit length."""
        embeddings = vectors.times(self.basis)
        return (
            embeddings / np.maximum(_row_norms(embeddings), np.float32(1e-9))[:, None]
        )


def pack_passages(docs: DataFrame) -> DataFrame:
    """Split texts into passages and pack their terms, several passages per row. Packed input is returned unchanged.

    The functions below accept the result in place of raw text. Persist it to avoid tokenizing on every pass.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                rows = _split_into_batches(
                    Passages.of(tokenize_alphanumeric(block)).terms.astype("<u2"),
                    _PASSAGES_PER_ROW,
                )
                counts = [len(row) for row in rows]
                terms = [row.tobytes() for row in rows]
                yield pa.record_batch(
                    {
                        "passages": pa.array(counts, pa.int32()),
                        "terms": pa.array(terms, pa.binary()),
                    }
                )

    return (
        docs
        if docs.schema == _PACKED_SCHEMA
        else docs.select("text").mapInArrow(pack, _PACKED_SCHEMA)
    )


def compute_idf(
    docs: DataFrame, queries: DataFrame | None = None
) -> tuple[np.ndarray, float]:
    """Return the IDF of each term over all passages in ``docs``, and the total passage count.

    A term that occurs in ``queries`` and is rarer there uses its query IDF instead. Otherwise, a text that
    is heavily duplicated in the corpus would make its own terms too common to be useful for retrieval.
    """

    def count_passages(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Count the passages containing each term. Index 0, the padding term, holds the total passage count."""
        counts = np.zeros(TERMS, np.int64)
        for terms in _iter_passage_terms(batches):
            sorted_terms = np.sort(terms, axis=1)
            counts[1:] += np.bincount(
                (sorted_terms * _is_first_occurrence(sorted_terms)).ravel(),
                minlength=TERMS,
            )[1:]
            counts[0] += len(terms)
        return counts

    def compute_counts_and_idf(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        counts = sum_over_partitions(
            pack_passages(df), count_passages, (TERMS, 1)
        ).ravel()
        return counts, np.log1p((counts[0] + 1) / (counts + 1))

    corpus_counts, idf = compute_counts_and_idf(docs)
    if queries is not None:
        query_counts, query_idf = compute_counts_and_idf(queries)
        np.maximum(idf, query_idf, where=query_counts > 0, out=idf)
    idf[0] = 0
    return idf, float(corpus_counts[0])


def fit_latent_space(
    queries: DataFrame, background: DataFrame, idf: np.ndarray, dimensions: int
) -> LatentSpace:
    """Fit a latent space from the top right singular vectors of the passages in both DataFrames.

    ``queries`` and ``background`` get equal total weight, regardless of their passage counts. The
    queries supply the directions that will be searched, and the background associates words that
    occur in similar contexts.
    """
    packed_dfs = [pack_passages(df) for df in (queries, background)]
    passage_counts = [df.agg(F.sum("passages")).first()[0] or 1 for df in packed_dfs]

    product = np.random.default_rng(0).standard_normal(
        (TERMS, dimensions + _OVERSAMPLING), np.float32
    )
    for _ in range(_POWER_ITERATIONS + 1):
        # Each iteration only needs an approximate subspace, so send it to the executors in half precision.
        subspace = _left_singular_vectors(product).astype(np.float16)
        product[:] = 0
        for df, n_passages in zip(packed_dfs, passage_counts, strict=True):
            product += (
                _gram_product(df.coalesce(_task_count(n_passages)), idf, subspace)
                / n_passages
            )
    return LatentSpace(idf, _left_singular_vectors(product)[:, :dimensions].copy())


def _task_count(n_passages: int) -> int:
    return math.ceil(
        max(
            n_passages / _PASSAGES_PER_TASK,
            min(n_passages / _MIN_PASSAGES_PER_TASK, _MIN_TASKS),
        )
    )


def _left_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    """Compute the left singular vectors of a tall matrix from its small Gram matrix.

    Columns are ordered by descending singular value. Columns beyond the matrix's rank are zero.
    """
    blocks = (block.astype(np.float64) for block in np.array_split(matrix, 16))
    eigenvalues, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in blocks))
    is_significant = eigenvalues > 1e-12 * eigenvalues[-1]
    scales = np.where(is_significant, eigenvalues, np.inf) ** -0.5
    return matrix @ (eigenvectors * scales)[:, ::-1].astype(np.float32, order="C")


def _gram_product(
    passages: DataFrame, idf: np.ndarray, subspace: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ subspace``, where ``A`` is the TF-IDF matrix of the packed ``passages``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        basis = subspace.astype(np.float32)
        product = np.zeros(subspace.shape, np.float32)
        for terms in _iter_passage_terms(batches):
            TfIdf.of(terms, idf).add_gram_product(basis, product)
        return product

    return sum_over_partitions(passages, multiply, subspace.shape)


def _allocate_pooled_matrix(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate an uninitialised matrix from Arrow's memory pool, which reuses pages where NumPy requests new ones."""
    return np.frombuffer(pa.allocate_buffer(4 * n_rows * n_cols), np.float32).reshape(
        n_rows, n_cols
    )


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


def _iter_passage_terms(
    packed_batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for batch in packed_batches:
        terms = np.frombuffer(b"".join(batch["terms"].to_pylist()), "<u2").reshape(
            -1, PASSAGE_WORDS
        )
        for chunk in _split_into_batches(terms, _PASSAGE_BATCH_SIZE):
            yield chunk.astype(np.int32)


def _split_into_batches(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _is_first_occurrence(sorted_terms: np.ndarray) -> np.ndarray:
    is_first = is_run_start(sorted_terms.ravel()).reshape(sorted_terms.shape)
    is_first[:, 0] = True
    return is_first


def _find_repeated_terms(
    terms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return first-occurrence indices, counts and duplicate indices for terms repeated within a row.

    Indices refer to the flattened array.
    """
    keys = terms * PASSAGE_WORDS + np.arange(PASSAGE_WORDS, dtype=np.int32)
    keys.sort(axis=1)
    duplicate_idx = np.flatnonzero(~_is_first_occurrence(keys // PASSAGE_WORDS))
    starts = np.flatnonzero(np.diff(duplicate_idx, prepend=-1) > 1)

    def unsort(indices: np.ndarray) -> np.ndarray:
        return (
            indices // PASSAGE_WORDS * PASSAGE_WORDS
            + keys.take(indices) % PASSAGE_WORDS
        )

    return (
        unsort(duplicate_idx[starts] - 1),
        np.diff(starts, append=len(duplicate_idx)) + 1,
        unsort(duplicate_idx),
    )


def _overlaps_next(rows: np.ndarray) -> np.ndarray:
    """Compare the second half of each passage except the last with the first half of the next, element-wise."""
    return rows[:-1, STRIDE:] == rows[1:, :STRIDE]
