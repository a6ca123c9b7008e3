"""Shingle sets, MinHash signatures and a sequential test for pruning candidate pairs.

The test follows "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (Satuluri and
Parthasarathy, 2012), using the variant that verifies the remaining pairs exactly (BayesLSH-Lite).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64, is_run_start
from quayside.llm.blocks import WHITESPACE_TRANSLATION, TextBlock

SIGNATURE_SIZE = 256
_BATCH_SIZE = 32
_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    )
    | 1
)


def build_shingle_sets(block: TextBlock, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Text under ``shingle_size`` words is one shingle."""
    words = block.words(WHITESPACE_TRANSLATION)
    counts = words.counts
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    pad_offsets = np.arange(len(counts)) * shingle_size
    padded = np.zeros(len(words.hashes) + len(counts) * shingle_size, np.uint64)
    padded[np.arange(len(words.hashes)) + np.repeat(pad_offsets, counts)] = words.hashes
    hashes = padded[: len(padded) - shingle_size].copy()
    for offset in range(1, shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)

    starts = words.offsets[:-1] + pad_offsets
    sizes = np.maximum(counts - shingle_size + 1, counts > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_shingles]


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature per set, with one byte per permutation. Empty sets get all zeros.

    Different minima collide in that byte with probability 1/256, which can only add false positives.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((SIGNATURE_SIZE, len(shingle_sets)), np.uint32)
    if len(non_empty):
        elements = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = sizes_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(elements)
        for row, multiplier in enumerate(_PERMUTATIONS):
            min_hashes[row, non_empty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
    return mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)


@dataclass(frozen=True)
class LshFilter:
    """Candidate filter defined by an LSH band size and the minimum matches required after each batch of hashes."""

    band_size: int
    least_matches: tuple[int, ...]

    @classmethod
    def for_threshold(cls, threshold: float, miss_probability: float) -> LshFilter:
        """Build the strictest filter with banding and pruning false negative rates each within ``miss_probability``."""
        sizes = range(1, _BATCH_SIZE + 1)
        valid_sizes = [
            size
            for size in sizes
            if (1 - threshold**size) ** (SIGNATURE_SIZE // size) <= miss_probability
        ]
        if not valid_sizes:
            raise ValueError(
                f"{SIGNATURE_SIZE} hashes are too few for the threshold {threshold}"
            )
        hash_counts = range(_BATCH_SIZE, SIGNATURE_SIZE + 1, _BATCH_SIZE)
        # The posterior is tested after every batch, so tighten its bound until the overall miss rate is acceptable.
        epsilon = miss_probability
        while True:
            lsh_filter = cls(
                max(valid_sizes),
                tuple(
                    _min_required_matches(n, threshold, epsilon) for n in hash_counts
                ),
            )
            if lsh_filter.pruning_chance(threshold) <= miss_probability:
                return lsh_filter
            epsilon /= 2

    @property
    def bands(self) -> int:
        return SIGNATURE_SIZE // self.band_size

    def pruning_chance(self, similarity: float) -> float:
        """Return the probability that a pair with the given similarity is pruned after any batch."""
        match_pmf, prune_probability = np.ones(1), 0.0
        for min_matches in self.least_matches:
            match_pmf = np.convolve(match_pmf, _binomial_pmf(_BATCH_SIZE, similarity))
            prune_probability += match_pmf[:min_matches].sum()
            match_pmf[:min_matches] = 0
        return prune_probability

    def share_a_band(self, signatures: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking candidate pairs: signatures that collide in at least one band."""
        keys = signatures[:, : self.bands * self.band_size].reshape(
            len(signatures), self.bands, -1
        )
        keys = keys @ np.cumprod(np.full(self.band_size, GOLDEN_GAMMA))
        return (keys[:, None] == keys).any(axis=2)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that may reach the threshold. Later batches are skipped for pruned pairs."""
        match_counts = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, batch_idx * _BATCH_SIZE : (batch_idx + 1) * _BATCH_SIZE
            ]
            match_counts += (batch[left] == batch[right]).sum(axis=1)
            is_candidate = match_counts >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = match_counts[is_candidate]
            if not len(left):
                break
        return left, right


def _min_required_matches(n_hashes: int, threshold: float, epsilon: float) -> int:
    """Return the minimum match count for which the posterior ``P(similarity >= threshold)`` is at least ``epsilon``.

    Under a uniform prior, m matches among n hashes give the posterior Beta(m + 1, n - m + 1). Its mass
    above t equals the probability of at most m successes in n + 1 trials with success probability t.
    """
    return min(
        int(
            np.searchsorted(np.cumsum(_binomial_pmf(n_hashes + 1, threshold)), epsilon)
        ),
        n_hashes,
    )


def _binomial_pmf(n_trials: int, p: float) -> list[float]:
    return [
        math.comb(n_trials, m) * p**m * (1 - p) ** (n_trials - m)
        for m in range(n_trials + 1)
    ]
