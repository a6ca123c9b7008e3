"""NumPy helpers for hashing and for ragged arrays (variable-length lists stored in one flat array)."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's parent list index and its position within that list."""
    parent_idx = np.repeat(np.arange(len(sizes)), sizes)
    return parent_idx, np.arange(len(parent_idx)) - sizes_to_offsets(sizes)[parent_idx]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of ``data`` that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. ``data`` needs seven bytes of padding after the last span."""
    windows = sliding_uint64_view(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) // 8
        parent_idx, chunk_idx = enumerate_lists(extra_chunks)
        span_idx = long_spans[parent_idx]
        offsets = 8 * chunk_idx + 8
        chunks = (
            windows[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(extra_chunks)[:-1],
        )
    return mix64(hashes + lengths.astype(np.uint64))
