"""Depth-limited suffix sorting within a task, and selection of the q-gram used to bucket each suffix.

The refinement follows "An incomplex algorithm for fast suffix array construction" (Schürmann and Stoye, 2007).
"""

from __future__ import annotations

from collections import deque

import numpy as np

from quayside.llm.arrays import GOLDEN_GAMMA, sliding_uint64_view, is_run_start

# Two bucket pointers and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SORTED_BYTES = 2**_POSITION_BITS - 1
_INITIAL_GRAM_LENGTH = 5
_NUM_SORT_BATCHES = 4
_COMPARED_BYTES = 2**18
# Number of bytes hashed at each position to rank it as an anchor candidate.
RANKED_BYTES = 16


def rank_windows(data: bytes, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the 1-based dense rank of the ``window_size``-byte window at each offset in ``starts``.

    Identical windows are adjacent in the suffix array, so one representative per bucket is compared with
    that of the previous bucket.
    """
    if not len(starts):
        return starts
    pointers = compute_bucket_pointers(data, window_size)[starts]
    representatives = np.full(len(data) + 1, -1)
    representatives[pointers] = starts
    buckets = np.flatnonzero(representatives >= 0)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data, np.uint8), window_size
    )
    is_new_rank = representatives >= 0
    chunk_size = _COMPARED_BYTES // window_size + 1
    for offset in range(0, len(buckets), chunk_size):
        chunk = buckets[offset : offset + chunk_size + 1]
        chunk_windows = windows[representatives[chunk]]
        is_new_rank[chunk[1:]] = (chunk_windows[1:] != chunk_windows[:-1]).any(axis=1)
    return np.cumsum(is_new_rank)[pointers]


def compute_bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the 1-based suffix array index at which each suffix's bucket starts.

    Suffixes in a bucket share a prefix of at least ``depth`` bytes, treating ``data`` as zero-padded.

    Suffixes are initially bucketed by their first q-gram. Each bucket is refined by sorting on the pointers
    of the suffixes that start where its known common prefix ends, and its sub-buckets are refined in turn.
    Buckets are processed in batches and pointers are updated immediately. Each batch therefore benefits from
    earlier refinements, and a sub-bucket's prefix grows by the known prefix length of the bucket it points to.
    """
    size = len(data)
    if size > MAX_SORTED_BYTES:
        raise ValueError(f"At most {MAX_SORTED_BYTES} bytes are sorted at once")
    pointers = np.zeros(size + depth, np.int64)
    prefix_lengths = np.full(size + depth, depth)
    pointers[:size] = 1

    def split_buckets(
        suffixes: np.ndarray, keys: np.ndarray, key_depth: np.ndarray | int
    ) -> np.ndarray:
        """Split whole buckets by ``keys``, which cover ``key_depth`` prefix bytes, and return the unresolved suffixes."""
        prefix_lengths[suffixes] = key_depth
        sorted_keys = np.sort(keys << _POSITION_BITS | suffixes)
        suffixes = sorted_keys & MAX_SORTED_BYTES
        indices = np.arange(len(sorted_keys))
        buckets = pointers[suffixes]
        is_split = is_run_start(sorted_keys >> _POSITION_BITS)
        deltas = np.maximum.accumulate(indices * is_split) - np.maximum.accumulate(
            indices * is_run_start(buckets)
        )
        pointers[suffixes] = buckets + deltas
        return suffixes[
            ~(is_split & np.append(is_split[1:], True))
            & (prefix_lengths[suffixes] < depth)
        ]

    def refine_buckets(suffixes: np.ndarray) -> np.ndarray:
        offsets = prefix_lengths[suffixes]
        successors = suffixes + offsets
        return split_buckets(
            suffixes,
            pointers[suffixes] << _POSITION_BITS | pointers[successors],
            offsets + prefix_lengths[successors],
        )

    grams = sliding_uint64_view(data + bytes(8))[:size].byteswap() >> 8 * (
        8 - _INITIAL_GRAM_LENGTH
    )
    unresolved = split_buckets(
        np.arange(size), grams.astype(np.int64), _INITIAL_GRAM_LENGTH
    )
    batches = deque(_batch_by_bucket(unresolved, pointers[unresolved]))
    while batches:
        if len(unresolved := refine_buckets(batches.popleft())):
            batches.append(unresolved)
    return pointers[:size]


def _batch_by_bucket(suffixes: np.ndarray, buckets: np.ndarray) -> list[np.ndarray]:
    """Split sorted suffixes into batches of whole buckets, so that a bucket usually follows the one it first points to."""
    first_suffixes = suffixes[
        np.maximum.accumulate(np.arange(len(suffixes)) * is_run_start(buckets))
    ]
    batch_ids = first_suffixes // _INITIAL_GRAM_LENGTH % _NUM_SORT_BATCHES
    return [
        suffixes[batch_ids == batch_id]
        for batch_id in reversed(range(_NUM_SORT_BATCHES))
    ]


def select_anchors(data: bytes, start: int, end: int, choices: int) -> np.ndarray:
    """Return the minimizer for each position in ``[start, end)``: the next ``choices`` positions' one of lowest hash.

    Selection depends only on content, so identical strings select the same offset, and
    adjacent positions usually share an anchor.
    """
    grams = sliding_uint64_view(data)
    count = end - start + choices - 1
    ranks = (
        grams[start : start + count] * GOLDEN_GAMMA
        + grams[start + 8 : start + 8 + count]
    ) * GOLDEN_GAMMA
    ranks &= np.uint64(0xFFFFFFFF00000000)
    ranks |= np.arange(count, dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width += step
    return start + ranks.astype(np.uint32).astype(np.int64)
