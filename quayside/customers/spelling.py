"""A fuzzy string join that shuffles only the input rows, never the resulting pairs.

Two strings are similar if deleting up to ``MAX_EDIT_DISTANCE`` of the leading characters of each gives the same
variant (symmetric delete matching). Each row is replicated to every prefix (``head``) its variants can have. A pair is
emitted only by the task that holds the smallest prefix of any shared variant, so no deduplication shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import union_by_name
from quayside.session import get_shuffle_partitions

# Strings within this edit distance share a deletion variant, even if only their leading characters are indexed.
MAX_EDIT_DISTANCE = 2
# A prefix bucket with more rows than this on either side is split into a grid of tiles.
TILE_ROWS = 100_000
_INDEXED_LENGTH = 16
_PADDED_LENGTH = _INDEXED_LENGTH + MAX_EDIT_DISTANCE
_ROWS_PER_BUCKET = 2_000
_BUCKETS_PER_TASK = 10
_MATCH_BATCH_SIZE = 2**14

# A prefix is encoded by packing three 21-bit code points into one integer.
_PREFIX_WEIGHTS = np.array([2**42, 2**21, 1], np.uint64)
_PREFIX_LENGTH = len(_PREFIX_WEIGHTS)
_NO_PREFIX = np.uint64(2**63)
_VARIANT_INDICES = np.array(list(combinations(range(_PADDED_LENGTH), _INDEXED_LENGTH)))
_HEAD_PLACES, _HEAD_OF_VARIANT = np.unique(
    _VARIANT_INDICES[:, :_PREFIX_LENGTH], axis=0, return_inverse=True
)
_VARIANT_WEIGHTS = np.random.default_rng(0).integers(
    2**64, size=_INDEXED_LENGTH, dtype=np.uint64
)


def find_similar_pairs(
    left: DataFrame, right: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return row pairs, as ``left`` and ``right`` structs, that are similar on any of ``attributes`` in ``traits``.

    Each pair appears once, even if several attributes match. Nulls never match. Both inputs are read several times.
    """
    rows = union_by_name(
        [
            left.select(F.struct("*").alias("left")),
            right.select(F.struct("*").alias("right")),
        ]
    )
    num_buckets = rows.count() // _ROWS_PER_BUCKET + 1
    texts = F.array(
        *(
            F.coalesce(f"left.traits.{attr}", f"right.traits.{attr}")
            for attr in attributes
        )
    )
    bucketed = (
        rows.select("*", F.posexplode(texts).alias("trait", "text"))
        .where(F.col("text").isNotNull())
        .select(
            "left",
            "right",
            "trait",
            F.explode(_variant_prefixes(F.col("text"))).alias("head"),
        )
        .withColumn("bucket", F.pmod(F.xxhash64("head"), F.lit(num_buckets)))
    )

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_pairs_in_tile(pa.concat_batches(list(batches)), attributes)

    tile_keys = ["trait", "bucket", "left_piece", "right_piece"]
    # A tile has small input but large output, so its partitions must not be coalesced by size.
    num_partitions = max(
        get_shuffle_partitions(left.sparkSession), num_buckets // _BUCKETS_PER_TASK
    )
    return (
        _assign_tiles(bucketed)
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(match_tile, rows.schema)
    )


def _variant_prefixes(text: Column) -> Column:
    characters = [
        text.substr(position + 1, 1)
        for position in range(_PREFIX_LENGTH + MAX_EDIT_DISTANCE)
    ]
    return F.array_distinct(
        F.array(
            *(F.concat(*prefix) for prefix in combinations(characters, _PREFIX_LENGTH))
        )
    )


def _assign_tiles(rows: DataFrame) -> DataFrame:
    """Hash each row to one split on its own side of a bucket, and replicate it to all splits on the other side."""
    sides = ("left", "right")

    def split_ids(side: str) -> Column:
        num_splits = F.col(f"{side}_pieces")
        return F.when(
            F.col(side).isNull(), F.sequence(F.lit(0), num_splits - 1)
        ).otherwise(F.array(F.pmod(F.xxhash64(side), num_splits)))

    split_counts = (
        F.ceil(F.count(side) / TILE_ROWS).alias(f"{side}_pieces") for side in sides
    )
    grids = (
        rows.groupBy("trait", "bucket")
        .agg(*split_counts)
        .where("left_pieces > 0 AND right_pieces > 0")
    )
    rows = rows.join(F.broadcast(grids), ["trait", "bucket"])
    for side in sides:
        rows = rows.withColumn(f"{side}_piece", F.explode(split_ids(side))).drop(
            f"{side}_pieces"
        )
    return rows


def _find_pairs_in_tile(
    tile: pa.RecordBatch, attributes: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield pairs that match on the tile's attribute, unless a smaller prefix or earlier attribute also matches."""
    *earlier_attrs, tile_attr = attributes[: tile["trait"][0].as_py() + 1]
    is_left = tile["left"].is_valid()
    attr_values = pc.if_else(
        is_left, tile["left"].field("traits"), tile["right"].field("traits")
    )
    encoded = {
        attr: _to_code_points(attr_values.field(attr))
        for attr in (*earlier_attrs, tile_attr)
    }
    prefixes = _to_code_points(tile["head"])[:, :_PREFIX_LENGTH] @ _PREFIX_WEIGHTS
    for left_rows, right_rows in _iter_variant_matches(
        encoded[tile_attr], prefixes, is_left.to_numpy(zero_copy_only=False)
    ):
        should_emit = (
            _min_shared_prefix(
                encoded[tile_attr][left_rows], encoded[tile_attr][right_rows]
            )
            == prefixes[left_rows]
        )
        for attr in earlier_attrs:
            should_emit &= (
                _min_shared_prefix(encoded[attr][left_rows], encoded[attr][right_rows])
                == _NO_PREFIX
            )
        if should_emit.any():
            pairs = {
                "left": tile["left"].take(left_rows[should_emit]),
                "right": tile["right"].take(right_rows[should_emit]),
            }
            yield pa.record_batch(pairs)


def _to_code_points(texts: pa.Array) -> np.ndarray:
    """Encode each string's leading characters as a row of code points, zero-padded so deleting padding is a no-op."""
    truncated = np.array(
        texts.fill_null("").to_numpy(zero_copy_only=False), f"U{_INDEXED_LENGTH}"
    )
    return (
        truncated.astype(f"U{_PADDED_LENGTH}")
        .view(np.uint32)
        .reshape(-1, _PADDED_LENGTH)
    )


def _iter_variant_matches(
    code_points: np.ndarray, prefixes: np.ndarray, is_left: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left and right row indices with equal hashes for a variant starting with the row's prefix."""
    rows, variants = np.nonzero(
        (code_points[:, _HEAD_PLACES] @ _PREFIX_WEIGHTS == prefixes[:, None])[
            :, _HEAD_OF_VARIANT
        ]
    )
    hashes = np.zeros(len(rows), np.uint64)
    for positions, weight in zip(_VARIANT_INDICES.T, _VARIANT_WEIGHTS, strict=True):
        hashes += code_points[rows, positions[variants]] * weight
    left_entries, right_entries = np.flatnonzero(is_left[rows]), np.flatnonzero(
        ~is_left[rows]
    )
    right_entries = right_entries[np.argsort(hashes[right_entries])]
    match_starts, match_ends = (
        hashes[right_entries].searchsorted(hashes[left_entries], side)
        for side in ("left", "right")
    )
    left_rows = rows[left_entries]
    right_rows = rows[right_entries]
    match_counts = match_ends - match_starts
    offsets = np.cumsum(match_counts) - match_counts
    batch_ids = offsets[left_rows.searchsorted(left_rows)] // _MATCH_BATCH_SIZE
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(left_rows)]
    ):
        left_idx = np.repeat(np.arange(start, stop), match_counts[start:stop])
        right_idx = (
            match_starts[left_idx]
            + np.arange(len(left_idx))
            + offsets[start]
            - offsets[left_idx]
        )
        yield np.divmod(
            np.unique(left_rows[left_idx] * len(code_points) + right_rows[right_idx]),
            len(code_points),
        )


def _min_shared_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest prefix of any variant shared by each pair of strings, or ``_NO_PREFIX`` if there is none.

    Uses dynamic programming from the last position backwards: ``min_prefix[i, j]`` holds the result for the
    remaining suffixes after i deletions on the left and j on the right.
    """
    left = left.T.copy()
    right = right.T.copy()
    num_shifts = MAX_EDIT_DISTANCE + 1
    min_prefix = np.zeros((num_shifts, num_shifts, left.shape[1]), np.uint64)
    for position in reversed(range(_INDEXED_LENGTH)):
        left_chars = left[position : position + num_shifts, None]
        right_chars = right[position : position + num_shifts]
        if position < _PREFIX_LENGTH:
            min_prefix |= left_chars * _PREFIX_WEIGHTS[position]
        min_prefix |= (left_chars != right_chars) * _NO_PREFIX
        for deletions in reversed(range(MAX_EDIT_DISTANCE)):
            np.minimum(
                min_prefix[deletions],
                min_prefix[deletions + 1],
                out=min_prefix[deletions],
            )
            np.minimum(
                min_prefix[:, deletions],
                min_prefix[:, deletions + 1],
                out=min_prefix[:, deletions],
            )
    return np.where(
        (left[0] > 0) & (right[0] > 0),
        np.minimum(min_prefix[0, 0], _NO_PREFIX),
        _NO_PREFIX,
    )
