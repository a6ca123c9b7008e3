"""Bloom filters for selecting rows by key from a large, wide DataFrame without shuffling all of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import quoted

# Maximum filter size in 64-bit words (16 MB), regardless of the number of keys.
MAX_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 4


def build_bloom_filter(
    keys: DataFrame, on: Sequence[str], capacity: int | None = None
) -> Column:
    """Build a Bloom filter predicate matching all rows whose ``on`` values occur in ``keys``, with few false positives.

    The columns must have the same types on both sides. ``keys`` is read twice, or once if ``capacity``
    gives the expected key count. The false positive rate keeps rising beyond tens of millions of keys.
    """
    capacity = keys.count() if capacity is None else capacity
    num_words = min(capacity // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = F.expr(f"pmod({hash_sql}, {num_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )

    zero_words = keys.sparkSession.range(num_words).select(
        F.col("id").alias("word"), F.lit(0).alias("bits")
    )
    words = (
        zero_words.union(keys.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bitset, word_index.cast("int")).bitwiseAND(mask) == mask


def bloom_semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, using a Bloom filter to drop most unmatched rows before the shuffle."""
    return rows.where(build_bloom_filter(keys, on)).join(keys, list(on), "semi")
