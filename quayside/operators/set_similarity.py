"""Find near-duplicate sets without an all-pairs comparison.

Sets are represented as (``set_id``, ``item``) rows throughout, so no set has to fit in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.totals import content_digest
from quayside.operators.frames import spread
from quayside.operators.joins import salted_join, tiled_join
from quayside.operators.ordered import running_count, scan_groups
from quayside.workspace import materialize, scoped_stages, stage

CROWDED_BUCKET = 200
_HASHES_PER_BAND = 5


@scoped_stages
def similar_sets(
    items: DataFrame, min_percent: int, miss_chance: float = 0.001
) -> DataFrame:
    """Return pairs ``set_a`` < ``set_b`` with a Jaccard similarity of at least ``min_percent`` percent.

    Identical sets are first deduplicated into a family. MinHash LSH then generates candidate family
    pairs, each of which is verified, so ``shared`` and ``similarity`` are exact and there are no
    false positives. The false negative probability is ``miss_chance`` at the threshold and much
    lower for more similar pairs.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    items = materialize(items.select("set_id", "item").distinct())
    members = materialize(
        items.groupBy("set_id").agg(
            content_digest(F.col("item")).cast("string").alias("family"),
            F.count("*").alias("size"),
        )
    )
    families = members.groupBy("family", "size").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("sets")
    )
    family_items = materialize(
        salted_join(items, families, ["set_id"]).select("family", "size", "item")
    )

    candidates = materialize(
        _generate_candidate_pairs(
            family_items, min_percent, required_bands(min_percent, miss_chance)
        )
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    candidate_items = tiled_join(
        candidates,
        family_items.select(F.col("family").alias("family_a"), "item"),
        ["family_a"],
    )
    similar_pairs = (
        salted_join(
            candidate_items,
            family_items.select(F.col("family").alias("family_b"), "item"),
            ["family_b", "item"],
        )
        .groupBy("family_a", "family_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") * 100 >= union_size * min_percent)
        .select(
            "family_a",
            "family_b",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )
    identical_pairs = families.where(F.col("sets") > 1).select(
        "family", "family", "size", F.lit(1.0)
    )
    return _expand_to_member_pairs(
        materialize(similar_pairs.union(identical_pairs)), members
    )


def required_bands(min_percent: int, miss_chance: float) -> int:
    """Return the number of LSH bands that limits the false negative rate at the threshold to ``miss_chance``."""
    band_mismatch_prob = 1 - (min_percent / 100) ** _HASHES_PER_BAND
    return (
        math.ceil(math.log(miss_chance) / math.log(band_mismatch_prob))
        if band_mismatch_prob
        else 1
    )


def _generate_candidate_pairs(
    family_items: DataFrame, min_percent: int, num_bands: int
) -> DataFrame:
    """Return family pairs that share an LSH bucket and pass the size filter, with the smaller family first."""
    minhash_sql = ", ".join(
        f"min(xxhash64(code, band, {n}))" for n in range(_HASHES_PER_BAND)
    )
    buckets = materialize(
        spread(family_items, "family")
        .selectExpr("family", "size", "xxhash64(item) AS code")
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .groupBy("family", "size", "band")
        .agg(F.expr(f"xxhash64({minhash_sql}) AS bucket"))
        .selectExpr("family", "size", "bucket", "true AS can_be_smaller")
    )
    buckets = _split_crowded(buckets, family_items, min_percent)
    smaller = buckets.where("can_be_smaller").selectExpr(
        "family AS family_a", "size AS size_a", "bucket"
    )
    larger = buckets.selectExpr("family AS family_b", "size AS size_b", "bucket")
    return (
        tiled_join(smaller, larger, ["bucket"])
        .where("size_a < size_b OR size_a = size_b AND family_a < family_b")
        .where(f"size_a * 100 >= size_b * {min_percent}")
        .drop("bucket")
        .distinct()
    )


def _split_crowded(
    buckets: DataFrame, family_items: DataFrame, min_percent: int
) -> DataFrame:
    """Split each oversized bucket by its families' least frequent items, without losing similar pairs.

    Sets with a common subset can hash to the same bucket even if their other items differ. With
    items sorted by ascending frequency, the first item two similar sets share precedes all their
    other shared items, so it must be in a short prefix of each set (prefix filtering; Xiao, Wang,
    Lin and Yu, 2008).
    """
    oversized = stage(
        buckets.groupBy("bucket")
        .count()
        .where(f"count > {CROWDED_BUCKET}")
        .select("bucket")
    )
    if not oversized.count:
        return buckets
    items_with_counts = materialize(
        salted_join(family_items, family_items.groupBy("item").count(), ["item"])
    )
    ranked = scan_groups(
        items_with_counts,
        ["family"],
        ["count", "item"],
        rank=running_count(F.lit(True)),
    )
    size = F.col("size")
    max_overlap = F.col("size") - F.col("rank") + 1
    prefix_items = ranked.where(max_overlap * 100 >= size * min_percent).select(
        "family",
        "item",
        (max_overlap * (100 + min_percent) >= 2 * size * min_percent).alias(
            "can_be_smaller"
        ),
    )
    buckets_to_split = salted_join(
        buckets.drop("can_be_smaller"), oversized.rows, ["bucket"], "semi"
    )
    sub_buckets = salted_join(
        prefix_items, buckets_to_split, ["family"], sample_from=items_with_counts
    ).select("family", "size", F.xxhash64("bucket", "item"), "can_be_smaller")
    return materialize(
        salted_join(buckets, oversized.rows, ["bucket"], "anti")
        .select(buckets.columns)
        .union(sub_buckets)
    )


def _expand_to_member_pairs(family_pairs: DataFrame, members: DataFrame) -> DataFrame:
    left_id, right_id = F.col("one"), F.col("other")
    members = members.select("family", "set_id")
    left_expanded = tiled_join(
        family_pairs, members.toDF("family_a", "one"), ["family_a"]
    )
    return (
        tiled_join(left_expanded, members.toDF("family_b", "other"), ["family_b"])
        .where((F.col("family_a") != F.col("family_b")) | (left_id < right_id))
        .select(
            F.least(left_id, right_id).alias("set_a"),
            F.greatest(left_id, right_id).alias("set_b"),
            "shared",
            "similarity",
        )
    )
