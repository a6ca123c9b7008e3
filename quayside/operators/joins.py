"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle, and it
cannot detect two moderately sized groups that multiply into a huge output. Salting covers both cases.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.operators.frames import union_by_name
from quayside.session import is_broadcastable, get_shuffle_partitions

MIN_ROWS_PER_SALT_BUCKET = 1_000
_SALT_BUCKETS_PER_TASK = 2
_SAMPLE_FRACTION = 0.01
_LEFT_PRESERVING_JOINS = ("inner", "left", "semi", "anti")

# Maps each hot key's hash to its number of salt buckets.
_HotKeys = Mapping[int, int]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` for a skewed left side and a right side with few rows per key.

    For each hot key, including null, left rows are distributed across salt buckets and right rows are
    replicated to every bucket. Hot keys are detected by sampling ``left``; pass ``sample_from`` to sample
    a cheaper DataFrame with the same keys. Salting is skipped if Spark can broadcast the right side.
    """
    if how not in _LEFT_PRESERVING_JOINS:
        raise ValueError(
            f"A salted join is one of {_LEFT_PRESERVING_JOINS}, not {how!r}"
        )
    if not is_broadcastable(right):
        key_hash = _key_hash(left, right, on)
        [hot_keys] = _find_hot_keys(
            key_hash, left if sample_from is None else sample_from
        )
        if hot_keys:
            left, right = _add_salt(left, right, key_hash, hot_keys, "_piece")
            return left.join(right, [*on, "_piece"], how).drop("_piece")
    return left.join(right, list(on), how)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two sides that may both be skewed, salting each to split a hot key's matches into a grid of tiles."""
    key_hash = _key_hash(left, right, on)
    left_hot_keys, right_hot_keys = _find_hot_keys(key_hash, left, right)
    salt_cols = []
    if left_hot_keys:
        left, right = _add_salt(left, right, key_hash, left_hot_keys, "_left_piece")
        salt_cols.append("_left_piece")
    if right_hot_keys:
        right, left = _add_salt(right, left, key_hash, right_hot_keys, "_right_piece")
        salt_cols.append("_right_piece")
    if not salt_cols:
        return left.join(right, list(on))
    # Tiles have small inputs but large outputs, so their partitions must not be coalesced by size.
    num_tasks = get_shuffle_partitions(left.sparkSession)
    keys = [*on, *salt_cols]
    return (
        left.repartition(num_tasks, *keys)
        .join(right.repartition(num_tasks, *keys), keys)
        .drop(*salt_cols)
    )


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys after casting to their common types, since equal int and bigint values hash differently."""
    keys = [column(key) for key in on]
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.xxhash64(
        *(
            key.cast(field.dataType)
            for key, field in zip(keys, common_schema, strict=True)
        )
    )


def _find_hot_keys(key_hash: Column, *sides: DataFrame) -> list[_HotKeys]:
    """Estimate each side's hot keys from a sample. The estimate affects load balancing only, never the result.

    A key is hot if it exceeds half a task's share of either one side's rows or the join output.
    All such keys are split, and their number is bounded in proportion to the task count.
    """
    num_tasks = get_shuffle_partitions(sides[0].sparkSession)
    min_samples = MIN_ROWS_PER_SALT_BUCKET * _SAMPLE_FRACTION
    samples = union_by_name(
        df.sample(_SAMPLE_FRACTION, seed=0).select(
            F.lit(side).alias("side"), key_hash.alias("key")
        )
        for side, df in enumerate(sides)
    )
    count_cols = [f"rows{side}" for side in range(len(sides))]
    counts = samples.groupBy("key").agg(
        *(
            F.expr(f"count_if(side = {i}) AS {name}")
            for i, name in enumerate(count_cols)
        )
    )
    loads = [
        F.expr(load)
        for load in dict.fromkeys([*count_cols, " * 1D * ".join(count_cols)])
    ]
    max_count, *totals = counts.agg(
        F.max(F.array_max(F.array(*count_cols))), *map(F.sum, loads)
    ).collect()[0]
    hot_keys: list[dict[int, int]] = [{} for _ in sides]
    if (max_count or 0) <= min_samples:
        return hot_keys

    share = F.array_max(
        F.array(
            *(load / total for load, total in zip(loads, totals, strict=True) if total)
        )
    )
    estimates = counts.select(
        "key",
        F.array(*count_cols).alias("sampled"),
        (share * num_tasks * _SALT_BUCKETS_PER_TASK).alias("pieces"),
    )
    for key, sample_counts, num_buckets in estimates.where(
        f"pieces > 1 AND array_max(sampled) > {min_samples}"
    ).collect():
        for side, count in enumerate(sample_counts):
            if count > min_samples:
                hot_keys[side][key] = math.ceil(
                    min(
                        num_tasks,
                        _SALT_BUCKETS_PER_TASK * num_buckets,
                        count / min_samples,
                    )
                )
    return hot_keys


def _add_salt(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    key_hash: Column,
    hot_keys: _HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt one side and replicate the other. Salts derive from row content, so task retries are deterministic."""
    hashes_sql = ", ".join(f"{key}L" for key in hot_keys)
    bucket_map_sql = ", ".join(
        f"{key}L, {num_buckets}" for key, num_buckets in hot_keys.items()
    )
    num_buckets = F.expr(
        f"IF(_key_hash IN ({hashes_sql}), map({bucket_map_sql})[_key_hash], 1)"
    )
    hash_cols = [
        column(name)
        for name, dtype in skewed_side.dtypes
        if "map<" not in dtype and not name.endswith("_piece")
    ]

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", key_hash)
            .withColumn(salt_col, salt)
            .drop("_key_hash")
        )

    return (
        with_salt(skewed_side, F.pmod(F.xxhash64(*hash_cols), num_buckets).cast("int")),
        with_salt(replicated_side, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )
