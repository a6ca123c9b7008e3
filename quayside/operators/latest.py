"""Deduplicate to one row per key.

Spark optimizes a ``row_number() = 1`` filter into a window group limit that each task applies before
the shuffle, so even a key with a third of the data shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.names import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the ``order`` columns, treating nulls as lowest."""
    return _first_per_key(df, keys, order, "DESC NULLS LAST")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ``order`` columns, treating nulls as lowest."""
    return _first_per_key(df, keys, order, "ASC NULLS FIRST")


def _first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], direction: str
) -> DataFrame:
    partition_by = ", ".join(map(quoted, keys))
    order_by = ", ".join(f"{quoted(name)} {direction}" for name in order)
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _rank",
    )
    return ranked.where("_rank = 1").drop("_rank")
