"""Referential integrity checks that find orphaned foreign key values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import union_by_name


@dataclass(frozen=True)
class ForeignKey:
    """A check that every value in ``values`` exists in ``keys``. Both are single-column DataFrames."""

    name: str
    values: DataFrame
    keys: DataFrame


def find_orphans(checks: Sequence[ForeignKey]) -> DataFrame:
    """Return the row count for each check and unmatched value. Null and empty values are ignored.

    Both sides of every check are unioned into one aggregation, with partial aggregation before the shuffle.
    """

    def tag_values(check_name: str, df: DataFrame, is_key: bool) -> DataFrame:
        return df.toDF("value").select(
            F.lit(check_name).alias("check_name"),
            F.col("value").cast("string").alias("missing_value"),
            F.lit(is_key).alias("is_key"),
        )

    tagged_dfs = (
        tag_values(c.name, df, is_key)
        for c in checks
        for df, is_key in ((c.values, False), (c.keys, True))
    )
    return (
        union_by_name(tagged_dfs)
        .where(F.col("missing_value") != "")
        .groupBy("check_name", "missing_value")
        .agg(F.count("*").alias("row_count"), F.bool_or("is_key").alias("is_known"))
        .where(~F.col("is_known"))
        .drop("is_known")
    )
