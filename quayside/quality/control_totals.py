"""Reconcile a source dataset with its loaded target using control totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.functions.totals import content_digest, sum_money, serialize_row


def reconcile_control_totals(
    source_df: DataFrame, target_df: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Return both sides' row counts and totals per ``group_col`` value, and whether their content matches.

    Content is compared on the source's columns, using an order-independent digest that accounts for
    duplicates. Each side is read once, and only one row per task and group is shuffled.
    """
    digest = content_digest(serialize_row(source_df.columns))
    metrics = F.struct(
        F.count("*").alias("rows"),
        sum_money(column(amount_col)).alias("net"),
        digest.alias("digest"),
    )

    def summarize(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(column(group_col)).agg(
            metrics.alias("figures"), F.lit(side).alias("side")
        )

    def get_metrics(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("figures")))

    return (
        summarize(source_df, "source")
        .union(summarize(target_df, "copy"))
        .groupBy(column(group_col))
        .agg(
            *(
                F.zeroifnull(get_metrics(side)["rows"]).alias(f"{side}_rows")
                for side in ("source", "copy")
            ),
            *(
                get_metrics(side)["net"].alias(f"{side}_net")
                for side in ("source", "copy")
            ),
            get_metrics("source").eqNullSafe(get_metrics("copy")).alias("same_content"),
        )
    )
