"""Flatten nested budget reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_budgets(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per budget line and month, with 1-based positions. Null amounts are kept."""
    lines = reports.select(
        "payload_id", "POV", F.posexplode("BudgetLines").alias("line_at", "line")
    )
    months = lines.select("*", F.posexplode("line.Amounts").alias("month_at", "amount"))
    return months.select(
        "payload_id",
        (F.col("line_at") + 1).alias("line_no"),
        (F.col("month_at") + 1).alias("month_no"),
        F.col("POV.EntityCode").alias("entity_code"),
        F.col("POV.FiscalYear").try_cast("int").alias("fiscal_year"),
        F.col("line.AccountCode").alias("account_code"),
        F.col("line.CostCenter").alias("cost_center"),
        "amount",
    )
