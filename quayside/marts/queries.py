"""Jobs that load the data marts from a landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.functions.totals import sum_money
from quayside.marts.star import Dimension, FactTable
from quayside.workspace import Workspace
from quayside.zone import LandingZone

# Analytics needs no names, contact details or free text, so erasure requests do not affect the mart's values.
CUSTOMER_ATTRIBUTES = ("customer_no", "country_iso")


def invoice_mart_load(
    spark: SparkSession,
    zone_dir: str,
    workspace: Workspace | None = None,
    next_run_at: str = "2025-02-01",
) -> DataFrame:
    """Load customers and invoices into a star schema in two batches and return the dimension with invoice totals.

    The second batch is loaded twice to simulate a retry after an interruption.
    """
    zone = LandingZone(spark, zone_dir)
    workspace = workspace or Workspace(spark)
    customers = zone.renamed("erp_customers")
    invoices = zone.renamed("erp_invoices").drop("memo_text")
    dim_customer = Dimension(
        workspace.table("dim_customer"), "customer_id", "customer_key"
    )
    fact_invoice = FactTable(
        workspace.table("fact_invoice"), "invoice_id", dim_customer
    )
    in_second_batch = (
        F.col("modified_at") >= timestamp_literal(next_run_at)
    ).eqNullSafe(True)
    for in_batch in (~in_second_batch, in_second_batch, in_second_batch):
        fact_invoice.load(
            customers.where(in_batch).select("customer_id", *CUSTOMER_ATTRIBUTES),
            invoices.where(in_batch),
        )

    members = dim_customer.read(spark)
    facts_by_customer = fact_invoice.read(spark).groupBy("customer_key")
    totals = facts_by_customer.agg(
        F.count("*").alias("invoice_count"), sum_money("net_amount").alias("net_total")
    )
    members_with_totals = members.join(totals, "customer_key", "left").fillna(
        {"invoice_count": 0}
    )
    return members_with_totals.select(*members.columns, "invoice_count", "net_total")
