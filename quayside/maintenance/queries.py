"""Maintenance jobs that run against a landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import format_month
from quayside.maintenance.erasure import DependentTable, erase
from quayside.plans.landing import land
from quayside.session import run_concurrently
from quayside.sinks.tables import Table, read_table
from quayside.sinks.upsert import range_shard
from quayside.workspace import Workspace
from quayside.zone import LandingZone


def erase_requested_customers(
    spark: SparkSession, zone_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply customer erasure requests to the landed tables and return the audit log.

    The customer, invoice and change tables are landed first if they do not exist. They are
    partitioned so that a request only rewrites the partitions containing that customer.
    """
    zone, workspace = LandingZone(spark, zone_dir), workspace or Workspace(spark)

    def land_if_missing(
        table_name: str, source_system: str, **partition_exprs: Column
    ) -> None:
        target = Table(
            workspace.table(table_name), partition_cols=list(partition_exprs)
        )
        land(
            zone.raw(table_name).withColumns(partition_exprs),
            source_system,
            target,
            "ignore",
        )

    run_concurrently(
        spark,
        partial(
            land_if_missing,
            "erp_customers",
            "sqlserver",
            id_range=range_shard("CustomerID"),
        ),
        partial(
            land_if_missing,
            "erp_invoices",
            "sqlserver",
            invoice_month=format_month(F.col("InvoiceDate")),
        ),
        partial(
            land_if_missing,
            "invoice_changes",
            "qlik_replicate",
            landed_month=format_month(F.col("LandedAt")),
        ),
    )
    dependents = [
        DependentTable(
            workspace.table("erp_invoices"), "invoice_rows", scrubbed=["memo_text"]
        ),
        DependentTable(
            workspace.table("invoice_changes"), "change_rows", scrubbed=["memo_text"]
        ),
    ]
    audit_table = workspace.table("erasure_audit")
    erase(
        spark,
        workspace.table("erp_customers"),
        "customer_id",
        F.col("erase_requested"),
        dependents,
        audit_table,
    )
    return read_table(spark, audit_table).drop("started_at")
