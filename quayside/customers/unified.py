"""Combine source tables into a unified view or a per-customer overview."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.match_keys import number_key
from quayside.functions.names import quoted
from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join


def create_unified_view(
    spark: SparkSession, view: str, tables: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Create or replace a catalog view that unions all ``tables``, and return it.

    Each table maps the view's column names to SQL expressions over its own columns. Unmapped
    columns are null for that table. The view is not materialized, so it reflects later loads.
    """
    column_names = dict.fromkeys(
        name for mapping in tables.values() for name in mapping
    )
    selects = (
        f"SELECT {', '.join(mapping.get(name, 'NULL') + ' AS ' + quoted(name) for name in column_names)} FROM {table}"
        for table, mapping in tables.items()
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}")
    return spark.table(view)


def build_customer_overview(
    customers: DataFrame,
    invoices: DataFrame,
    accounts: DataFrame,
    plan_lines: DataFrame,
) -> DataFrame:
    """Return one row per customer with counts of invoices, CRM accounts and account plan lines.

    Each source is aggregated to one row per customer before the join to avoid fan-out.
    """
    invoice_stats = invoices.groupBy("customer_id").agg(
        F.count("*").alias("invoice_count"),
        F.max("invoice_date").alias("last_invoice_date"),
    )
    customer_refs = union_by_name(
        [
            accounts.select(number_key("customer__no__c").alias("number"), "id"),
            plan_lines.select(number_key("customer_no").alias("number")),
        ]
    )
    account_stats = customer_refs.groupBy("number").agg(
        F.count("id").alias("account_count"),
        F.min("id").alias("first_account_id"),
        F.count_if(F.isnull("id")).alias("plan_line_count"),
    )
    keyed_customers = customers.select(
        "customer_id", "customer_no", number_key("customer_no").alias("number")
    )
    return (
        salted_join(keyed_customers, account_stats, ["number"], "left")
        .join(invoice_stats, "customer_id", "left")
        .select(
            "customer_id",
            "customer_no",
            *invoice_stats.columns[1:],
            *account_stats.columns[1:],
        )
        .fillna(0, ["invoice_count", "account_count", "plan_line_count"])
    )
