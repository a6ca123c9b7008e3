"""Finance jobs that run on a landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import layouts
from quayside.finance.balances import SLICE_KEYS, BalanceTable
from quayside.finance.budgets import flatten_budgets
from quayside.finance.payloads import triage_payloads
from quayside.finance.payments import get_latest_valid_payments, reconcile_invoices
from quayside.operators.standardize import with_timestamp_flag
from quayside.plans.landing import land
from quayside.sinks.tables import Table, publish_table
from quayside.sources.json_documents import read_json_objects
from quayside.workspace import Workspace
from quayside.zone import LandingZone


def json_nested_payload_landing(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load the budget reports, preserving their nested structure."""
    out = out or Workspace(spark)
    target = Table(out.table("budget_reports"))
    return with_timestamp_flag(
        land(
            _read_budget_reports(spark, zone_dir), "onestream", target, "append"
        ).read_back()
    )


def json_payload_triage(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Report the shape of every payload, and quarantine the unusable ones."""
    out = out or Workspace(spark)
    payloads = LandingZone(spark, zone_dir).finance_payloads()
    return triage_payloads(payloads, out.path("unusable_payloads")).drop("fetched_at")


def finance_budget_flatten(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Publish the budgets with one row per line and month."""
    out = out or Workspace(spark)
    return publish_table(
        flatten_budgets(_read_budget_reports(spark, zone_dir)), out.table("budgets")
    )


def finance_restated_balances(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Keep the latest trial balance pull for each entity, scenario and period."""
    out = out or Workspace(spark)
    balances = BalanceTable(out.table("balances"))
    balances.restate(
        LandingZone(spark, zone_dir).finance_payloads(layouts.TRIAL_BALANCE_ENDPOINT)
    )
    return balances.read(spark).select(
        *SLICE_KEYS, "account_code", "cost_center", "amount", "payload_id", "pull_count"
    )


def invoice_payment_reconcile(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Classify invoices as unpaid, underpaid, settled or overpaid."""
    zone = LandingZone(spark, zone_dir)
    return reconcile_invoices(
        zone.renamed("erp_invoices"),
        get_latest_valid_payments(zone.csv_folder("payments")),
    )


def _read_budget_reports(spark: SparkSession, zone_dir: str) -> DataFrame:
    payloads = LandingZone(spark, zone_dir).finance_payloads(layouts.BUDGET_ENDPOINT)
    return read_json_objects(
        spark, payloads, layouts.BUDGET_REPORT, keep=["payload_id"]
    )
