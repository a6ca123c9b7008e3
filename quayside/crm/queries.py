"""CRM jobs that run on a landing zone's response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.crm.hierarchy import resolve_account_hierarchy
from quayside.crm.pulls import discover_fields, check_pull_completeness
from quayside.crm.records import RecordTable, current_accounts
from quayside.functions.times import timestamp_literal
from quayside.layouts import ACCOUNT
from quayside.workspace import Workspace
from quayside.zone import LandingZone


def crm_account_upsert(
    spark: SparkSession,
    zone_dir: str,
    out: Workspace | None = None,
    next_batch_at: str = "2025-03-01",
) -> DataFrame:
    """Merge the account pages into an empty table in two batches, and return its live accounts."""
    out = out or Workspace(spark)
    pages = LandingZone(spark, zone_dir).crm_pages("Account")
    accounts = RecordTable(out.table("current_accounts"), ACCOUNT)
    is_first_batch = F.col("fetched_at") < timestamp_literal(next_batch_at)
    for batch_filter in (is_first_batch, ~is_first_batch):
        accounts.merge(pages.where(batch_filter))
    return accounts.live_records(spark).select(
        "id",
        "name",
        "parent_id",
        "annual_revenue",
        "customer__no__c",
        "system_modstamp",
        "page_id",
    )


def crm_pull_completeness(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Check every pull for missing and malformed pages."""
    return check_pull_completeness(LandingZone(spark, zone_dir).crm_pages())


def json_schema_discovery(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Infer the fields of each CRM object from all its records."""
    return discover_fields(LandingZone(spark, zone_dir).crm_pages())


def crm_account_hierarchy(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Resolve every current account to its root account."""
    return resolve_account_hierarchy(
        current_accounts(LandingZone(spark, zone_dir).crm_pages("Account"), "ParentId")
    )
