"""Customer jobs that run on a landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.crm.records import current_accounts
from quayside.customers.identity import identity_clusters
from quayside.customers.matcher import (
    Matcher,
    complete_candidates,
    find_candidates,
    get_manual_links,
)
from quayside.customers.unified import create_unified_view, build_customer_overview
from quayside.layouts import ACCOUNT
from quayside.plans.jobs import salesforce_job
from quayside.plans.landing import land
from quayside.session import run_concurrently
from quayside.sinks.tables import Table
from quayside.workspace import Workspace, materialize, scoped_stages
from quayside.zone import LandingZone

# Per-source mappings from unified view columns to source columns.
DATABASE_COLUMNS = {
    name: name
    for name in (
        "source_system",
        "customer_no",
        "customer_name",
        "e_mail_address",
        "country_iso",
    )
}
CRM_COLUMNS = {
    "source_system": "source_system",
    "customer_no": "customer__no__c",
    "customer_name": "name",
    "e_mail_address": "billing__email__c",
    "country_iso": "billing_address.country",
    "annual_revenue": "annual_revenue",
}
LIBRARY_COLUMNS = {
    name: name for name in ("source_system", "customer_no", "account_owner")
}


def unified_landing_view(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Land customers, CRM accounts and account plans in separate tables, and create a unified view over them."""
    zone = LandingZone(spark, zone_dir)
    out = out or Workspace(spark)
    account_job = salesforce_job(
        zone.crm_pages("Account"),
        out.table("crm_accounts"),
        mode="overwrite",
        schema=ACCOUNT,
    )
    customers, accounts, plans = run_concurrently(
        spark,
        partial(
            land, zone.raw("erp_customers"), "sqlserver", Table(out.table("customers"))
        ),
        partial(account_job.run, spark),
        partial(
            land, zone.plan_lines(), "sharepoint", Table(out.table("account_plans"))
        ),
    )
    column_mappings = {
        customers.target.name: DATABASE_COLUMNS,
        accounts.target.name: CRM_COLUMNS,
        plans.target.name: LIBRARY_COLUMNS,
    }
    return create_unified_view(spark, out.table("all_customers"), column_mappings)


def unified_customer_overview(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Join database, CRM and document library into one row per customer."""
    zone = LandingZone(spark, zone_dir)
    accounts = current_accounts(zone.crm_pages("Account"), "Customer_No__c")
    return build_customer_overview(
        zone.renamed("erp_customers"),
        zone.renamed("erp_invoices"),
        accounts,
        zone.plan_lines(),
    )


def customer_identity_clusters(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Cluster customers and current accounts by shared email, phone or customer number."""
    zone = LandingZone(spark, zone_dir)
    accounts = current_accounts(
        zone.crm_pages("Account"), "Billing_Email__c", "Phone", "Customer_No__c"
    )
    return identity_clusters(zone.renamed("erp_customers"), accounts)


@scoped_stages
def account_customer_matcher(
    spark: SparkSession, zone_dir: str, train_before: str = "2025-03-01"
) -> DataFrame:
    """Train on linked accounts last modified before the cutoff, and propose customer matches for later accounts."""
    zone = LandingZone(spark, zone_dir)
    fields = ("Name", "Billing_Email__c", "Phone", "BillingAddress", "Customer_No__c")
    accounts = materialize(current_accounts(zone.crm_pages("Account"), *fields))
    customers = zone.renamed("erp_customers")
    is_before_cutoff = (F.col("system_modstamp") < train_before).eqNullSafe(True)

    training_df = accounts.drop("customer__no__c").join(
        get_manual_links(accounts.where(is_before_cutoff), customers), "id"
    )
    matcher = Matcher.fit(find_candidates(training_df, customers, carry=["linked_no"]))
    scoring_df = accounts.where(~is_before_cutoff).drop("customer__no__c")
    proposals = matcher.propose(
        complete_candidates(
            scoring_df, customers, find_candidates(scoring_df, customers), matcher
        )
    )
    return materialize(scoring_df.select("id").join(proposals, "id", "left"))
