"""Data quality checks for a landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.match_keys import number_key
from quayside.layouts import ACCOUNT, OPPORTUNITY, select_fields
from quayside.quality.orphans import ForeignKey, find_orphans
from quayside.sources.json_documents import read_json_records
from quayside.workspace import materialize
from quayside.zone import LandingZone


def orphan_references(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Find references to missing customers and accounts in invoices, opportunities, accounts and plans."""
    zone = LandingZone(spark, zone_dir)
    customers = zone.raw("erp_customers")
    invoices = zone.raw("erp_invoices")
    customer_numbers = customers.select(number_key("CustomerNo"))
    accounts = materialize(
        read_json_records(
            spark,
            zone.crm_pages("Account"),
            schema=select_fields(ACCOUNT, "Id", "Customer_No__c"),
        )
    )
    account_ids = read_json_records(
        spark,
        zone.crm_pages("Opportunity"),
        schema=select_fields(OPPORTUNITY, "AccountId"),
    )
    return find_orphans(
        [
            ForeignKey(
                "invoice_customer",
                invoices.select("CustomerID"),
                customers.select("CustomerID"),
            ),
            ForeignKey("opportunity_account", account_ids, accounts.select("Id")),
            ForeignKey(
                "account_customer",
                accounts.select(number_key("Customer_No__c")),
                customer_numbers,
            ),
            ForeignKey(
                "plan_customer",
                zone.plan_lines().select(number_key("customer_no")),
                customer_numbers,
            ),
        ]
    )
