"""Queries that run source jobs from a landing zone into the workspace ``out`` and return the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import layouts
from quayside.operators.standardize import (
    AUDIT_COLUMNS,
    INGESTION_TIMESTAMP,
    with_timestamp_flag,
)
from quayside.plans import jobs
from quayside.plans.landing import LandingJob, land
from quayside.plans.trigger import LineageLog, run_all
from quayside.sinks.folders import Folder
from quayside.sinks.tables import Table
from quayside.workspace import Workspace
from quayside.zone import LandingZone

INVOICES_WITH_CUSTOMERS = """
    SELECT i.InvoiceID, i.InvoiceDate, i.ISOCurrency, i.NetAmount,
           c.CustomerNo, c.CustomerName, c.CountryISO
    FROM erp_invoices i LEFT JOIN erp_customers c ON c.CustomerID = i.CustomerID
    WHERE i.InvoiceDate >= CAST('2025-01-01' AS DATE)
"""


def account_job(zone: LandingZone, out: Workspace) -> LandingJob:
    return jobs.salesforce_job(
        zone.crm_pages("Account"), out.table("accounts"), schema=layouts.ACCOUNT
    )


def invoice_job(zone: LandingZone, out: Workspace) -> LandingJob:
    return jobs.sqlserver_job(
        zone.database(),
        out.path("invoices"),
        table="erp_invoices",
        query="",
        partition_cols="company_code, ",
    )


def trial_balance_job(zone: LandingZone, out: Workspace) -> LandingJob:
    return jobs.onestream_job(
        zone.finance_payloads(),
        layouts.TRIAL_BALANCE_ENDPOINT,
        out.table("trial_balance"),
        schema=layouts.TRIAL_BALANCE_CELL,
    )


def invoice_change_job(zone: LandingZone, out: Workspace) -> LandingJob:
    return jobs.qlik_job(zone.path("invoice_changes"), out.table("invoice_changes"))


def payment_job(zone: LandingZone, out: Workspace) -> LandingJob:
    return jobs.csv_job(
        zone.csv_folder("payments"),
        out.path("payments"),
        columns=layouts.PAYMENT_COLUMNS,
    )


def account_plan_job(zone: LandingZone, out: Workspace) -> LandingJob:
    return jobs.sharepoint_job(
        zone.raw("library_files"),
        None,
        out.path("account_plans"),
        columns=layouts.ACCOUNT_PLAN_COLUMNS,
    )


def build_all_source_jobs(zone: LandingZone, out: Workspace) -> list[LandingJob]:
    builders = (
        account_job,
        invoice_job,
        trial_balance_job,
        invoice_change_job,
        payment_job,
        account_plan_job,
    )
    return [builder(zone, out) for builder in builders]


def job_csv(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load the payment files as strings, mapping columns by position to the expected header."""
    return _run_and_read_back(
        spark, payment_job(LandingZone(spark, zone_dir), out or Workspace(spark))
    )


def job_sharepoint(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load the latest version of every account plan in the document library."""
    return _run_and_read_back(
        spark, account_plan_job(LandingZone(spark, zone_dir), out or Workspace(spark))
    )


def job_sqlserver_table(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Extract the invoice table to a folder partitioned by company."""
    return _run_and_read_back(
        spark, invoice_job(LandingZone(spark, zone_dir), out or Workspace(spark))
    )


def job_sqlserver_query(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Extract recent invoices joined to customers using a SQL query, which takes precedence over the table name."""
    out = out or Workspace(spark)
    database = LandingZone(spark, zone_dir).database()
    target = out.path("recent_invoices")
    return _run_and_read_back(
        spark,
        jobs.sqlserver_job(database, target, "erp_customers", INVOICES_WITH_CUSTOMERS),
    )


def job_qlik_csv(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Append the credit change CSV files to a table."""
    out = out or Workspace(spark)
    files = LandingZone(spark, zone_dir).csv_folder("credit_changes")
    table = out.table("credit_changes")
    return _run_and_read_back(
        spark, jobs.qlik_job(files, table, "csv", columns=layouts.CREDIT_CHANGE_COLUMNS)
    )


def job_salesforce(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load every account record. The table preserves nested objects; the result flattens selected fields."""
    accounts_df = (
        account_job(LandingZone(spark, zone_dir), out or Workspace(spark))
        .run(spark)
        .read_back()
    )
    flattened_df = accounts_df.select(
        *accounts_df.drop("attributes", "billing_address", *AUDIT_COLUMNS).columns,
        F.col("attributes.type").alias("attributes_type"),
        F.col("attributes.url").alias("attributes_url"),
        F.col("billing_address.city").alias("billing_city"),
        F.col("billing_address.postalCode").alias("billing_postal_code"),
        *AUDIT_COLUMNS,
    )
    return with_timestamp_flag(flattened_df)


def job_salesforce_one_call(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Append the opportunity records twice, and number the loads by ingestion timestamp."""
    out = out or Workspace(spark)
    pages = LandingZone(spark, zone_dir).crm_pages("Opportunity")
    table = out.table("opportunities")
    first_load = jobs.append_crm_records(
        spark, pages, table, schema=layouts.OPPORTUNITY
    )
    second_load = jobs.append_crm_records(
        spark, pages, table, schema=layouts.OPPORTUNITY
    )
    ingestion_ts = F.col(INGESTION_TIMESTAMP)
    load_no = F.when(ingestion_ts == F.lit(first_load.ingested_at), 1).when(
        ingestion_ts == F.lit(second_load.ingested_at), 2
    )
    return (
        second_load.read_back()
        .withColumn("load_no", load_no)
        .drop("attributes", INGESTION_TIMESTAMP)
    )


def job_onestream(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load every cell of the trial balance responses into a table."""
    return _run_and_read_back(
        spark, trial_balance_job(LandingZone(spark, zone_dir), out or Workspace(spark))
    )


def run_all_sources(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Run all six jobs concurrently from one trigger, and return the lineage log."""
    out = out or Workspace(spark)
    lineage = Table(out.table("lineage"))
    run_all(spark, build_all_source_jobs(LandingZone(spark, zone_dir), out), lineage)
    runs = LineageLog(spark, lineage).runs()
    return runs.select(
        "job_name",
        "source_system",
        "write_mode",
        "target_kind",
        "run_state",
        "row_count",
    )


def restamp_existing_metadata(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load the customers, then re-ingest the output. The audit columns are overwritten, not duplicated."""
    out = out or Workspace(spark)
    first_load = land(
        LandingZone(spark, zone_dir).raw("erp_customers"),
        "sqlserver",
        Folder(out.path("customers")),
    )
    second_load = land(
        first_load.read_back(),
        "qlik_replicate",
        Folder(out.path("restamped_customers")),
    )
    has_newer_timestamp = F.col(INGESTION_TIMESTAMP) > F.lit(first_load.ingested_at)
    return (
        second_load.read_back()
        .withColumn("is_restamped", has_newer_timestamp)
        .drop(INGESTION_TIMESTAMP)
    )


def _run_and_read_back(spark: SparkSession, job: LandingJob) -> DataFrame:
    return with_timestamp_flag(job.run(spark).read_back())
