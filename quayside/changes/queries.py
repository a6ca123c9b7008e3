"""CDC jobs that run on a landing zone's invoice feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.changes import checks, credit, history, state
from quayside.changes.feed import ChangeFeed
from quayside.functions.times import timestamp_literal
from quayside.functions.totals import sum_money
from quayside.layouts import CREDIT_CHANGE_COLUMNS
from quayside.sinks.tables import publish_table
from quayside.sinks.upsert import KeyedTable, range_shard
from quayside.sources.delimited import read_delimited
from quayside.workspace import Workspace
from quayside.zone import LandingZone

SNAPSHOT_TAKEN_AT = "2025-03-01"
MONTH_ENDS = (date(2025, 1, 31), date(2025, 2, 28), date(2025, 3, 31))
AUDITED_COLUMNS = (
    "company_code",
    "doc_status",
    "net_amount",
    "vat_amount",
    "memo_text",
)


def read_invoice_feed(spark: SparkSession, zone_dir: str) -> ChangeFeed:
    return ChangeFeed.of(
        LandingZone(spark, zone_dir).raw("invoice_changes"), ["invoice_id"]
    )


def invoice_replica(table: str) -> state.Replica:
    return state.Replica(KeyedTable(table, ["invoice_id"], range_shard("invoice_id")))


def cdc_current_state(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Publish the latest version of every non-deleted invoice."""
    out = out or Workspace(spark)
    invoices = state.get_current_state(read_invoice_feed(spark, zone_dir))
    return publish_table(invoices, out.table("current_invoices"))


def cdc_merge_into_snapshot(
    spark: SparkSession,
    zone_dir: str,
    out: Workspace | None = None,
    snapshot_at: str = SNAPSHOT_TAKEN_AT,
    next_batch_at: str = "2025-03-16",
) -> DataFrame:
    """Load the invoice snapshot and merge subsequent changes in two batches.

    The second batch is replayed to simulate a restart. The merge is idempotent, so the replay has no effect.
    """
    out = out or Workspace(spark)
    feed = read_invoice_feed(spark, zone_dir).where(
        F.col("changed_at") >= timestamp_literal(snapshot_at)
    )
    replica = invoice_replica(out.table("invoice_replica"))
    replica.load_snapshot(
        LandingZone(spark, zone_dir)
        .renamed("erp_invoices")
        .select(*feed.keys, *feed.values)
    )
    is_first_batch = F.col("landed_at") < timestamp_literal(next_batch_at)
    for batch_filter in (is_first_batch, ~is_first_batch, ~is_first_batch):
        replica.merge(feed.where(batch_filter))
    return replica.live_rows(spark)


def cdc_version_history(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Publish the SCD Type 2 invoice history, with a validity period for each version."""
    out = out or Workspace(spark)
    feed = read_invoice_feed(spark, zone_dir).with_values(
        "customer_id", "doc_status", "net_amount"
    )
    return publish_table(
        history.build_version_history(feed), out.table("invoice_history")
    )


def cdc_month_end_states(
    spark: SparkSession, zone_dir: str, as_of_dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Compute the count and net total of non-deleted invoices per company and currency at each month end."""
    feed = read_invoice_feed(spark, zone_dir).with_values(
        "company_code", "iso_currency", "net_amount"
    )
    return (
        state.get_states_as_of(feed, as_of_dates)
        .groupBy("as_of", "company_code", "iso_currency")
        .agg(
            F.count("*").alias("invoice_count"),
            sum_money("net_amount").alias("net_total"),
        )
    )


def cdc_daily_net_changes(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Compute the net change per invoice per day."""
    return state.compute_daily_net_changes(
        read_invoice_feed(spark, zone_dir).with_values("doc_status", "net_amount")
    )


def cdc_column_audit(spark: SparkSession, zone_dir: str) -> DataFrame:
    """List the old and new values of the audited columns changed by each update."""
    return history.audit_column_changes(
        read_invoice_feed(spark, zone_dir).with_values(*AUDITED_COLUMNS)
    )


def cdc_sequence_faults(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Find invoices that have missing changes and need reloading."""
    return checks.find_sequence_errors(read_invoice_feed(spark, zone_dir))


def cdc_delivery_gaps(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Find delivery gaps of more than an hour in the invoice feed."""
    return checks.find_delivery_gaps(read_invoice_feed(spark, zone_dir))


def cdc_credit_as_of_invoice(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Enrich each invoice change with the customer's credit rating as of the change time."""
    zone = LandingZone(spark, zone_dir)
    credit_df = read_delimited(
        spark, zone.csv_folder("credit_changes"), columns=CREDIT_CHANGE_COLUMNS
    )
    return credit.join_ratings_as_of_change(
        read_invoice_feed(spark, zone_dir),
        zone.renamed("erp_customers"),
        ChangeFeed.of(credit_df, ["customer_no"]),
    )


def replica_reconcile(
    spark: SparkSession, zone_dir: str, snapshot_at: str = SNAPSHOT_TAKEN_AT
) -> DataFrame:
    """Reconcile the invoice snapshot against the state rebuilt from changes committed before it."""
    feed = read_invoice_feed(spark, zone_dir).where(
        F.col("changed_at") < timestamp_literal(snapshot_at)
    )
    return checks.reconcile(
        feed, LandingZone(spark, zone_dir).renamed("erp_invoices")
    ).select(
        "invoice_id",
        "finding",
        "differing_columns",
        F.col("source.net_amount").alias("source_net"),
        F.col("replica.net_amount").alias("replica_net"),
    )


def approx_replication_lag(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Estimate the daily median and tail replication lag between commit and landing."""
    return checks.compute_replication_lag(read_invoice_feed(spark, zone_dir))
