"""Reconcile delivered payments against invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import with_computed_once
from quayside.functions.totals import sum_money
from quayside.functions.typed_text import PLAIN_FORMATS
from quayside.operators.joins import salted_join
from quayside.operators.latest import latest_per_key
from quayside.sources.delimited import parse_lines_by_header

# Deduplication order: a redelivered or corrected payment supersedes its earlier records.
DELIVERY_ORDER = ("modified_at", "file_path", "line_no")


def get_latest_valid_payments(files: DataFrame) -> DataFrame:
    """Return the latest record with a valid amount for each payment ID, matching columns by header name."""
    lines = parse_lines_by_header(files, ["PaymentID", "InvoiceNo", "AmountPaid"])
    payments = with_computed_once(
        lines, amount_paid=PLAIN_FORMATS.parse(F.col("AmountPaid"), "decimal")
    ).select(
        F.col("PaymentID").alias("payment_id"),
        F.col("InvoiceNo").alias("invoice_no"),
        "amount_paid",
        *DELIVERY_ORDER,
    )
    return latest_per_key(
        payments.dropna(subset=["payment_id", "amount_paid"]),
        ["payment_id"],
        DELIVERY_ORDER,
    )


def reconcile_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each invoice with its payment totals and settlement status.

    The join key is the trimmed, uppercased invoice number. Currencies are ignored.
    """
    join_key = F.upper(F.trim("invoice_no")).alias("number")
    gross = F.col("gross_amount")
    paid = F.col("paid_total")
    invoice_amounts = invoices.select(
        "invoice_id",
        join_key,
        (F.zeroifnull("net_amount") + F.zeroifnull("vat_amount"))
        .cast("decimal(38,2)")
        .alias("gross_amount"),
    )
    payment_totals = payments.groupBy(join_key).agg(
        F.count("*").alias("payment_count"),
        sum_money("amount_paid").alias("paid_total"),
    )
    settlement = (
        F.when(paid.isNull(), "unpaid")
        .when(paid < gross, "underpaid")
        .when(paid > gross, "overpaid")
        .otherwise("settled")
    )
    return salted_join(invoice_amounts, payment_totals, ["number"], "left").select(
        "invoice_id",
        gross,
        F.zeroifnull("payment_count").alias("payment_count"),
        F.zeroifnull(paid).alias("paid_total"),
        settlement.alias("settlement"),
    )
