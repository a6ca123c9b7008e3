"""As-of join between the invoice and credit feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.changes.feed import ChangeFeed
from quayside.functions.binding import with_computed_once
from quayside.functions.typed_text import PLAIN_FORMATS
from quayside.operators.as_of import as_of_join
from quayside.operators.joins import salted_join


def join_ratings_as_of_change(
    invoice_feed: ChangeFeed, customers: DataFrame, credit_feed: ChangeFeed
) -> DataFrame:
    """Join each invoice change to the customer's credit rating at that time, or null if the rating was deleted.

    ``credit_feed`` is read from CSV, so all its columns are strings. Its rows are skipped if they lack a
    sequence number, a customer number or a valid timestamp.
    """
    changes = invoice_feed.rows.select(
        "change_seq", "invoice_id", "customer_id", "changed_at"
    )
    customer_lookup = customers.select("customer_id", "customer_no")
    enriched_df = salted_join(
        changes.distinct(),
        customer_lookup,
        ["customer_id"],
        "left",
        sample_from=changes,
    )
    ratings = with_computed_once(
        credit_feed.rows.dropna(subset="change_seq"),
        rated_at=PLAIN_FORMATS.parse(F.col("changed_at"), "timestamp"),
    ).select("customer_no", "rated_at", "change_seq", "change_oper", "credit_rating")

    joined_df = as_of_join(
        enriched_df.drop("customer_id"),
        ratings,
        on=["customer_no"],
        event_time="changed_at",
        version_time="rated_at",
        tie_break=["change_seq", "change_oper", "credit_rating"],
    )
    rating = F.when(~F.col("version.change_oper").eqNullSafe("D"), F.col("version"))
    return joined_df.select(
        "change_seq",
        "invoice_id",
        "customer_no",
        rating["credit_rating"].alias("credit_rating"),
        rating["rated_at"].alias("rated_at"),
    )
