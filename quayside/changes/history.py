"""Build SCD Type 2 history and column-level audit trails from a CDC feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.changes.feed import ChangeFeed, is_delete
from quayside.operators.ordered import next_row, previous_row, running_count


def build_version_history(feed: ChangeFeed) -> DataFrame:
    """Return one row per version of a key, valid until the key's next change, which may be a delete."""
    changes = feed.in_sequence(
        version_no=running_count(~is_delete()), successor=next_row("changed_at")
    )
    return changes.where(~is_delete()).select(
        *feed.keys,
        F.col("version_no").cast("int"),
        "change_seq",
        F.col("changed_at").alias("valid_from"),
        F.col("successor.changed_at").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
        *feed.values,
    )


def audit_column_changes(feed: ChangeFeed) -> DataFrame:
    """Return one row per changed column per update, with the old and new values as strings.

    An update that is a key's first change or follows a delete has no before-image and is skipped.
    """
    before = F.col("before")

    def diff_column(name: str) -> Column:
        old, new = before[name], F.col(name)
        string_values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(F.lit(name).alias("column_name"), *string_values),
        )

    changes = feed.in_sequence(before=previous_row("change_oper", *feed.values))
    updates = changes.where(
        (F.col("change_oper") == "U") & ~is_delete("before.change_oper")
    )
    return (
        updates.select(
            "change_seq",
            *feed.keys,
            "changed_at",
            F.inline(F.array(*map(diff_column, feed.values))),
        )
        .where(F.col("column_name").isNotNull())
        .select(
            "change_seq",
            "column_name",
            *feed.keys,
            "changed_at",
            "old_value",
            "new_value",
        )
    )
