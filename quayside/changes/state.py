"""Apply a CDC feed to get a table's current state, point-in-time snapshots, or a persisted replica."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.changes.feed import ChangeFeed, is_delete, is_insert
from quayside.operators.latest import latest_per_key
from quayside.sinks.upsert import KeyedTable


def get_current_state(feed: ChangeFeed) -> DataFrame:
    """Return the latest change per key, excluding keys whose latest change is a delete."""
    changes = feed.rows.select(
        *feed.keys,
        *feed.values,
        F.col("change_seq").alias("last_change_seq"),
        F.col("changed_at").alias("last_changed_at"),
        "change_oper",
    )
    return (
        latest_per_key(changes, feed.keys, ["last_change_seq"])
        .where(~is_delete())
        .drop("change_oper")
    )


def get_states_as_of(feed: ChangeFeed, as_of_dates: Sequence[date]) -> DataFrame:
    """Return an end-of-day snapshot of the active rows for each date, identified by ``as_of``.

    A single aggregation tracks the latest change as of each date, so the feed is read and shuffled only once.
    """

    def state_as_of(as_of_date: date) -> Column:
        eligible_seq = F.when(
            F.col("changed_at").cast("date") <= F.lit(as_of_date), F.col("change_seq")
        )
        return F.max_by(
            F.struct(F.lit(as_of_date).alias("as_of"), "change_oper", *feed.values),
            eligible_seq,
        )

    states = feed.rows.groupBy(*feed.keys).agg(
        F.array(*map(state_as_of, as_of_dates)).alias("states")
    )
    return (
        states.select(*feed.keys, F.inline("states"))
        .where(~is_delete())
        .drop("change_oper")
    )


def compute_daily_net_changes(feed: ChangeFeed) -> DataFrame:
    """Return one net insert, update or delete per key and day.

    A key that is inserted and then deleted on the same day produces no row.
    """
    change_date = F.col("changed_at").cast("date").alias("change_date")
    changes = feed.rows.select(
        *feed.keys, change_date, "change_seq", "change_oper", *feed.values
    ).distinct()
    daily_changes = changes.groupBy(*feed.keys, "change_date").agg(
        F.min_by("change_oper", "change_seq").alias("first_oper"),
        F.max_by(
            F.struct("change_seq", "change_oper", *feed.values), "change_seq"
        ).alias("last"),
        F.count("*").alias("change_count"),
    )
    is_inserted = is_insert("first_oper")
    is_deleted = is_delete("last.change_oper")
    return daily_changes.where(~(is_inserted & is_deleted)).select(
        *feed.keys,
        "change_date",
        F.when(is_deleted, "D").when(is_inserted, "I").otherwise("U").alias("net_oper"),
        "change_count",
        F.col("last.change_seq").alias("last_change_seq"),
        *(F.when(~is_deleted, F.col("last")[name]).alias(name) for name in feed.values),
    )


@dataclass(frozen=True)
class Replica:
    """A persisted copy of a source table, kept up to date by merging CDC batches.

    Each row stores the sequence number of its latest change, and deleted keys remain as tombstones with null values.
    This makes it safe to merge late, out-of-order and duplicate batches.
    """

    table: KeyedTable

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Initialize the replica from a full extract. Any change takes precedence over a snapshot row."""
        cdc_defaults = {
            "last_change_seq": F.lit(None).cast("string"),
            "is_deleted": F.lit(False),
        }
        self.table.load(snapshot.withColumns(cdc_defaults))

    def merge(self, feed: ChangeFeed) -> None:
        changes = feed.rows.select(
            *feed.keys,
            F.col("change_seq").alias("last_change_seq"),
            is_delete().alias("is_deleted"),
            *(F.when(~is_delete(), F.col(name)).alias(name) for name in feed.values),
        )
        self.table.upsert(
            changes, version=["last_change_seq"], sequence="last_change_seq"
        )

    def live_rows(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).where(~F.col("is_deleted")).drop("is_deleted")
