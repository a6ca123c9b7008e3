"""Streaming CDC jobs: land change files, apply them to replicas, and monitor their lag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.changes.feed import ChangeFeed, lag_seconds
from quayside.changes.state import Replica
from quayside.functions.times import hour_start
from quayside.operators.joins import salted_join
from quayside.operators.standardize import standardize
from quayside.sinks.rewrite import read_affected_partitions
from quayside.sinks.tables import create_table, write_table
from quayside.sinks.upsert import KeyedTable
from quayside.streaming.runner import Schedule
from quayside.workspace import materialize, scoped_stages


def start_landing_stream(
    stream_df: DataFrame, source_system: str, target: str, schedule: Schedule
) -> StreamingQuery:
    """Append each new file to a Parquet folder exactly once, with the same standardization as other landing jobs."""
    return (
        schedule.writer(standardize(stream_df, source_system))
        .format("parquet")
        .start(target)
    )


def replicate(
    stream_df: DataFrame,
    replica: Replica,
    schedule: Schedule,
    value_cols: Sequence[str] | None = None,
) -> StreamingQuery:
    """Merge a change stream into ``replica``, replicating all source columns or only ``value_cols``."""
    feed = ChangeFeed.of(stream_df, replica.table.keys)
    feed = feed if value_cols is None else feed.with_values(*value_cols)
    return schedule.for_each_batch(
        feed.narrow_rows(),
        lambda batch_df, _: replica.merge(replace(feed, rows=batch_df)),
    )


@dataclass(frozen=True)
class HourlyActivity:
    """Tracks distinct change count, late change count and maximum delay per commit hour and operation.

    ``seen_table`` stores deduplicated changes, partitioned by commit day. Each batch reads only the
    affected partitions and recomputes only the affected hours from them, so replays are idempotent.
    """

    table: str
    seen_table: str
    late_after_seconds: int = 3600

    def watch(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        changes_df = ChangeFeed.of(stream_df, []).with_values("landed_at").narrow_rows()
        return schedule.for_each_batch(
            changes_df, lambda batch_df, _batch_id: self.apply(batch_df)
        )

    @scoped_stages
    def apply(self, batch_df: DataFrame) -> None:
        changes_df = ChangeFeed.of(batch_df, []).rows.select(
            "change_seq",
            "change_oper",
            hour_start(F.col("changed_at")).alias("hour_start"),
            lag_seconds().alias("delay"),
            F.col("changed_at").cast("date").alias("day"),
        )
        create_table(
            batch_df.sparkSession,
            self.seen_table,
            changes_df.schema,
            partition_cols=["day"],
        )
        hours_df = materialize(changes_df.select("day", "hour_start").distinct())
        new_changes_df = changes_df.dropDuplicates(["change_seq"]).join(
            self.seen_in(hours_df), "change_seq", "anti"
        )
        write_table(new_changes_df.hint("rebalance", "day"), self.seen_table, "append")
        grouped_changes = self.seen_in(hours_df).groupBy("hour_start", "change_oper")
        metrics_df = grouped_changes.agg(
            F.count("*").alias("change_count"),
            F.count_if(F.col("delay") > self.late_after_seconds).alias("late_count"),
            F.max("delay").alias("max_delay_seconds"),
        )
        self._figures.upsert(materialize(metrics_df), version=["change_count"])

    def seen_in(self, hours_df: DataFrame) -> DataFrame:
        """Return the changes already recorded for the hours in ``hours_df`` (``day`` and ``hour_start``)."""
        return salted_join(
            read_affected_partitions(hours_df, self.seen_table),
            hours_df,
            ["hour_start"],
            "semi",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._figures.read(spark)

    @property
    def _figures(self) -> KeyedTable:
        return KeyedTable(
            self.table,
            ["hour_start", "change_oper"],
            shard=F.trunc("hour_start", "month"),
        )
