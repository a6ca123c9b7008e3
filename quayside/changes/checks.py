"""CDC feed checks for completeness, latency and consistency with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.changes.feed import ChangeFeed, lag_seconds, is_delete, is_insert
from quayside.changes.state import get_current_state
from quayside.functions.times import epoch_seconds
from quayside.operators.ordered import previous_row, scan_groups
from quayside.workspace import materialize

LAG_PERCENTILES = (50, 95, 99)


def find_sequence_errors(feed: ChangeFeed) -> DataFrame:
    """Find invalid operation sequences per key, which indicate a missing change."""
    is_first = F.col("before").isNull()
    was_deleted = is_delete("before.change_oper")
    error_type = (
        F.when(is_first & ~is_insert(), "no_insert")
        .when(is_insert() & ~was_deleted, "double_insert")
        .when(~is_insert() & was_deleted, "after_delete")
    )
    changes = feed.with_values().in_sequence(
        before=previous_row("change_seq", "change_oper")
    )
    previous_seq = F.col("before.change_seq").alias("previous_seq")
    return changes.where(error_type.isNotNull()).select(
        "change_seq", *feed.keys, "change_oper", previous_seq, error_type.alias("fault")
    )


def reconcile(feed: ChangeFeed, source_df: DataFrame) -> DataFrame:
    """Return the keys for which the feed's current state differs from ``source_df``.

    The result includes ``finding``, ``differing_columns`` and each side's values in the
    ``source`` and ``replica`` structs.
    """
    source = F.col("source")
    replica = F.col("replica")
    joined_df = source_df.select(
        *feed.keys, F.struct(*feed.values).alias("source")
    ).join(
        get_current_state(feed).select(
            *feed.keys, F.struct(*feed.values).alias("replica")
        ),
        list(feed.keys),
        "full",
    )
    in_both = source.isNotNull() & replica.isNotNull()
    differing_cols = (
        F.when(~source[name].eqNullSafe(replica[name]), name) for name in feed.values
    )
    finding = (
        F.when(in_both, "differs")
        .when(replica.isNull(), "only_in_source")
        .otherwise("only_in_replica")
    )
    return joined_df.where(~source.eqNullSafe(replica)).withColumns(
        {
            "finding": finding,
            "differing_columns": F.when(in_both, F.concat_ws(",", *differing_cols)),
        }
    )


def compute_replication_lag(
    feed: ChangeFeed, relative_error: float = 0.001
) -> DataFrame:
    """Compute the change count, approximate lag percentiles and exact maximum lag per commit date.

    Each estimate is an observed lag whose rank error is at most ``relative_error`` times the day's change count.
    Mergeable sketches avoid sorting a whole day in a single task.
    """
    lags = feed.rows.select(
        "change_seq",
        F.col("changed_at").cast("date").alias("commit_date"),
        lag_seconds().alias("delay"),
    ).distinct()
    estimates = F.percentile_approx(
        "delay", [p / 100 for p in LAG_PERCENTILES], int(1 / relative_error)
    )
    return lags.groupBy("commit_date").agg(
        F.count("*").alias("change_count"),
        *(
            estimates[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(LAG_PERCENTILES)
        ),
        F.max("delay").alias("max_seconds"),
    )


def find_delivery_gaps(feed: ChangeFeed, threshold_seconds: int = 3600) -> DataFrame:
    """Find delivery gaps longer than ``threshold_seconds``, with the change count of the delivery after each.

    A large backlog indicates a replication outage, while a small one indicates an idle source.
    """
    delivery_counts = feed.rows.groupBy("landed_at").agg(
        F.count_distinct("change_seq").alias("backlog_changes")
    )
    deliveries = materialize(delivery_counts.withColumn("timeline", F.lit(0)))
    previous_landed_at = F.col("before.landed_at")
    landed_at = F.col("landed_at")
    return (
        scan_groups(
            deliveries, ["timeline"], ["landed_at"], before=previous_row("landed_at")
        )
        .select(
            previous_landed_at.alias("silent_from"),
            landed_at.alias("silent_until"),
            (epoch_seconds(landed_at) - epoch_seconds(previous_landed_at)).alias(
                "silent_seconds"
            ),
            "backlog_changes",
        )
        .where(F.col("silent_seconds") > threshold_seconds)
    )
