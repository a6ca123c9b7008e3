"""Health checks for stale datasets, outages, volume anomalies and concurrent writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.lineage.runs import failed, succeeded
from quayside.operators.joins import salted_join
from quayside.operators.ordered import preceding_values, running_count, scan_groups

_TARGET_COLUMN = "target_dataset"


def check_freshness(runs: DataFrame, stale_before: Column) -> DataFrame:
    """Return run and failure counts, the latest success and a staleness flag for each target."""
    runs = runs.dropna(subset=_TARGET_COLUMN)
    is_success = succeeded() & F.col("finished_at").isNotNull()
    last_success = F.max(
        F.when(is_success, F.struct("finished_at", "run_id", "rows_written"))
    )
    summaries = runs.groupBy(_TARGET_COLUMN).agg(
        F.count("*").alias("run_count"),
        F.count_if(failed()).alias("failed_count"),
        last_success["finished_at"].alias("last_success_at"),
        last_success["rows_written"].alias("last_rows_written"),
    )
    last_success_at = F.col("last_success_at")
    latest_loads = (
        runs.where(is_success)
        .groupBy(_TARGET_COLUMN)
        .agg(F.max("finished_at").alias("last_success_at"))
    )
    unresolved_failures = (
        salted_join(
            runs.where(failed()).select(_TARGET_COLUMN, "run_id", "started_at"),
            latest_loads,
            [_TARGET_COLUMN],
            "left",
        )
        .where(last_success_at.isNull() | (F.col("started_at") > last_success_at))
        .groupBy(_TARGET_COLUMN)
        .agg(F.count("*").alias("failures_since"))
    )
    return (
        summaries.join(unresolved_failures, _TARGET_COLUMN, "left")
        .fillna({"failures_since": 0})
        .withColumn(
            "is_stale", last_success_at.isNull() | (last_success_at < stale_before)
        )
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures for a target, with its recovery run, if any."""
    attempts = runs.where(
        F.col(_TARGET_COLUMN).isNotNull() & (succeeded() | failed())
    ).select(
        _TARGET_COLUMN,
        "run_id",
        "started_at",
        "finished_at",
        succeeded().alias("is_success"),
    )
    is_success = F.col("is_success")
    with_counts = scan_groups(
        attempts,
        [_TARGET_COLUMN],
        ["started_at", "run_id"],
        successes=running_count(is_success),
    )
    streaks = with_counts.groupBy(
        _TARGET_COLUMN, F.col("successes") - is_success.cast("int")
    ).agg(
        F.min(F.when(~is_success, F.struct("started_at", "run_id"))).alias("first"),
        F.count_if(~is_success).alias("failed_runs"),
        F.max(F.when(is_success, F.struct("run_id", "finished_at"))).alias("recovery"),
    )
    return streaks.where(F.col("failed_runs") > 0).select(
        _TARGET_COLUMN,
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.started_at").alias("failing_since"),
        "failed_runs",
        F.col("recovery.run_id").alias("recovery_run_id"),
        F.col("recovery.finished_at").alias("recovered_at"),
    )


def find_volume_anomalies(
    runs: DataFrame, history: int = 5, factor: int = 2
) -> DataFrame:
    """Find loads over ``factor`` times smaller or larger than the median of the previous ``history`` loads."""
    if history % 2 == 0:
        raise ValueError("history must be odd, so that its median is a real load")
    loads = (
        runs.where(succeeded())
        .select("run_id", _TARGET_COLUMN, "rows_written", "started_at")
        .dropna()
    )
    with_history = scan_groups(
        loads,
        [_TARGET_COLUMN],
        ["started_at", "run_id"],
        before=preceding_values(F.col("rows_written"), history),
    )
    with_median = with_history.where(F.size("before") == history).select(
        "run_id",
        _TARGET_COLUMN,
        "rows_written",
        F.get(F.sort_array("before"), history // 2).alias("usual_rows"),
    )
    row_count, median = (
        F.col(name).cast("decimal(19,0)") for name in ("rows_written", "usual_rows")
    )
    anomaly = F.when(row_count * factor < median, "drop").when(
        row_count > median * factor, "spike"
    )
    return with_median.withColumn("anomaly", anomaly).dropna(subset="anomaly")


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find finished runs that wrote to the same target concurrently, with their overlap counts.

    Uses a sweep line: a run overlaps the runs that started before it ended, minus those that had ended
    by the time it started. Both are running counts over the target's timeline, which avoids a self-join.
    """
    finished = runs.where(
        F.col(_TARGET_COLUMN).isNotNull() & (F.col("finished_at") > F.col("started_at"))
    )
    # End events (edge 0) sort before start events with the same timestamp, so back-to-back runs do not overlap.
    timeline = finished.select(
        "run_id",
        _TARGET_COLUMN,
        F.col("write_mode").eqNullSafe("overwrite").alias("overwrites"),
        F.posexplode(F.array("finished_at", "started_at")).alias("edge", "time"),
    )
    is_start = F.col("edge") == 1
    is_overwrite = F.col("overwrites")
    with_counts = scan_groups(
        timeline,
        [_TARGET_COLUMN],
        ["time", "edge", "run_id"],
        runs_begun=running_count(is_start),
        runs_over=running_count(~is_start),
        overwrites_begun=running_count(is_start & is_overwrite),
        overwrites_over=running_count(~is_start & is_overwrite),
    )

    def count_overlaps(prefix: str) -> Column:
        return F.sum(
            F.when(is_start, -F.col(f"{prefix}_over")).otherwise(
                F.col(f"{prefix}_begun")
            )
        )

    return (
        with_counts.groupBy("run_id", _TARGET_COLUMN)
        .agg(
            (count_overlaps("runs") - 1).alias("other_runs"),
            (count_overlaps("overwrites") - F.max(is_overwrite.cast("int"))).alias(
                "other_overwrites"
            ),
        )
        .where(F.col("other_runs") > 0)
    )
