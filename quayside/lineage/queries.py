"""Entry points for the lineage jobs, which read a landing zone's run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.lineage import graph, health
from quayside.lineage.durations import DurationModel
from quayside.zone import LandingZone

PRE_RUN_COLUMNS = ("job_name", "target_dataset", "write_mode", "workers", "input_bytes")


def dataset_freshness(
    spark: SparkSession, zone_dir: str, stale_before: str = "2025-03-25"
) -> DataFrame:
    """Report when each dataset was last loaded and whether it is stale."""
    return health.check_freshness(
        _read_job_runs(spark, zone_dir), timestamp_literal(stale_before)
    )


def load_outages(spark: SparkSession, zone_dir: str) -> DataFrame:
    """List each dataset's periods of consecutive load failures and their recovery times."""
    return health.find_outages(_read_job_runs(spark, zone_dir))


def load_volume_anomalies(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Flag loads that wrote less than half or more than twice the rolling median row count."""
    return health.find_volume_anomalies(_read_job_runs(spark, zone_dir))


def overlapping_writes(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Find runs that may have lost or duplicated data by writing to the same target concurrently."""
    return health.find_overlapping_runs(_read_job_runs(spark, zone_dir))


def lineage_downstream_impact(spark: SparkSession, zone_dir: str) -> DataFrame:
    """List the downstream datasets affected by a change to each dataset."""
    return graph.compute_downstream_impact(
        graph.build_lineage_edges(_read_job_runs(spark, zone_dir))
    )


def lineage_reload_waves(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Order all datasets by dependency for a migration or a full reload."""
    return graph.plan_reload_waves(
        graph.build_lineage_edges(_read_job_runs(spark, zone_dir))
    )


def lineage_outdated_targets(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Find datasets that need a refresh because an input was loaded more recently."""
    return graph.find_outdated_targets(_read_job_runs(spark, zone_dir))


def run_duration_model(
    spark: SparkSession, zone_dir: str, train_before: str = "2025-03-01"
) -> DataFrame:
    """Train on runs that finished before ``train_before`` and predict durations for runs started since."""
    runs = _read_job_runs(spark, zone_dir)
    model = DurationModel.fit(
        runs.where(F.col("finished_at") < timestamp_literal(train_before))
    )
    holdout = runs.where(F.col("started_at") >= timestamp_literal(train_before)).select(
        "run_id", *PRE_RUN_COLUMNS
    )
    return model.predict(holdout).select("run_id", "predicted_seconds")


def _read_job_runs(spark: SparkSession, zone_dir: str) -> DataFrame:
    return LandingZone(spark, zone_dir).raw("job_runs")
