"""Queries for inspecting a landing zone's raw sources before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.files import read_landing_files
from quayside.zone import LandingZone


def delivered_change_rows(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Read the Parquet change files with their source column names and types."""
    return read_landing_files(
        spark, LandingZone(spark, zone_dir).path("invoice_changes")
    )
