"""Standalone standardization queries for previewing a load without writing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.standardize import (
    add_ingestion_metadata,
    normalize_column_names,
    with_timestamp_flag,
)
from quayside.zone import LandingZone


def normalize_columns(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Return the customers with column names normalized to snake_case."""
    return normalize_column_names(LandingZone(spark, zone_dir).raw("erp_customers"))


def ingestion_metadata(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Return the invoices with their original column names and the audit columns added."""
    return with_timestamp_flag(
        add_ingestion_metadata(
            LandingZone(spark, zone_dir).raw("erp_invoices"), "sqlserver"
        )
    )
