"""Roll back a bad load from an append-only table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quayside.operators.standardize import INGESTION_TIMESTAMP
from quayside.sinks.rewrite import delete_rows


def roll_back_load(spark: SparkSession, table: str, ingested_at: datetime) -> None:
    """Delete the rows whose ingestion timestamp equals ``ingested_at``. Naive datetimes are treated as UTC.

    Only the partitions the load wrote to are rewritten; Parquet statistics let the scan skip the
    rest. The rollback is idempotent, and an interruption never loses rows from other loads.
    """
    timestamp = ingested_at if ingested_at.tzinfo else ingested_at.replace(tzinfo=UTC)
    delete_rows(
        spark,
        table,
        lambda df, flag_col: df.withColumn(
            flag_col, F.col(INGESTION_TIMESTAMP) == F.lit(timestamp)
        ),
    )
