"""Standardize ingested datasets with snake_case column names and two audit columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import snake_case

INGESTION_TIMESTAMP = "ingestion_timestamp"
SOURCE_SYSTEM = "source_system"
AUDIT_COLUMNS = (INGESTION_TIMESTAMP, SOURCE_SYSTEM)


class NameCollisionError(ValueError):
    """Raised when multiple source columns normalize to the same name."""


def landed_names(source_names: Sequence[str]) -> list[str]:
    """Convert each name to snake_case, raising ``NameCollisionError`` if any results collide."""
    sources_by_name: dict[str, list[str]] = defaultdict(list)
    for name in source_names:
        sources_by_name[snake_case(name)].append(name)
    collisions = [
        f"{sources} all become {name!r}"
        for name, sources in sources_by_name.items()
        if len(sources) > 1
    ]
    if collisions:
        raise NameCollisionError("Column names collide: " + "; ".join(collisions))
    return list(sources_by_name)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename the top-level columns to snake_case, leaving nested field names unchanged.

    All columns are renamed at once and by position, so ``aBc`` and ``abc`` remain distinct even
    though Spark resolves column names case-insensitively.
    """
    return df.toDF(*landed_names(df.columns))


def add_ingestion_metadata(
    df: DataFrame, source_system: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and source system audit columns.

    All rows get the same timestamp: ``ingested_at`` if given, otherwise the start time of the query
    that evaluates them. Existing columns with either name are replaced in place.
    """
    ingestion_ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    return df.withColumns(
        {INGESTION_TIMESTAMP: ingestion_ts, SOURCE_SYSTEM: F.lit(source_system)}
    )


def standardize(
    df: DataFrame, source_system: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Normalize column names before adding audit columns, so a source ``SourceSystem`` column is overwritten."""
    return add_ingestion_metadata(
        normalize_column_names(df), source_system, ingested_at
    )


def with_timestamp_flag(df: DataFrame) -> DataFrame:
    """Replace the ingestion timestamp with a trailing ``has_ts`` flag, so that two loads can be compared."""
    return df.withColumn("has_ts", F.col(INGESTION_TIMESTAMP).isNotNull()).drop(
        INGESTION_TIMESTAMP
    )
