"""Steps shared by all landing jobs: read, normalize column names, add audit columns, write."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.frames import except_all_by_name
from quayside.operators.standardize import (
    INGESTION_TIMESTAMP,
    SOURCE_SYSTEM,
    standardize,
)
from quayside.sinks.folders import Folder
from quayside.sinks.modes import validate_write_mode
from quayside.sinks.schemas import conform_to_schema
from quayside.sinks.tables import Table

Target = Folder | Table


@dataclass(frozen=True)
class LoadResult:
    """The source, target and metadata of a completed load."""

    source: DataFrame
    target: Target
    schema: StructType
    ingested_at: datetime
    row_count: int

    def read_back(self) -> DataFrame:
        """Read all rows currently in the target, including earlier loads."""
        return self.target.read(self.source.sparkSession, self.schema)

    def read_own(self) -> DataFrame:
        """Read the target rows that have this load's ingestion timestamp."""
        return self.read_back().where(
            F.col(INGESTION_TIMESTAMP) == F.lit(self.ingested_at)
        )


def land(
    rows: DataFrame,
    source_system: str,
    target: Target,
    mode: str = "overwrite",
    ingested_at: datetime | None = None,
) -> LoadResult:
    """Standardize, write and count ``rows`` in a single pass without a shuffle."""
    spark = rows.sparkSession
    ingested_at = ingested_at or datetime.now(UTC)
    standardized_df = standardize(rows, source_system, ingested_at)
    is_skipped = validate_write_mode(mode) == "ignore" and target.exists(spark)
    row_count = 0 if is_skipped else _write_and_count(standardized_df, target, mode)
    return LoadResult(rows, target, standardized_df.schema, ingested_at, row_count)


def resume_append(
    rows: DataFrame, source_system: str, target: Target, ingested_at: datetime
) -> LoadResult:
    """Resume an interrupted append that may have written none, some or all of its rows.

    Previously written rows are identified by their audit columns. Usually the row counts match and
    nothing is left to write; otherwise they are compared with ``rows`` and only missing rows are appended.
    """
    spark = rows.sparkSession
    standardized_df = standardize(rows, source_system, ingested_at)
    if target.exists(spark):
        is_current_load = (F.col(INGESTION_TIMESTAMP) == F.lit(ingested_at)) & (
            F.col(SOURCE_SYSTEM) == source_system
        )
        written_df = target.read(spark, standardized_df.schema).where(is_current_load)
        if written_count := written_df.count():
            if written_count != standardized_df.count():
                conformed_df = conform_to_schema(
                    standardized_df, written_df.schema, target.name, allow_missing=True
                )
                written_count += _write_and_count(
                    except_all_by_name(conformed_df, written_df), target, "append"
                )
            return LoadResult(
                rows, target, standardized_df.schema, ingested_at, written_count
            )
    return land(rows, source_system, target, "append", ingested_at)


@dataclass(frozen=True)
class LandingJob:
    """A landing job definition that can be run on its own or as part of a trigger."""

    name: str
    source_system: str
    source: str
    read: Callable[[SparkSession], DataFrame]
    target: Target
    mode: str

    def __post_init__(self) -> None:
        validate_write_mode(self.mode)

    def run(
        self, spark: SparkSession, ingested_at: datetime | None = None
    ) -> LoadResult:
        return land(
            self.read(spark), self.source_system, self.target, self.mode, ingested_at
        )

    def resume(self, spark: SparkSession, ingested_at: datetime) -> LoadResult:
        """Resume the interrupted run identified by ``ingested_at`` without writing duplicates."""
        if validate_write_mode(self.mode) == "append":
            return resume_append(
                self.read(spark), self.source_system, self.target, ingested_at
            )
        return self.run(spark, ingested_at)


def _write_and_count(rows: DataFrame, target: Target, mode: str) -> int:
    observation = Observation()
    target.write(rows.observe(observation, F.count("*").alias("rows")), mode)
    return observation.get["rows"]
