"""Extract only the database rows that were modified since the last run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from quayside.functions.names import column, snake_case
from quayside.plans.landing import LandingJob, LoadResult, land
from quayside.sinks.folders import Folder, write_parquet
from quayside.sources.database import Database
from quayside.workspace import path_exists


@dataclass(frozen=True)
class IncrementalExtract:
    """A watermark-based extract that adds one ``run_no`` partition per run to the ``target`` folder.

    The ``marks`` folder stores one row per completed run with the high watermark, the latest
    modification time loaded so far. A run that fails before writing that row is retried with the
    same run number and overwrites its own partition, so retries do not create duplicates.
    """

    table: str
    modified_column: str
    target: str
    marks: str
    source_system: str = "sqlserver"

    def run(
        self,
        spark: SparkSession,
        database: Database,
        ingested_at: datetime | None = None,
    ) -> LoadResult:
        run_no, watermark = self.next_run(spark)
        result = self.extract(spark, database, run_no, watermark, ingested_at)
        self.advance(result, run_no, watermark)
        return result

    def next_run(self, spark: SparkSession) -> tuple[int, str | None]:
        """Return the next run number and the stored watermark string, if any."""
        if path_exists(spark, self.marks):
            watermarks = spark.read.schema("run_no int, mark string").parquet(
                self.marks
            )
            if last_run := watermarks.orderBy(F.desc("run_no")).first():
                return last_run.run_no + 1, last_run.mark
        return 1, None

    def extract(
        self,
        spark: SparkSession,
        database: Database,
        run_no: int,
        watermark: str | None,
        ingested_at: datetime | None = None,
    ) -> LoadResult:
        """Load rows modified after the watermark, using predicate pushdown. The first run is a full load."""
        df = database.table(spark, self.table)
        modified_col = column(self.modified_column)
        watermark_value = F.lit(watermark).cast(
            df.select(modified_col).schema[0].dataType
        )
        if run_no > 1:
            df = df.where(
                modified_col.isNotNull()
                if watermark is None
                else modified_col > watermark_value
            )
        batch_df = df.withColumns(
            {"run_no": F.lit(run_no), "mark_before": watermark_value}
        )
        return land(
            batch_df,
            self.source_system,
            Folder(self.target, ["run_no"], "dynamic"),
            "overwrite",
            ingested_at,
        )

    def advance(self, result: LoadResult, run_no: int, watermark: str | None) -> None:
        """Advance the watermark from the written rows, because the source may have changed since the read."""
        modified_field = result.schema[snake_case(self.modified_column)]
        max_modified = F.greatest(
            F.max(column(modified_field.name)),
            F.lit(watermark).cast(modified_field.dataType),
        )
        # Include the UTC offset so that a later session in another time zone parses the same instant.
        is_timestamp = isinstance(modified_field.dataType, TimestampType)
        new_watermark = (
            F.date_format(max_modified, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
            if is_timestamp
            else max_modified.cast("string")
        )
        written_df = result.read_back().where(F.col("run_no") == run_no)
        write_parquet(
            written_df.agg(F.lit(run_no).alias("run_no"), new_watermark.alias("mark")),
            self.marks,
            "append",
        )


@dataclass(frozen=True)
class _IncrementalJob(LandingJob):
    extract: IncrementalExtract
    database: Database

    def run(
        self, spark: SparkSession, ingested_at: datetime | None = None
    ) -> LoadResult:
        return self.extract.run(spark, self.database, ingested_at)

    def resume(self, spark: SparkSession, ingested_at: datetime) -> LoadResult:
        return self.run(spark, ingested_at)


def incremental_job(
    connection: Database, target: str, table: str, modified_column: str
) -> LandingJob:
    """Build an incremental extract job for a trigger. Watermarks are stored in the ``<target>_marks`` folder."""
    return _IncrementalJob(
        name="etl_sqlserver",
        source_system="sqlserver",
        source=table,
        read=lambda spark: connection.table(spark, table),
        target=Folder(target),
        mode="append",
        extract=IncrementalExtract(
            table, modified_column, target, marks=f"{target.rstrip('/')}_marks"
        ),
        database=connection,
    )
