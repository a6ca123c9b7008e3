"""Streaming file sources, triggers and checkpoint configuration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayside.sources.files import to_packed_files, validate_file_type


def stream_landing_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_type: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Stream rows from files as they arrive. Options such as ``maxBytesPerTrigger`` control micro-batch size."""
    validate_file_type(file_type)
    default_options = {"header": True, "escape": '"'} if file_type == "csv" else {}
    return spark.readStream.load(
        path, file_type, schema, **{**default_options, **options}
    )


def stream_whole_files(
    spark: SparkSession, path: str, **options: str | int
) -> DataFrame:
    """Read a drop folder as a stream of packed files, one row per file."""
    return to_packed_files(
        spark.readStream.options(**options).text(path, wholetext=True)
    )


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location (on shared storage) and trigger interval.

    If ``every`` is unset, the stream processes all available files and stops, and can be restarted later.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger_options)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. Batches get no column pruning, so select the required columns first."""
        return self.writer(stream_df).foreachBatch(process_batch).start()
