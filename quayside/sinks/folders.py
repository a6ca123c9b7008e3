"""Parquet folder sink."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.names import column
from quayside.sinks.modes import (
    WriteRejectedError,
    validate_write_mode,
    validate_overwrite_scope,
)
from quayside.workspace import path_exists


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_cols: Sequence[str] | None = None,
    overwrite_scope: str = "static",
) -> None:
    """Write ``rows`` as Parquet without a shuffle. ``overwrite_scope`` always overrides the session setting.

    Each task writes one file per partition value it holds. For high-cardinality partition columns, pass
    ``rows.hint("rebalance", *partition_cols)`` to trade a shuffle for fewer files.
    """
    writer = rows.write.option(
        "partitionOverwriteMode", validate_overwrite_scope(overwrite_scope)
    )
    try:
        writer.parquet(
            path, mode=validate_write_mode(mode), partitionBy=list(partition_cols or ())
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_ALREADY_EXISTS":
            raise WriteRejectedError(f"{path} already exists") from error
        raise


def parse_partition_columns(text: str) -> list[str]:
    """Parse comma-separated column names, trimming whitespace and dropping empty entries."""
    return [name for name in map(str.strip, text.split(",")) if name]


@dataclass(frozen=True)
class Folder:
    """A Parquet folder used as a load target."""

    kind: ClassVar[str] = "folder"

    name: str
    partition_cols: Sequence[str] = ()
    overwrite_scope: str = "static"

    def write(self, rows: DataFrame, mode: str) -> None:
        write_parquet(rows, self.name, mode, self.partition_cols, self.overwrite_scope)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the folder. The explicit schema prevents partition type inference, so ``07`` is not read as 7."""
        return (
            spark.read.schema(schema)
            .parquet(self.name)
            .select(*map(column, schema.names))
        )

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.name)
