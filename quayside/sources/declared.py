"""Declared schemas: the column names, order, types and required flags for each source folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv_text import field_at
from quayside.functions.typed_text import PLAIN_FORMATS, TextFormats
from quayside.sources.delimited import Files, read_delimited

_COLUMN_FIELDS = (
    "column_no int, source_name string, declared_type string, is_required boolean"
)


@dataclass(frozen=True)
class DeclaredColumn:
    column_no: int
    source_name: str
    declared_type: str = "string"
    is_required: bool = False

    @property
    def text(self) -> Column:
        """The raw string value of this column in a ``data_lines`` row."""
        return field_at(F.col("fields"), self.column_no)

    def value(self, formats: TextFormats = PLAIN_FORMATS) -> Column:
        return formats.parse(self.text, self.declared_type)


DeclaredSchema = Sequence[DeclaredColumn]


def read_csv_with_schema(
    spark: SparkSession,
    files: Files,
    schema: DeclaredSchema,
    delimiter: str = ",",
    formats: TextFormats = PLAIN_FORMATS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, applying the declared names and types by position. Unparseable values become null."""
    field_names = [
        f"field{column_no}" for column_no in range(1, field_count(schema) + 1)
    ]
    raw_df = read_delimited(
        spark, files, delimiter, columns=field_names, multiline=multiline
    )
    return raw_df.select(
        *(
            formats.parse(raw_df[c.column_no - 1], c.declared_type).alias(c.source_name)
            for c in schema
        )
    )


def field_count(schema: DeclaredSchema) -> int:
    return max(column.column_no for column in schema)


def read_schema_file(spark: SparkSession, path: str) -> DeclaredSchema:
    """Read a folder's schema from a CSV file with the header column_no,source_name,declared_type,is_required."""
    schema_df = spark.read.csv(
        path, _COLUMN_FIELDS, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return get_declared_schema(schema_df.withColumn("folder", F.lit(path)), path)


def get_declared_schema(schemas_df: DataFrame, folder: str) -> DeclaredSchema:
    """Return a folder's declared columns in order.

    The driver needs them to build query expressions, so only this folder's rows are collected.
    """
    folder_schema_df = schemas_df.where(F.col("folder") == folder)
    rows = folder_schema_df.select(
        "column_no", "source_name", "declared_type", "is_required"
    ).collect()
    if not rows:
        raise ValueError(f"{folder} declares no column")
    return [DeclaredColumn(*row) for row in sorted(rows)]
