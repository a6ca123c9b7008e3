"""Column expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def row_key() -> dict[str, Column]:
    """Return a composite key for joining results back to their text, even if ``doc_id`` is null or duplicated."""
    return {
        "row_id": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")),
        "version": F.hash("text"),
    }


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)
