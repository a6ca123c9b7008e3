"""Exact column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import quoted
from quayside.operators.frames import create_literal_df, union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct counts, min, max and maximum string length.

    The table is scanned once and unpivoted into one value field per data type, which preserves each
    type's sort order. Map-side aggregation means each task shuffles a column's distinct values once,
    partitioned by value. All statistics are derived from the resulting value counts.
    """
    fields = {
        dtype: f"value{i}"
        for i, dtype in enumerate(dict.fromkeys(dtype for _, dtype in df.dtypes))
    }
    stack_args = (
        ", ".join(
            [
                str(position),
                *(quoted(name) if dtype == col_dtype else "NULL" for dtype in fields),
            ]
        )
        for position, (name, col_dtype) in enumerate(df.dtypes)
    )
    stacked = df.selectExpr(f"stack({len(df.columns)}, {', '.join(stack_args)})").toDF(
        "place", *fields.values()
    )
    # Add a zero-count null per column so that every column is profiled even if the table is empty.
    placeholders = (
        {"place": position, "count": 0} for position in range(len(df.columns))
    )
    value_counts = union_by_name(
        [
            stacked.groupBy(*stacked.columns).count(),
            create_literal_df(df.sparkSession, placeholders, "place int, count bigint"),
        ]
    )

    is_null = F.expr(" AND ".join(f"{field} IS NULL" for field in fields.values()))
    max_length = (
        F.max(F.length(fields["string"]))
        if "string" in fields
        else F.lit(None).cast("int")
    )
    stats = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.coalesce(
            *(_format_as_string(F.min(field), dtype) for dtype, field in fields.items())
        ).alias("min_value"),
        F.coalesce(
            *(_format_as_string(F.max(field), dtype) for dtype, field in fields.items())
        ).alias("max_value"),
        max_length.alias("max_length"),
    )
    return stats.select(
        F.get(F.lit(df.columns), "place").alias("source_name"), *stats.columns[1:]
    )


def _format_as_string(value: Column, dtype: str) -> Column:
    text = value.cast("string")
    return F.substring_index(text, ".", 1) if dtype.startswith("timestamp") else text
