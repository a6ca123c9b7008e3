"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.names import column
from quayside.functions.totals import serialize_row

PARSE_TASKS = "spark.quayside.parseTasks"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def except_all_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute ``left.exceptAll(right)`` by column name. Supports map columns, which Spark cannot compare."""
    row = F.struct(*map(column, left.columns)).alias("row")
    row_key = serialize_row(left.columns).alias("text")
    combined = left.select(row_key, row, F.lit(1).alias("copies")).union(
        right.select(row_key, F.lit(None), F.lit(-1))
    )
    diff = combined.groupBy("text").agg(
        F.array_repeat(F.first("row", ignorenulls=True), F.sum("copies").cast("int"))
    )
    return diff.select(F.inline(diff[1]))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into the number of partitions set by ``PARSE_TASKS``; a no-op by default.

    Text compresses about 10x in Parquet and is expensive to parse, so a file read by a single task can
    be slow to process. Use the setting for inputs with fewer files than cores. It adds a shuffle.
    """
    num_partitions = int(df.sparkSession.conf.get(PARSE_TASKS, "0"))
    return df.repartition(num_partitions, *keys) if num_partitions else df
