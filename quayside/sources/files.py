"""Read files that upstream tools write to the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import create_literal_df
from quayside.sources.delimited import Files, to_path_list, read_delimited
from quayside.workspace import get_modification_time_ms

FILE_TYPES = ("parquet", "csv")


def validate_file_type(file_type: str) -> None:
    if file_type not in FILE_TYPES:
        raise ValueError(
            f"Unsupported file_type {file_type!r}; use one of {FILE_TYPES}"
        )


def read_landing_files(
    spark: SparkSession,
    files: Files,
    file_type: str = "parquet",
    *,
    merge_schema: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read Parquet files with their own schema, or CSV files as strings named by ``columns`` or the header.

    The Parquet schema comes from a single footer unless ``merge_schema`` is set, which reads all footers.
    """
    validate_file_type(file_type)
    if file_type == "csv":
        return read_delimited(spark, files, columns=columns)
    if isinstance(files, DataFrame):
        raise ValueError("Only CSV files can be packed into a table")
    return spark.read.option("mergeSchema", merge_schema).parquet(*to_path_list(files))


def read_whole_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a directory as packed files. Spark lists zero-byte files but does not read them, so they are added back."""
    text_df = spark.read.text(to_path_list(path), wholetext=True)
    listed_df = create_literal_df(
        spark, ({"path": uri} for uri in text_df.inputFiles()), "path string"
    )
    nonempty_df = spark.read.load(to_path_list(path), "binaryFile").select(
        _normalize_uri(F.col("_metadata.file_path"))
    )
    empty_files = (
        listed_df.select(_normalize_uri(F.col("path")))
        .subtract(nonempty_df)
        .toLocalIterator()
    )
    mtimes = (
        {"path": uri, "millis": get_modification_time_ms(spark, unquote(uri))}
        for [uri] in empty_files
    )
    file_cols = _packed_file_columns(
        F.col("path"), F.timestamp_millis("millis"), F.lit("")
    )
    return to_packed_files(text_df).union(
        create_literal_df(spark, mtimes, "path string, millis long").select(file_cols)
    )


def to_packed_files(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``wholetext`` read to file_path, folder, modified_at and file_text."""
    metadata = F.col("_metadata")
    return text_df.select(
        _packed_file_columns(
            metadata["file_path"], metadata["file_modification_time"], F.col("value")
        )
    )


def _packed_file_columns(
    path: Column, modified_at: Column, text: Column
) -> list[Column]:
    return [
        _normalize_uri(path).alias("file_path"),
        F.split_part(path, F.lit("/"), F.lit(-2)).alias("folder"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("modified_at"),
        text.alias("file_text"),
    ]


def _normalize_uri(path: Column) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for URIs without a host."""
    return F.regexp_replace(path, r"\A(\w+):///", "$1:/")
