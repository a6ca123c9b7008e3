"""Read CSV files with a header, either from a directory or packed into a DataFrame.

A *packed* folder is a DataFrame with one row per file and its content in ``file_text``. Landing
zones store millions of small files this way, and ``read_whole_files`` converts any directory to
this format. Both forms use the same parsing rules: byte order marks and blank lines are skipped,
embedded quotes are escaped by doubling, whitespace is preserved, and empty or missing fields are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions import csv_text
from quayside.functions.binding import with_computed_once

# One or more paths (directory, file or glob), or a DataFrame of packed files.
Files = str | Sequence[str] | DataFrame


def read_delimited(
    spark: SparkSession,
    files: Files,
    delimiter: str = ",",
    *,
    columns: Sequence[str] | None = None,
    multiline: bool = False,
    keep: Sequence[str] = (),
    **reader_options: str | bool,
) -> DataFrame:
    """Read one row per data line, with all columns as strings. Fields map by position; extras are dropped.

    ``columns`` names the fields and defaults to the header of one file. ``reader_options`` are passed
    to Spark's reader (e.g. ``enforceSchema=False`` to fail on a header mismatch) and are not supported
    for packed files. ``multiline`` allows quoted fields to span lines. Each file is then read whole,
    because Spark's reader misparses mixed LF and CRLF line endings; set ``lineSep`` to stream files
    too large for that. ``keep`` lists columns of packed files to prepend to the output.
    """
    if multiline and not reader_options and not isinstance(files, DataFrame):
        files = spark.read.text(to_path_list(files), wholetext=True).select(
            F.col("value").alias("file_text")
        )
    if isinstance(files, DataFrame):
        if reader_options:
            raise ValueError(
                f"Packed files take no reader options: {sorted(reader_options)}"
            )
        column_names = columns or _most_common_header(files, delimiter)
        lines_df = data_lines(files.select(*keep, "file_text"), delimiter, multiline)
        return lines_df.select(*keep, *fields_by_position(column_names))

    default_options = {
        "header": True,
        "delimiter": delimiter,
        "multiLine": multiline,
        "escape": '"',
    }
    reader = spark.read.options(**{**default_options, **reader_options})
    if columns:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in columns])
        )
    return reader.csv(to_path_list(files))


def to_path_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def data_lines(
    files_df: DataFrame, delimiter: str = ",", multiline: bool = False
) -> DataFrame:
    """Explode packed files into one row per data line.

    Each row has the input columns except ``file_text``, plus ``line_no`` (1-based, counting header
    and blank lines), ``raw_line`` and the ``fields`` array.
    """
    passthrough_cols = [name for name in files_df.columns if name != "file_text"]
    file_text = F.col("file_text")
    raw_line = F.col("raw_line")
    lines_df = (
        files_df.withColumn("file_text", csv_text.strip_bom(file_text))
        .withColumn(
            "_header_at", csv_text.count_leading_blank_records(file_text, multiline)
        )
        .select(
            *passthrough_cols,
            "_header_at",
            F.posexplode(csv_text.split_records(file_text, multiline)),
        )
        .withColumnsRenamed({"pos": "_at", "col": "raw_line"})
        .where((F.col("_at") > F.col("_header_at")) & ~csv_text.is_blank(raw_line))
        .select(*passthrough_cols, (F.col("_at") + 1).alias("line_no"), raw_line)
    )
    return with_computed_once(
        lines_df, fields=csv_text.split_fields(raw_line, delimiter)
    )


def fields_by_position(column_names: Sequence[str]) -> list[Column]:
    """Return the leading fields of a ``data_lines`` row as columns aliased to ``column_names``."""
    return [
        csv_text.field_at(F.col("fields"), i).alias(name)
        for i, name in enumerate(column_names, start=1)
    ]


def parse_lines_by_header(
    files_df: DataFrame, column_names: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Return ``data_lines`` with the named columns, matched case-insensitively against each file's header.

    Duplicate header names resolve to the first occurrence, and missing columns are null. Positions
    are computed once per file and carried on each line to avoid a join.
    """
    indexed_df = files_df.withColumn("_header", lower_case_header(delimiter)).select(
        *files_df.columns,
        F.array(
            *(
                F.array_position("_header", name.lower()).cast("int")
                for name in column_names
            )
        ).alias("_places"),
    )
    positions = F.col("_places")
    fields = F.col("fields")
    columns_by_name = {
        name: csv_text.field_at(fields, positions[i])
        for i, name in enumerate(column_names)
    }
    return (
        data_lines(indexed_df, delimiter)
        .withColumns(columns_by_name)
        .drop("_places", "fields")
    )


def lower_case_header(delimiter: str = ",") -> Column:
    """Return a packed file's lowercased header names, or null if it has no header."""
    return csv_text.split_fields(F.lower(_header_line()), delimiter)


def _header_line() -> Column:
    return csv_text.header_line(csv_text.strip_bom(F.col("file_text")))


def _most_common_header(files_df: DataFrame, delimiter: str) -> list[str]:
    """Return the most common header, so schema drift in one file cannot rename a whole folder's columns."""
    header_row = (
        files_df.groupBy(_header_line().alias("header"))
        .count()
        .dropna()
        .orderBy(F.desc("count"), "header")
        .select(csv_text.split_fields(F.col("header"), delimiter))
        .first()
    )
    if header_row is None:
        raise ValueError("No file has a header; pass the column names")
    return header_row[0]
