"""Validate delivered files against their folder's schema file without loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv_text import field_at
from quayside.functions.typed_text import CHECKED_TYPES, PLAIN_FORMATS
from quayside.operators.joins import salted_join
from quayside.sources.delimited import data_lines, lower_case_header


def audit_headers(files: DataFrame, schema_files: DataFrame) -> DataFrame:
    """Compare each file's header with the declared columns, ignoring case. Skip folders with no schema."""
    actual = F.col("found")
    expected = F.col("expected")
    expected_headers = _group_schemas_by_folder(schema_files).select(
        "folder",
        F.transform("declared", lambda column: F.lower(column["source_name"])).alias(
            "expected"
        ),
    )
    header = F.coalesce(lower_case_header(), F.array()).alias("found")
    headers = salted_join(
        files.select("folder", "file_path", header),
        expected_headers,
        ["folder"],
        sample_from=files,
    )
    status = (
        F.when(F.size(actual) == 0, "empty")
        .when(actual == expected, "match")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("differs")
    )
    return headers.select(
        "file_path",
        status.alias("verdict"),
        F.size(actual).alias("name_count"),
        _to_sorted_csv(F.array_except(expected, actual)).alias("missing_names"),
        _to_sorted_csv(F.array_except(actual, expected)).alias("extra_names"),
    )


def score_columns(files: DataFrame, schema_files: DataFrame) -> DataFrame:
    """Count the rows, empty fields and type mismatches for each declared column.

    The schema rules are joined in as data, so a single scan covers any number of folders.
    """
    with_schema = salted_join(
        files.select("folder", "file_text"),
        _group_schemas_by_folder(schema_files),
        ["folder"],
    )
    cells = data_lines(with_schema).select("folder", "fields", F.inline("declared"))
    cells = cells.withColumn("text", field_at(F.col("fields"), F.col("column_no")))

    text = F.col("text")
    declared_type = F.col("declared_type")
    is_invalid = F.coalesce(
        *(
            F.when(declared_type == t, PLAIN_FORMATS.misfits(text, t))
            for t in CHECKED_TYPES
        )
    )
    counts = cells.groupBy("folder", "column_no").agg(
        F.count("*").alias("row_count"),
        F.count_if(text.isNull()).alias("null_count"),
        F.count_if(is_invalid).alias("bad_count"),
    )
    passed = (F.col("bad_count") == 0) & (
        ~F.col("is_required") | (F.col("null_count") == 0)
    )
    rules = schema_files.select("folder", "column_no", "source_name", "is_required")
    column_stats = rules.join(counts, ["folder", "column_no"], "left").fillna(0)
    return column_stats.withColumn("passed", passed).drop("is_required")


def _group_schemas_by_folder(schema_files: DataFrame) -> DataFrame:
    """Return one row per ``folder``, with its ordered column definitions in the ``declared`` array."""
    column_def = F.struct("column_no", "source_name", "declared_type")
    return schema_files.groupBy("folder").agg(
        F.sort_array(F.collect_list(column_def)).alias("declared")
    )


def _to_sorted_csv(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
