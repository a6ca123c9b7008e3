"""Completeness checks and schema discovery for paginated CRM pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import json_text
from quayside.functions.binding import with_computed_once


def check_pull_completeness(pages: DataFrame) -> DataFrame:
    """Return one row per pull, with ``is_complete`` true if no page is missing and the record count matches.

    A page is valid if it is well-formed JSON with an integer ``totalSize``, the expected record count. If a page
    was fetched more than once, the latest valid fetch is used, so a retry replaces a malformed response.
    """
    body = F.col("body")
    total_size = F.col("page.totalSize")
    other_fields_ddl = "done: boolean, records: array<string>"
    # Nearly all pages parse in one pass. Otherwise, parse totalSize separately so that
    # a type mismatch in another field does not null it out.
    strict_page = json_text.parse_json_strict(
        body, f"struct<{other_fields_ddl}, totalSize: double>"
    )
    fallback_size = json_text.parse_json_strict(body, "struct<totalSize: double>")[
        "totalSize"
    ]
    fallback_page = F.from_json(body, f"struct<{other_fields_ddl}>").withField(
        "totalSize", fallback_size
    )
    parsed = with_computed_once(pages, page=F.coalesce(strict_page, fallback_page))
    summary = F.struct(
        "page_id",
        total_size.try_cast("bigint").alias("total_size"),
        "page.done",
        F.coalesce(F.array_size("page.records"), F.lit(0)).alias("records"),
    )
    valid_page = F.col("kept")
    deduplicated_pages = (
        parsed.select(
            "pull_id",
            "page_no",
            F.when(total_size == F.rint(total_size), summary).alias("usable"),
        )
        .groupBy("pull_id", "page_no")
        .agg(F.count("*").alias("fetches"), F.max("usable").alias("kept"))
    )
    valid_page_no = F.when(valid_page.isNotNull(), F.col("page_no"))
    last_page = F.max_by(valid_page, valid_page_no)
    record_count = F.coalesce(F.sum("kept.records"), F.lit(0))
    has_no_gap = (F.min(valid_page_no) == 1) & (
        F.max(valid_page_no) == F.count(valid_page)
    )
    is_complete = (
        has_no_gap & last_page["done"] & (record_count == last_page["total_size"])
    )
    return deduplicated_pages.groupBy("pull_id").agg(
        F.sum("fetches").alias("fetched_pages"),
        F.count(valid_page).alias("kept_pages"),
        record_count.alias("record_count"),
        last_page["total_size"].alias("total_size"),
        is_complete.eqNullSafe(True).alias("is_complete"),
    )


def discover_fields(pages: DataFrame) -> DataFrame:
    """Return the inferred type, occurrence and null counts, and first-seen time of each object's top-level fields."""
    value_type = F.col("kind")

    def all_types_in(*type_names: str) -> Column:
        return F.bool_and(value_type.isin(*type_names))

    data_type = (
        F.when(all_types_in("boolean"), "boolean")
        .when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("struct"), "struct")
        .when(all_types_in("array"), "array")
        .otherwise("string")
    )
    return (
        _explode_marked_values(pages)
        .groupBy(
            "object_name",
            "key",
            json_text.infer_marked_type(F.col("value")).alias("kind"),
        )
        .agg(F.count("*").alias("values"), F.min("fetched_at").alias("fetched_at"))
        .groupBy(
            "object_name", json_text.unmark_string(F.col("key")).alias("field_name")
        )
        .agg(
            data_type.alias("data_type"),
            F.sum("values").alias("present_count"),
            F.sum(F.when(value_type.isNull(), F.col("values")).otherwise(0)).alias(
                "null_count"
            ),
            F.min("fetched_at").alias("first_seen_at"),
        )
    )


def unpivot_string_fields(pages: DataFrame) -> DataFrame:
    """Unpivot each record's top-level string fields into ``dataset``, ``column_name`` and ``value``."""
    string_values = _explode_marked_values(pages).where(
        F.col("value").startswith(json_text.STRING_MARK)
    )
    return string_values.select(
        F.concat(F.lit("crm:"), "object_name").alias("dataset"),
        json_text.unmark_string(F.col("key")).alias("column_name"),
        json_text.unmark_string(F.col("value")).alias("value"),
    )


def _explode_marked_values(pages: DataFrame) -> DataFrame:
    """Explode records into one row per top-level ``key`` and ``value``, with a marker prefix identifying strings."""
    marked_pages = with_computed_once(
        pages, marked=json_text.mark_strings(F.col("body"))
    )
    records = json_text.member_records(
        F.col("marked"), f"{json_text.STRING_MARK}records", "map<string, string>"
    )
    page_cols = "object_name", "fetched_at"
    return marked_pages.select(*page_cols, F.explode(records).alias("record")).select(
        *page_cols, F.explode("record")
    )
