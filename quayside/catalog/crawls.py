"""Analyze source schema crawls for migration planning. The input has one row per column per crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import snake_case_column
from quayside.operators.joins import salted_join
from quayside.operators.ordered import next_row, previous_row, scan_groups
from quayside.operators.set_similarity import similar_sets

_CRAWL_KEYS = ["dataset", "crawled_at"]


def get_latest_column_names(columns: DataFrame) -> DataFrame:
    """Return ``dataset``, ``column_no`` and ``source_name`` for the named columns in each dataset's latest crawl."""
    latest_crawls = columns.groupBy("dataset").agg(
        F.max("crawled_at").alias("crawled_at")
    )
    named_columns = columns.select(*_CRAWL_KEYS, "column_no", "source_name").dropna(
        subset="source_name"
    )
    return salted_join(named_columns, latest_crawls, _CRAWL_KEYS, "semi").drop(
        "crawled_at"
    )


def build_name_mapping(columns: DataFrame) -> DataFrame:
    """Map every crawled column name to its snake_case name and count the datasets it has appeared in."""
    source_name = F.col("source_name")
    grouped_by_name = columns.where(source_name.isNotNull()).groupBy(source_name)
    return (
        grouped_by_name.agg(F.count_distinct("dataset").alias("dataset_count"))
        .withColumn("column_name", snake_case_column(source_name))
        .select(
            source_name,
            "column_name",
            (source_name != F.col("column_name")).alias("is_changed"),
            "dataset_count",
        )
    )


def find_name_collisions(columns: DataFrame) -> DataFrame:
    """Find current column names that collide within a dataset after normalization, which blocks its load."""
    sorted_columns = F.sort_array(F.collect_list(F.struct("column_no", "source_name")))
    return (
        get_latest_column_names(columns)
        .groupBy(
            "dataset", snake_case_column(F.col("source_name")).alias("column_name")
        )
        .agg(
            F.count("*").alias("column_count"),
            F.min("column_no").alias("first_column_no"),
            F.array_join(sorted_columns["source_name"], "|").alias("source_names"),
        )
        .where(F.col("column_count") > 1)
    )


def detect_schema_drift(columns: DataFrame) -> DataFrame:
    """Detect columns that were added, dropped, retyped or moved between consecutive crawls.

    Each column is emitted as the new side of its own crawl and the old side of the next, so a single
    aggregation pairs them up. If a crawl has duplicate column names, the first occurrence is used.
    """
    crawls = scan_groups(
        columns.select(*_CRAWL_KEYS),
        ["dataset"],
        ["crawled_at"],
        distinct=True,
        earlier=previous_row("crawled_at"),
        later=next_row("crawled_at"),
    )
    named_columns = columns.select(
        *_CRAWL_KEYS, "source_name", "column_no", "source_type"
    ).dropna(subset="source_name")
    comparison_times = F.array(
        "later.crawled_at", F.when(F.col("earlier").isNotNull(), F.col("crawled_at"))
    )
    sides = salted_join(named_columns, crawls, _CRAWL_KEYS).select(
        "dataset",
        "source_name",
        F.struct("column_no", "source_type").alias("column"),
        F.posexplode(comparison_times).alias("side", "crawled_at"),
    )
    pairs = (
        sides.dropna(subset="crawled_at")
        .groupBy(*_CRAWL_KEYS, "source_name")
        .agg(
            *(
                F.min(F.when(F.col("side") == i, F.col("column"))).alias(side)
                for i, side in enumerate(("old", "new"))
            )
        )
    )
    old, new = F.col("old"), F.col("new")
    drift = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(~old["source_type"].eqNullSafe(new["source_type"]), "retyped")
        .when(old["column_no"] != new["column_no"], "moved")
    )
    return pairs.where(drift.isNotNull()).select(
        *_CRAWL_KEYS,
        "source_name",
        drift.alias("drift"),
        old["source_type"].alias("old_type"),
        new["source_type"].alias("new_type"),
        old["column_no"].alias("old_column_no"),
        new["column_no"].alias("new_column_no"),
    )


def find_similar_datasets(columns: DataFrame, min_percent: int = 70) -> DataFrame:
    """Find pairs of datasets with similar sets of current column names, ignoring naming style."""
    normalized_name = F.regexp_replace(F.lower("source_name"), "[^a-z0-9]+", "")
    items = get_latest_column_names(columns).select(
        F.col("dataset").alias("set_id"), normalized_name.alias("item")
    )
    return similar_sets(items.where(F.col("item") != ""), min_percent).select(
        F.col("set_a").alias("dataset_a"),
        F.col("set_b").alias("dataset_b"),
        F.col("shared").cast("int").alias("shared_names"),
        "similarity",
    )
