"""Process personal data erasure requests against ingested tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join
from quayside.session import run_concurrently
from quayside.sinks.rewrite import (
    delete_rows,
    resume_pending_rewrite,
    rewrite_table,
    get_table_layout,
    read_affected_partitions,
)
from quayside.sinks.tables import read_table, table_exists, write_table


@dataclass(frozen=True)
class DependentTable:
    """A table whose matching rows are retained, with the key and ``scrubbed`` columns set to null.

    ``label`` is the name of its row count column in the audit table.
    """

    table: str
    label: str
    scrubbed: Sequence[str] = ()


def erase(
    spark: SparkSession,
    table: str,
    key: str,
    is_requested: Column,
    dependents: Sequence[DependentTable],
    audit_table: str,
) -> None:
    """Delete the requested rows from ``table``, scrub dependent tables and append one audit row per key.

    The affected partitions are overwritten, so no Parquet file with erased values remains; snapshot-based
    formats also need their old snapshots expired. The audit table stores only the key, the number of rows
    scrubbed per dependent table, ``started_at``, and the ``rows_left`` after erasure.

    Requests and their counts are checkpointed to ``<audit_table>_pending`` before any data changes. After an
    interruption, the next call completes them first, so the audit matches that of an uninterrupted run.
    """
    tables = [*(dependent.table for dependent in dependents), table]
    pending_table = f"{audit_table}_pending"
    for name in tables:
        resume_pending_rewrite(spark, name)

    def with_row_count(
        keys: DataFrame, count_col: str, table_names: Sequence[str]
    ) -> DataFrame:
        key_occurrences = union_by_name(
            read_table(spark, name).select(key) for name in table_names
        )
        return keys.join(
            key_occurrences.groupBy(key).agg(F.count("*").alias(count_col)), key, "left"
        ).fillna({count_col: 0})

    def process_pending_requests() -> None:
        requests = read_table(spark, pending_table)
        keys = requests.select(key)
        if not keys.isEmpty():
            scrub_tasks = (
                partial(_scrub_dependent_table, dependent, keys)
                for dependent in dependents
            )
            run_concurrently(
                spark,
                *scrub_tasks,
                partial(delete_rows, spark, table, partial(_flag_matching_rows, keys)),
            )
        if table_exists(spark, audit_table):
            requests = requests.join(
                read_table(spark, audit_table), [key, "started_at"], "anti"
            )
        write_table(
            with_row_count(requests, "rows_left", tables), audit_table, "append"
        )
        spark.sql(f"DROP TABLE {pending_table}")

    if table_exists(spark, pending_table):
        process_pending_requests()
    new_requests = (
        read_table(spark, table).where(is_requested).select(key).dropna().distinct()
    )
    for dependent in dependents:
        new_requests = with_row_count(new_requests, dependent.label, [dependent.table])
    write_table(
        new_requests.withColumn("started_at", F.current_timestamp()),
        pending_table,
        "overwrite",
    )
    process_pending_requests()


def _scrub_dependent_table(dependent: DependentTable, keys: DataFrame) -> None:
    """Set the key and scrubbed columns to null in rows matching ``keys``.

    Only the affected partitions are rewritten, unless scrubbing would move rows between partitions.
    """
    spark = keys.sparkSession
    scrub_cols = [*keys.columns, *dependent.scrubbed]
    rows = read_table(spark, dependent.table)
    overwrite_mode = "static"
    partition_cols = {
        name.lower() for name in get_table_layout(spark, dependent.table).partition_cols
    }
    if partition_cols and partition_cols.isdisjoint(map(str.lower, scrub_cols)):
        rows = read_affected_partitions(
            salted_join(rows, keys, keys.columns, "semi"), dependent.table
        )
        overwrite_mode = "dynamic"
    scrub_exprs = {
        name: F.when(F.isnull("_is_erased"), F.col(name)) for name in scrub_cols
    }
    rewrite_table(
        _flag_matching_rows(keys, rows, "_is_erased")
        .withColumns(scrub_exprs)
        .drop("_is_erased"),
        dependent.table,
        overwrite_mode,
    )


def _flag_matching_rows(keys: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    return salted_join(rows, keys.withColumn(name, F.lit(True)), keys.columns, "left")
