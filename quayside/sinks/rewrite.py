"""Overwrite a table with rows derived from it, without losing data if the job is interrupted.

A Parquet overwrite deletes the old files before the new ones are in place. The new rows are
therefore staged in shared storage first, and a table property records their path until they are
published. After an interruption, ``resume_pending_rewrite`` republishes them. Snapshot-based formats
commit atomically and skip staging. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import dropwhile, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import column, quoted, string_literal
from quayside.operators.joins import salted_join
from quayside.sinks.modes import validate_overwrite_scope
from quayside.workspace import stage

_log = logging.getLogger(__name__)

# Up to this many partitions are selected with a filter, which allows partition pruning. Above it, a join is used.
MAX_LISTED_PARTITIONS = 10_000
_SNAPSHOT_FORMATS = ("iceberg", "delta")
_PENDING_PATH = "quayside.pending.path"
_PENDING_SCOPE = "quayside.pending.scope"


@dataclass(frozen=True)
class TableLayout:
    table_format: str
    partition_cols: list[str]

    @property
    def has_snapshots(self) -> bool:
        return self.table_format in _SNAPSHOT_FORMATS


def get_table_layout(spark: SparkSession, table: str) -> TableLayout:
    """Return the table's format and partition columns from the catalog."""
    metadata = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    partition_info = dropwhile(
        lambda name: name != "# Partition Information",
        (row.col_name for row in metadata),
    )
    return TableLayout(
        table_format=next(
            row.data_type for row in reversed(metadata) if row.col_name == "Provider"
        ).lower(),
        partition_cols=[
            name for name in takewhile(bool, partition_info) if not name.startswith("#")
        ],
    )


def read_affected_partitions(df: DataFrame, table: str) -> DataFrame:
    """Read all rows of the table partitions that occur in ``df``, pruning the others where possible."""
    spark = df.sparkSession
    table_df = spark.table(table)
    partition_cols = get_table_layout(spark, table).partition_cols
    if not partition_cols:
        return table_df
    partition_hash = F.xxhash64(*_cast_to_strings(partition_cols))
    partitions_df = df.select(
        partition_hash.alias("_partition"), *_cast_to_strings(partition_cols)
    ).distinct()
    partitions = partitions_df.coalesce(1).take(MAX_LISTED_PARTITIONS + 1)
    if len(partitions) > MAX_LISTED_PARTITIONS:
        hashed_df = table_df.withColumn("_partition", partition_hash)
        return salted_join(
            hashed_df, partitions_df.select("_partition"), ["_partition"], "semi"
        ).drop("_partition")
    # The IN filters can be pushed down to the catalog or table format; the hash then selects the exact combinations.
    for name in partition_cols if partitions else ():
        sql_type, values = table_df.schema[name].dataType.simpleString(), {
            row[name] for row in partitions
        }
        literals = ", ".join(
            f"CAST({_to_sql_literal(value)} AS {sql_type})" for value in values
        )
        table_df = table_df.where(
            f"{quoted(name)} IN ({literals}) OR {quoted(name)} IS NULL AND {None in values}"
        )
    return table_df.where(partition_hash.isin([row[0] for row in partitions]))


def delete_rows(
    spark: SparkSession, table: str, mark: Callable[[DataFrame, str], DataFrame]
) -> None:
    """Delete rows by rewriting only the affected partitions. Retry the call if it is interrupted.

    ``mark(rows, name)`` must add a column ``name`` that is true for the rows to delete.
    """

    def filter_by_flag(rows: DataFrame, to_delete: bool) -> DataFrame:
        return (
            mark(rows, "_is_doomed")
            .where(F.col("_is_doomed").eqNullSafe(True) == to_delete)
            .drop("_is_doomed")
        )

    resume_pending_rewrite(spark, table)
    spark.catalog.refreshTable(table)
    layout = get_table_layout(spark, table)
    to_delete_df = filter_by_flag(spark.table(table), True)
    if to_delete_df.isEmpty():
        return
    retained_df = filter_by_flag(read_affected_partitions(to_delete_df, table), False)
    rewrite_table(retained_df, table, "dynamic" if layout.partition_cols else "static")
    if layout.partition_cols:
        # A dynamic overwrite skips partitions with no retained rows, so drop those explicitly.
        stale_partitions_df = (
            filter_by_flag(spark.table(table), True)
            .select(*_cast_to_strings(layout.partition_cols))
            .distinct()
        )
        for values in stale_partitions_df.toLocalIterator():
            _drop_partition(spark, table, layout, values)


def rewrite_table(rows: DataFrame, table: str, scope: str = "static") -> None:
    """Overwrite the whole table (static) or only the matching partitions (dynamic) with ``rows``.

    Call ``resume_pending_rewrite`` before reading the table to compute ``rows``.
    """
    spark = rows.sparkSession
    scope = validate_overwrite_scope(scope)
    if get_table_layout(spark, table).has_snapshots:
        replace_rows(rows, table, scope)
        return
    staged = stage(rows)
    staged.outlive_scope()
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES "
        f"('{_PENDING_PATH}' = {string_literal(staged.path)}, '{_PENDING_SCOPE}' = '{scope}')"
    )
    _publish_rewrite(staged.rows, table, scope)
    staged.discard()


def resume_pending_rewrite(spark: SparkSession, table: str) -> None:
    """Complete a rewrite that was interrupted while publishing, if there is one."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    if path := properties.get(_PENDING_PATH):
        _publish_rewrite(spark.read.parquet(path), table, properties[_PENDING_SCOPE])
        _log.warning(
            "Finished an interrupted rewrite of %s; %s is no longer needed", table, path
        )


def replace_rows(rows: DataFrame, table: str, scope: str) -> None:
    """Overwrite the table with rows from another source, matching columns by name and keeping its definition."""
    spark = rows.sparkSession
    scope = validate_overwrite_scope(scope)
    rows = rows.select(*map(column, spark.table(table).columns))
    if not get_table_layout(spark, table).has_snapshots:
        option = f"'partitionOverwriteMode' = '{scope}'"
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} WITH ({option}) SELECT * FROM {{rows}}",
            rows=rows,
        )
    elif scope == "dynamic":
        rows.writeTo(table).overwritePartitions()
    else:
        rows.writeTo(table).overwrite(F.lit(True))


def _drop_partition(
    spark: SparkSession, table: str, layout: TableLayout, values: Sequence[str | None]
) -> None:
    partition_spec = list(
        zip(
            map(quoted, layout.partition_cols),
            map(_to_sql_literal, values),
            strict=True,
        )
    )
    if layout.has_snapshots:
        spark.sql(
            f"DELETE FROM {table} WHERE {' AND '.join(map(' <=> '.join, partition_spec))}"
        )
    else:
        spark.sql(
            f"ALTER TABLE {table} DROP PARTITION ({', '.join(map(' = '.join, partition_spec))})"
        )


def _to_sql_literal(value: str | None) -> str:
    return "NULL" if value is None else string_literal(value)


def _cast_to_strings(column_names: Sequence[str]) -> list[Column]:
    return [column(name).cast("string") for name in column_names]


def _publish_rewrite(rows: DataFrame, table: str, scope: str) -> None:
    replace_rows(rows, table, scope)
    rows.sparkSession.sql(
        f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{_PENDING_PATH}', '{_PENDING_SCOPE}')"
    )
