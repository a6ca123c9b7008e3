"""Catalog table sink. Uses Iceberg if the catalog supports it, and Parquet otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.names import column, quoted
from quayside.sinks.modes import WriteRejectedError, validate_write_mode
from quayside.sinks.rewrite import TableLayout, resume_pending_rewrite, get_table_layout
from quayside.sinks.schemas import merge_schemas, conform_to_schema, with_new_columns


def qualified_name(catalog: str | None, table: str) -> str:
    return f"{catalog}.{table}" if catalog else table


def default_format(spark: SparkSession, table: str) -> str:
    """Return ``iceberg`` if the table is in an Iceberg catalog, otherwise ``parquet``."""
    named_catalog_impl = (
        spark.conf.get(f"spark.sql.catalog.{table.partition('.')[0]}", None)
        if "." in table
        else None
    )
    catalog_impl = named_catalog_impl or spark.conf.get(
        f"spark.sql.catalog.{spark.catalog.currentCatalog()}", None
    )
    return "iceberg" if "iceberg" in (catalog_impl or "").lower() else "parquet"


def write_table(
    rows: DataFrame,
    table: str,
    mode: str = "overwrite",
    table_format: str | None = None,
    partition_cols: Sequence[str] | None = None,
    add_new_columns: bool = False,
    evolve: bool = False,
) -> None:
    """Write ``rows`` to a table, creating it if it does not exist.

    ``overwrite`` replaces both data and schema, and leaves the existing table intact if the write fails.
    ``append`` matches columns and nested fields by name, and rejects a batch if a cast would change a value.
    It also rejects batches with missing fields, or with extra columns unless ``add_new_columns`` is set.

    ``evolve`` enables schema evolution: missing fields are filled with null, new ones are added at any
    depth, and types are widened. Widening a type or adding a nested field rewrites the existing rows.
    """
    spark = rows.sparkSession
    mode = validate_write_mode(mode)
    exists = table_exists(spark, table)
    if mode == "overwrite":
        _replace(
            rows,
            table,
            TableLayout(
                table_format or default_format(spark, table), list(partition_cols or ())
            ),
        )
    elif not exists:
        create_table(spark, table, rows.schema, table_format, partition_cols)
        _insert_by_name(rows, table)
    elif mode == "append":
        resume_pending_rewrite(spark, table)
        _append(rows, table, add_new_columns, evolve)
    elif mode != "ignore":
        raise WriteRejectedError(f"Table {table} already exists")


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table exists, restoring it if an interrupted overwrite left only its backup."""
    if spark.catalog.tableExists(table):
        return True
    if has_backup := spark.catalog.tableExists(_sibling_table_name(table, "replaced")):
        _rename(spark, _sibling_table_name(table, "replaced"), table)
    return has_backup


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    table_format: str | None = None,
    partition_cols: Sequence[str] | None = None,
) -> None:
    """Create an empty table if it does not exist.

    Creating the table before inserting ensures that an interrupted write never leaves files without
    a table, which would make a retry fail because the location already exists.
    """
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))})"
        if partition_cols
        else ""
    )
    provider = table_format or default_format(spark, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_column_ddl(schema)}) USING {provider} {partition_clause}"
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read the table, so that writes from other sessions are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_table(rows: DataFrame, table: str) -> DataFrame:
    """Overwrite a derived table with ``rows`` and read it back."""
    write_table(rows, table, "overwrite")
    return rows.sparkSession.table(table)


@dataclass(frozen=True)
class Table:
    """A catalog table used as a load target."""

    kind: ClassVar[str] = "table"

    name: str
    table_format: str | None = None
    partition_cols: Sequence[str] = ()
    add_new_columns: bool = False
    evolve: bool = False

    def write(self, rows: DataFrame, mode: str) -> None:
        write_table(
            rows,
            self.name,
            mode,
            self.table_format,
            self.partition_cols,
            self.add_new_columns,
            self.evolve,
        )

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the table. ``schema`` is ignored because the catalog provides it."""
        return read_table(spark, self.name)

    def exists(self, spark: SparkSession) -> bool:
        return table_exists(spark, self.name)


def _append(rows: DataFrame, table: str, add_new_columns: bool, evolve: bool) -> None:
    spark = rows.sparkSession
    existing_df = read_table(spark, table) if evolve else spark.table(table)
    schema = old_schema = existing_df.schema
    if evolve:
        schema = merge_schemas(existing_df, rows)
    elif add_new_columns:
        schema = with_new_columns(old_schema, rows.schema)
    rows = conform_to_schema(rows, schema, table, allow_missing=evolve)

    if schema[: len(old_schema)].simpleString() != old_schema.simpleString():
        _replace(
            conform_to_schema(existing_df, schema, table, allow_missing=True).union(
                rows
            ),
            table,
            get_table_layout(spark, table),
        )
        return
    if new_columns := schema[len(old_schema) :]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_column_ddl(new_columns)})")
    _insert_by_name(rows, table)


def _replace(rows: DataFrame, table: str, layout: TableLayout) -> None:
    """Replace the table. Spark drops a Parquet table before overwriting it, so write a staging table and swap it in."""
    spark = rows.sparkSession
    if layout.has_snapshots:
        rows.write.saveAsTable(
            table, layout.table_format, "overwrite", layout.partition_cols or None
        )
        return
    staging_table = _sibling_table_name(table, "replacement")
    backup_table = _sibling_table_name(table, "replaced")
    for stale_table in (staging_table, backup_table):
        spark.sql(f"DROP TABLE IF EXISTS {stale_table}")
    create_table(
        spark, staging_table, rows.schema, layout.table_format, layout.partition_cols
    )
    try:
        _insert_by_name(rows, staging_table)
    except Exception:
        spark.sql(f"DROP TABLE {staging_table}")
        raise
    if spark.catalog.tableExists(table):
        _rename(spark, table, backup_table)
    _rename(spark, staging_table, table)
    spark.sql(f"DROP TABLE IF EXISTS {backup_table}")


def _insert_by_name(rows: DataFrame, table: str) -> None:
    """Insert ``rows`` by column name, since a table's schema lists its partition columns last."""
    rows.select(*map(column, rows.sparkSession.table(table).columns)).write.insertInto(
        table
    )


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {table} RENAME TO {new_name}")


def _sibling_table_name(table: str, suffix: str) -> str:
    return f"{table[:-1]}__{suffix}`" if table.endswith("`") else f"{table}__{suffix}"


def _column_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()
