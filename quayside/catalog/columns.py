"""The metadata catalog: a table with one row per landed column."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.frames import create_literal_df
from quayside.operators.standardize import AUDIT_COLUMNS, landed_names, standardize
from quayside.sinks.rewrite import replace_rows
from quayside.sinks.tables import create_table, read_table

_CATALOG_SCHEMA = "dataset string, ordinal int, source_name string, column_name string, data_type string"


def register_datasets(
    spark: SparkSession, catalog_table: str, sources: Mapping[str, DataFrame]
) -> None:
    """Register each source's landed schema in the catalog without reading its data.

    The catalog is partitioned by dataset, so re-registering a dataset overwrites only its entries.
    """
    records = (
        entry
        for dataset, df in sources.items()
        for entry in _build_catalog_entries(dataset, df)
    )
    entries = create_literal_df(spark, records, _CATALOG_SCHEMA)
    create_table(spark, catalog_table, entries.schema, partition_cols=["dataset"])
    replace_rows(entries.hint("rebalance", "dataset"), catalog_table, "dynamic")


def read_catalogue(spark: SparkSession, catalog_table: str) -> DataFrame:
    return read_table(spark, catalog_table).select(
        StructType.fromDDL(_CATALOG_SCHEMA).names
    )


def _build_catalog_entries(dataset: str, df: DataFrame) -> Iterator[dict]:
    source_names = dict(zip(landed_names(df.columns), df.columns, strict=True))
    for ordinal, field in enumerate(standardize(df, dataset).schema, start=1):
        yield {
            "dataset": dataset,
            "ordinal": ordinal,
            "source_name": (
                None if field.name in AUDIT_COLUMNS else source_names[field.name]
            ),
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
        }
