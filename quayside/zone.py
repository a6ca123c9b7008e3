"""Readers for the raw landing zone tables used by the built-in jobs in the ``queries`` modules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.layouts import ACCOUNT_PLAN_COLUMNS
from quayside.operators.frames import spread
from quayside.operators.standardize import normalize_column_names
from quayside.sources.database import ExportedDatabase
from quayside.sources.delimited import read_delimited
from quayside.sources.library import get_latest_versions

DATABASE_TABLES = ("erp_customers", "erp_invoices")
TYPED_TABLES = (*DATABASE_TABLES, "invoice_changes")


@dataclass(frozen=True)
class LandingZone:
    """A directory with one ``NAME.parquet`` per raw table. See the README for the list of tables."""

    spark: SparkSession
    directory: str

    def path(self, name: str) -> str:
        return f"{self.directory.rstrip('/')}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def renamed(self, name: str) -> DataFrame:
        """Read a raw table with its column names normalized to snake_case."""
        return normalize_column_names(self.raw(name))

    def database(self) -> ExportedDatabase:
        return ExportedDatabase({name: self.path(name) for name in DATABASE_TABLES})

    def csv_folder(self, folder: str | None = None) -> DataFrame:
        """Return one row per CSV file, optionally filtered by ``folder``."""
        return self._texts("csv_files", "file_path", folder=folder)

    def crm_pages(self, object_name: str | None = None) -> DataFrame:
        return self._texts("crm_pages", "page_id", object_name=object_name)

    def finance_payloads(self, endpoint: str | None = None) -> DataFrame:
        return self._texts("finance_payloads", "payload_id", endpoint=endpoint)

    def plan_lines(self) -> DataFrame:
        """Parse the latest version of each account plan in the library into rows with snake_case columns."""
        latest_files_df = get_latest_versions(self.raw("library_files"))
        return normalize_column_names(
            read_delimited(self.spark, latest_files_df, columns=ACCOUNT_PLAN_COLUMNS)
        )

    def _texts(self, name: str, partition_key: str, **filters: str | None) -> DataFrame:
        df = self.raw(name)
        for column, value in filters.items():
            df = df if value is None else df.where(F.col(column) == value)
        return spread(df, partition_key)
