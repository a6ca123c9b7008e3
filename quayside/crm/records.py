"""Deduplicate CRM records to their latest version.

Pulls overlap, so a record can arrive multiple times and out of order. Versions are ordered by
``SystemModstamp`` (compared as a string), then by page, then by position within the page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.layouts import ACCOUNT, select_fields
from quayside.operators.latest import latest_per_key
from quayside.operators.standardize import (
    add_ingestion_metadata,
    normalize_column_names,
)
from quayside.sinks.upsert import KeyedTable, value_shard
from quayside.sources.json_documents import RecordSchema, read_json_records
from quayside.workspace import stage

VERSION_ORDER = ("system_modstamp", "page_id", "position")


def parse_record_versions(pages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse all records with a non-null id into snake_case columns, including ``page_id`` and ``position``."""
    records = read_json_records(
        pages.sparkSession, pages, schema=schema, keep=("page_id", "position")
    )
    return normalize_column_names(records).where(F.col("id").isNotNull())


def record_shard() -> Column:
    """Shard by 12-character id prefix. Ids are sequential in base 62, so a prefix covers up to 238,328 adjacent ids."""
    return value_shard(F.substring("id", 1, 12))


def current_accounts(pages: DataFrame, *fields: str) -> DataFrame:
    """Return ``id``, ``system_modstamp`` and ``fields`` from each account's latest version, unless it is deleted."""
    versions = parse_record_versions(
        pages, select_fields(ACCOUNT, "Id", "SystemModstamp", "IsDeleted", *fields)
    )
    return _filter_deleted(latest_per_key(versions, ["id"], VERSION_ORDER)).drop(
        "page_id", "position"
    )


@dataclass(frozen=True)
class RecordTable:
    """A catalog table holding the latest version of each record of one CRM object.

    Deleted records remain as tombstones, so a late-arriving older version cannot restore them.
    """

    name: str
    schema: RecordSchema

    def merge(self, pages: DataFrame) -> None:
        """Upsert the records in ``pages``. This operation is idempotent."""
        batch = stage(
            add_ingestion_metadata(
                parse_record_versions(pages, self.schema), "salesforce"
            )
        )
        self._table.upsert(batch.rows, VERSION_ORDER)
        batch.discard()

    def live_records(self, spark: SparkSession) -> DataFrame:
        return _filter_deleted(self._table.read(spark))

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.name, ["id"], record_shard())


def _filter_deleted(records: DataFrame) -> DataFrame:
    return records.where(~F.col("is_deleted").eqNullSafe(True)).drop("is_deleted")
