"""Catalog jobs that run on a landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog import crawls
from quayside.catalog.columns import read_catalogue, register_datasets
from quayside.catalog.join_paths import discover_join_paths, unpivot_key_columns
from quayside.catalog.profile import profile_columns
from quayside.catalog.sketches import DailySketches, find_frequent_values
from quayside.catalog.tags import TagModel
from quayside.crm.pulls import unpivot_string_fields
from quayside.functions.times import timestamp_literal
from quayside.operators.frames import union_by_name
from quayside.sinks.tables import publish_table
from quayside.workspace import Workspace, scoped_stages
from quayside.zone import TYPED_TABLES, LandingZone

LAYOUT_CANDIDATES = ("InvoiceNo", "CustomerID", "CompanyCode", "DocStatus")


def catalog_columns(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Register the typed sources and return the catalog."""
    out = out or Workspace(spark)
    zone = LandingZone(spark, zone_dir)
    catalog_table = out.table("landed_columns")
    register_datasets(
        spark, catalog_table, {name: zone.raw(name) for name in TYPED_TABLES}
    )
    return read_catalogue(spark, catalog_table)


@scoped_stages
def catalog_join_discovery(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Discover candidate join keys from column values and publish the join paths to the catalog."""
    zone = LandingZone(spark, zone_dir)
    out = out or Workspace(spark)
    cells = union_by_name(
        [
            *(unpivot_key_columns(name, zone.raw(name)) for name in TYPED_TABLES),
            unpivot_string_fields(zone.crm_pages()),
        ]
    )
    join_paths = discover_join_paths(
        cells, known_columns={name: zone.raw(name).columns for name in TYPED_TABLES}
    )
    return publish_table(join_paths, out.table("join_paths"))


def column_name_mapping(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Map every crawled column name to its snake_case name."""
    return crawls.build_name_mapping(_read_crawled_columns(spark, zone_dir))


def column_name_collisions(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Find datasets that cannot be ingested because their column names collide in snake_case."""
    return crawls.find_name_collisions(_read_crawled_columns(spark, zone_dir))


def schema_drift_report(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Report how each source's schema changed between crawls."""
    return crawls.detect_schema_drift(_read_crawled_columns(spark, zone_dir))


def similar_source_datasets(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Find datasets with similar schemas that could share a migration or a target table."""
    return crawls.find_similar_datasets(_read_crawled_columns(spark, zone_dir))


def column_tag_classifier(
    spark: SparkSession, zone_dir: str, train_before: str = "2025-03-01"
) -> DataFrame:
    """Train on tagged columns crawled before ``train_before`` and predict a tag for every column crawled since."""
    columns = _read_crawled_columns(spark, zone_dir)
    is_train = F.col("crawled_at") < timestamp_literal(train_before)
    predictions = TagModel.fit(columns.where(is_train)).predict(
        columns.where(~is_train).drop("steward_tag")
    )
    return predictions.select("dataset", "crawled_at", "column_no", "predicted_tag")


def column_profile(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Profile every column of the typed sources."""
    zone = LandingZone(spark, zone_dir)
    return union_by_name(
        profile_columns(zone.raw(name)).select(F.lit(name).alias("dataset"), "*")
        for name in TYPED_TABLES
    )


def approx_partition_distincts(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Estimate distinct invoice and customer counts in the change table per landing day, per month and overall."""
    out = out or Workspace(spark)
    keys = {"invoice": "InvoiceID", "customer": "CustomerID"}
    sketches = DailySketches(out.table("daily_sketches"), keys)
    sketches.summarize(
        LandingZone(spark, zone_dir).raw("invoice_changes"), day=F.col("LandedAt")
    )
    return sketches.estimates(spark)


def approx_frequent_values(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Find frequent values in the change table's candidate key and partition columns that would cause skew."""
    return find_frequent_values(
        LandingZone(spark, zone_dir).raw("invoice_changes"), LAYOUT_CANDIDATES
    )


def _read_crawled_columns(spark: SparkSession, zone_dir: str) -> DataFrame:
    return LandingZone(spark, zone_dir).raw("source_columns")
