"""CSV jobs that run on the files delivered to a landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import layouts
from quayside.deliveries import audits
from quayside.deliveries.drafts import draft_schema
from quayside.deliveries.loads import TypedLoader
from quayside.deliveries.manifest import Manifest
from quayside.deliveries.versions import diff_versions
from quayside.functions.times import timestamp_literal
from quayside.functions.typed_text import TextFormats
from quayside.operators.frames import union_by_name
from quayside.operators.standardize import AUDIT_COLUMNS, with_timestamp_flag
from quayside.plans.jobs import csv_job
from quayside.plans.landing import land
from quayside.sinks.folders import Folder
from quayside.sources.declared import (
    DeclaredColumn,
    DeclaredSchema,
    get_declared_schema,
)
from quayside.sources.delimited import parse_lines_by_header, read_delimited
from quayside.sources.library import get_latest_versions
from quayside.workspace import Workspace
from quayside.zone import LandingZone

SHIPMENT_TYPES = {"ShippedOn": "date", "WeightKG": "unsigned decimal"}
SHIPMENT_FORMATS = TextFormats(date="dd.MM.yyyy", decimal_mark=",")


def csv_declared_schema_load(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load the payment files with their declared types."""
    out = out or Workspace(spark)
    schema, files = _payments(spark, zone_dir)
    job = csv_job(files, out.path("typed_payments"), declared=schema)
    return with_timestamp_flag(job.run(spark).read_back())


def csv_rejected_lines(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load the payment lines that pass schema validation, and return the quarantined lines."""
    out = out or Workspace(spark)
    schema, files = _payments(spark, zone_dir)
    loader = TypedLoader(schema)
    _, quarantine = loader.load_good_lines(
        files, out.path("valid_payments"), out.path("rejected_payment_lines")
    )
    return quarantine.read_back().drop(*AUDIT_COLUMNS)


def csv_strict_file_gate(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load or reject each payment file as a whole, and return its validation result and loaded row count."""
    out = out or Workspace(spark)
    schema, files = _payments(spark, zone_dir)
    loader = TypedLoader(schema)
    payments, report = loader.load_good_files(
        files, out.path("gated_payments"), out.path("payment_file_verdicts")
    )
    row_counts = (
        payments.read_back().groupBy("file_path").agg(F.count("*").alias("rows_loaded"))
    )
    return (
        report.read_back()
        .drop(*AUDIT_COLUMNS)
        .join(row_counts, "file_path", "left")
        .fillna(0)
    )


def csv_schema_conformance(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Report schema conformance for every declared column in every folder."""
    zone = LandingZone(spark, zone_dir)
    return audits.score_columns(zone.csv_folder(), zone.raw("schema_files"))


def csv_header_audit(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Audit file headers for mismatches that would break a positional read."""
    zone = LandingZone(spark, zone_dir)
    return audits.audit_headers(zone.raw("csv_files"), zone.raw("schema_files"))


def csv_draft_schemas(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Infer draft schemas for shipments and account plans, which have no schema files."""
    zone = LandingZone(spark, zone_dir)
    shipment_files = zone.csv_folder("shipments")
    plan_files = get_latest_versions(zone.raw("library_files"))
    shipments = read_delimited(
        spark, shipment_files, ";", columns=layouts.SHIPMENT_COLUMNS, multiline=True
    )
    plans = read_delimited(spark, plan_files, columns=layouts.ACCOUNT_PLAN_COLUMNS)
    drafts = {
        "shipments": draft_schema(shipments, SHIPMENT_FORMATS),
        "account_plans": draft_schema(plans),
    }
    return union_by_name(
        draft.select(F.lit(folder).alias("folder"), "*")
        for folder, draft in drafts.items()
    )


def csv_align_by_header(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load payment files of all layouts into one folder, aligning columns by header name."""
    out = out or Workspace(spark)
    column_names = (*layouts.PAYMENT_COLUMNS, "BankRef")
    lines = parse_lines_by_header(
        LandingZone(spark, zone_dir).csv_folder("payments"), column_names
    )
    load_result = land(
        lines.select("file_path", *column_names),
        "csv",
        Folder(out.path("aligned_payments")),
    )
    return load_result.read_back().drop(*AUDIT_COLUMNS)


def csv_semicolon_multiline(
    spark: SparkSession, zone_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Load semicolon-delimited shipment files with multiline notes and locale-specific dates and numbers."""
    out = out or Workspace(spark)
    schema = [
        DeclaredColumn(column_no, name, SHIPMENT_TYPES.get(name, "string"))
        for column_no, name in enumerate(layouts.SHIPMENT_COLUMNS, start=1)
    ]
    files = LandingZone(spark, zone_dir).csv_folder("shipments")
    target = out.path("shipments")
    job = csv_job(
        files, target, ";", declared=schema, formats=SHIPMENT_FORMATS, multiline=True
    )
    return job.run(spark).read_back().drop(*AUDIT_COLUMNS)


def csv_skip_redelivered_files(
    spark: SparkSession,
    zone_dir: str,
    out: Workspace | None = None,
    next_run_at: str = "2025-03-01",
) -> DataFrame:
    """Register all delivered files in two batches, and return the manifest."""
    out = out or Workspace(spark)
    files = LandingZone(spark, zone_dir).raw("csv_files")
    manifest = Manifest(spark, out.table("file_manifest"))
    in_first_batch = F.col("modified_at") < timestamp_literal(next_run_at)
    for batch_filter in (in_first_batch, ~in_first_batch):
        manifest.register(files.where(batch_filter))
    return manifest.entries().drop("modified_at", "sha256")


def library_version_diff(spark: SparkSession, zone_dir: str) -> DataFrame:
    """List the rows that each saved version of an account plan added or removed."""
    return diff_versions(
        LandingZone(spark, zone_dir).raw("library_files"), layouts.ACCOUNT_PLAN_COLUMNS
    )


def _payments(spark: SparkSession, zone_dir: str) -> tuple[DeclaredSchema, DataFrame]:
    zone = LandingZone(spark, zone_dir)
    return get_declared_schema(zone.raw("schema_files"), "payments"), zone.csv_folder(
        "payments"
    )
