"""Tests for the CSV delivery jobs, using files on disk and hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from quayside.deliveries.audits import audit_headers, score_columns
from quayside.deliveries.loads import TypedLoader
from quayside.deliveries.manifest import Manifest
from quayside.deliveries.versions import diff_versions
from quayside.operators.standardize import AUDIT_COLUMNS
from quayside.sources.declared import DeclaredColumn, get_declared_schema
from quayside.sources.files import read_whole_files
from tests.support import assert_rows, make_df, write_files

SCHEMA = [
    DeclaredColumn(1, "PaymentID", "bigint", True),
    DeclaredColumn(2, "Paid", "decimal", False),
]
# Synthetic test data; some files are intentionally malformed.
FILES = {
    "pay/good": "paymentid,PAID\n1,2.50\n2,",
    "pay/bad": "Paid,PaymentID\n\n3,1\n,1\n4,1.234\n5",
    "pay/other": "PaymentID,Bank",
    "pay/zero 1": "",
    "pay/zero2": "",
}


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    files_df = read_whole_files(
        spark, write_files(tmp_path_factory.mktemp("drop"), FILES) + "/pay"
    )
    return files_df.withColumn(
        "file_path", F.url_decode(F.substring_index("file_path", "/", -1))
    )


@pytest.fixture(scope="module")
def schema_files(spark):
    ddl = "folder string, column_no int, source_name string, declared_type string, is_required boolean"
    rows = [
        ("pay", 2, "Paid", "decimal", False),
        ("pay", 1, "PaymentID", "bigint", True),
    ]
    return make_df(spark, ddl, [*rows, ("idle", 1, "X", "date", True)])


def test_gets_single_folder_schema_from_large_table(spark, schema_files):
    other_schemas = spark.range(2_000_000).selectExpr(
        "string(id)", "1", "'X'", "'date'", "true"
    )
    assert get_declared_schema(schema_files.union(other_schemas), "pay") == SCHEMA


def test_header_audit_classifies_every_file(files, schema_files):
    assert_rows(
        audit_headers(files, schema_files),
        "file_path string, verdict string, name_count int, missing_names string, extra_names string",
        [
            ("good", "match", 2, "", ""),
            ("bad", "reordered", 2, "", ""),
            ("other", "differs", 2, "paid", "bank"),
            *((name, "empty", 0, "paid,paymentid", "") for name in ("zero 1", "zero2")),
        ],
    )


def test_scores_every_declared_column(files, schema_files, without_broadcasts):
    assert_rows(
        score_columns(files, schema_files),
        "folder string, column_no int, source_name string, "
        "row_count long, null_count long, bad_count long, passed boolean",
        [
            ("pay", 1, "PaymentID", 6, 1, 0, False),
            ("pay", 2, "Paid", 6, 2, 1, False),
            ("idle", 1, "X", 0, 0, 0, True),
        ],
    )


def test_each_line_is_either_loaded_or_quarantined(files, out):
    valid_load, quarantine_load = TypedLoader(SCHEMA).load_good_lines(
        files, out.path("good"), out.path("bad")
    )
    assert_rows(
        valid_load.read_back().drop(*AUDIT_COLUMNS),
        "payment_id bigint, paid decimal(18,2)",
        [(1, "2.50"), (2, None), (3, "1")],
    )
    assert_rows(
        quarantine_load.read_back().drop(*AUDIT_COLUMNS),
        "file_path string, line_no int, reason string, source_name string, raw_line string",
        [
            ("bad", 4, "missing", "PaymentID", ",1"),
            ("bad", 5, "bad_value", "Paid", "4,1.234"),
            ("bad", 6, "field_count", None, "5"),
        ],
    )


def test_file_with_any_invalid_line_is_rejected(files, out):
    valid_load, report_load = TypedLoader(SCHEMA).load_good_files(
        files, out.path("good"), out.path("verdicts")
    )
    assert_rows(
        valid_load.read_back().drop(*AUDIT_COLUMNS),
        "file_path string, payment_id bigint, paid decimal(18,2)",
        [("good", 1, "2.50"), ("good", 2, None)],
    )
    assert_rows(
        report_load.read_back().drop(*AUDIT_COLUMNS),
        "file_path string, data_lines bigint, bad_lines bigint, accepted boolean",
        [
            ("good", 2, 0, True),
            ("bad", 4, 2, False),
            *((name, 0, 0, True) for name in ("other", "zero 1", "zero2")),
        ],
    )


def test_manifest_treats_empty_files_as_duplicates(spark, files, out):
    manifest = Manifest(spark, out.table("manifest"))
    manifest.register(files)
    assert_rows(
        manifest.entries()
        .where("byte_count = 0 AND modified_at IS NOT NULL")
        .select("file_path", "original_path"),
        "file_path string, original_path string",
        [("zero 1", "zero 1"), ("zero2", "zero 1")],
    )


def test_version_diff_ignores_row_order(spark):
    versions = [("a", 1, "No\nx\nx\ny"), ("a", 4, "No\ny\nx\nx"), ("a", 9, "No\nx\nz")]
    assert_rows(
        diff_versions(
            make_df(
                spark, "relative_url string, version_no int, file_text string", versions
            ),
            ["No"],
        ),
        "relative_url string, version_no int, no string, count_change bigint",
        [
            ("a", 1, "x", 2),
            ("a", 1, "y", 1),
            ("a", 9, "x", -1),
            ("a", 9, "y", -1),
            ("a", 9, "z", 1),
        ],
    )
