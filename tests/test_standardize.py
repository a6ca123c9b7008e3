"""Tests for snake_case column name normalization and audit columns."""

from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside import add_ingestion_metadata, normalize_column_names, snake_case
from quayside.functions.names import snake_case_column
from quayside.operators.standardize import NameCollisionError, standardize
from tests.support import to_multiset, make_df, get_query_plan

EXPECTED_COLUMN_NAMES = {
    "FirstName": "first_name",
    "firstName": "first_name",
    "ID": "id",
    "customerID": "customer_id",
    "HTTPServer": "http_server",
    "OrderHTTPStatus": "order_http_status",
    "CreatedById": "created_by_id",
    "Address1Line": "address1_line",
    "Amount2024USD": "amount2024_usd",
    "FIRST_NAME": "first_name",
    "My_Field__c": "my__field__c",
    "First Name": "first _name",
    "nomÉtat": "nométat",
    "a\nBc": "a\nbc",
    "a\rBc": "a\r_bc",
    "": "",
}


@pytest.mark.parametrize(("name", "landed"), EXPECTED_COLUMN_NAMES.items())
def test_snake_case(name, landed):
    assert snake_case(name) == landed


@given(st.text("abAB1_ .É"))
def test_snake_case_only_lowercases_and_adds_underscores_and_is_idempotent(name):
    normalized = snake_case(name)
    assert normalized.replace("_", "") == name.lower().replace("_", "")
    assert snake_case(normalized) == normalized


def test_snake_case_column_matches_python_implementation(spark):
    names_df = make_df(spark, "name string", zip(EXPECTED_COLUMN_NAMES))
    assert (
        dict(names_df.select("name", snake_case_column(F.col("name"))).collect())
        == EXPECTED_COLUMN_NAMES
    )


def test_normalizes_only_top_level_column_names(spark):
    df = make_df(
        spark,
        "LastName string, `a.B` int, HomeTown struct<postalCode: string>",
        [("Doe", 1, ("07",))],
    )
    renamed_df = normalize_column_names(df)
    assert renamed_df.dtypes == [
        ("last_name", "string"),
        ("a.b", "int"),
        ("home_town", "struct<postalCode:string>"),
    ]
    assert to_multiset(renamed_df) == to_multiset(df)


def test_column_names_differing_only_in_case_remain_distinct(spark):
    renamed_df = normalize_column_names(spark.sql("SELECT 1 AS aBc, 2 AS abc"))
    assert renamed_df.first().asDict() == {"a_bc": 1, "abc": 2}


def test_name_collision_error_lists_conflicting_columns(spark):
    with pytest.raises(NameCollisionError, match="'FirstName', 'first_name'"):
        normalize_column_names(spark.sql("SELECT 1 AS FirstName, 2 AS first_name"))


def test_all_rows_get_same_ingestion_metadata(spark):
    result_df = add_ingestion_metadata(spark.range(100, numPartitions=4), "salesforce")
    assert result_df.dtypes[1:] == [
        ("ingestion_timestamp", "timestamp"),
        ("source_system", "string"),
    ]
    assert [row.source_system for row in result_df.drop("id").distinct().collect()] == [
        "salesforce"
    ]


def test_existing_audit_columns_are_replaced_in_place(spark):
    ingested_at = datetime(2025, 1, 2, tzinfo=UTC)
    result_df = standardize(
        spark.sql("SELECT 'shop' AS SourceSystem, 0 AS IngestionTimestamp, 1 AS Id"),
        "csv",
        ingested_at,
    )
    assert result_df.columns == ["source_system", "ingestion_timestamp", "id"]
    assert tuple(
        result_df.select("source_system", F.unix_seconds(result_df[1])).first()
    ) == ("csv", ingested_at.timestamp())


def test_standardize_preserves_predicate_pushdown_and_column_pruning(
    spark, sample_zone
):
    result_df = standardize(
        spark.read.parquet(f"{sample_zone}/erp_invoices.parquet"), "sqlserver"
    )
    plan = get_query_plan(result_df.where("company_code = '07'").select("invoice_id"))
    assert "EqualTo(CompanyCode,07)" in plan
    assert "ReadSchema: struct<InvoiceID:bigint,CompanyCode:string>" in plan
    assert "Exchange" not in plan
