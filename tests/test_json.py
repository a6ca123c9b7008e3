"""Tests for reading JSON responses."""

import json

import pytest
from pyspark.sql import functions as F

from quayside import (
    append_crm_records,
    onestream_job,
    read_json_payload,
    read_json_records,
    salesforce_job,
)
from quayside.functions import json_text
from tests.support import to_multiset, make_df, get_query_plan, write_files

# Synthetic test data; most bodies are intentionally malformed.
COMPLETE_JSON = (
    '[{"a": 1, "b": {"c": ["]", "\\""]}}, "{\\"a\\": 2}", null, [{}], {"a": null}]'
)
BODIES = [
    *(COMPLETE_JSON[:length] for length in range(len(COMPLETE_JSON) + 1)),
    *("null", " 1 ", '"text"', "true", "{}", "\n[\n]\n", '["\\u007b}"]'),
    *(
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "[1,]",
        "{} {}",
        "{},{}",
        "{}]",
        "{}x",
        "<html>",
    ),
    '{},null],"seal":0}',
]


def expected_object_count(body):
    """Return the number of objects a load should read from the body, or None if it is invalid JSON."""
    try:
        value = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    return sum(
        isinstance(item, dict)
        for item in (value if isinstance(value, list) else [value])
    )


def test_is_valid_matches_strict_parser(spark):
    validity_df = make_df(spark, "body string", zip(BODIES)).select(
        "body", json_text.is_valid(F.col("body"))
    )
    assert dict(validity_df.collect()) == {
        body: expected_object_count(body) is not None for body in BODIES
    }


def test_only_objects_in_valid_bodies_become_rows(spark):
    bodies = make_df(
        spark, "name string, body string", [*zip(BODIES, BODIES), ("missing", None)]
    )
    counts = (
        read_json_payload(spark, bodies, "a bigint", keep=["name"])
        .groupBy("name")
        .count()
    )
    assert dict(counts.collect()) == {
        body: expected_object_count(body)
        for body in BODIES
        if expected_object_count(body)
    }


def test_reads_records_from_all_page_files(spark, tmp_path):
    pages = {
        "1.json": json.dumps({"records": [{"Id": "a"}, {"Id": "b"}]}, indent=2),
        "2.json": '\ufeff{"done": true, "records": [{"Id": "a"}, 5]}',
        "empty.json": '{"records": null}',
        "cut.json": '{"records": [{"Id": "lost"}]',
    }
    assert to_multiset(
        read_json_records(spark, write_files(tmp_path, pages))
    ) == to_multiset(zip("aba"))


def test_reads_responses_from_json_lines_files(spark, out, tmp_path):
    pages = '{"records": [{"Id": "a"}]}\n{"rec\n{"records": [{"Id": "b"}]}'
    folder = write_files(tmp_path, {"crm/a": pages, "report/a": '[{"N": 1}]\n{"N": 2}'})
    accounts_load = salesforce_job(
        f"{folder}/crm", out.table("accounts"), one_per_line=True
    ).run(spark)
    cells_load = onestream_job(
        folder, "/report", out.table("cells"), one_per_line=True
    ).run(spark)
    assert to_multiset(accounts_load.read_back().select("id")) == to_multiset(zip("ab"))
    assert to_multiset(cells_load.read_back().select("n")) == to_multiset(zip([1, 2]))


def test_schema_is_inferred_from_all_records(spark):
    records = [
        {
            "Amount": 1,
            "Count": 1,
            "Fax": None,
            "Tier": 1,
            "OBJECT: x": {"postalCode": "07"},
        },
        {"Amount": 2.5, "Count": 2, "Tier": "B", "Tags": ["x"]},
    ]
    df = read_json_payload(
        spark, make_df(spark, "body string", zip(map(json.dumps, records)))
    )
    assert dict(df.dtypes) == {
        "Amount": "double",
        "Count": "bigint",
        "Fax": "string",
        "OBJECT: x": "struct<postalCode:string>",
        "Tags": "array<string>",
        "Tier": "string",
    }
    assert to_multiset(df.select("Amount", "Tier")) == to_multiset(
        [(1.0, "1"), (2.5, "B")]
    )


def test_inferred_schema_evolves_across_appends_without_data_loss(spark, out):
    batches = [
        [],
        [
            {
                "Id": "a",
                "Amount": 10,
                "Tier": 1,
                "Owner": None,
                "Address": {"city": "Ur", "street": "High"},
            }
        ],
        [],
        [
            {
                "Id": "b",
                "Amount": 12.75,
                "Address": {"country": "NO", "postalCode": "0150"},
            }
        ],
        [
            {
                "Id": "c",
                "Amount": None,
                "Tier": "B",
                "Owner": {"name": "Kim"},
                "Address": None,
            }
        ],
        [{"Id": "d", "Amount": 3, "Tier": 2}, {"Id": "e", "Tier": 2.5, "Fax": "07"}],
    ]
    for records in batches:
        pages = make_df(spark, "body string", [(json.dumps({"records": records}),)])
        load = append_crm_records(spark, pages, out.table("accounts"))
        assert load.row_count == len(records)
    assert to_multiset(
        load.read_back().select(
            "id", "amount", "tier", "owner.name", "fax", "address.*"
        )
    ) == to_multiset(
        [
            ("a", 10.0, "1", None, None, "Ur", "High", None, None),
            ("b", 12.75, None, None, None, None, None, "NO", "0150"),
            ("c", None, "B", "Kim", None, None, None, None, None),
            ("d", 3.0, "2", None, None, None, None, None, None),
            ("e", None, "2.5", None, "07", None, None, None, None),
        ]
    )


def test_inferred_report_schema_widens_integers_for_fractional_values(spark, out):
    for body in ('{"Amount": 10}', "[]", '[{"Amount": 12.75, "CostCenter": "07"}]'):
        payloads = make_df(spark, "endpoint string, body string", [("/r", body)])
        load = onestream_job(payloads, "/r", out.table("t")).run(spark)
    assert to_multiset(load.read_back().select("amount", "cost_center")) == to_multiset(
        [(10.0, None), (12.75, "07")]
    )


def test_payload_without_records_requires_explicit_schema(spark):
    no_records_df = make_df(spark, "body string", [("[]",), ("[1, 2]",)])
    with pytest.raises(ValueError, match="pass a schema"):
        read_json_payload(spark, no_records_df)
    assert read_json_payload(spark, no_records_df, "a int").isEmpty()


def test_type_mismatch_nulls_only_the_invalid_value(spark):
    page = json.dumps(
        {"records": [{"Id": "a", "Amount": "n/a"}, {"Id": "b", "Amount": 2}]}
    )
    df = read_json_records(
        spark,
        make_df(spark, "body string", [(page,)]),
        schema="Id string, Amount double",
    )
    assert to_multiset(df) == to_multiset([("a", None), ("b", 2.0)])


def test_parsing_uses_no_shuffle_or_python_udf(spark, tmp_path):
    plan = get_query_plan(
        read_json_records(
            spark, write_files(tmp_path, {"1.json": "{}"}), schema="Id string"
        )
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
