"""Tests for reading CSV files from directories and packed folders (DataFrames with one row per file)."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from quayside import read_delimited, read_landing_files
from quayside.functions.typed_text import PLAIN_FORMATS, TextFormats
from quayside.sources.declared import (
    DeclaredColumn,
    read_csv_with_schema,
    read_schema_file,
)
from quayside.sources.delimited import data_lines, parse_lines_by_header
from quayside.sources.files import read_whole_files
from tests.support import to_multiset, make_df, get_query_plan, write_files


@pytest.fixture(params=["directory", "packed"])
def deliver(request, spark, tmp_path):
    def make_csv_source(*texts):
        directory = write_files(
            tmp_path, {f"{index}.csv": text for index, text in enumerate(texts)}
        )
        return (
            directory
            if request.param == "directory"
            else read_whole_files(spark, directory)
        )

    return make_csv_source


def test_fields_are_read_as_strings_and_empty_fields_as_null(spark, deliver):
    df = read_delimited(
        spark, deliver('\ufeffId,Note\n007, a \n\n8,""\r\n9\n10,"x, y",surplus\n,')
    )
    assert df.dtypes == [("Id", "string"), ("Note", "string")]
    assert to_multiset(df) == to_multiset(
        [("007", " a "), ("8", None), ("9", None), ("10", "x, y"), (None, None)]
    )


def test_fields_are_mapped_by_position_regardless_of_header(spark, deliver):
    files = deliver("Id,Amount\n1,100", "Amount,Id\n900,9", "Id,Amount", "")
    assert to_multiset(
        read_delimited(spark, files, columns=["Id", "Amount"])
    ) == to_multiset([("1", "100"), ("900", "9")])


@pytest.mark.parametrize("delimiter", [",", ";", "|", "\t", "^"])
def test_csv_round_trip_preserves_rows(spark, deliver, delimiter):
    rng = random.Random(1)
    rows = [
        [f"r{n}", *("".join(rng.choices('a é,;|\t"\n\\', k=n % 7)) for _ in range(2))]
        for n in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(
        [["a", "b", "c"], *rows]
    )
    expected = [[field or None for field in row] for row in rows]
    assert to_multiset(
        read_delimited(spark, deliver(buffer.getvalue()), delimiter, multiline=True)
    ) == to_multiset(expected)


@pytest.mark.parametrize("first_end", ["\n", "\r\n"])
def test_multiline_read_supports_mixed_line_endings(spark, deliver, first_end):
    files = deliver(f'a,b{first_end}1,"x\ny"\r\n\r\n2,z\r\n3\n\n4,')
    expected = [("1", "x\ny"), ("2", "z"), ("3", None), ("4", None)]
    assert to_multiset(read_delimited(spark, files, multiline=True)) == to_multiset(
        expected
    )


def test_multiline_read_with_explicit_line_separator_uses_native_csv_scan(
    spark, tmp_path
):
    df = read_delimited(
        spark,
        write_files(tmp_path, {"a.csv": 'a,b\n1,"x\n""y"""'}),
        multiline=True,
        lineSep="\n",
    )
    assert to_multiset(df) == to_multiset([("1", 'x\n"y"')])
    assert "Scan csv" in get_query_plan(df)


def test_long_quoted_field_is_not_truncated(spark, deliver):
    files = deliver('a,b\n1,"' + 'x,""\n' * 100_000 + '"')
    assert read_delimited(spark, files, multiline=True).first().b == 'x,"\n' * 100_000


def test_header_mismatch_raises_when_enforce_schema_is_false(spark, tmp_path):
    directory = write_files(tmp_path, {"a.csv": "Amount,Id\n900,9"})
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_delimited(
            spark, directory, columns=["Id", "Amount"], enforceSchema=False
        ).collect()


def test_packed_folder_column_names_come_from_most_common_header(spark):
    files = make_df(
        spark, "file_text string", [("B,A\n1,2",), ("X,Y",), ("X,Y\n3,4",), ("",)]
    )
    assert read_delimited(spark, files).columns == ["X", "Y"]


@pytest.mark.parametrize("delimiter", [",", "||"])
def test_malformed_quotes_do_not_affect_other_fields(spark, delimiter):
    raw_fields = ['5"', f'"x{delimiter}y"', '""', '""""', '"a"b', '"open']
    files = make_df(
        spark, "file_text string", [("head\n" + delimiter.join(raw_fields),)]
    )
    assert data_lines(files, delimiter).first().fields == [
        '5"',
        f"x{delimiter}y",
        "",
        '"',
        '"a"b',
        '"open',
    ]


def test_line_numbers_count_blank_lines_and_the_header(spark):
    files = make_df(spark, "file_text string", [(" \r\nhead\r\rone\n\ntwo\n",)])
    assert to_multiset(data_lines(files).select("line_no", "raw_line")) == to_multiset(
        [(4, "one"), (6, "two")]
    )


def test_fields_can_be_mapped_by_per_file_header(spark):
    files = make_df(
        spark, "file_text string", [("a,b\n1,2",), ("B,other,A,a\n4,x,3,y",), ("b\n6",)]
    )
    assert to_multiset(
        parse_lines_by_header(files, ["A", "B"]).select("A", "B")
    ) == to_multiset([("1", "2"), ("3", "4"), (None, "6")])


@pytest.mark.parametrize(
    ("declared_type", "fitting", "misfits"),
    [
        (
            "bigint",
            {"007": 7, "9" * 18: 10**18 - 1},
            ["-1", " 1", "1\n", "1.0", "9" * 19, "١"],
        ),
        (
            "decimal",
            {"-1.5": Decimal("-1.50"), "2": Decimal(2)},
            ["1.", ".5", "1.005", "+1", "1e2", "9" * 17],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-2", "2025-01", "0000-01-01"],
        ),
        (
            "timestamp",
            {"2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5)},
            ["2025-01-02", "2025-01-02 24:00:00"],
        ),
    ],
)
def test_type_parsing_requires_exact_format(spark, declared_type, fitting, misfits):
    raw_df = make_df(spark, "text string", zip([*fitting, *misfits]))
    parsed_df = raw_df.select("text", PLAIN_FORMATS.parse(F.col("text"), declared_type))
    assert dict(parsed_df.collect()) == {**fitting, **dict.fromkeys(misfits)}


def test_declared_columns_support_locale_specific_formats(spark, deliver):
    schema = [DeclaredColumn(1, "Day", "date"), DeclaredColumn(3, "Weight", "decimal")]
    files = deliver("a;b;c\n31.01.2025;skipped;1,5\n2025-01-31;;1.5")
    df = read_csv_with_schema(spark, files, schema, ";", TextFormats("dd.MM.yyyy", ","))
    assert to_multiset(df) == to_multiset(
        [(date(2025, 1, 31), Decimal("1.50")), (None, None)]
    )


def test_schema_file_is_read_in_column_order(spark, tmp_path):
    schema_csv = "column_no,source_name,declared_type,is_required\n2,Day,date,false\n1,Id,bigint,true"
    schema = read_schema_file(spark, write_files(tmp_path, {"schema.csv": schema_csv}))
    assert schema == [
        DeclaredColumn(1, "Id", "bigint", True),
        DeclaredColumn(2, "Day", "date", False),
    ]


@pytest.mark.parametrize("file_type", ["CSV", "json", ""])
def test_unsupported_file_type_raises_before_reading(spark, file_type):
    with pytest.raises(ValueError, match="Unsupported file_type"):
        read_landing_files(spark, "/nowhere", file_type)


def test_parquet_schema_merging_is_opt_in(spark, out):
    spark.sql("SELECT 1 AS id, 'x' AS old").write.parquet(out.path("files"))
    spark.sql("SELECT 2 AS id, true AS new").write.parquet(
        out.path("files"), mode="append"
    )
    assert len(read_landing_files(spark, out.path("files")).columns) == 2
    merged_df = read_landing_files(spark, out.path("files"), merge_schema=True)
    assert to_multiset(merged_df.select("id", "old", "new")) == to_multiset(
        [(1, "x", None), (2, None, True)]
    )
