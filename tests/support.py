"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` so that ``except Exception`` cannot catch it."""


def make_arrow_table(ddl: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Pass dates, timestamps and decimals as strings."""
    schema, rows = to_arrow_schema(StructType.fromDDL(ddl)), list(rows)

    def build_column(index: int, data_type: pa.DataType) -> pa.Array:
        cast_from_string = pa.types.is_temporal(data_type) or pa.types.is_decimal(
            data_type
        )
        return pa.array(
            [row[index] for row in rows], pa.string() if cast_from_string else data_type
        ).cast(data_type)

    return pa.table(
        [
            build_column(index, data_type)
            for index, data_type in enumerate(schema.types)
        ],
        schema=schema,
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def to_multiset(rows: DataFrame | Iterable[Sequence[Any]]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(
    df: DataFrame, ddl: str, expected_rows: Iterable[Sequence[Any]]
) -> None:
    """Assert that ``df`` has exactly the given schema and rows. Pass dates, timestamps and decimals as strings."""
    assert (
        df.schema.simpleString() == StructType.fromDDL(ddl).simpleString()
    ), df.schema.simpleString()
    actual = to_multiset(df.toArrow().to_pylist())
    expected = to_multiset(make_arrow_table(ddl, expected_rows).to_pylist())
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)}, missing: {list(expected - actual)}"


def write_files(directory: Path, contents_by_name: Mapping[str, str]) -> str:
    for name, text in contents_by_name.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and sum the uncompressed shuffle sizes, following only the first child of each plan node."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    total_bytes = 0
    while (
        is_stage := node.nodeName().endswith("QueryStage")
    ) or node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
        node = node.plan() if is_stage else node.children().head()
    return total_bytes


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def run_sql(zone_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables of a landing zone."""
    with duckdb.connect() as connection:
        for path in Path(zone_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, zone_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(zone_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    type_families = [
        list(map(_type_family, table.schema.types)) for table in (actual, expected)
    ]
    assert (
        type_families[0] == type_families[1]
    ), f"{type_families[0]} != {type_families[1]}"
    actual_rows = to_multiset(actual.to_pylist())
    expected_rows = to_multiset(expected.to_pylist())
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def compare_selected_jobs(
    request: pytest.FixtureRequest,
    jobs: Mapping[str, Callable[..., DataFrame]],
    get_expected_sql: Callable[[str], str],
) -> dict[tuple[str, str], Future]:
    """Compare each selected test's job output with its expected SQL, returning futures keyed by ``(name, zone)``.

    Call this from a fixture. Jobs run concurrently because small jobs spend most of their time waiting on Spark.
    """
    spark = request.getfixturevalue("spark")
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]

    def compare_job(name: str, zone_dir: str) -> None:
        assert_matches_sql(
            jobs[name](spark, zone_dir), zone_dir, get_expected_sql(name)
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["zone"]): pool.submit(
                compare_job, case["name"], request.getfixturevalue(case["zone"])
            )
            for case in cases
        }


def _type_family(data_type: pa.DataType) -> str:
    """Return a type label that ignores integer width and decimal precision, which differ between Spark and DuckDB."""
    scale = (
        data_type.scale
        if pa.types.is_decimal(data_type)
        else 0 if pa.types.is_integer(data_type) else None
    )
    return (
        from_arrow_type(data_type, True).simpleString()
        if scale is None
        else f"exact to {scale} places"
    )


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
