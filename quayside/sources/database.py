"""Relational sources: a live database over JDBC, or its tables exported as Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import column, quoted

SQL_SERVER_CLASS = "com.microsoft.sqlserver.jdbc.SQLServerDriver"

Bound = int | float | Decimal | date | datetime


class Database(Protocol):
    """A source that can return a table or a SQL query result as a DataFrame."""

    def table(self, spark: SparkSession, name: str) -> DataFrame: ...

    def query(self, spark: SparkSession, sql: str) -> DataFrame: ...


def validate_table_or_query(table: str | None, query: str | None) -> None:
    if not table and not query:
        raise ValueError("A database read needs a table or a query")


def read_database(
    spark: SparkSession,
    database: Database,
    table: str | None = None,
    query: str | None = None,
) -> DataFrame:
    """Run ``query`` if it is non-empty, otherwise read all of ``table``. Source types are preserved."""
    validate_table_or_query(table, query)
    return database.query(spark, query) if query else database.table(spark, table)


@dataclass(frozen=True)
class JdbcDatabase:
    """A database that executors read over JDBC.

    With a numeric, date or timestamp ``split_column``, the read is partitioned into one range per task.
    The split points come from ``cuts`` (see ``compute_split_points``), or from dividing ``bounds`` into
    ``splits`` equal ranges. ``bounds`` defaults to the column's minimum and maximum. The outer ranges are
    unbounded and the first includes nulls, so these settings affect only how rows are distributed.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    split_column: str | None = None
    splits: int = 16
    bounds: tuple[Bound, Bound] | None = None
    cuts: Sequence[Bound] = ()
    fetch_size: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def sql_server(
        cls, host: str, database: str, port: int | str = 1433, **settings: Any
    ) -> JdbcDatabase:
        url = f"jdbc:sqlserver://{host}:{port};databaseName={database}"
        return cls(url, jdbc_class=SQL_SERVER_CLASS, **settings)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return self._read(
            spark, name, self._ranges(spark, name) if self.split_column else None
        )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        # Wrap in a derived table, because Spark does not partition reads that use the query option.
        return self.table(spark, f"({_as_subquery(sql)}) selection")

    def _read(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        settings = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": True,
            **self.options,
        }
        properties = {
            key: str(value) for key, value in settings.items() if value is not None
        }
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def _ranges(self, spark: SparkSession, relation: str) -> list[str] | None:
        """Build one predicate per partition. Spark's ``partitionColumn`` rejects timestamps without a time zone."""
        col_name = '"' + self.split_column.replace('"', '""') + '"'
        split_points = list(
            dict.fromkeys(
                map(
                    _to_sql_literal,
                    sorted(self.cuts or self._even_cuts(spark, relation, col_name)),
                )
            )
        )
        if not split_points:
            return None
        inner_ranges = (
            f"{col_name} >= {start} AND {col_name} < {end}"
            for start, end in pairwise(split_points)
        )
        return [
            f"{col_name} < {split_points[0]} OR {col_name} IS NULL",
            *inner_ranges,
            f"{col_name} >= {split_points[-1]}",
        ]

    def _even_cuts(
        self, spark: SparkSession, relation: str, col_name: str
    ) -> list[Bound]:
        bounds_query = f"(SELECT MIN({col_name}) AS least_value, MAX({col_name}) AS greatest_value FROM {relation}) bounds"
        lower, upper = self.bounds or self._read(spark, bounds_query).first()
        return (
            []
            if lower == upper
            else [
                lower + (upper - lower) * n // self.splits
                for n in range(1, self.splits)
            ]
        )


@dataclass(frozen=True)
class ExportedDatabase:
    """Tables exported as Parquet, mapped from table name to path. Queries run in Spark SQL."""

    paths: Mapping[str, str]

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.paths[name])

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        # Unlike temporary views, CTEs are scoped to the statement.
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM parquet.{quoted(path)})"
            for name, path in self.paths.items()
        )
        return spark.sql(f"WITH {ctes} SELECT * FROM ({_as_subquery(sql)})")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    **settings: Any,
) -> DataFrame:
    """Read a table or query over JDBC using ``read_database``. ``settings`` are passed to ``JdbcDatabase``."""
    return read_database(spark, JdbcDatabase(url, **settings), table, query)


def compute_split_points(
    last_extract_df: DataFrame, col_name: str, num_splits: int
) -> list[Bound]:
    """Return column quantiles that divide the rows into ``num_splits`` similarly sized ranges, even under skew."""
    if num_splits < 2:
        return []
    percentiles = [n / num_splits for n in range(1, num_splits)]
    return (
        last_extract_df.select(
            F.percentile_approx(column(col_name), percentiles)
        ).first()[0]
        or []
    )


def _as_subquery(sql: str) -> str:
    """Strip any trailing semicolon, and append a newline in case the query ends with a comment."""
    return sql.strip().removesuffix(";") + "\n"


def _to_sql_literal(bound: Bound) -> str:
    """Format a bound as a SQL literal. Timestamps are truncated to seconds so that any database can parse them."""
    if isinstance(bound, datetime):
        bound = bound.replace(microsecond=0)
    return f"'{bound}'" if isinstance(bound, date) else str(bound)
