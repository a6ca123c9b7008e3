"""Tests for database sources, using Derby. It ships with Spark, runs in the session's JVM and opens no port."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quayside import ExportedDatabase, JdbcDatabase, read_jdbc, run_all, sqlserver_job
from quayside.plans.incremental import IncrementalExtract
from quayside.plans.pipeline import load_pipeline
from quayside.sources.database import compute_split_points
from tests.support import to_multiset, make_df, largest_task_share, get_query_plan

INVOICES_SCHEMA = "InvoiceID bigint, CompanyCode string, NetAmount decimal(18,2), ModifiedAt timestamp_ntz"
INVOICES = [
    *(
        (number, "07", f"{number}.50", f"2025-01-{number:02} 10:00:00.25")
        for number in range(1, 21)
    ),
    (-5, "7", None, None),
    (None, None, "0.01", "2025-01-01"),
]


@pytest.fixture(scope="module")
def invoices(spark):
    return make_df(spark, INVOICES_SCHEMA, INVOICES)


@pytest.fixture(scope="module")
def url(spark, invoices, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    invoices.write.jdbc(f"{jdbc_url};create=true", "invoices")
    return jdbc_url


def test_jdbc_read_preserves_types_and_values(spark, url, invoices):
    df = read_jdbc(spark, url, "invoices", query="")
    assert df.dtypes == invoices.dtypes
    assert to_multiset(df) == to_multiset(invoices)


def test_query_takes_precedence_over_table(spark, url):
    df = read_jdbc(
        spark, url, "missing", 'SELECT "InvoiceID" FROM invoices WHERE "InvoiceID" < 2;'
    )
    assert to_multiset(df) == to_multiset([(-5,), (1,)])


def test_job_requires_table_or_query(url):
    with pytest.raises(ValueError, match="table or a query"):
        sqlserver_job(JdbcDatabase(url), "/nowhere", table="", query=None)


@pytest.mark.parametrize(
    "settings",
    [
        {"table": "invoices", "split_column": "InvoiceID"},
        {"table": "invoices", "split_column": "InvoiceID", "bounds": (5, 10)},
        {"table": "invoices", "split_column": "NetAmount"},
        {"table": "invoices", "split_column": "ModifiedAt"},
        {"query": "SELECT * FROM invoices -- all of them", "split_column": "InvoiceID"},
    ],
)
def test_partitioned_read_does_not_drop_or_duplicate_rows(
    spark, url, invoices, settings
):
    df = read_jdbc(spark, url, splits=4, **settings)
    assert df.rdd.getNumPartitions() == 4
    assert to_multiset(df) == to_multiset(invoices)


def test_split_points_from_previous_extract_balance_partitions(spark, url, invoices):
    df = read_jdbc(
        spark,
        url,
        "invoices",
        split_column="InvoiceID",
        cuts=compute_split_points(invoices, "InvoiceID", 3),
    )
    assert to_multiset(df) == to_multiset(invoices)
    assert largest_task_share(df) < 0.4


def test_filters_and_projections_are_pushed_down(spark, url):
    plan = get_query_plan(
        read_jdbc(spark, url, "invoices").where("InvoiceID > 10").select("NetAmount")
    )
    assert "*GreaterThan(InvoiceID,10)" in plan
    assert "ReadSchema: struct<NetAmount" in plan


def test_extract_is_partitioned_by_standardized_column_names(spark, out, url, invoices):
    job = sqlserver_job(
        JdbcDatabase(url),
        out.path("invoices"),
        "invoices",
        partition_cols=" company_code, ",
    )
    load = job.run(spark)
    assert load.row_count == len(INVOICES)
    assert to_multiset(
        load.read_back().drop("ingestion_timestamp", "source_system")
    ) == to_multiset(invoices)
    assert any("company_code=07" in path for path in load.read_back().inputFiles())


def test_pipeline_config_sets_read_partitioning_per_job(spark, url, tmp_path):
    config_toml = f"""
        lineage_table = "lineage"
        connections.erp.url = "{url}"
        [jobs.invoices]
        source = "sqlserver"
        connection = "erp"
        table = "invoices"
        target = "/nowhere"
        split_column = "ModifiedAt"
        cuts = [2025-01-05T00:00:00, 2025-01-10T00:00:00]
    """
    (tmp_path / "pipeline.toml").write_text(config_toml)
    [job] = load_pipeline(tmp_path / "pipeline.toml").jobs
    rows_per_partition = job.read(spark).groupBy(F.spark_partition_id()).count()
    assert dict(rows_per_partition.collect()) == {0: 6, 1: 5, 2: 11}


def test_connection_repr_hides_password():
    # These are dummy credentials.
    connection = JdbcDatabase.sql_server(
        "db.example", "erp", user="reader", password="made-up"
    )
    assert connection.url == "jdbc:sqlserver://db.example:1433;databaseName=erp"
    assert "made-up" not in repr(connection)


def test_incremental_extract_loads_rows_exactly_once_after_interrupted_run(spark, out):
    def make_database(*rows):
        path = out.path(uuid.uuid4().hex)
        make_df(spark, "Id int, ModifiedAt timestamp_ntz", rows).write.parquet(path)
        return ExportedDatabase({"rows": path})

    undated_row = (1, None)
    earlier_row = (2, "2025-01-01 00:00:00.000001")
    later_row = (3, "2025-01-01 00:00:00.000002")
    extract = IncrementalExtract(
        "rows", "ModifiedAt", out.path("target"), out.path("marks")
    )
    extract.run(spark, make_database(undated_row))
    extract.run(spark, make_database(undated_row, earlier_row))
    updated_db = make_database(undated_row, earlier_row, later_row)
    extract.extract(spark, updated_db, *extract.next_run(spark))

    restarted = replace(extract)
    assert "GreaterThan(ModifiedAt" in get_query_plan(
        restarted.run(spark, updated_db).source
    )
    final_load = restarted.run(spark, updated_db)
    assert final_load.row_count == 0
    assert to_multiset(final_load.read_back().select("id", "run_no")) == to_multiset(
        [(1, 1), (2, 2), (3, 3)]
    )


def test_incremental_extract_works_over_jdbc(spark, out, url):
    extract = IncrementalExtract(
        "invoices", "ModifiedAt", out.path("target"), out.path("marks")
    )
    assert [extract.run(spark, JdbcDatabase(url)).row_count for _ in range(2)] == [
        len(INVOICES),
        0,
    ]


def test_incremental_job_appends_only_new_rows_on_each_run(spark, out, tmp_path):
    config_toml = f"""
        lineage_folder = "{out.path("lineage")}"
        connections.erp.paths.rows = "{out.path("source")}"
        [jobs.rows]
        source = "sqlserver"
        connection = "erp"
        table = "rows"
        modified_column = "ModifiedAt"
        target = "{out.path("target")}"
    """
    (tmp_path / "pipeline.toml").write_text(config_toml)
    pipeline, runs = load_pipeline(tmp_path / "pipeline.toml"), []
    for days in (["2025-01-01", "2025-01-02"], ["2025-01-03"]):
        make_df(spark, "ModifiedAt date", zip(days)).write.parquet(
            out.path("source"), mode="append"
        )
        runs += run_all(
            spark, pipeline.jobs, pipeline.lineage, catalogue=out.table("columns")
        )
    assert [(run.write_mode, run.row_count) for run in runs] == [
        ("append", 2),
        ("append", 1),
    ]
    assert spark.read.parquet(out.path("target")).count() == 3
