"""Tests for triggers, pipeline configuration and the CLI, using files on disk."""

import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside import Folder, Table, append_crm_records, land, run_all
from quayside.catalog.columns import read_catalogue, register_datasets
from quayside.cli import main
from quayside.functions.times import timestamp_literal
from quayside.lineage.health import check_freshness
from quayside.plans.landing import LandingJob
from quayside.plans.pipeline import PipelineError, load_pipeline
from quayside.plans.trigger import LineageLog
from tests.support import SimulatedCrash, to_multiset, make_df, write_files

TRIGGER_TIME = datetime(2025, 1, 1)
PIPELINE_TOML = """
lineage_folder = "${LAKE}/lineage"
catalogue_table = "${DATABASE}.columns"

[connections.erp]
paths = { invoices = "${LANDING}/rows" }

[jobs.invoices]
source = "sqlserver"
connection = "erp"
query = "SELECT RowID FROM invoices WHERE RowID > 0"
target = "${LAKE}/invoices"

[jobs.changes]
source = "qlik"
path = "${LANDING}/rows"
catalog = "spark_catalog"
table = "${DATABASE}.changes"

[jobs.accounts]
source = "salesforce"
pages = "${LANDING}/crm"
table = "${DATABASE}.accounts"

[jobs.balances]
source = "onestream"
payloads = "${LANDING}/finance"
endpoint = "/reports/Balance"
table = "${DATABASE}.balances"

[jobs.payments]
source = "csv"
directory = "${LANDING}/payments"
delimiter = ";"
schema_file = "${LANDING}/payments.schema"
formats = { decimal_mark = "," }
target = "${LAKE}/payments"

[jobs.plans]
source = "sharepoint"
library = "${LANDING}/library"
relative_urls = ["/Sales/Plan [draft].csv"]
target = "${LAKE}/plans"
"""
DELIVERIES = {
    "crm/1.json": '{"records": [{"AccountName": "a"}, {"AccountName": "b"}]}',
    "payments/1.csv": "a;b\n1,5;x",
    "payments.schema": "column_no,source_name,declared_type,is_required\n1,AmountPaid,decimal,true",
    "library/Sales/Plan [draft].csv": "CustomerNo\nC1\nC2\nC3\nC4",
    "library/Other.csv": "CustomerNo\nC9",
}


def make_numbers_job(name, target, mode="append"):
    """Build a landing job that writes the numbers 0, 0, 1, 1, 2, 2."""

    def read(spark):
        return spark.range(6).selectExpr(
            "id div 2 AS Number", "map('of', 6) AS Details"
        )

    return LandingJob(name, "csv", "numbers", read, target, mode)


def with_crashing_target(job, write_condition):
    """Return a copy of ``job`` whose target writes only the rows matching ``write_condition``, then crashes."""

    class CrashingTarget(type(job.target)):
        def write(self, df, mode):
            super().write(df.where(write_condition), mode)
            raise SimulatedCrash

    return replace(job, target=CrashingTarget(job.target.name))


def test_ignore_mode_reports_zero_rows_when_target_exists(spark, out):
    counts = [
        land(spark.range(3), "csv", Folder(out.root), "ignore").row_count
        for _ in range(2)
    ]
    assert counts == [3, 0]


def test_each_crm_append_creates_a_separate_load(spark, out):
    pages = make_df(
        spark,
        "body string",
        [('{"records": [{"Id": "a", "attributes": {"type": "Account"}}]}',)],
    )
    first_load, second_load = (
        append_crm_records(spark, pages, out.table("accounts")) for _ in range(2)
    )
    assert to_multiset(
        second_load.read_back().select("id", "attributes.type")
    ) == to_multiset([("a", "Account")] * 2)
    assert first_load.read_own().count() == 1


def test_failed_job_is_logged_and_does_not_block_other_jobs(spark, out):
    shared_table = Table(out.table("numbers"))
    lineage = Table(out.table("lineage"))
    failing_job = replace(
        make_numbers_job("broken", Folder(out.path("x"))),
        read=lambda session: session.table("missing"),
    )
    run_all(
        spark,
        [
            failing_job,
            make_numbers_job("one", shared_table),
            make_numbers_job("two", shared_table),
        ],
        lineage,
    )
    log = LineageLog(spark, lineage)
    runs_df = log.runs().select(
        "job_name", "run_state", "row_count", F.col("error_message").contains("missing")
    )
    expected = [
        ("broken", "FAILED", None, True),
        ("one", "SUCCEEDED", 6, None),
        ("two", "SUCCEEDED", 6, None),
    ]
    assert to_multiset(runs_df) == to_multiset(expected)
    assert shared_table.read(spark).count() == 12
    freshness_df = check_freshness(
        log.history(), timestamp_literal("2025-01-01")
    ).select("target_dataset", "is_stale")
    assert dict(freshness_df.collect()) == {
        shared_table.name: False,
        out.path("x"): True,
    }


@pytest.mark.parametrize("written", ["false", "number = 1", "true"])
def test_resumed_append_writes_rows_exactly_once(spark, out, written):
    completed_job = make_numbers_job("done", Folder(out.path("done")))
    interrupted_job = make_numbers_job("stopped", Table(out.table("t")))
    lineage = Folder(out.path("lineage"))
    interrupted_job.run(spark)
    with pytest.raises(SimulatedCrash):
        run_all(
            spark,
            [completed_job, with_crashing_target(interrupted_job, written)],
            lineage,
            TRIGGER_TIME,
            parallel=False,
        )

    resumed_runs = run_all(
        spark, [completed_job, interrupted_job], lineage, TRIGGER_TIME
    )
    assert [(run.job_name, run.attempt, run.row_count) for run in resumed_runs] == [
        ("stopped", 2, 6)
    ]
    assert run_all(spark, [completed_job, interrupted_job], lineage, TRIGGER_TIME) == []
    assert to_multiset(
        interrupted_job.target.read(spark).select("number")
    ) == to_multiset(zip([0, 1, 2] * 4))


def test_trigger_rejects_duplicate_job_names(spark, out):
    with pytest.raises(ValueError, match="different names"):
        run_all(
            spark,
            [make_numbers_job("same", Folder(out.path("x")))] * 2,
            Folder(out.path("lineage")),
        )


def test_reregistering_dataset_replaces_only_its_columns(spark, out):
    catalogue_table = out.table("columns")
    register_datasets(
        spark,
        catalogue_table,
        {"a": spark.sql("SELECT 1 AS Old, 2 AS Gone"), "b": spark.range(0)},
    )
    register_datasets(spark, catalogue_table, {"a": spark.sql("SELECT 1 AS NewName")})
    source_columns_df = read_catalogue(spark, catalogue_table).dropna()
    assert to_multiset(source_columns_df) == to_multiset(
        [("a", 1, "NewName", "new_name", "int"), ("b", 1, "id", "id", "bigint")]
    )


def test_cli_ingests_all_six_sources_and_resumes(spark, out, tmp_path, monkeypatch):
    landing_dir = write_files(tmp_path, {**DELIVERIES, "pipeline.toml": PIPELINE_TOML})
    spark.range(3).toDF("RowID").write.parquet(f"{landing_dir}/rows")
    for name, value in {
        "LANDING": landing_dir,
        "LAKE": out.root,
        "DATABASE": out.database,
    }.items():
        monkeypatch.setenv(name, value)
    command = ["land", f"{landing_dir}/pipeline.toml", "--trigger", "2025-01-01T06:00"]

    assert main(command) == 1
    write_files(tmp_path, {"finance/reports/Balance/1.json": '{"Amount": 1}'})
    assert main(command) == 0

    runs_df = LineageLog(spark, Folder(out.path("lineage"))).runs()
    assert to_multiset(
        runs_df.select(
            "job_name", "source_system", "write_mode", "attempt", "row_count"
        )
    ) == to_multiset(
        [
            ("invoices", "sqlserver", "overwrite", 1, 2),
            ("changes", "qlik_replicate", "append", 1, 3),
            ("accounts", "salesforce", "append", 1, 2),
            ("balances", "onestream", "append", 1, None),
            ("balances", "onestream", "append", 2, 1),
            ("payments", "csv", "overwrite", 1, 1),
            ("plans", "sharepoint", "overwrite", 1, 4),
        ]
    )
    catalogue_df = read_catalogue(spark, out.table("columns")).where("ordinal = 1")
    assert ("payments", 1, "AmountPaid", "amount_paid", "decimal(18,2)") in to_multiset(
        catalogue_df
    )
    assert catalogue_df.count() == 6


def test_cli_lists_and_runs_builtin_jobs(spark, out, awkward_zone, capsys):
    assert main(["list"]) == 0
    assert re.search(
        "^column_name_collisions +Find", capsys.readouterr().out, re.MULTILINE
    )
    assert (
        main(["run", "column_name_collisions", awkward_zone, "--output", out.root]) == 0
    )
    assert to_multiset(
        spark.read.parquet(out.root).select("source_names")
    ) == to_multiset(zip(["GroupCode|group_code", "|"]))


def test_builtin_jobs_can_persist_targets_between_runs(spark, tmp_path, awkward_zone):
    command = [
        "run",
        "job_qlik_csv",
        awkward_zone,
        "--lake",
        str(tmp_path),
        "--database",
        "lasting",
    ]
    assert [main(command), main(command)] == [0, 0]
    target_df = spark.table("lasting.credit_changes")
    assert to_multiset(
        target_df.groupBy("ingestion_timestamp").count().select("count")
    ) == to_multiset([(8,), (8,)])
    assert all(str(tmp_path) in path for path in target_df.inputFiles())


def test_builtin_jobs_accept_settings_from_cli(spark, out, awkward_zone, capsys):
    command = ["run", "dataset_freshness", awkward_zone, "--output", out.root, "--set"]
    with pytest.raises(SystemExit):
        main([*command, "stale=2025-01-01"])
    assert "it has ['stale_before']" in capsys.readouterr().err
    assert main([*command, "stale_before=2025-03-02"]) == 0
    assert to_multiset(
        spark.read.parquet(out.root).where("NOT is_stale").select("target_dataset")
    ) == to_multiset(zip("bd"))


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        ('source = "ftp"', "source must be one of"),
        ('source = "csv"\ndirectory = "in"', "target"),
        (
            'source = "csv"\ndirectory = "in"\ntarget = "out"\nmode = "merge"',
            "Unknown write mode",
        ),
        (
            'source = "csv"\ndirectory = "${QUAYSIDE_UNSET}"\ntarget = "out"',
            "QUAYSIDE_UNSET is not set",
        ),
        ('source = "sqlserver"\nconnection = "erp"', "no connection 'erp'"),
    ],
)
def test_pipeline_config_errors_include_job_name(tmp_path, job, complaint):
    write_files(
        tmp_path, {"pipeline.toml": f'lineage_table = "lineage"\n[jobs.first]\n{job}'}
    )
    with pytest.raises(PipelineError, match=f"Job first: .*{complaint}"):
        load_pipeline(tmp_path / "pipeline.toml")


def test_example_pipeline_is_valid(monkeypatch):
    example_path = Path(__file__).parents[1] / "examples" / "pipeline.toml"
    for name in re.findall(r"\$\{(\w+)\}", example_path.read_text()):
        monkeypatch.setenv(name, "made-up")
    assert len({job.source_system for job in load_pipeline(example_path).jobs}) == 6
    assert [
        job.name for job in load_pipeline(example_path, only=["payments"]).jobs
    ] == ["payments"]
