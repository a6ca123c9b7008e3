"""Tests for jobs that maintain or rewrite a table across runs. All personal data is synthetic."""

import json

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside import Table, land, write_table
from quayside.deliveries.manifest import Manifest
from quayside.finance.balances import BalanceTable
from quayside.maintenance import compaction, erasure
from quayside.maintenance.compaction import compact_table, deduplicate_and_cluster
from quayside.maintenance.queries import erase_requested_customers
from quayside.maintenance.rollback import roll_back_load
from quayside.marts.star import Dimension, FactTable
from quayside.quality.control_totals import reconcile_control_totals
from quayside.sinks import rewrite
from quayside.sinks.tables import read_table
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    to_multiset,
    with_read_counter,
    make_df,
    largest_task_share,
    get_query_plan,
)


def test_compaction_keeps_earliest_ingested_rows_and_reduces_file_count(spark, out):
    table = Table(out.table("changes"), partition_cols=["month"])
    df = make_df(
        spark,
        "seq int, month string",
        [(n % 10, ("01", None)[n % 2]) for n in range(12)],
    ).repartition(4)
    first_load, _ = (land(df, "qlik_replicate", table, "append") for _ in range(2))
    for _ in range(2):
        compact_table(spark, table.name, ["seq"])
        assert to_multiset(table.read(spark)) == to_multiset(first_load.read_own())
        assert to_multiset(table.read(spark).select("seq", "month")) == to_multiset(
            df.distinct()
        )
        assert len(table.read(spark).inputFiles()) == 2


def test_compaction_can_skip_old_partitions(spark, out):
    table = Table(out.table("changes"), partition_cols=["month"])
    land(
        make_df(
            spark, "seq int, month string", [(1, "01"), (1, "01"), (2, None), (3, None)]
        ),
        "csv",
        table,
        "append",
    )
    latest_load = land(
        make_df(spark, "seq int, month string", [(2, None)]), "csv", table, "append"
    )
    compact_table(
        spark,
        table.name,
        ["seq"],
        touched_by=F.col("ingestion_timestamp") >= F.lit(latest_load.ingested_at),
    )
    assert to_multiset(table.read(spark).select("seq")) == to_multiset(
        zip([1, 1, 2, 3])
    )


def test_compaction_recovers_from_failure_after_truncate(spark, out, monkeypatch):
    def truncate_and_fail(_df, name, _scope):
        spark.sql(f"TRUNCATE TABLE {name}")
        raise OSError

    table = Table(out.table("changes"))
    land(make_df(spark, "seq int", zip([1, 1, 2])), "csv", table, "append")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(rewrite, "replace_rows", truncate_and_fail)
        compact_table(spark, table.name, ["seq"])
    compact_table(spark, table.name, ["seq"])
    assert to_multiset(table.read(spark).select("seq")) == to_multiset(zip([1, 2]))


def test_compaction_shuffles_full_rows_once(spark, sample_zone):
    df = spark.read.parquet(f"{sample_zone}/invoice_changes.parquet")
    timestamped_df = df.withColumn("ingestion_timestamp", F.col("LandedAt"))
    assert (
        get_query_plan(
            deduplicate_and_cluster(
                timestamped_df, ["header__change_seq"], ["CompanyCode"]
            )
        ).count(") Exchange")
        == 1
    )


def test_compaction_deduplicates_across_partitions_and_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(compaction, "MANY_COPIES", 5)
    rows = [
        (1, "b", 1),
        (1, "a", 2),
        (None, None, 2),
        (None, "a", 1),
        (3, "a", 5),
        *((2, "a", n) for n in range(9)),
    ]
    deduped_df = deduplicate_and_cluster(
        make_df(spark, "seq int, month string, ingestion_timestamp int", rows),
        ["seq"],
        ["month"],
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(1, "b", 1), (None, "a", 1), (3, "a", 5), (2, "a", 0)]
    )


def test_compaction_reads_input_once_to_count_and_once_to_shuffle(spark):
    input_df = make_df(
        spark,
        "seq int, month string, ingestion_timestamp int",
        [(n % 10, "a", n) for n in range(20)],
    )
    tracked_df, read_counter = with_read_counter(input_df)
    assert to_multiset(
        deduplicate_and_cluster(tracked_df, ["seq"], ["month"])
    ) == to_multiset((n, "a", n) for n in range(10))
    assert read_counter.value == 2 * 20


def test_compaction_balances_range_partitions_despite_hot_key(spark, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_SAMPLE", 5)
    df = spark.range(50_000).selectExpr(
        "IF(id < 20000, id div 2, 0) AS seq", "id % 2 AS ingestion_timestamp"
    )
    deduped_df = deduplicate_and_cluster(
        df.withColumn("month", F.expr("least(seq div 100, 20)")), ["seq"], ["month"]
    )
    assert to_multiset(deduped_df.select("seq", "ingestion_timestamp")) == to_multiset(
        (n, 0) for n in range(10_000)
    )
    assert largest_task_share(deduped_df) < 1.25 / 8
    partition_ids = [
        partition_id
        for _, partition_id in sorted(
            deduped_df.select("seq", F.spark_partition_id()).collect()
        )
    ]
    assert partition_ids == sorted(partition_ids)


@pytest.mark.parametrize(
    ("rows", "counts", "kept"),
    [
        ([], [], []),
        (
            [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "")],
            [("a", 2), ("b", 1), (None, 2)],
            [1, None],
        ),
    ],
)
def test_compaction_returns_original_row_count_per_partition(
    spark, out, rows, counts, kept
):
    table = Table(out.table("changes"), partition_cols=["month"])
    land(make_df(spark, "seq int, month string", rows), "csv", table, "append")
    assert to_multiset(compact_table(spark, table.name, ["seq"])) == to_multiset(counts)
    assert to_multiset(table.read(spark).select("seq")) == to_multiset(zip(kept))


@pytest.mark.parametrize("partition_cols", [[], ["month"]])
def test_rollback_removes_only_target_load_when_retried_after_crash(
    spark, out, monkeypatch, partition_cols
):
    def crash(*_args):
        raise SimulatedCrash

    table = Table(out.table("changes"), partition_cols=partition_cols)
    batches = [
        [(1, "01"), (2, "02"), (2, "02")],
        [(2, "02"), (3, "it's"), (4, None)],
        [(2, "02")],
    ]
    loads = [
        land(make_df(spark, "seq int, month string", rows), "csv", table, "append")
        for rows in batches
    ]
    expected = to_multiset(loads[0].read_own().union(loads[2].read_own()))
    files_before = set(table.read(spark).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(rewrite, "replace_rows", crash)
        roll_back_load(spark, table.name, loads[1].ingested_at)
    for _ in range(2):
        roll_back_load(spark, table.name, loads[1].ingested_at)
        assert to_multiset(table.read(spark)) == expected
    assert files_before & set(table.read(spark).inputFiles()) == {
        path for path in files_before if "month=01" in path
    }


def test_star_schema_preserves_surrogate_keys_and_resolves_late_arriving_members(
    spark, out
):
    dimension = Dimension(out.table("members"), "member_id", "member_key")
    facts = FactTable(out.table("facts"), "fact_id", dimension)

    def load_batch(member_rows, fact_rows):
        members_df = make_df(spark, "member_id long, city string", member_rows)
        facts.load(
            members_df, make_df(spark, "fact_id long, member_id long", fact_rows)
        )

    load_batch([(50, "Ur")], [(1, 50), (2, 70), (3, None), (4, 90)])
    files_before = set(facts.read(spark).inputFiles())
    for _ in range(2):
        load_batch(
            [(70, "Kish"), (10, None), (50, "Uruk")], [(4, 90), (5, 70), (6, 20)]
        )
    assert to_multiset(dimension.read(spark)) == to_multiset(
        [
            (None, 0, "none", None),
            (50, 1, "known", "Uruk"),
            (70, 2, "late", "Kish"),
            (90, 3, "placeholder", None),
            (10, 4, "known", None),
            (20, 5, "placeholder", None),
        ]
    )
    assert to_multiset(facts.read(spark)) == to_multiset(
        [(1, 1), (2, 2), (3, 0), (4, 3), (5, 2), (6, 5)]
    )
    assert files_before < set(facts.read(spark).inputFiles())


@pytest.fixture
def erase(spark, out):
    people = [(1, "erase me", True), (2, "Kim", None), (3, "erase me", True)]
    notes = [
        (1, "erase me", "a"),
        (1, "erase me", "b"),
        (2, "stays", "b"),
        (None, "stays", "c"),
    ]
    write_table(
        make_df(spark, "id int, name string, asked boolean", people),
        out.table("people"),
    )
    write_table(
        make_df(spark, "id int, memo string, part string", notes),
        out.table("notes"),
        partition_cols=["part"],
    )
    dependents = [erasure.DependentTable(out.table("notes"), "note_rows", ["memo"])]
    return lambda: erasure.erase(
        spark, out.table("people"), "id", F.col("asked"), dependents, out.table("audit")
    )


def test_erasure_purges_values_from_all_files(spark, out, erase):
    erase()
    erase()
    expected_notes = [
        (None, None, "a"),
        (None, None, "b"),
        (2, "stays", "b"),
        (None, "stays", "c"),
    ]
    assert to_multiset(read_table(spark, out.table("notes"))) == to_multiset(
        expected_notes
    )
    assert to_multiset(read_table(spark, out.table("people"))) == to_multiset(
        [(2, "Kim", None)]
    )
    assert to_multiset(
        read_table(spark, out.table("audit")).drop("started_at")
    ) == to_multiset([(1, 2, 0), (3, 0, 0)])
    assert not any(
        "erase me" in str(pq.ParquetFile(path).read().to_pylist())
        for path in ds.dataset(out.root).files
    )


def test_erasure_does_not_rewrite_unaffected_partitions(spark, out, erase):
    files_before = set(read_table(spark, out.table("notes")).inputFiles())
    erase()
    assert files_before & set(read_table(spark, out.table("notes")).inputFiles()) == {
        p for p in files_before if "part=c" in p
    }


def test_erasure_handles_table_partitioned_by_key(spark, out):
    write_table(
        make_df(spark, "id int, asked boolean", [(1, True), (2, False)]),
        out.table("people"),
    )
    notes_df = make_df(
        spark, "note string, id bigint", [("a", 1), ("b", 2), ("c", None)]
    )
    write_table(notes_df, out.table("notes"), partition_cols=["id"])
    dependents = [erasure.DependentTable(out.table("notes"), "note_rows")]
    erasure.erase(
        spark, out.table("people"), "id", F.col("asked"), dependents, out.table("audit")
    )
    assert to_multiset(read_table(spark, out.table("notes"))) == to_multiset(
        [("a", None), ("b", 2), ("c", None)]
    )


@pytest.mark.parametrize(
    ("step", "call"),
    [("write_table", 1), ("rewrite_table", 1), ("delete_rows", 1), ("write_table", 2)],
)
@pytest.mark.parametrize("is_done", [False, True])
def test_erasure_retry_after_crash_produces_same_audit_records(
    spark, out, erase, monkeypatch, step, call, is_done
):
    original_step, calls = getattr(erasure, step), []

    def crash_on_nth_call(*args):
        calls.append(step)
        if len(calls) < call or is_done:
            original_step(*args)
        if len(calls) == call:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(erasure, step, crash_on_nth_call)
        erase()
    erase()
    assert to_multiset(
        read_table(spark, out.table("audit")).drop("started_at")
    ) == to_multiset([(1, 2, 0), (3, 0, 0)])
    assert to_multiset(read_table(spark, out.table("people"))) == to_multiset(
        [(2, "Kim", None)]
    )


def test_erasure_job_rewrites_only_affected_partitions(spark, out, tmp_path):
    invoice_schema = (
        "CustomerID long, MemoText string, InvoiceDate date, LandedAt timestamp_ntz"
    )
    rows = [
        (1, "erase me", "2025-01-01", "2025-01-01"),
        (500_000, "stays", "2025-02-01", "2025-02-01"),
    ]
    customers = make_arrow_table(
        "CustomerID long, EraseRequested boolean", [(1, False), (500_000, False)]
    )
    source_tables = {"erp_customers": customers} | dict.fromkeys(
        ["erp_invoices", "invoice_changes"], make_arrow_table(invoice_schema, rows)
    )
    for name, table in source_tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    def list_data_files():
        return {
            path
            for name in source_tables
            for path in read_table(spark, out.table(name)).inputFiles()
        }

    assert erase_requested_customers(spark, str(tmp_path), out).isEmpty()
    request_df = read_table(spark, out.table("erp_customers")).where("customer_id = 1")
    rewrite.rewrite_table(
        request_df.withColumn("erase_requested", F.lit(True)),
        out.table("erp_customers"),
        "dynamic",
    )
    files_before = list_data_files()
    assert to_multiset(
        erase_requested_customers(spark, str(tmp_path), out)
    ) == to_multiset([(1, 1, 1, 0)])
    unchanged_partitions = {
        path.split("/")[-2] for path in files_before & list_data_files()
    }
    assert unchanged_partitions == {
        "id_range=5",
        "invoice_month=2025-02",
        "landed_month=2025-02",
    }


def test_restatement_keeps_latest_payload_per_slice_regardless_of_arrival_order(
    spark, out
):
    def make_payload(payload_id, fetched_at, *cells):
        body = json.dumps(
            [
                {"EntityCode": entity, "AccountCode": account}
                for entity, account in cells
            ]
        )
        return make_df(
            spark,
            "payload_id bigint, fetched_at timestamp_ntz, body string",
            [(payload_id, fetched_at, body)],
        )

    balances = BalanceTable(out.table("balances"))
    latest_df = make_payload(1, "2025-03-01", ("E", "kept"), ("E", "kept"))
    earliest_df = make_payload(2, "2025-01-01", ("E", "withdrawn"), (None, "other"))
    late_arriving_df = make_payload(3, "2025-02-01", ("E", "late"))
    for payloads_df in (earliest_df, latest_df, late_arriving_df.union(latest_df)):
        balances.restate(payloads_df)
    result_df = balances.read(spark).select("entity_code", "account_code", "pull_count")
    assert to_multiset(result_df) == to_multiset(
        [("E", "kept", 3), ("E", "kept", 3), (None, "other", 1)]
    )


def test_manifest_prefers_registered_file_over_older_duplicate(spark, out):
    files_df = make_df(
        spark,
        "file_path string, folder string, modified_at timestamp_ntz, file_text string",
        [
            ("listed", "a", "2025-02-01", "x"),
            ("older", "a", "2025-01-01", "x"),
            ("elsewhere", "b", "2025-01-01", "x"),
        ],
    )
    manifest = Manifest(spark, out.table("manifest"))
    manifest.register(files_df.where("file_path = 'listed'"))
    manifest.register(files_df)
    assert manifest.entries().count() == 3
    assert to_multiset(
        manifest.without_redeliveries(files_df).select("file_path")
    ) == to_multiset(zip(["listed", "elsewhere"]))


def test_control_totals_detect_content_mismatch_when_counts_and_sums_match(spark):
    cases = {
        "reordered": ([("a", None), ("b", None)], [("b", None), ("a", None)]),
        "repeats": (
            [("a", None), ("a", None), ("b", None)],
            [("a", None), ("b", None), ("b", None)],
        ),
        "emptied": ([("", None)], [(None, None)]),
        "microsecond": ([("a", "2025-01-01 00:00:00.000001")], [("a", "2025-01-01")]),
    }
    schema = "kind string, amount decimal(18,2), text string, at timestamp_ntz"
    source_df, target_df = (
        make_df(
            spark,
            schema,
            [
                (kind, "1.00", *row)
                for kind, sides in cases.items()
                for row in sides[side]
            ],
        )
        for side in (0, 1)
    )
    result_df = reconcile_control_totals(source_df, target_df, "kind", "amount").select(
        "kind", "same_content"
    )
    assert dict(result_df.collect()) == {kind: kind == "reordered" for kind in cases}
