"""Tests for streaming queries restarted after each delivery, with late, duplicate and replayed input."""

from datetime import date, datetime
from decimal import Decimal
from json import dumps
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from quayside.changes.feed import ChangeFeed
from quayside.changes.queries import invoice_replica
from quayside.changes.state import Replica
from quayside.crm.records import RecordTable
from quayside.sinks.tables import read_table
from quayside.sinks.upsert import KeyedTable, range_shard
from quayside.streaming.changes import HourlyActivity, start_landing_stream, replicate
from quayside.streaming.payments import PaymentInbox
from quayside.streaming.runner import Schedule, stream_landing_files, stream_whole_files
from quayside.streaming.stages import StageTracker
from quayside.workspace import Workspace
from tests.support import to_multiset, make_df, write_files

CHANGES_SCHEMA = """
    header__change_seq string, header__change_oper string, header__timestamp timestamp_ntz, LandedAt timestamp_ntz,
    RowID int, Note string
"""
ON_TIME_CHANGES = [
    ("1", "I", "2025-01-01 10:00:00", "2025-01-01 10:00:05", 1, "made"),
    ("3", "D", "2025-01-01 10:30:00", "2025-01-01 10:29:00", 1, "meaningless"),
    ("4", "U", "2025-01-01 10:59:59", "2025-01-01 11:59:59", 2, None),
]
LATE_CHANGES = [
    ("2", "U", "2025-01-01 10:10:00", "2025-01-11 10:10:00", 1, "too late"),
    ON_TIME_CHANGES[2],
]
PAGES_SCHEMA = "page_id bigint, body string"


@pytest.fixture
def deliver(spark, out):
    """Return a function that appends rows to the landing folder and processes new files with ``start_query``."""

    def append_and_process(schema, rows, start_query):
        make_df(spark, schema, rows).write.parquet(out.path("landing"), mode="append")
        start_query(
            stream_landing_files(spark, out.path("landing"), schema),
            Schedule(out.path("progress")),
        ).awaitTermination()

    return append_and_process


def test_each_file_is_ingested_exactly_once(spark, out, deliver):
    for rows in (ON_TIME_CHANGES, LATE_CHANGES, []):
        deliver(
            CHANGES_SCHEMA,
            rows,
            lambda stream_df, schedule: start_landing_stream(
                stream_df, "qlik", out.path("target"), schedule
            ),
        )
    ingested_df = spark.read.parquet(out.path("target")).select(
        "header__change_seq", "source_system"
    )
    assert to_multiset(ingested_df) == to_multiset(
        (row[0], "qlik") for row in ON_TIME_CHANGES + LATE_CHANGES
    )


def test_late_update_does_not_overwrite_tombstone(spark, out, deliver):
    replica = Replica(
        KeyedTable(out.table("replica"), ["row_id"], range_shard("row_id"))
    )
    for rows in (ON_TIME_CHANGES, LATE_CHANGES):
        deliver(
            CHANGES_SCHEMA,
            rows,
            lambda stream_df, schedule: replicate(stream_df, replica, schedule),
        )
    assert to_multiset(replica.table.read(spark)) == to_multiset(
        [(1, "3", True, None), (2, "4", False, None)]
    )


def test_hourly_activity_counts_each_change_once_in_its_commit_hour(
    spark, out, deliver
):
    activity = HourlyActivity(out.table("activity"), out.table("seen"))
    for rows in (ON_TIME_CHANGES, LATE_CHANGES):
        deliver(CHANGES_SCHEMA, rows, activity.watch)
    activity.apply(make_df(spark, CHANGES_SCHEMA, LATE_CHANGES))
    deliver(CHANGES_SCHEMA, [], activity.watch)
    hour_start = datetime(2025, 1, 1, 10)
    assert to_multiset(activity.read(spark)) == to_multiset(
        [
            (hour_start, "I", 1, 0, 5),
            (hour_start, "D", 1, 0, -60),
            (hour_start, "U", 2, 1, 864_000),
        ]
    )


def test_late_change_scans_only_its_day_partition(spark, out):
    def make_change(seq, day):
        return (
            str(seq),
            "U",
            f"2025-01-{day:02} 10:00:00",
            "2025-01-11 10:00:00",
            1,
            None,
        )

    activity = HourlyActivity(out.table("activity"), out.table("seen"))
    activity.apply(
        make_df(spark, CHANGES_SCHEMA, [make_change(day, day) for day in range(1, 11)])
    )
    for path in read_table(spark, activity.seen_table).inputFiles():
        if "day=2025-01-01" not in path:
            # Corrupt the intervening days so the test fails if their partitions are not pruned.
            Path(urlsplit(path).path).write_text("not Parquet")
    for _ in range(2):
        activity.apply(
            make_df(
                spark,
                CHANGES_SCHEMA,
                [make_change(11, 11), make_change(12, 1), make_change(1, 1)],
            )
        )
    counts_by_day = {
        row.hour_start.day: row.change_count for row in activity.read(spark).collect()
    }
    assert counts_by_day == dict.fromkeys(range(1, 12), 1) | {1: 2}


def merge_invoices(spark, table, numbers):
    changes_df = make_df(
        spark,
        CHANGES_SCHEMA,
        [(*ON_TIME_CHANGES[0][:4], n * 100_000, None) for n in numbers],
    )
    invoice_replica(table).merge(
        ChangeFeed.of(
            changes_df.withColumnRenamed("RowID", "InvoiceID"), ["invoice_id"]
        )
    )


def merge_payments(spark, table, numbers):
    csv_text = "PaymentID,PaidOn,AmountPaid" + "".join(
        f"\n{n * 100_000},2025-01-01,5" for n in numbers
    )
    files_df = make_df(
        spark,
        "file_path string, modified_at timestamp_ntz, file_text string",
        [("a", "2025-01-01", csv_text)],
    )
    PaymentInbox(table, Workspace(spark).path("quarantine")).apply(files_df, batch_id=0)


def make_crm_page_df(spark, numbers):
    records = [{"Id": f"001Zq000000{n}000XZZ", "SystemModstamp": "1"} for n in numbers]
    return make_df(spark, PAGES_SCHEMA, [(1, dumps({"records": records}))])


def merge_accounts(spark, table, numbers):
    RecordTable(table, "Id string, SystemModstamp string").merge(
        make_crm_page_df(spark, numbers)
    )


def merge_stages(spark, table, numbers):
    StageTracker(table).apply(make_crm_page_df(spark, numbers))


@pytest.mark.parametrize(
    "merge", [merge_invoices, merge_payments, merge_accounts, merge_stages]
)
def test_small_batch_rewrites_only_affected_files(spark, out, merge):
    merge(spark, out.table("t"), range(10))
    files_before = set(read_table(spark, out.table("t")).inputFiles())
    merge(spark, out.table("t"), [9])
    assert (
        len(files_before),
        len(files_before & set(read_table(spark, out.table("t")).inputFiles())),
    ) == (10, 9)


def test_payment_inbox_upserts_corrections_and_quarantines_invalid_lines(
    spark, out, tmp_path
):
    inbox = PaymentInbox(out.table("payments"), out.path("quarantine"))
    deliveries = {
        "1.csv": "PaymentID,PaidOn,AmountPaid\n1,2025-01-01,5\n2,2025-01-01,6",
        "2.csv": "amountpaid,paidon,paymentid\n5.5,2025-01-02,01\nsix,2025-01-02,2",
    }
    for name, csv_text in deliveries.items():
        stream_df = stream_whole_files(spark, write_files(tmp_path, {name: csv_text}))
        inbox.watch(stream_df, Schedule(out.path("progress"))).awaitTermination()
    payments_df = inbox.read(spark).select(
        "payment_id", "paid_on", "amount_paid", "times_seen"
    )
    assert to_multiset(payments_df) == to_multiset(
        [(1, date(2025, 1, 2), Decimal("5.5"), 2), (2, date(2025, 1, 1), Decimal(6), 1)]
    )
    assert to_multiset(
        spark.read.parquet(inbox.quarantine).select("line_no", "raw_line")
    ) == to_multiset([(3, "six,2025-01-02,2")])


def test_payment_batch_replay_is_idempotent(spark, out):
    inbox = PaymentInbox(out.table("payments"), out.path("quarantine"))
    file_row = (
        "a.csv",
        "2025-01-01",
        "PaymentID,PaidOn,AmountPaid\n1,2025-01-01,5\nbad",
    )
    for batch_id in (0, 0, 1, 1):
        inbox.apply(
            make_df(
                spark,
                "file_path string, modified_at timestamp_ntz, file_text string",
                [file_row],
            ),
            batch_id,
        )
    assert [payment.times_seen for payment in inbox.read(spark).collect()] == [2]
    assert spark.read.parquet(inbox.quarantine).count() == 2


def test_late_version_corrects_stage_transitions(spark, out, deliver):
    def make_page(page_id, *versions):
        records = [
            {"Id": key, "SystemModstamp": modstamp, "StageName": stage}
            for key, modstamp, stage in versions
        ]
        return [(page_id, dumps({"records": records}))]

    tracker = StageTracker(out.table("versions"))
    deliver(
        PAGES_SCHEMA,
        make_page(
            1, ("a", "1", "New"), ("a", "3", "Won"), ("b", "1", "New"), ("b", "2", None)
        ),
        tracker.watch,
    )
    assert to_multiset(tracker.changes(spark)) == to_multiset(
        [("a", "3", "New", "Won"), ("b", "2", "New", None)]
    )
    deliver(
        PAGES_SCHEMA,
        make_page(2, ("a", "2", "Won"), ("a", "1", "New"), ("a", None, "Lost")),
        tracker.watch,
    )
    assert to_multiset(tracker.changes(spark)) == to_multiset(
        [("a", "2", "New", "Won"), ("b", "2", "New", None)]
    )
