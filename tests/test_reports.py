"""Tests for reports on deliveries, change feeds and job runs, using hand-computed expected results."""

from datetime import datetime

from pyspark.sql import functions as F

from quayside.catalog.profile import profile_columns
from quayside.changes.checks import find_delivery_gaps
from quayside.changes.feed import ChangeFeed
from quayside.deliveries.drafts import draft_schema
from quayside.lineage.graph import find_outdated_targets
from quayside.lineage.health import find_outages
from quayside.sources.declared import DeclaredColumn, get_declared_schema
from tests.support import to_multiset, make_df


def make_runs_df(spark, *runs):
    """Build a job runs DataFrame from (state, target, inputs, start day, finish day) tuples, dated January 2025."""
    schema = """
        run_id int, run_state string, target_dataset string, input_datasets array<string>,
        started_at timestamp_ntz, finished_at timestamp_ntz
    """
    rows = [
        (n, *run[:3], *(day and f"2025-01-{day:02}" for day in run[3:]))
        for n, run in enumerate(runs)
    ]
    return make_df(spark, schema, rows)


def january_datetime(day, *time_parts):
    return datetime(2025, 1, day, *time_parts)


def test_draft_schema_tolerates_some_invalid_values_and_keeps_codes_as_strings(spark):
    rows = [
        ("0", "007", "1.5", "tbd", "n/a", None),
        ("1", "1", None, "2025-01-01", "n/a", None),
        *(
            (str(n), str(n), str(n), f"2025-01-0{n}", str(n), None)
            for n in range(2, 10)
        ),
    ]
    column_names = ["Id", "Code", "Amount", "Day", "Dirty", "Unused"]
    draft_df = draft_schema(
        make_df(spark, ", ".join(f"{name} string" for name in column_names), rows)
    )
    assert get_declared_schema(draft_df.withColumn("folder", F.lit("new")), "new") == [
        DeclaredColumn(1, "Id", "bigint", True),
        DeclaredColumn(2, "Code", "string", True),
        DeclaredColumn(3, "Amount", "decimal", False),
        DeclaredColumn(4, "Day", "date", True),
        DeclaredColumn(5, "Dirty", "string", True),
        DeclaredColumn(6, "Unused", "string", False),
    ]
    assert to_multiset(
        draft_df.where("bad_count > 0").select("source_name", "bad_count")
    ) == to_multiset([("Day", 1)])


def test_profile_computes_min_and_max_using_native_column_types(spark):
    df = make_df(
        spark,
        "`a.n` int, text string, nothing date",
        [(9, "9", None), (10, "10", None), (9, None, None)],
    )
    assert to_multiset(profile_columns(df)) == to_multiset(
        [
            ("a.n", 3, 0, 2, "9", "10", None),
            ("text", 3, 1, 2, "10", "9", 2),
            ("nothing", 3, 3, 0, None, None, None),
        ]
    )


def test_delivery_gap_must_exceed_threshold_and_deduplicates_backlog(spark):
    arrivals = [
        ("1", "10:00:00"),
        ("2", "11:00:00"),
        ("3", "12:00:01"),
        ("3", "12:00:01"),
        ("4", "12:00:01"),
    ]
    changes = [(sequence, f"2025-01-01 {time}") for sequence, time in arrivals]
    feed = ChangeFeed.of(
        make_df(spark, "header__change_seq string, LandedAt timestamp_ntz", changes), []
    )
    assert to_multiset(find_delivery_gaps(feed)) == to_multiset(
        [(january_datetime(1, 11), january_datetime(1, 12, 0, 1), 3601, 2)]
    )


def test_outage_ends_only_on_successful_run(spark):
    states = [
        "SUCCEEDED",
        "FAILED",
        "STOPPED",
        "TIMEOUT",
        "SUCCEEDED",
        "SUCCEEDED",
        "FAILED",
    ]
    runs_df = make_runs_df(
        spark,
        *((state, "t", [], day, day + 1) for day, state in enumerate(states, start=1)),
    )
    assert to_multiset(find_outages(runs_df)) == to_multiset(
        [
            ("t", 1, january_datetime(2), 2, 4, january_datetime(6)),
            ("t", 6, january_datetime(7), 1, None, None),
        ]
    )


def test_target_is_outdated_if_input_finished_after_target_run_started(spark):
    runs_df = make_runs_df(
        spark,
        ("SUCCEEDED", "mart", ["old", "new", "new", "broken", "mart", None], 5, 8),
        ("SUCCEEDED", "old", None, 1, 5),
        ("SUCCEEDED", "new", [], 4, 6),
        ("FAILED", "broken", ["new"], 1, 9),
        ("RUNNING", "mart", ["new"], 9, None),
    )
    assert to_multiset(find_outdated_targets(runs_df)) == to_multiset(
        [("mart", "new", january_datetime(5), january_datetime(6))]
    )
