"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.catalog.queries import approx_partition_distincts
from quayside.catalog.sketches import DailySketches, find_frequent_values
from quayside.changes.queries import approx_replication_lag
from quayside.expected_sql import expected_sql
from tests.support import to_multiset, make_df, run_sql


@pytest.fixture(params=["sample_zone", "awkward_zone"])
def zone_dir(request):
    return request.getfixturevalue(request.param)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, zone_dir):
    lags_by_date = defaultdict(list)
    for change in (
        run_sql(zone_dir, expected_sql("change_delays")).sort_by("delay").to_pylist()
    ):
        lags_by_date[change["changed_at"].date()].append(change["delay"])

    daily_stats = approx_replication_lag(spark, zone_dir).collect()
    assert sorted(row.commit_date for row in daily_stats) == sorted(lags_by_date)
    for row in daily_stats:
        exact_lags = lags_by_date[row.commit_date]
        assert (row.change_count, row.max_seconds) == (len(exact_lags), exact_lags[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_seconds"]
            tolerance = 0.005 * len(exact_lags) + 1
            min_rank = bisect_left(exact_lags, estimate) + 1
            max_rank = bisect_right(exact_lags, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(exact_lags)
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_per_day_month_and_table(spark, zone_dir):
    changes_by_period = defaultdict(list)
    for change in run_sql(
        zone_dir, "SELECT LandedAt, InvoiceID, CustomerID FROM invoice_changes"
    ).to_pylist():
        for period in (
            f"{change['LandedAt']:%Y-%m-%d}",
            f"{change['LandedAt']:%Y-%m}",
            "all",
        ):
            changes_by_period[period].append(change)

    period_stats = approx_partition_distincts(spark, zone_dir).collect()
    assert to_multiset(
        (row.period, row.row_count) for row in period_stats
    ) == to_multiset((p, len(rows)) for p, rows in changes_by_period.items())
    for row in period_stats:
        for key, estimate in (
            ("InvoiceID", row.invoice_estimate),
            ("CustomerID", row.customer_estimate),
        ):
            exact_count = len(
                {change[key] for change in changes_by_period[row.period]} - {None}
            )
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_reprocessing_a_day_overwrites_its_sketch(spark, out):
    sketches = DailySketches(out.table("sketches"), {"user": "name"})
    for rows in (
        [("2025-01-01", "a"), ("2025-01-02", "wrong")],
        [("2025-01-02", "a"), ("2025-01-02", "b")],
    ):
        sketches.summarize(make_df(spark, "at date, name string", rows), F.col("at"))
    assert ("all", "all", 3, 2) in to_multiset(sketches.estimates(spark))


def test_finds_value_at_frequency_threshold_among_rare_values(spark):
    df = spark.range(50_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id < 500 THEN -2 WHEN id % 3 > 0 THEN id END AS key",
        "NULL AS nothing",
    )
    assert to_multiset(find_frequent_values(df, ["key", "nothing"])) == to_multiset(
        [("key", "-1", 500, 50_000)]
    )
