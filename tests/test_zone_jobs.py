"""Tests that compare each built-in job's output with its reference SQL."""

import pytest

from quayside.cli import discover_zone_jobs
from quayside.expected_sql import expected_sql, list_statement_names
from tests.support import assert_matches_sql, compare_selected_jobs

JOBS = discover_zone_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]


@pytest.fixture(scope="module")
def comparisons(request):
    return compare_selected_jobs(request, JOBS, expected_sql)


@pytest.mark.parametrize("zone", ["sample_zone", "awkward_zone"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, zone):
    comparisons[name, zone].result()


def test_only_approximate_and_ml_jobs_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_SQL) == {
        "account_customer_matcher",
        "approx_partition_distincts",
        "approx_replication_lag",
        "column_tag_classifier",
        "run_duration_model",
    }


@pytest.mark.parametrize(
    "name", ["cdc_credit_as_of_invoice", "cdc_daily_net_changes", "column_profile"]
)
def test_job_matches_reference_sql_in_dst_time_zone(
    spark, configure, awkward_zone, name
):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    assert_matches_sql(
        JOBS[name](spark, awkward_zone), awkward_zone, expected_sql(name)
    )
