"""Run state predicates for the job run history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def succeeded() -> Column:
    return F.col("run_state") == "SUCCEEDED"


def failed() -> Column:
    """Match failed or timed-out runs. Cancelled and in-progress runs do not count as failures."""
    return F.col("run_state").isin("FAILED", "TIMEOUT")
