"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``unix_timestamp`` first cast these values to the session time
zone, which can shift them at DST transitions. These expressions are independent of the time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``2025-03-01`` or ``2025-03-01 12:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, dropping fractional seconds."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * 86400
        + F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )
