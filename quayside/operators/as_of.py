"""As-of (point-in-time) join: match each event to the version in effect at the event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.operators.frames import union_by_name
from quayside.operators.latest import latest_per_key
from quayside.operators.ordered import last_non_null, scan_groups
from quayside.workspace import materialize


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    event_time: str,
    version_time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add a ``version`` struct to ``events`` with the key's latest version at or before the event, or null.

    Ties on ``version_time`` are resolved by the highest ``tie_break`` values. Both sides are unioned
    into one timeline per key and scanned once, so cost scales with the sum of their sizes, not the product.
    """
    join_keys = [column(key) for key in on]
    valid_versions = versions.dropna(subset=[*on, version_time])
    version_rows = latest_per_key(
        valid_versions, [*on, version_time], [version_time, *tie_break]
    ).select(
        *join_keys,
        column(version_time).alias("_time"),
        F.struct(*(column(name) for name in versions.columns if name not in on)).alias(
            "_version"
        ),
    )
    # _event is null for versions, so they sort first. For events, it lets a skewed timestamp be split into chunks.
    event_rows = events.withColumns(
        {
            "_time": column(event_time),
            "_event": F.xxhash64(*map(column, events.columns)),
        }
    )
    timeline = materialize(union_by_name([event_rows, version_rows]))
    forward_filled = scan_groups(
        timeline, on, ["_time", "_event"], version=last_non_null(F.col("_version"))
    )
    return forward_filled.where(F.col("_event").isNotNull()).select(
        *map(column, events.columns), "version"
    )
