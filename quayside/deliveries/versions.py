"""Derive a change feed from files that are delivered only as full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.operators.ordered import next_row, scan_groups
from quayside.operators.standardize import landed_names
from quayside.sources.delimited import data_lines, fields_by_position


def diff_versions(library: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the change in each distinct row's count between consecutive file versions.

    Each line counts as +1 for its own version and -1 for the next. One aggregation sums the deltas,
    so every version is parsed once and no row-level join between versions is needed.
    """
    column_names = landed_names(columns)
    versions = library.select("relative_url", "version_no")
    next_versions = scan_groups(
        versions, ["relative_url"], ["version_no"], successor=next_row("version_no")
    )
    files = library.select("relative_url", "version_no", "file_text").join(
        next_versions, versions.columns
    )
    deltas = F.array(
        F.struct("version_no", F.lit(1).alias("lines")),
        F.struct("successor.version_no", F.lit(-1).alias("lines")),
    )
    return (
        data_lines(files)
        .select("relative_url", F.inline(deltas), *fields_by_position(column_names))
        .where(F.col("version_no").isNotNull())
        .groupBy("relative_url", "version_no", *map(column, column_names))
        .agg(F.sum("lines").alias("count_change"))
        .where(F.col("count_change") != 0)
    )
