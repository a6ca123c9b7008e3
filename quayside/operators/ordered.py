"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task, which fails when one key has a third of the rows.
``scan_groups`` splits such a group into consecutive chunks at sampled split points, evaluates the window
per chunk, and corrects the results across chunk boundaries using a one-row summary of each chunk.
Sampling only affects load balancing: any choice of split points gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.binding import with_computed_once
from quayside.functions.names import column, quoted
from quayside.session import get_shuffle_partitions
from quayside.workspace import materialize

MIN_CHUNK_ROWS = 1_000
# Limits the size of both broadcast tables: the split points and the per-chunk summaries.
MAX_SPLIT_POINTS = 20_000
_CHUNKS_PER_TASK = 12
_SAMPLES_PER_CHUNK = 20
_MIN_SAMPLES_PER_RANGE = 300
# Enough samples to keep range sizes within a few percent. A single task sorts them all, hence the overall cap.
_SAMPLES_PER_RANGE = 2_000
_MAX_RANGE_SAMPLES = 1_000_000


@dataclass(frozen=True)
class Scan:
    """A window computation decomposed into chunk-local and cross-chunk steps."""

    inside: Callable[[WindowSpec], Column]
    """Computes a row's local result within its own chunk."""
    summary: Callable[[Column, Column], Column]
    """Aggregates a chunk, given its rows' ``inside`` results and sort keys."""
    outside: Callable[[Column, WindowSpec], Column]
    """Computes the carry from the group's other chunks, given their ordered summaries."""
    combine: Callable[[Column, Column], Column] = F.coalesce
    """Merges ``inside`` and ``outside`` into a row's final result. ``outside`` is null for unsplit groups."""
    counts_rows: bool = False
    """Whether the summary is sensitive to duplicate rows or depends on the ``inside`` results."""


@dataclass(frozen=True)
class _SplitPoints:
    """Chunk boundaries for the oversized groups."""

    positions: DataFrame
    most_in_a_group: int
    copies_fill_a_chunk: bool


def previous_row(*cols: str) -> Scan:
    """Build a scan that returns ``cols`` from the previous row as a struct, or null for a group's first row."""
    row = _struct(cols)
    return Scan(
        inside=lambda window: F.lag(row).over(window),
        summary=lambda _, sort_key: F.max_by(row, sort_key),
        outside=lambda summary, window: F.lag(summary).over(window),
    )


def next_row(*cols: str) -> Scan:
    """Build a scan that returns ``cols`` from the next row as a struct, or null for a group's last row."""
    row = _struct(cols)
    return Scan(
        inside=lambda window: F.lead(row).over(window),
        summary=lambda _, sort_key: F.min_by(row, sort_key),
        outside=lambda summary, window: F.lead(summary).over(window),
    )


def running_count(condition: Column) -> Scan:
    """Build a scan that counts the rows matching ``condition`` up to and including the current row."""
    return Scan(
        inside=lambda window: F.count_if(condition).over(_cumulative_window(window, 0)),
        summary=lambda *_: F.count_if(condition),
        outside=lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
        counts_rows=True,
    )


def last_non_null(value: Column) -> Scan:
    """Build a forward-fill scan that returns the last non-null ``value`` up to and including the current row."""
    return Scan(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=lambda _, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        outside=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


def preceding_values(value: Column, count: int) -> Scan:
    """Build a scan that collects ``value`` (must be non-null) from up to ``count`` preceding rows, oldest first."""

    def take_last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    return Scan(
        inside=lambda window: F.collect_list(value).over(
            window.rowsBetween(-count, -1)
        ),
        summary=lambda local, sort_key: F.max_by(
            take_last(F.array_append(local, value)), sort_key
        ),
        outside=lambda tail, window: F.flatten(
            F.collect_list(tail).over(window.rowsBetween(-count, -1))
        ),
        combine=lambda local, carry: F.coalesce(
            take_last(F.concat(carry, local)), local
        ),
        counts_rows=True,
    )


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    distinct: bool = False,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    With ``distinct``, exact duplicates are removed first. ``rows`` is read several times, so
    materialize it beforehand if it is expensive to compute.
    """
    cuts = _sample_split_points(rows, keys, order)
    chunk_keys = [column(key) for key in (keys if cuts is None else [*keys, "_chunk"])]
    window = Window.partitionBy(*chunk_keys).orderBy(*map(column, order))
    local_exprs = {name: scan.inside(window) for name, scan in scans.items()}

    def scan_chunks(chunked: DataFrame) -> DataFrame:
        if distinct:
            # Reusing the window's shuffle is cheaper, unless heavy duplication requires deduplicating before it.
            deduplicate_first = cuts is not None and cuts.copies_fill_a_chunk
            chunked = (
                chunked if deduplicate_first else chunked.repartition(*chunk_keys)
            ).distinct()
        return chunked.withColumns(local_exprs)

    if cuts is None:
        return scan_chunks(rows)

    group_key = _struct(keys)
    sort_key = _struct(order)
    oversized_groups = _with_chunk_id(rows, group_key, sort_key, cuts, "inner")
    if any(scan.counts_rows for scan in scans.values()):
        oversized_groups = scan_chunks(oversized_groups)
    cross_chunk_window = Window.partitionBy("_group").orderBy("_chunk")
    carries = (
        oversized_groups.groupBy(*chunk_keys)
        .agg(
            *(
                scan.summary(F.col(name), sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        .withColumn("_group", group_key)
        .select(
            "_group",
            "_chunk",
            *(
                scan.outside(F.col(name), cross_chunk_window).alias(f"_outside_{name}")
                for name, scan in scans.items()
            ),
        )
    )
    return (
        scan_chunks(_with_chunk_id(rows, group_key, sort_key, cuts, "left"))
        .withColumn("_group", group_key)
        .join(F.broadcast(carries), ["_group", "_chunk"], "left")
        .select(
            *map(quoted, rows.columns),
            *(
                scan.combine(F.col(name), F.col(f"_outside_{name}")).alias(name)
                for name, scan in scans.items()
            ),
        )
    )


def repartition_by_sample(
    rows: DataFrame, order: Sequence[str], sample: DataFrame
) -> DataFrame:
    """Range-partition ``rows`` using an existing ``sample``, avoiding the sampling pass of ``repartitionByRange``.

    ``_chunk`` holds the range ID; a window or aggregation whose keys include it needs no further
    shuffle. The number of ranges grows with the sample size, up to one per shuffle partition.
    """
    spark = rows.sparkSession
    sort_key = _struct(order)
    sample_size = max(sample.count(), 1)
    num_ranges = min(
        get_shuffle_partitions(spark), sample_size // _MIN_SAMPLES_PER_RANGE + 1
    )
    boundaries = (
        sample.sample(
            min(sample_size, num_ranges * _SAMPLES_PER_RANGE, _MAX_RANGE_SAMPLES)
            / sample_size,
            seed=0,
        )
        .select(sort_key.alias("_position"))
        .withColumn("_range", F.ntile(num_ranges).over(Window.orderBy("_position")))
        .where("_range > 1")
        .groupBy("_range")
        .agg(F.min("_position").alias("_first"))
        .agg(
            F.lit(0).alias("_group"),
            F.sort_array(F.collect_list("_first")).alias("_cuts"),
        )
    )
    split_points = _SplitPoints(
        materialize(boundaries),
        most_in_a_group=num_ranges - 1,
        copies_fill_a_chunk=False,
    )
    return _with_chunk_id(
        rows, F.lit(0), sort_key, split_points, "inner"
    ).repartitionById(num_ranges, "_chunk")


def _sample_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SplitPoints | None:
    """Sample split points about one chunk apart, or return None if every group fits in a single chunk.

    The split points are collected to the driver and recreated as literal rows, so they stay the
    same across all uses and task retries.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    if row_count <= MIN_CHUNK_ROWS:
        return None
    max_splits = min(MAX_SPLIT_POINTS, _CHUNKS_PER_TASK * get_shuffle_partitions(spark))
    rows_per_chunk = max(MIN_CHUNK_ROWS, row_count / max_splits)
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, int(rows_per_chunk))
    boundaries = (
        rows.sample(samples_per_chunk / rows_per_chunk, seed=0)
        .select(_struct(keys).alias("_group"), _struct(order).alias("_position"))
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("_group").orderBy("_position")),
        )
        .where(F.col("_rank") % samples_per_chunk == 0)
        .groupBy("_group")
        .agg(
            F.sort_array(F.collect_set("_position")).alias("_cuts"),
            F.count("*").alias("_drawn"),
        )
        .withColumn("_distinct", F.size("_cuts"))
    )
    collected = boundaries.toArrow()
    if not collected.num_rows:
        return None
    counts = collected["_drawn"].to_pylist()
    distinct_counts = collected["_distinct"].to_pylist()
    positions = spark.createDataFrame(collected, boundaries.schema).select(
        "_group", "_cuts"
    )
    return _SplitPoints(
        positions,
        most_in_a_group=max(distinct_counts),
        copies_fill_a_chunk=counts != distinct_counts,
    )


def _with_chunk_id(
    rows: DataFrame, group_key: Column, sort_key: Column, cuts: _SplitPoints, how: str
) -> DataFrame:
    """Add ``_chunk``, the number of the group's split points at or before each row. Inner joins drop unsplit groups.

    Uses a binary search unrolled into one projection per step to allow code generation. The result is
    behind an optimizer barrier, since an expression inlined through the steps triples in size at each one.
    """
    joined = rows.join(F.broadcast(cuts.positions), group_key == F.col("_group"), how)
    joined = joined.withColumns({"_position": sort_key, "_passed": F.lit(0)})
    for power in reversed(range(cuts.most_in_a_group.bit_length())):
        step_sql = (
            f"IF(get(_cuts, _passed + {2**power - 1}) <= _position, {2**power}, 0)"
        )
        joined = joined.withColumn("_passed", F.expr(f"_passed + {step_sql}"))
    return with_computed_once(joined, _chunk=F.col("_passed")).drop(
        "_group", "_cuts", "_position", "_passed"
    )


def _struct(cols: Sequence[str]) -> Column:
    return F.struct(*map(quoted, cols))


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
