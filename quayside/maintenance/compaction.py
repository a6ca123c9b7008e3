"""Deduplicate and compact append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.operators.joins import salted_join
from quayside.operators.latest import earliest_per_key
from quayside.operators.ordered import repartition_by_sample
from quayside.operators.standardize import INGESTION_TIMESTAMP
from quayside.sinks.rewrite import (
    resume_pending_rewrite,
    rewrite_table,
    get_table_layout,
    read_affected_partitions,
)
from quayside.sinks.tables import read_table
from quayside.workspace import Stage, materialize, scoped_stages, stage

# Keys with more rows than this are treated as skewed and deduplicated within each task before the shuffle.
MANY_COPIES = 10_000
ROWS_PER_SAMPLE = 100


@scoped_stages
def compact_table(
    spark: SparkSession,
    table: str,
    identity: Sequence[str],
    touched_by: Column | None = None,
) -> DataFrame:
    """Deduplicate on the ``identity`` columns, keeping the earliest ingested row, and merge small files.

    If a ``touched_by`` predicate is given, such as a filter on recent ingestion time, only partitions with
    a matching row are compacted. The table keeps its name and partitioning, and an interruption at any
    point causes no data loss. Returns the compacted partitions with their ``rows_before`` counts.
    """
    resume_pending_rewrite(spark, table)
    rows = read_table(spark, table)
    overwrite_mode = "static"
    if touched_by is not None:
        rows = read_affected_partitions(rows.where(touched_by), table)
        overwrite_mode = "dynamic"
    partition_cols = get_table_layout(spark, table).partition_cols
    row_stats = _collect_row_stats(rows, identity, partition_cols)
    rewrite_table(
        deduplicate_and_cluster(rows, identity, partition_cols, row_stats),
        table,
        overwrite_mode,
    )
    partitions = row_stats.rows.where("_identity IS NULL").groupBy(
        *map(column, partition_cols)
    )
    return materialize(
        partitions.agg(F.zeroifnull(F.sum("_count")).alias("rows_before"))
    )


def deduplicate_and_cluster(
    rows: DataFrame,
    identity: Sequence[str],
    partition_cols: Sequence[str],
    row_stats: Stage | None = None,
) -> DataFrame:
    """Return the earliest row per ``identity`` key, clustered to produce few large files.

    Full rows are shuffled once, range partitioned by the partition columns and key. This co-locates
    duplicates, coalesces small partitions and splits large ones. On its own it would miss cross-partition
    duplicates and overload tasks on skewed keys, so ``row_stats``, computed from a narrow projection,
    identifies those rare keys first. Its sample also sets the range boundaries, which affect load
    balancing but never the result.
    """
    row_stats = row_stats or _collect_row_stats(rows, identity, partition_cols)
    if row_stats.matches["unusual"]:
        # Materialize these keys separately from the sample so the optimizer gets an accurate size estimate.
        outlier_keys = materialize(row_stats.rows.select("_identity").dropna())
        keyed_df = rows.withColumn("_identity", _identity_hash(identity))
        outlier_df, regular_df = (
            salted_join(keyed_df, outlier_keys, ["_identity"], how)
            for how in ("semi", "anti")
        )
        rows = regular_df.unionByName(
            earliest_per_key(outlier_df, identity, [INGESTION_TIMESTAMP])
        ).drop("_identity")

    sample_counts = row_stats.rows.where(
        f"_sampled IS NOT NULL AND _count <= {MANY_COPIES}"
    )
    sample_df = sample_counts.select(
        F.inline(F.array_repeat("_sampled", F.col("_count").cast("int")))
    )
    layout_cols = _layout_columns(identity, partition_cols)
    repartitioned_df = repartition_by_sample(rows, layout_cols, sample_df)
    return earliest_per_key(
        repartitioned_df, [*layout_cols, "_chunk"], [INGESTION_TIMESTAMP]
    ).drop("_chunk")


def _collect_row_stats(
    rows: DataFrame, identity: Sequence[str], partition_cols: Sequence[str]
) -> Stage:
    """Compute the row ``_count`` of each skewed or cross-partition key, and of each partition, in one pass.

    ``_identity`` holds the key hash and is null for partition counts. A partition's sampled rows are
    counted separately from its other rows, grouped by their layout columns in ``_sampled``.
    """
    key_hash = _identity_hash(identity)
    partition_exprs = list(map(column, partition_cols))
    partition_hash = F.xxhash64(
        F.lit(0),
        *(expr for value in partition_exprs for expr in (value, value.isNull())),
    )
    is_sampled = F.xxhash64(key_hash, INGESTION_TIMESTAMP) % ROWS_PER_SAMPLE == 0
    sample_key = F.when(
        is_sampled, F.struct(*map(column, _layout_columns(identity, partition_cols)))
    )
    partition_key = F.struct(*partition_exprs, sample_key.alias("_sampled"))
    null_lit = F.lit(None)
    # Count each row once for its key and once for its partition. Grouping sets would produce wider grouping keys.
    counts = (
        rows.select(
            partition_hash.alias("_place"),
            F.stack(F.lit(2), key_hash, null_lit, null_lit, partition_key).alias(
                "_identity", "_home"
            ),
        )
        .groupBy("_identity", "_home")
        .agg(
            F.count("*").alias("_count"),
            (F.min("_place") != F.max("_place")).alias("_is_scattered"),
        )
        .where(f"_identity IS NULL OR _count > {MANY_COPIES} OR _is_scattered")
        .select("_identity", "_home.*", "_count")
    )
    return stage(counts, unusual="_identity IS NOT NULL")


def _identity_hash(identity: Sequence[str]) -> Column:
    return F.xxhash64(*map(column, identity))


def _layout_columns(
    identity: Sequence[str], partition_cols: Sequence[str]
) -> list[str]:
    return list(dict.fromkeys([*partition_cols, *identity]))
