"""Merge batches into a keyed table.

The table is partitioned by a *shard* that is derived from the key and holds a bounded number of keys.
A merge reads and rewrites only the affected shards, so its cost scales with the batch rather than
the table. Within those shards, a Bloom filter keeps unaffected rows out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import column, quoted
from quayside.operators.bloom import build_bloom_filter
from quayside.operators.latest import latest_per_key
from quayside.sinks.rewrite import (
    resume_pending_rewrite,
    replace_rows,
    rewrite_table,
    read_affected_partitions,
)
from quayside.sinks.schemas import conform_to_schema
from quayside.sinks.tables import create_table, read_table, table_exists, write_table
from quayside.workspace import scoped_stages, stage

SHARD_COLUMN = "key_shard"

# Reduces existing and incoming rows to the rows to store. It must leave existing rows unchanged when
# no incoming row has their key, and be idempotent when a batch is replayed.
MergeFunction = Callable[[DataFrame], DataFrame]


def value_shard(part_of_key: Column | str) -> Column:
    """Shard by a key component, such as a period or prefix. Hashing makes any value a safe partition name."""
    value = column(part_of_key) if isinstance(part_of_key, str) else part_of_key
    return F.xxhash64(value.cast("string"))


def range_shard(key: str, keys_per_shard: int = 100_000) -> Column:
    """Shard a sequential key by range. Adjacent keys are colocated, so changes to recent keys affect few shards.

    Aim for shards of a few hundred megabytes at most, and no more shards than the catalog can list.
    """
    return F.expr(f"coalesce({quoted(key)} div {keys_per_shard}, 0)")


@dataclass(frozen=True)
class KeyedTable:
    """A catalog table used as a merge target. ``shard`` must be non-null and cannot change once data is written."""

    name: str
    keys: Sequence[str]
    shard: Column

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.name).drop(SHARD_COLUMN)

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table with a full load."""
        write_table(
            self._sharded(rows), self.name, "overwrite", partition_cols=[SHARD_COLUMN]
        )

    def insert_new(
        self, batch_df: DataFrame, keys_from: DataFrame | None = None
    ) -> None:
        """Append rows whose key is not yet in the table, without rewriting any files. Keys must be non-null.

        ``keys_from`` is an optional DataFrame that has the batch's keys and is cheaper to read.
        """
        spark = batch_df.sparkSession
        if table_exists(spark, self.name):
            resume_pending_rewrite(spark, self.name)
            batch_df = batch_df.join(
                self.shards_of(batch_df if keys_from is None else keys_from),
                list(self.keys),
                "anti",
            )
        write_table(
            self._sharded(batch_df), self.name, "append", partition_cols=[SHARD_COLUMN]
        )

    def upsert(
        self, batch_df: DataFrame, version: Sequence[str], sequence: str | None = None
    ) -> None:
        """Upsert a batch, keeping the latest row per key by the ``version`` columns, regardless of arrival order.

        Ties keep the existing row, so replaying a batch is idempotent. See ``merge`` for ``sequence``.
        """

        def deduplicate(rows: DataFrame) -> DataFrame:
            return latest_per_key(rows, self.keys, [*version, "is_stored"])

        self.merge(batch_df, deduplicate, sequence)

    @scoped_stages
    def merge(
        self, batch_df: DataFrame, merge_fn: MergeFunction, sequence: str | None = None
    ) -> None:
        """Merge a batch into the table. ``merge_fn`` receives existing and incoming rows, flagged by ``is_stored``.

        The batch is first cast to the table's schema, and is rejected if that would change a value. It is
        read several times, so materialize it first if it is expensive to compute.

        For a batch read directly from a log, pass the log's ``sequence`` column instead. A single scan of
        that column and the keys is then used to find the shards and to size and populate the Bloom filter.
        """
        spark = batch_df.sparkSession

        def merge_and_shard(rows: DataFrame) -> DataFrame:
            return self._sharded(merge_fn(rows).drop("is_stored"))

        if not table_exists(spark, self.name):
            initial_df = merge_and_shard(batch_df.withColumn("is_stored", F.lit(False)))
            create_table(
                spark, self.name, initial_df.schema, partition_cols=[SHARD_COLUMN]
            )
            replace_rows(initial_df, self.name, "dynamic")
            return

        resume_pending_rewrite(spark, self.name)
        incoming_df = conform_to_schema(batch_df, self.read(spark).schema, self.name)
        keys_df, batch_size = incoming_df, None
        if sequence:
            incoming_df, keys_df, batch_size = _prepare_batch(
                incoming_df, self.keys, sequence
            )
        existing_df = self.shards_of(keys_df)
        is_affected = build_bloom_filter(keys_df, self.keys, batch_size)
        affected_df = existing_df.where(is_affected).withColumn(
            "is_stored", F.lit(True)
        )
        merged_df = merge_and_shard(
            affected_df.union(incoming_df.withColumn("is_stored", F.lit(False)))
        )
        unaffected_df = existing_df.where(~is_affected).withColumn(
            SHARD_COLUMN, self.shard
        )
        rewrite_table(merged_df.unionByName(unaffected_df), self.name, "dynamic")

    def shards_of(self, keys_df: DataFrame) -> DataFrame:
        """Read all existing rows that share a shard with any key in ``keys_df``."""
        return read_affected_partitions(
            keys_df.withColumn(SHARD_COLUMN, self.shard), self.name
        ).drop(SHARD_COLUMN)

    def _sharded(self, rows: DataFrame) -> DataFrame:
        """Add the shard column and rebalance on it, to avoid every task writing a file to every shard."""
        return rows.withColumn(SHARD_COLUMN, self.shard).hint("rebalance", SHARD_COLUMN)


def _prepare_batch(
    batch_df: DataFrame, keys: Sequence[str], sequence: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the batch, its staged distinct keys and its row count.

    The batch is filtered on its own min/max ``sequence`` range. This drops no rows, but lets the
    next read skip the parts of the log outside that range.
    """
    observation = Observation()
    sequence_col = column(sequence).cast("string")
    keys_df = batch_df.select(*map(column, keys), sequence_col.alias("_sequence"))
    metric_exprs = (
        F.count("*").alias("rows"),
        F.min("_sequence").alias("first"),
        F.max("_sequence").alias("last"),
    )
    staged_keys = stage(
        keys_df.observe(observation, *metric_exprs).drop("_sequence").distinct()
    )
    if not staged_keys.count:
        # Spark may optimize an empty input out of the plan, along with its observation.
        return batch_df.limit(0), staged_keys.rows, 0
    metrics = observation.get
    return (
        batch_df.where(
            sequence_col.isNull()
            | sequence_col.between(metrics["first"], metrics["last"])
        ),
        staged_keys.rows,
        metrics["rows"],
    )
