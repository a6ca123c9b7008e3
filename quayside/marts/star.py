"""Star schema tables: a dimension with stable surrogate keys and a fact table that references it.

Facts often arrive before their dimension member. A late-arriving member gets a placeholder row
immediately, so the fact can be stored with its final key. The row is updated when the member arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join
from quayside.operators.ordered import running_count, scan_groups
from quayside.sinks.rewrite import resume_pending_rewrite
from quayside.sinks.tables import table_exists
from quayside.sinks.upsert import KeyedTable, range_shard
from quayside.workspace import materialize, scoped_stages

MEMBER_STATE_COLUMN = "member_state"


@dataclass(frozen=True)
class Dimension:
    """A Type 1 dimension with one row per ``natural_key`` (a sequential ID) and a stable ``surrogate_key``.

    New surrogate keys continue from the current maximum. Key 0 is reserved for facts with no member
    and has ``member_state`` ``none``. The state is ``placeholder`` for a member seen only in facts,
    ``late`` once that member has arrived, and ``known`` otherwise.
    """

    name: str
    natural_key: str
    surrogate_key: str

    @scoped_stages
    def load(self, members: DataFrame, referenced_by: DataFrame) -> None:
        """Upsert ``members`` (one row per key) and insert placeholders for unmatched keys in ``referenced_by``.

        Existing members have their attributes overwritten. The load is idempotent.
        """
        spark = members.sparkSession
        natural_key = self.natural_key
        surrogate_key = self.surrogate_key
        members = members.dropna(subset=natural_key).withColumn(
            MEMBER_STATE_COLUMN, F.lit("known")
        )
        new_ids = (
            members.select(natural_key)
            .union(referenced_by.select(natural_key))
            .dropna()
            .distinct()
        )
        max_key = 0
        if table_exists(spark, self.name):
            resume_pending_rewrite(spark, self.name)
            [max_key] = self.read(spark).agg(F.zeroifnull(F.max(surrogate_key))).first()
            new_ids = new_ids.join(self.keys_of(new_ids), natural_key, "anti")
        pending_ids = materialize(new_ids).withColumn("queue", F.lit(0))
        numbered_ids = scan_groups(
            pending_ids, ["queue"], [natural_key], place=running_count(F.lit(True))
        )
        assigned_keys = numbered_ids.select(
            natural_key, (F.col("place") + max_key).alias(surrogate_key)
        )
        default_member = spark.range(1).select(
            F.col("id").alias(surrogate_key), F.lit("none").alias(MEMBER_STATE_COLUMN)
        )
        self._table.merge(
            materialize(union_by_name([members, assigned_keys, default_member])),
            self._fold,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    def keys_of(self, df: DataFrame) -> DataFrame:
        """Return all natural and surrogate keys in the shards that ``df`` references; other shards are not read."""
        return self._table.shards_of(df).select(self.natural_key, self.surrogate_key)

    def _fold(self, df: DataFrame) -> DataFrame:
        attributes = df.drop(
            self.natural_key, self.surrogate_key, MEMBER_STATE_COLUMN, "is_stored"
        ).columns
        is_stored = F.col("is_stored")
        stored_state, incoming_state = (
            F.max(F.when(side, F.col(MEMBER_STATE_COLUMN)))
            for side in (is_stored, ~is_stored)
        )
        late_state = F.when(
            (stored_state == "placeholder") & (incoming_state == "known"), "late"
        )
        members = df.groupBy(self.natural_key).agg(
            F.min(self.surrogate_key).alias(self.surrogate_key),
            F.coalesce(
                late_state, stored_state, incoming_state, F.lit("placeholder")
            ).alias(MEMBER_STATE_COLUMN),
            F.max_by(
                F.struct(*attributes),
                F.when(F.col(MEMBER_STATE_COLUMN).isNotNull(), ~is_stored),
            ).alias("attributes"),
        )
        return members.select(
            self.natural_key, self.surrogate_key, MEMBER_STATE_COLUMN, "attributes.*"
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.name, [self.natural_key], range_shard(self.natural_key))


@dataclass(frozen=True)
class FactTable:
    """A fact table with one row per ``key`` (a sequential ID) that references its dimension by surrogate key only."""

    name: str
    key: str
    dimension: Dimension

    def load(self, members: DataFrame, facts: DataFrame) -> None:
        """Load the dimension, then append the facts that are not stored yet. Safe to retry after an interruption."""
        natural_key = self.dimension.natural_key
        surrogate_key = self.dimension.surrogate_key
        self.dimension.load(members, referenced_by=facts)
        keyed_facts = salted_join(
            facts, self.dimension.keys_of(facts), [natural_key], "left"
        )
        self._table.insert_new(
            keyed_facts.fillna({surrogate_key: 0}).drop(natural_key), keys_from=facts
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.name, [self.key], range_shard(self.key))
