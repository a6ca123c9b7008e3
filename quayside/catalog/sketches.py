"""Statistics from bounded-size sketches, for tables too large to count exactly every day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.functions.times import format_month
from quayside.sinks.upsert import KeyedTable
from quayside.workspace import stage

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class DailySketches:
    """A table with one row per day, storing the row count and a HyperLogLog sketch of each key column.

    ``keys`` maps each estimate's label to an integer or string column.
    """

    table: str
    keys: Mapping[str, str]

    def summarize(self, df: DataFrame, day: Column) -> None:
        """Upsert a summary for each day in ``df``. Existing summaries are replaced, so pass complete days."""
        sketches = (
            F.hll_sketch_agg(column(key), SKETCH_PRECISION).alias(label)
            for label, key in self.keys.items()
        )
        daily_stats = df.groupBy(day.cast("date").alias("day")).agg(
            F.count("*").alias("row_count"), *sketches
        )
        staged = stage(daily_stats.withColumn("summarized_at", F.current_timestamp()))
        self._days.upsert(staged.rows, version=["summarized_at"])
        staged.discard()

    def estimates(self, spark: SparkSession) -> DataFrame:
        """Return row counts and distinct key estimates per day, per month and overall, using only stored summaries."""
        day = F.col("day")
        periods = {
            "day": day.cast("string"),
            "month": format_month(day),
            "all": F.lit("all"),
        }
        grains = (
            F.struct(F.lit(grain).alias("grain"), period.alias("period"))
            for grain, period in periods.items()
        )
        return (
            self._days.read(spark)
            .select("*", F.inline(F.array(*grains)))
            .groupBy("grain", "period")
            .agg(
                F.sum("row_count").alias("row_count"),
                *(
                    F.hll_sketch_estimate(F.hll_union_agg(label)).alias(
                        f"{label}_estimate"
                    )
                    for label in self.keys
                ),
            )
        )

    @property
    def _days(self) -> KeyedTable:
        return KeyedTable(self.table, ["day"], shard=F.zeroifnull(F.year("day")))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find values of ``columns`` that occur in at least ``1 / inverse_support`` of the rows, with exact counts.

    The first pass finds at most ``2 * inverse_support`` candidates per column in fixed memory, with no
    false negatives. The second pass counts only the candidates, which avoids shuffling the long tail.
    """
    string_df = df.select(
        *(
            column(name).cast("string").alias(f"text{i}")
            for i, name in enumerate(columns)
        )
    )
    freq_items = string_df.freqItems(string_df.columns, support=0.5 / inverse_support)
    candidates = freq_items.select(F.posexplode(F.array(*freq_items.columns))).select(
        "pos", F.explode("col").alias("col"), F.lit(True).alias("is_candidate")
    )
    counts = (
        string_df.select(F.posexplode(F.array(*string_df.columns)))
        .join(F.broadcast(candidates), ["pos", "col"], "left")
        .groupBy("pos", F.when(F.col("is_candidate"), F.col("col")).alias("value_text"))
        .agg(F.count("*").alias("row_estimate"))
        .withColumn("total_rows", F.sum("row_estimate").over(Window.partitionBy("pos")))
    )
    is_frequent = F.col("value_text").isNotNull() & (
        F.col("row_estimate") * inverse_support >= F.col("total_rows")
    )
    source_name = F.get(F.lit(list(columns)), "pos").alias("source_name")
    return counts.where(is_frequent).select(
        source_name, "value_text", "row_estimate", "total_rows"
    )
