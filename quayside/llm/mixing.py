"""Mix sources to target weights with Pareto order sampling, using only built-in Spark functions.

Each source is assigned a target word count and is repeated for as many full epochs as fit in that target.
The remainder is sampled: documents are ranked by their random odds divided by their inclusion odds
(Rosén, 1997) and selected in rank order until the cumulative word count is closest to the target.

The resulting plan has one row per source, from which each document's copy count can be derived. Text is
never sorted, and no task processes more than roughly the square root of a source's row count at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import WORD_PATTERN, text_or_empty
from quayside.operators.joins import salted_join
from quayside.workspace import materialize

# Keeps the odds finite for inclusion probabilities of 0 and 1, so those documents are still ranked randomly.
_MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class Inventory:
    """A corpus with its per-document word counts (``sizes``) and per-source totals (``sources``)."""

    docs: DataFrame
    measures: list[Column]
    sizes: DataFrame
    sources: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, priority: Column | None = None, seed: int = 0
    ) -> Inventory:
        """Compute word counts for ``docs``, which must have ``doc_id``, ``source`` and ``text`` columns.

        The probability of sampling an extra copy of a document is proportional to its ``priority``, with null
        treated as 0. Priority defaults to word count, which favours long documents that would otherwise add
        variance to a source's total. Null text has zero words, and a null source is treated as its own source.
        """
        size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
        draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
        ) / 2**52
        clamped = (
            F.lit(None)
            if priority is None
            else F.greatest(F.nanvl(priority, F.lit(0)), F.lit(0))
        )
        measures = [
            _source_key(),
            size.alias("size"),
            draw.alias("draw"),
            clamped.cast("double").alias("priority"),
        ]
        sizes = materialize(docs.select("doc_id", "source", *measures))
        totals = sizes.groupBy("key", "source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        return cls(docs, measures, sizes, materialize(totals))

    def cyclic_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
        order = F.col("source").asc_nulls_last()
        partitioned = self.sources.repartitionByRange(order)
        ranges = materialize(
            partitioned.select("source", F.spark_partition_id().alias("range"))
        )
        counts = dict(ranges.groupBy("range").count().collect())
        offsets = [0]
        for partition_id in range(max(counts, default=0)):
            offsets.append((offsets[-1] + counts.get(partition_id, 0)) % len(cycle))
        index = (
            F.lit(offsets)[F.col("range")]
            + F.row_number().over(Window.partitionBy("range").orderBy(order))
            - 1
        )
        return ranges.select(
            "source",
            F.lit([float(weight) for weight in cycle])[index % len(cycle)].alias(
                "weight"
            ),
        )


@dataclass(frozen=True)
class Mix:
    """A sampling plan consisting of an inventory and its per-source ``quotas``."""

    inventory: Inventory
    quotas: DataFrame

    def allocation(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document."""
        joined = salted_join(self.inventory.sizes, self.quotas, ["key"])
        return joined.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return one row per document copy with a 1-based ``copy_no``, overwriting any column of that name."""
        measured = self.inventory.docs.select(
            F.struct("*").alias("row"), *self.inventory.measures
        )
        joined = salted_join(
            measured, self.quotas, ["key"], sample_from=self.inventory.sizes
        )
        exploded = joined.select(
            "row", F.posexplode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
        )
        return exploded.select(
            F.col("row").withField("copy_no", F.col("pos") + 1).alias("row")
        ).select("row.*")


def mix_sources(
    inventory: Inventory, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count, split by each ``source``'s ``weight`` in ``weights``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by
    weight. Sources without a positive weight are excluded, and duplicate weights for a source are summed.
    The mix is deterministic, and each source deviates from its target by at most half its longest document.

    Documents without words get no copies. Duplicate rows have the same rank and are selected or skipped
    together, as if they were one longer document. An empty corpus produces an empty mix.
    """
    weights = (
        weights.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        inventory.sources.drop("source")
        .join(weights, "key", "left")
        .fillna({"weight": 0})
    )
    targets = (
        sources.withColumn("target", _target_size(sources, share, max_epochs))
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", F.expr("target - whole * source_size"))
    )
    grouped = salted_join(inventory.sizes, targets, ["key"]).groupBy("key")
    quotas = materialize(
        targets.join(
            grouped.agg(F.sum(_effective_priority() * F.col("size")).alias("appeal")),
            "key",
        )
    )
    cutoffs = _compute_cutoffs(salted_join(inventory.sizes, quotas, ["key"]))
    return Mix(inventory, materialize(quotas.join(cutoffs, "key", "left")))


def _target_size(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute target word counts, scaling up the weights until uncapped sources cover the capped ones' shortfall."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(cap, weight * words_per_weight)
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _compute_cutoffs(sizes_with_quotas: DataFrame) -> DataFrame:
    """Return each source's highest rank for which at least half the words fit in the remaining budget (``rest``).

    Cumulative sums over rank bins locate the bin that exhausts the budget, so only that bin needs sorting.
    """
    ranked = sizes_with_quotas.where("size > 0 AND rest > 0").withColumn(
        "rank", _rank()
    )
    binned = ranked.withColumn("bin", F.expr("floor(rank * sqrt(documents) / 8)"))

    def with_prefix_sum(df: DataFrame, order: str) -> DataFrame:
        return df.withColumn(
            "before",
            F.sum("words").over(Window.partitionBy("key").orderBy(order))
            - F.col("words"),
        )

    bins = binned.groupBy("key", "rest", "bin").agg(
        F.sum("size").alias("words"), F.max("rank").alias("rank")
    )
    bins = materialize(with_prefix_sum(bins, "bin").where("before < rest"))
    cutoff_bins = bins.where("before + words > rest").selectExpr(
        "key", "bin", "rest - before AS room"
    )
    ranks = (
        binned.join(cutoff_bins, ["key", "bin"])
        .groupBy("key", "room", "rank")
        .agg(F.sum("size").alias("words"))
    )
    within_budget = (
        with_prefix_sum(ranks, "rank")
        .where("before + words / 2 <= room")
        .select("key", "rank")
    )
    selected = (
        bins.where("before + words <= rest").select("key", "rank").union(within_budget)
    )
    return selected.groupBy("key").agg(F.max("rank").alias("cutoff"))


def _effective_priority() -> Column:
    """Return a document's priority, or 0 if sampling it would miss the target by more than sampling nothing."""
    return F.expr("IF(size <= 2 * rest, coalesce(priority, size), 0)")


def _rank() -> Column:
    """Return log(random odds / inclusion odds), with probabilities scaled so the expected word count is ``rest``."""
    probability = F.try_divide(F.col("rest") * _effective_priority(), "appeal")
    probability = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return F.log(F.expr("draw / (1 - draw)") * (1 / probability - 1))


def _copy_count() -> Column:
    is_sampled = F.coalesce(_rank() <= F.col("cutoff"), F.lit(False))
    return F.when(F.col("size") > 0, F.col("whole") + is_sampled.cast("int")).otherwise(
        0
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")
