"""Build and query the dataset lineage graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.lineage.runs import succeeded
from quayside.operators.closure import shortest_hops
from quayside.operators.joins import salted_join
from quayside.operators.latest import latest_per_key
from quayside.operators.layering import dependency_layers
from quayside.workspace import materialize


def build_lineage_edges(runs: DataFrame) -> DataFrame:
    """Return the distinct input-to-target edges of successful runs, excluding self-loops."""
    edges = runs.where(succeeded()).select(
        F.explode("input_datasets").alias("src"), F.col("target_dataset").alias("dst")
    )
    return materialize(edges.where(F.col("src") != F.col("dst")).distinct())


def compute_downstream_impact(edges: DataFrame) -> DataFrame:
    """Return the transitive closure with minimum hop counts. ``is_origin`` flags upstream datasets with no inputs."""
    non_origins = edges.select(
        F.col("dst").alias("src"), F.lit(False).alias("is_origin")
    ).distinct()
    flagged_edges = salted_join(edges, non_origins, ["src"], "left").fillna(
        {"is_origin": True}
    )
    return shortest_hops(flagged_edges).select(
        F.col("src").alias("upstream"),
        F.col("dst").alias("downstream"),
        "hops",
        "is_origin",
    )


def plan_reload_waves(edges: DataFrame) -> DataFrame:
    """Assign datasets to reload waves in topological order. Datasets in a cycle are reloaded together."""
    return dependency_layers(edges).select(
        F.col("node").alias("dataset"),
        F.col("group").alias("group_name"),
        "in_ring",
        F.col("layer").alias("wave"),
    )


def find_outdated_targets(runs: DataFrame) -> DataFrame:
    """Return each (target, input) pair where the input finished loading after the target's latest load started."""
    loads = runs.where(succeeded()).dropna(subset=["target_dataset", "finished_at"])
    latest_loads = materialize(
        latest_per_key(loads, ["target_dataset"], ["finished_at", "run_id"]).select(
            "target_dataset", "input_datasets", "started_at", "finished_at"
        )
    )
    reads = latest_loads.select(
        "target_dataset",
        F.explode(F.array_distinct("input_datasets")).alias("input_dataset"),
        F.col("started_at").alias("read_at"),
    )
    inputs = latest_loads.selectExpr(
        "target_dataset AS input_dataset", "finished_at AS input_loaded_at"
    )
    joined = salted_join(reads, inputs, ["input_dataset"]).select(
        *reads.columns, "input_loaded_at"
    )
    return joined.where("input_dataset <> target_dataset AND input_loaded_at > read_at")
