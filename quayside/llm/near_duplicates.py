"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification of candidate pairs.

Documents with identical shingle sets are first deduplicated to one representative. LSH buckets with the same
minimum document id are merged into that document's *neighbourhood*. Candidates are compared in bounded-size
groups called *tiles*, so pairs are never materialized as rows:

1. A small neighbourhood is a single tile. An oversized one is hash-partitioned into tiles twice, with
   different seeds, which connects any large cluster of near-duplicates at linear cost.
2. Members of an oversized neighbourhood that remain unconnected are then compared with the rest of it. Shingles
   unique to a document bound the size of its possible matches, which prunes most pairs without comparing them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import sizes_to_offsets
from quayside.llm.blocks import TextBlock, map_blocks, iter_text_blocks
from quayside.llm.minhash import (
    SIGNATURE_SIZE,
    LshFilter,
    build_shingle_sets,
    compute_signatures,
)
from quayside.operators.bloom import bloom_semi_join, build_bloom_filter
from quayside.operators.components import connected_components, describe_components
from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join
from quayside.workspace import materialize, scoped_stages, stage

TILE_DOCUMENTS = 128
TILE_SHINGLES = 500_000

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)


@scoped_stages
def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``.
    Text is split on ASCII whitespace and A-Z is lowercased. ``component_id`` is the minimum id in the connected
    component, and that document is marked ``kept``. There are no false positives. Banding and pruning each have
    a false negative rate of about ``miss_probability`` at the threshold, and a lower rate above it.

    Text with fewer than ``shingle_words`` words forms a single shingle. Null text and text without words never
    match. Rows with a null ``doc_id`` are dropped. Duplicate rows each appear in the output, and different
    texts with the same id may share their matches. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold is above 0 and at most 1, not {threshold}")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    lsh_filter = LshFilter.for_threshold(threshold, miss_probability)
    sketches = materialize(
        docs.select("doc_id", _sketch(shingle_words).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    unique_docs = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "signature", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    components = _cluster_unique_docs(
        unique_docs,
        docs,
        lsh_filter,
        Fraction(threshold).limit_denominator(10**6),
        shingle_words,
    )

    duplicate_groups = materialize(
        unique_docs.join(components, "doc_id", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "coalesce(component, doc_id) AS component")
    )
    return salted_join(
        sketches.drop("signature"), duplicate_groups, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


@scoped_stages
def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row for the minimum id in each near-duplicate group.

    All columns and rows with a null ``doc_id`` are preserved. Only rows that might be dropped are shuffled.
    """
    by_id = near_duplicate_groups(docs, threshold, shingle_words).groupBy("doc_id")
    duplicates = by_id.agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    ).where("NOT kept OR rows > 1")
    affected = materialize(
        duplicates.withColumn(
            "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)
        )
    )
    is_candidate = F.col("doc_id").isNotNull() & build_bloom_filter(
        affected, ["doc_id"]
    )
    deduped = (
        docs.where(is_candidate)
        .join(affected.where("NOT kept"), "doc_id", "anti")
        .dropDuplicates(["doc_id"])
    )
    return docs.where(~is_candidate).unionByName(deduped)


def _sketch(shingle_words: int) -> Column:
    def compute_sketches(block: TextBlock) -> list[tuple[int, bytes, bytes]]:
        sets = build_shingle_sets(block, shingle_words)
        return [
            (len(shingles), xxhash.xxh3_128_digest(shingles), signature.tobytes())
            for shingles, signature in zip(sets, compute_signatures(sets), strict=True)
        ]

    return map_blocks(F.col("text"), _SKETCH_TYPE, compute_sketches)


def _cluster_unique_docs(
    unique_docs: DataFrame,
    docs: DataFrame,
    sieve: LshFilter,
    threshold: Fraction,
    shingle_words: int,
) -> DataFrame:
    """Map each ``doc_id`` that has a match to its ``component``, identified by the component's minimum id."""
    members = materialize(
        _build_lsh_neighbourhoods(unique_docs, sieve).join(
            unique_docs.select("doc_id", "signature", "n_shingles"), "doc_id"
        )
    )
    texts = materialize(bloom_semi_join(docs, members, ["doc_id"]))
    oversized = stage(
        members.groupBy("pivot")
        .agg(F.ceil(F.sum(_tile_fraction())).alias("tiles"))
        .where("tiles > 1")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidates(
            _screen(tiles, sieve).join(texts, "doc_id"), threshold, shingle_words
        )

    members = salted_join(members, oversized.rows, ["pivot"], "left")
    tile_keys = (
        F.xxhash64("pivot", _hash_bucket(F.coalesce("tiles", F.lit(1)), seed))
        for seed in (1, 2)
    )
    tiles = members.withColumn("tile", F.explode(F.array_distinct(F.array(*tile_keys))))
    components = _assign_components(
        find_edges(tiles.selectExpr("*", "doc_id AS component", "true AS is_open"))
    )
    if not oversized.count:
        return components

    candidates = _with_partner_limit(
        members.where("tiles > 1").drop("tiles"), texts, threshold, shingle_words
    )
    extra_edges = stage(find_edges(_build_unmatched_tiles(candidates, components)))
    return (
        _assign_components(extra_edges.rows.union(components))
        if extra_edges.count
        else components
    )


def _build_lsh_neighbourhoods(unique_docs: DataFrame, sieve: LshFilter) -> DataFrame:
    """Pair each ``doc_id`` with the minimum id (``pivot``) of every LSH bucket it shares with another document."""
    size = sieve.band_size
    keys = (
        f"xxhash64({band}, substring(signature, {band * size + 1}, {size}))"
        for band in range(sieve.bands)
    )
    banded = unique_docs.selectExpr(
        "doc_id", f"explode(array({', '.join(keys)})) AS bucket"
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where("size > 1").drop("size"))
    return (
        salted_join(banded, shared_buckets, ["bucket"])
        .select("pivot", "doc_id")
        .distinct()
    )


def _with_partner_limit(
    members: DataFrame, texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Add ``max_partner``, an upper bound on the shingle count of a match, and drop members that cannot match.

    At best, a match contains every shingle that the document shares with any other member. If the document
    shares only boilerplate, even that overlap falls below the threshold.
    """

    def aggregate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct shingles with the minimum and maximum id of the documents containing them."""
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                sets = build_shingle_sets(block, shingle_words)
                ids = (
                    batch["doc_id"]
                    .to_numpy()[block.first_row :][: len(sets)]
                    .repeat(list(map(len, sets)))
                )
                grouped = pa.table(
                    {"shingle": np.concatenate(sets).view(np.int64), "id": ids}
                ).group_by("shingle", False)
                yield from grouped.aggregate(
                    [("id", "min"), ("id", "max")]
                ).to_batches()

    unique_shingle_counts = (
        texts.join(members, "doc_id", "semi")
        .mapInArrow(aggregate_shingles, "shingle long, id_min long, id_max long")
        .groupBy("shingle")
        .agg(F.min("id_min").alias("doc_id"), F.max("id_max").alias("last_id"))
        .where("doc_id = last_id")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    num_unique = F.zeroifnull("own")
    num_shared = F.col("n_shingles") - num_unique
    max_match_size = (
        F.floor(num_shared * threshold.denominator / threshold.numerator) - num_unique
    )
    bounded = members.join(unique_shingle_counts, "doc_id", "left").withColumn(
        "max_partner", max_match_size
    )
    return bounded.where(F.col("max_partner") >= num_shared).drop("own")


def _build_unmatched_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its neighbourhood's largest component with all possible matches.

    Tiles form grids, with unmatched members as rows and their candidates as columns. Members that can only
    match a smaller document use a separate grid, which is usually narrow or empty.
    """
    members = materialize(
        members.join(components, "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )
    )
    sizes = members.groupBy("pivot", "component").count()
    largest = materialize(
        sizes.groupBy("pivot").agg(
            F.expr("max(struct(count, component)).component AS largest")
        )
    )
    unmatched = salted_join(members, largest, ["pivot"]).where("component <> largest")
    unmatched = unmatched.withColumn(
        "grid", F.expr("xxhash64(pivot, max_partner < n_shingles)")
    )
    num_tiles = F.ceil(F.sum(_tile_fraction()))
    grids = materialize(
        unmatched.groupBy("pivot", "grid").agg(
            num_tiles.alias("rows"), F.max("max_partner").alias("limit")
        )
    )
    candidates = salted_join(members, grids, ["pivot"]).where(
        F.col("n_shingles") <= F.col("limit")
    )
    shapes = materialize(
        candidates.groupBy("grid", "rows").agg(num_tiles.alias("columns"))
    )

    row = _hash_bucket(F.col("rows"), 1)
    column = _hash_bucket(F.col("columns"), 2)
    row_keys = F.transform(
        F.expr("sequence(0, columns - 1)"), lambda index: F.xxhash64("grid", row, index)
    )
    column_keys = F.transform(
        F.expr("sequence(0, rows - 1)"), lambda index: F.xxhash64("grid", index, column)
    )
    return union_by_name(
        salted_join(side, shapes, ["grid"]).withColumns(
            {"tile": F.explode(keys), "is_open": F.lit(side is unmatched)}
        )
        for side, keys in (
            (unmatched, row_keys),
            (candidates.drop("rows"), column_keys),
        )
    )


def _tile_fraction() -> Column:
    """Return the fraction of a tile's capacity that a document uses."""
    return F.greatest(
        F.lit(1 / TILE_DOCUMENTS),
        F.least(F.col("n_shingles") / TILE_SHINGLES, F.lit(0.5)),
    )


def _hash_bucket(num_buckets: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), num_buckets)


def _screen(tiles: DataFrame, sieve: LshFilter) -> DataFrame:
    """Prune each tile's candidate pairs and return the documents in the remaining pairs.

    ``partners`` lists a document's candidates that have a higher component id. A pair is only considered if its
    documents share a band, belong to different components and at least one of them has ``is_open`` set.
    """

    def prune_tile(tile: pa.Table) -> pa.Table:
        ids, component, is_open = (
            tile[name].to_numpy() for name in ("doc_id", "component", "is_open")
        )
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(-1, SIGNATURE_SIZE)
        is_eligible = (component[:, None] < component) & (is_open[:, None] | is_open)
        left, right = sieve.survivors(
            signatures, *np.nonzero(is_eligible & sieve.share_a_band(signatures))
        )
        candidate_rows = np.union1d(left, right)
        offsets = np.append(np.searchsorted(left, candidate_rows), len(left)).astype(
            np.int32
        )
        candidates = tile.select(["tile", "doc_id", "component"]).take(candidate_rows)
        return candidates.append_column(
            "partners", pa.ListArray.from_arrays(offsets, ids[right])
        )

    grouped = tiles.select(
        "tile", "doc_id", "component", "is_open", "signature"
    ).groupBy("tile")
    return grouped.applyInArrow(
        prune_tile, "tile long, doc_id long, component long, partners array<long>"
    )


def _verify_candidates(
    candidates: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) verified by exact Jaccard similarity, skipping already connected pairs."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        component = tile["component"].to_numpy()
        sets = [
            shingles
            for block in iter_text_blocks(tile["text"])
            for shingles in build_shingle_sets(block, shingle_words)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        merged = component.copy()
        for row, partners in enumerate(tile["partners"].to_pylist()):
            if not partners or not sizes[row]:
                continue
            others = np.flatnonzero(
                (merged != merged[row]) & (sizes > 0) & np.isin(ids, partners)
            )
            intersection = _count_common_shingles(
                sets[row], [sets[other] for other in others]
            )
            union = sizes[row] + sizes[others] - intersection
            matched = merged[
                [
                    row,
                    *others[
                        intersection * threshold.denominator
                        >= union * threshold.numerator
                    ],
                ]
            ]
            merged[np.isin(merged, matched)] = matched.min()
        return pa.table(
            {"src": component[merged != component], "dst": merged[merged != component]}
        )

    return candidates.groupBy("tile").applyInArrow(verify_tile, "src long, dst long")


def _count_common_shingles(
    shingles: np.ndarray, others: list[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of the sorted ``shingles`` with each of ``others``. All sets must be non-empty."""
    if not others:
        return np.zeros(0, np.int64)
    probes = np.concatenate(others)
    found = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    return np.add.reduceat(
        found,
        sizes_to_offsets(np.array([len(other) for other in others]))[:-1],
        dtype=np.int64,
    )


def _assign_components(edges: DataFrame) -> DataFrame:
    components = describe_components(connected_components(edges))
    return materialize(
        components.selectExpr("node AS doc_id", "least_node AS component")
    )
