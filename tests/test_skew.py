"""Tests that skew-aware operators match standard windows and joins while balancing work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators import bloom, ordered
from quayside.operators.as_of import as_of_join
from quayside.operators.joins import salted_join, tiled_join
from quayside.operators.latest import earliest_per_key, latest_per_key
from tests.support import to_multiset, make_df, largest_task_share, get_query_plan


@pytest.fixture(autouse=True)
def unmerged_partitions(configure, without_broadcasts):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: 60% of rows have the key ``hot`` and 20% have a null key."""
    return spark.range(20_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 5 < 3 THEN 'hot' WHEN id % 5 = 3 THEN string(id % 997) END AS key",
        "nullif(pmod(hash(id), 3000), 0) AS time",
        "id",
        "CASE WHEN id % 4001 = 0 THEN id END AS rare",
    )


def run_scan_groups(df, **options):
    scans = {
        "before": ordered.previous_row("id", "rare"),
        "after": ordered.next_row("rare"),
        "evens": ordered.running_count(F.col("id") % 2 == 0),
        "known": ordered.last_non_null(F.col("rare")),
        "recent": ordered.preceding_values(F.col("id"), 3),
    }
    return ordered.scan_groups(df, ["key"], ["time", "id"], **options, **scans)


def run_reference_windows(df):
    window = Window.partitionBy("key").orderBy("time", "id")
    return df.select(
        "*",
        F.lag(F.struct("id", "rare")).over(window),
        F.lead(F.struct("rare")).over(window),
        F.count_if(F.col("id") % 2 == 0).over(window),
        F.last("rare", ignorenulls=True).over(window),
        F.collect_list("id").over(window.rowsBetween(-3, -1)),
    )


def test_scan_groups_matches_windows_and_distributes_hot_key(events):
    result_df = run_scan_groups(events)
    assert to_multiset(result_df) == to_multiset(run_reference_windows(events))
    assert (
        largest_task_share(result_df)
        < 0.35
        < largest_task_share(run_reference_windows(events))
    )


def test_scan_groups_plan_stays_small_with_many_split_points(
    events, configure, monkeypatch
):
    monkeypatch.setattr(ordered, "MIN_CHUNK_ROWS", 10)
    configure("spark.sql.shuffle.partitions", "200")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    result_df = run_scan_groups(events)
    assert get_query_plan(result_df).count("_cuts#") < 200
    assert to_multiset(result_df) == to_multiset(run_reference_windows(events))


@pytest.mark.parametrize("limit", [0, 50])
def test_scan_groups_matches_windows_on_small_input(events, limit):
    small_df = events.where(F.col("id") < limit)
    assert to_multiset(run_scan_groups(small_df)) == to_multiset(
        run_reference_windows(small_df)
    )


def test_scan_groups_distinct_deduplicates_heavily_repeated_row(spark, events):
    duplicates_df = spark.range(10_000).select(
        *map(F.lit, events.where("id = 4001").first())
    )
    assert to_multiset(
        run_scan_groups(events.union(duplicates_df), distinct=True)
    ) == to_multiset(run_reference_windows(events))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, events, how):
    labels_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
    )
    joined_df = salted_join(events, labels_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(events.join(labels_df, "key", how))
    assert largest_task_share(joined_df) < 0.55


def test_salted_join_matches_int_and_bigint_keys(spark):
    left_df = spark.range(20_000).selectExpr("int(id % 2) AS key", "id")
    assert salted_join(left_df, spark.range(2).toDF("key"), ["key"]).count() == 20_000


def test_salted_join_rejects_full_outer_join(events):
    with pytest.raises(ValueError, match="salted join"):
        salted_join(events, events, ["key"], "full")


@pytest.mark.parametrize("words", [1, bloom.MAX_FILTER_WORDS])
def test_bloom_semi_join_matches_standard_join_regardless_of_saturation(
    events, monkeypatch, words
):
    monkeypatch.setattr(bloom, "MAX_FILTER_WORDS", words)
    for keys_df in (events.where("id % 37 = 0"), events.where("false")):
        keys_df = keys_df.select("key", "time")
        assert to_multiset(
            bloom.bloom_semi_join(events, keys_df, keys_df.columns)
        ) == to_multiset(events.join(keys_df, keys_df.columns, "semi"))


def test_tiled_join_matches_standard_join(events):
    left_df, right_df = (
        events.where(F.col("id") < 4000).select("key", F.col("id").alias(name))
        for name in "ab"
    )
    agg_exprs = F.count("*"), F.bit_xor(F.xxhash64("a", "b"))
    assert (
        tiled_join(left_df, right_df, ["key"]).agg(*agg_exprs).first()
        == left_df.join(right_df, "key").agg(*agg_exprs).first()
    )


def test_latest_and_earliest_per_key_treat_null_as_lowest(spark):
    df = make_df(
        spark,
        "key int, at int, note string",
        [(1, None, "a"), (1, 2, None), (1, 1, "c"), (None, None, "d")],
    )
    assert to_multiset(latest_per_key(df, ["key"], ["at"])) == to_multiset(
        [(1, 2, None), (None, None, "d")]
    )
    assert to_multiset(earliest_per_key(df, ["key"], ["at"])) == to_multiset(
        [(1, None, "a"), (None, None, "d")]
    )


def test_latest_per_key_applies_window_group_limit_before_shuffle(events):
    assert "row_number(), 1, Partial" in get_query_plan(
        latest_per_key(events, ["key"], ["time", "id"]).where("rare > 0")
    )


def test_as_of_join_matches_brute_force_search(spark, events):
    rng = random.Random(2)
    versions = [
        (rng.choice(["hot", "3", None]), rng.choice([None, 500, 501, 2900]), n)
        for n in range(40)
    ]

    def find_effective_version(event):
        if event.key is None or event.time is None:
            return None
        candidates = (
            (ts, n)
            for key, ts, n in versions
            if key == event.key and ts is not None and ts <= event.time
        )
        return max(candidates, default=None)

    joined_df = as_of_join(
        events,
        make_df(spark, "key string, at int, n int", versions),
        ["key"],
        "time",
        "at",
        ["n"],
    )
    assert to_multiset(joined_df) == to_multiset(
        (*event, find_effective_version(event)) for event in events.collect()
    )
