"""Tests for merging CDC batches into a replica table."""

import pytest

from quayside.changes.feed import ChangeFeed
from quayside.changes.state import Replica
from quayside.sinks.schemas import LossyWriteError
from quayside.sinks.upsert import KeyedTable, range_shard
from tests.support import to_multiset, with_read_counter, make_df

CHANGES_SCHEMA = "id long, change_seq string, change_oper string, amount int"


def make_change_feed(df):
    return ChangeFeed(df, ["id"], ["amount"])


@pytest.fixture
def replica(spark, out):
    seeded_replica = Replica(
        KeyedTable(out.table("replica"), ["id"], range_shard("id"))
    )
    seeded_replica.load_snapshot(
        make_df(
            spark,
            "id long, amount int",
            [(1, 10), (1, 10), (2, 20), (2, 20), (None, 30)],
        )
    )
    return seeded_replica


def test_merge_scans_batch_once_for_keys_and_once_for_rows(spark, replica):
    changes_df, read_counter = with_read_counter(
        make_df(
            spark, CHANGES_SCHEMA, [(1 + n % 2, f"{n:02}", "U", n) for n in range(20)]
        )
    )
    replica.merge(make_change_feed(changes_df))
    assert read_counter.value == 2 * 20
    assert to_multiset(replica.live_rows(spark)) == to_multiset(
        [(1, 18, "18"), (2, 19, "19"), (None, 30, None)]
    )


def test_merge_handles_null_keys_duplicate_ids_and_empty_batches(spark, replica):
    rows = [
        (1, "1", "U", None),
        (1, "1", "U", None),
        (None, None, "U", 31),
        (3, "2", None, 5),
        (4, None, "I", 6),
    ]
    changes_df = make_df(spark, CHANGES_SCHEMA, rows)
    null_sequence_df = make_df(spark, CHANGES_SCHEMA, [(5, None, "I", 7)])
    for batch in (
        changes_df.where("false"),
        changes_df,
        null_sequence_df,
        changes_df.repartition(2).where("id > 9"),
    ):
        replica.merge(make_change_feed(batch))
    unchanged_rows = [(2, 20, None), (2, 20, None), (None, 30, None)]
    assert to_multiset(replica.live_rows(spark)) == to_multiset(
        [(1, None, "1"), (4, 6, None), (5, 7, None), *unchanged_rows]
    )


def test_merge_casts_to_target_schema_before_selecting_latest_change(spark, replica):
    mismatched_schema = "id int, change_seq int, change_oper string, amount double"
    with pytest.raises(LossyWriteError):
        replica.merge(
            make_change_feed(
                make_df(spark, mismatched_schema, [(1, 1, "U", 0.5), (1, 2, "U", 2.0)])
            )
        )
    replica.merge(
        make_change_feed(
            make_df(spark, mismatched_schema, [(1, 9, "U", 9.0), (1, 10, "U", 10.0)])
        )
    )
    assert to_multiset(replica.live_rows(spark).where("id = 1")) == to_multiset(
        [(1, 9, "9")]
    )
