"""Tests for the change data capture (CDC) jobs, using hand-computed expected results."""

from datetime import date

import pytest

from quayside.changes.checks import reconcile, find_sequence_errors
from quayside.changes.feed import ChangeFeed
from quayside.changes.history import audit_column_changes, build_version_history
from quayside.changes.state import (
    get_current_state,
    compute_daily_net_changes,
    get_states_as_of,
)
from tests.support import assert_rows, make_df

DAY_1 = "2025-01-01"
DAY_2 = "2025-01-02"
DAY_3 = "2025-01-03"


@pytest.fixture(scope="module")
def feed(spark):
    """ID 1 is deleted and reinserted, ID 2 has no initial insert, and ID 3 is inserted and deleted on the same day."""
    changes = [
        ("4", "I", DAY_3, 1, "again"),
        ("1", "I", DAY_1, 1, "a"),
        ("2", "U", DAY_1, 1, None),
        ("2", "U", DAY_1, 1, None),
        ("3", "D", DAY_2, 1, "meaningless"),
        ("5", "U", DAY_2, 2, "b"),
        ("6", "I", DAY_1, 2, "c"),
        ("7", "I", DAY_2, 3, "d"),
        ("8", "D", DAY_2, 3, None),
        ("9", "D", DAY_2, 3, None),
    ]
    header_ddl = "header__change_seq string, header__change_oper string, header__timestamp timestamp_ntz"
    ddl = f"{header_ddl}, ID int, Note string"
    return ChangeFeed.of(make_df(spark, ddl, changes), ["id"])


def test_current_state_orders_by_sequence_not_timestamp(feed):
    assert_rows(
        get_current_state(feed),
        "id int, note string, last_change_seq string, last_changed_at timestamp_ntz",
        [(1, "again", "4", DAY_3), (2, "c", "6", DAY_1)],
    )


def test_as_of_states_exclude_deleted_rows(feed):
    assert_rows(
        get_states_as_of(
            feed, [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 2)]
        ),
        "id int, as_of date, note string",
        [(1, DAY_1, None), (2, DAY_1, "c"), (2, DAY_2, "c")],
    )


def test_computes_net_change_per_key_and_day(feed):
    assert_rows(
        compute_daily_net_changes(feed),
        "id int, change_date date, net_oper string, change_count bigint, last_change_seq string, note string",
        [
            (1, DAY_1, "I", 2, "2", None),
            (1, DAY_2, "D", 1, "3", None),
            (1, DAY_3, "I", 1, "4", "again"),
            (2, DAY_1, "I", 1, "6", "c"),
            (2, DAY_2, "U", 1, "5", "b"),
        ],
    )


def test_version_is_valid_until_next_change(feed):
    assert_rows(
        build_version_history(feed).where("id <> 2"),
        "id int, version_no int, change_seq string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "is_current boolean, note string",
        [
            (1, 1, "1", DAY_1, DAY_1, False, "a"),
            (1, 2, "2", DAY_1, DAY_2, False, None),
            (1, 3, "4", DAY_3, None, True, "again"),
            (3, 1, "7", DAY_2, DAY_2, False, "d"),
        ],
    )


def test_only_updates_with_a_predecessor_are_audited(feed):
    assert_rows(
        audit_column_changes(feed),
        "change_seq string, column_name string, id int, changed_at timestamp_ntz, old_value string, new_value string",
        [("2", "note", 1, DAY_1, "a", None)],
    )


def test_detects_invalid_operation_sequences(feed):
    assert_rows(
        find_sequence_errors(feed),
        "change_seq string, id int, change_oper string, previous_seq string, fault string",
        [
            ("5", 2, "U", None, "no_insert"),
            ("6", 2, "I", "5", "double_insert"),
            ("9", 3, "D", "8", "after_delete"),
        ],
    )


def test_reconciles_replica_with_source_row_by_row(spark, feed):
    source = make_df(spark, "id int, note string", [(2, None), (3, "d")])
    assert_rows(
        reconcile(feed, source).drop("source", "replica"),
        "id int, finding string, differing_columns string",
        [
            (1, "only_in_replica", None),
            (2, "differs", "note"),
            (3, "only_in_source", None),
        ],
    )
