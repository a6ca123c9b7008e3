"""Tests for the catalog, foreign key and run health reports, using hand-computed expected results."""

import pytest

from quayside.catalog import join_paths
from quayside.catalog.crawls import (
    find_name_collisions,
    build_name_mapping,
    detect_schema_drift,
)
from quayside.catalog.join_paths import discover_join_paths, unpivot_key_columns
from quayside.lineage.health import find_overlapping_runs, find_volume_anomalies
from quayside.quality.orphans import ForeignKey, find_orphans
from tests.support import assert_rows, to_multiset, make_df, measure_shuffle_bytes


@pytest.fixture(scope="module")
def crawled(spark):
    crawls = {
        "2025-01-01": [("ID", "int"), ("Fax", "text"), ("FirstName", "text")],
        "2025-02-01": [
            ("ID", "long"),
            ("FirstName", "text"),
            ("first_name", "text"),
            (None, "text"),
        ],
    }
    rows = [
        ("people", day, n, *column)
        for day, columns in crawls.items()
        for n, column in enumerate(columns, 1)
    ]
    ddl = "dataset string, crawled_at timestamp_ntz, column_no int, source_name string, source_type string"
    return make_df(spark, ddl, rows)


def test_name_mapping_includes_names_from_all_crawls(crawled):
    assert_rows(
        build_name_mapping(crawled),
        "source_name string, column_name string, is_changed boolean, dataset_count long",
        [
            ("ID", "id", True, 1),
            ("Fax", "fax", True, 1),
            ("FirstName", "first_name", True, 1),
            ("first_name", "first_name", False, 1),
        ],
    )


def test_finds_name_collisions_in_latest_crawl(crawled):
    assert_rows(
        find_name_collisions(crawled),
        "dataset string, column_name string, column_count long, first_column_no int, source_names string",
        [("people", "first_name", 2, 2, "FirstName|first_name")],
    )


def test_detects_schema_drift_between_consecutive_crawls(crawled):
    assert_rows(
        detect_schema_drift(crawled).drop("dataset", "crawled_at"),
        "source_name string, drift string, old_type string, new_type string, old_column_no int, new_column_no int",
        [
            ("ID", "retyped", "int", "long", 1, 1),
            ("Fax", "dropped", "text", None, 2, None),
            ("FirstName", "moved", "text", "text", 3, 2),
            ("first_name", "added", None, "text", None, 3),
        ],
    )


def test_discovers_join_path_at_80_percent_containment(spark):
    customers = make_df(spark, "ID long, Rank int", [(n, n) for n in range(1, 7)])
    invoices = make_df(
        spark, "Buyer string", zip(["1", "1", "2", "3", "4", "05", "", None])
    )
    assert_rows(
        discover_join_paths(
            unpivot_key_columns("customers", customers).union(
                unpivot_key_columns("invoices", invoices)
            )
        ),
        "from_dataset string, from_column string, to_dataset string, to_column string, "
        "from_values long, to_values long, shared_values long, to_is_unique boolean",
        [("invoices", "Buyer", "customers", "ID", 5, 6, 4, True)],
    )


@pytest.mark.parametrize(
    "known_columns",
    [None, {"b": ["x"]}, {"none": [], "a": ["unused", "x", "x"], "b": ["x", "1"]}],
)
def test_join_paths_are_independent_of_known_columns(spark, known_columns):
    ddl = "dataset string, column_name string, value string"
    rows = [
        ("a", "x", "1"),
        ("a", "x", "1"),
        ("a", "x", None),
        ("b", "x", "1"),
        ("b", "x", ""),
        ("b", "1", ""),
    ]
    unusual_name_rows = [
        ("1:ä", ":", "2"),
        ("b", "1", "2"),
        (None, "x", "2"),
        ("a", None, "2"),
    ]
    pairs = [
        ("a", "x", "b", "x", True),
        ("b", "x", "a", "x", False),
        ("1:ä", ":", "b", "1", True),
    ]
    expected = [
        (*pair[:4], 1, 1, 1, pair[4]) for pair in (*pairs, ("b", "1", "1:ä", ":", True))
    ]
    assert to_multiset(
        discover_join_paths(
            make_df(spark, ddl, rows + unusual_name_rows), known_columns=known_columns
        )
    ) == to_multiset(expected)
    assert discover_join_paths(
        make_df(spark, ddl, []), known_columns=known_columns
    ).isEmpty()


def test_shuffle_size_is_independent_of_known_column_name_length(spark, monkeypatch):
    shuffle_sizes = []

    def record_shuffle_size(df):
        shuffle_sizes.append(measure_shuffle_bytes(df))
        return df

    monkeypatch.setattr(join_paths, "materialize", record_shuffle_size)
    for name in ("a", "a" * 100):
        discover_join_paths(
            unpivot_key_columns(name, spark.range(100).toDF(name)),
            known_columns={name: [name]},
        )
    assert shuffle_sizes[0] == shuffle_sizes[1] > 0


def test_orphans_are_counted_by_value(spark):
    child_df = make_df(spark, "no string", zip(["a", "A", "A", "", None]))
    parent_df = make_df(spark, "no string", zip("aab"))
    assert_rows(
        find_orphans([ForeignKey("buyer", child_df, parent_df)]),
        "check_name string, missing_value string, row_count long",
        [("buyer", "A", 2)],
    )


def test_volume_anomalies_use_median_of_previous_five_loads(spark):
    row_counts = [100, 1, 100, 100, 100, 49, 50, None, 201]
    loads = [
        (n, "t", row_count, f"2025-01-0{n + 1}", "SUCCEEDED")
        for n, row_count in enumerate(row_counts)
    ]
    ddl = "run_id long, target_dataset string, rows_written long, started_at timestamp_ntz, run_state string"
    runs = make_df(spark, ddl, loads)
    assert_rows(
        find_volume_anomalies(runs),
        "run_id long, target_dataset string, rows_written long, usual_rows long, anomaly string",
        [(5, "t", 49, 100, "drop"), (8, "t", 201, 100, "spike")],
    )


def test_adjacent_runs_do_not_overlap(spark):
    intervals = [
        ("t", "overwrite", 1, 5),
        ("t", "append", 2, 3),
        ("t", None, 3, 4),
        ("t", None, 5, 6),
        ("u", None, 1, 9),
    ]
    runs = make_df(
        spark,
        "run_id long, target_dataset string, write_mode string, started_at timestamp_ntz, finished_at timestamp_ntz",
        [
            (n, target, mode, f"2025-01-0{start}", f"2025-01-0{end}")
            for n, (target, mode, start, end) in enumerate(intervals)
        ],
    )
    assert_rows(
        find_overlapping_runs(runs),
        "run_id long, target_dataset string, other_runs long, other_overwrites long",
        [(0, "t", 2, 0), (1, "t", 1, 1), (2, "t", 1, 1)],
    )
