"""Tests for the folder and table sinks."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import Folder, write_parquet, write_table
from quayside.sinks import rewrite, tables
from quayside.sinks.modes import WriteRejectedError
from quayside.sinks.schemas import ColumnMismatchError, LossyWriteError
from quayside.sinks.tables import default_format, read_table
from quayside.sinks.upsert import KeyedTable, range_shard, value_shard
from tests.support import SimulatedCrash, to_multiset, make_df

VERSIONS_SCHEMA = "key int, version int, value string"


@pytest.fixture(params=["folder", "table"])
def store(request, spark, out):
    """Return write and read functions for the same folder or table."""
    if request.param == "folder":
        return lambda df, *mode: write_parquet(
            df, out.root, *mode
        ), lambda: spark.read.parquet(out.root)
    return lambda df, *mode: write_table(df, out.table("t"), *mode), lambda: read_table(
        spark, out.table("t")
    )


@pytest.mark.parametrize(
    ("mode", "left"), [("overwrite", [1]), ("Append", [0, 1]), ("ignore", [0])]
)
def test_write_modes(spark, store, mode, left):
    write, read = store
    write(spark.range(1))
    write(spark.range(1, 2), mode)
    assert to_multiset(read()) == to_multiset(zip(left))


@pytest.mark.parametrize("mode", ["error", "merge"])
def test_rejected_write_leaves_files_unchanged(spark, store, mode):
    write, read = store
    write(spark.range(1))
    files_before = sorted(read().inputFiles())
    with pytest.raises(WriteRejectedError):
        write(spark.range(1, 2), mode)
    assert sorted(read().inputFiles()) == files_before


@pytest.mark.parametrize(
    ("scope", "kept"), [("static", []), ("dynamic", [("7", 1), (None, 1)])]
)
def test_partition_overwrite_mode_ignores_session_config(
    spark, out, configure, scope, kept
):
    configure(
        "spark.sql.sources.partitionOverwriteMode",
        "dynamic" if scope == "static" else "static",
    )
    folder = Folder(out.root, ["code"], scope)
    reload_df = make_df(spark, "code string, load int", [("07", 2)])
    folder.write(
        make_df(spark, "code string, load int", [("07", 1), ("7", 1), (None, 1)]),
        "overwrite",
    )
    folder.write(reload_df, "overwrite")
    assert to_multiset(folder.read(spark, reload_df.schema)) == to_multiset(
        [("07", 2), *kept]
    )


def test_table_overwrite_replaces_schema(spark, out):
    write_table(spark.sql("SELECT 1 AS a, 2 AS b"), out.table("t"))
    write_table(spark.sql("SELECT 'x' AS c"), out.table("t"))
    assert [row.asDict() for row in spark.table(out.table("t")).collect()] == [
        {"c": "x"}
    ]


def test_appends_match_columns_by_name(spark, out):
    table = out.table("t")
    write_table(spark.sql("SELECT 1 AS a, 2 AS `b.c`"), table, "append")
    write_table(spark.sql("SELECT 4 AS `B.c`, 3 AS a"), table, "append")
    with pytest.raises(ColumnMismatchError, match=r"lacks the columns \['b.c'\]"):
        write_table(spark.sql("SELECT 0 AS a"), table, "append")
    extra_column_df = spark.sql("SELECT 7 AS d, 5 AS a, 6 AS `b.c`")
    with pytest.raises(ColumnMismatchError, match=r"does not have the columns \['d'\]"):
        write_table(extra_column_df, table, "append")
    write_table(extra_column_df, table, "append", add_new_columns=True)
    assert to_multiset(read_table(spark, table)) == to_multiset(
        [(1, 2, None), (3, 4, None), (5, 6, 7)]
    )


def test_appends_match_nested_fields_by_name(spark, out):
    def make_batch(fields):
        return spark.sql(
            f"SELECT named_struct({fields}) AS s, array(s, NULL) AS a, map('k', s) AS m"
        )

    table = out.table("t")
    write_table(make_batch("'city', 'Ur', 'street', 'High'"), table, "append")
    write_table(make_batch("'STREET', 'High', 'city', 'Ur'"), table, "append")
    with pytest.raises(ColumnMismatchError, match=r"lacks the columns \['s.street'"):
        write_table(make_batch("'city', 'Ur', 'country', 'NO'"), table, "append")
    stored_df = read_table(spark, table).selectExpr("s", "a", "m.k")
    assert to_multiset(stored_df) == to_multiset(
        [(("Ur", "High"), [("Ur", "High"), None], ("Ur", "High"))] * 2
    )


@pytest.mark.parametrize(
    ("stored", "lossy", "fitting", "value"),
    [
        ("10L", "12.75D", "12.0D", 12),
        ("1", "5000000000L", "'7'", 7),
        ("1", "'07'", "NULL", None),
        ("0.5D", "9007199254740993L", "3L", 3.0),
        ("1.25BD", "1.255BD", "1.5BD", Decimal("1.5")),
        (
            "DATE '2025-01-01'",
            "TIMESTAMP_NTZ '2025-01-02 10:00:00'",
            "TIMESTAMP_NTZ '2025-01-02'",
            date(2025, 1, 2),
        ),
        (
            "array(named_struct('n', 1))",
            "array(named_struct('n', 1.5))",
            "array(named_struct('n', 2L))",
            [(2,)],
        ),
        ("named_struct('n', 1)", "'text'", "string(NULL)", None),
    ],
)
def test_append_rejects_lossy_casts(spark, out, stored, lossy, fitting, value):
    table = out.table("t")
    write_table(spark.sql(f"SELECT 1 AS load, {stored} AS x"), table, "append")
    with pytest.raises(LossyWriteError, match="Values of x"):
        write_table(
            spark.sql(f"SELECT 2 AS load, {lossy} AS x, 0 AS new"),
            table,
            "append",
            add_new_columns=True,
        )
    write_table(spark.sql(f"SELECT 3 AS load, {fitting} AS x"), table, "append")
    assert to_multiset(read_table(spark, table).where("load > 1")) == to_multiset(
        [(3, value)]
    )


def test_schema_evolution_preserves_partitioning_and_rejects_precision_loss(spark, out):
    table = out.table("t")
    write_table(
        spark.sql("SELECT 1 AS n, 9007199254740993L AS big, 'a' AS part"),
        table,
        partition_cols=["part"],
    )
    write_table(
        spark.sql("SELECT 'b' AS part, 1.5D AS n, true AS new"),
        table,
        "append",
        evolve=True,
    )
    with pytest.raises(LossyWriteError, match="big"):
        write_table(spark.sql("SELECT 0.5D AS big"), table, "append", evolve=True)
    assert to_multiset(read_table(spark, table)) == to_multiset(
        [(1.0, 9007199254740993, None, "a"), (1.5, None, True, "b")]
    )
    assert rewrite.get_table_layout(spark, table).partition_cols == ["part"]


def test_failed_overwrite_preserves_existing_table(spark, out):
    table = out.table("t")
    write_table(spark.range(3), table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_table(
            spark.range(100, numPartitions=4).selectExpr("1 / (id - 90) AS other"),
            table,
        )
    assert [
        row.asDict() for row in read_table(spark, table).orderBy("id").collect()
    ] == [{"id": n} for n in range(3)]
    assert [
        entry.name
        for entry in spark.catalog.listTables(out.database)
        if not entry.isTemporary
    ] == ["t"]


def test_overwrite_recovers_from_crash_between_renames(spark, out, monkeypatch):
    table = out.table("t")
    original_rename = tables._rename

    def rename_and_crash(*args):
        original_rename(*args)
        raise SimulatedCrash

    write_table(spark.range(2), table)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "_rename", rename_and_crash)
        write_table(spark.range(7, 8), table)
    write_table(spark.range(2, 3), table, "append")
    assert to_multiset(read_table(spark, table)) == to_multiset(zip([0, 1, 2]))
    write_table(spark.range(8, 9), table)
    assert to_multiset(read_table(spark, table)) == to_multiset([(8,)])


def test_default_format_depends_on_catalog(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.catalog.lake", "org.apache.iceberg.spark.SparkCatalog")
    assert default_format(session, "lake.raw.accounts") == "iceberg"
    assert default_format(session, "raw.accounts") == "parquet"


def test_rewrite_recovers_from_crash_after_truncate(spark, out, monkeypatch):
    def truncate_and_crash(_df, table, _scope):
        spark.sql(f"TRUNCATE TABLE {table}")
        raise SimulatedCrash

    table = out.table("t")
    write_table(spark.range(3), table)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(rewrite, "replace_rows", truncate_and_crash)
        rewrite.rewrite_table(spark.table(table).selectExpr("id + 10 AS id"), table)
    write_table(spark.range(1), table, "append")
    assert to_multiset(read_table(spark, table)) == to_multiset(zip([10, 11, 12, 0]))


@pytest.mark.parametrize("listed_partitions", [0, rewrite.MAX_LISTED_PARTITIONS])
def test_upsert_keeps_latest_version_per_key(
    spark, out, monkeypatch, listed_partitions
):
    monkeypatch.setattr(rewrite, "MAX_LISTED_PARTITIONS", listed_partitions)
    table = KeyedTable(out.table("t"), ["key"], range_shard("key", keys_per_shard=2))
    batches = [
        [(1, 2, "new"), (2, 1, "kept"), (3, 1, "untouched"), (None, None, "first")],
        [],
        [
            (1, 1, "late"),
            (2, 1, "tied"),
            (None, 0, "second"),
            (4, 1, "added"),
            (4, 1, "added"),
        ],
    ]
    for batch in batches:
        table.upsert(make_df(spark, VERSIONS_SCHEMA, batch), ["version"])
    expected = {1: "new", 2: "kept", 3: "untouched", None: "second", 4: "added"}
    assert to_multiset(table.read(spark).select("key", "value")) == to_multiset(
        expected.items()
    )


def test_upsert_does_not_rewrite_unaffected_shards(spark, out):
    table = KeyedTable(out.table("t"), ["key"], shard=F.col("key") % 2)
    table.load(make_df(spark, VERSIONS_SCHEMA, [(1, 1, "odd"), (2, 1, "even")]))
    files_before = set(table.read(spark).inputFiles())
    table.upsert(make_df(spark, VERSIONS_SCHEMA, [(3, 1, "odd")]), ["version"])
    assert files_before & set(table.read(spark).inputFiles()) == {
        path for path in files_before if "key_shard=0" in path
    }


@pytest.mark.parametrize("shard", [range_shard, value_shard])
def test_upsert_with_narrower_key_type_keeps_one_row_per_key(
    spark, out, without_broadcasts, shard
):
    table = KeyedTable(out.table("t"), ["key"], shard("key"))
    table.load(
        make_df(
            spark,
            VERSIONS_SCHEMA.replace("key int", "key bigint"),
            [(1, 1, "old"), (2, 1, "kept")],
        )
    )
    table.upsert(make_df(spark, VERSIONS_SCHEMA, [(1, 2, "new")]), ["version"])
    assert to_multiset(table.read(spark)) == to_multiset(
        [(1, 2, "new"), (2, 1, "kept")]
    )
