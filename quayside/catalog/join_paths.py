"""Discover candidate join keys from the overlap between column values.

All columns of all datasets go through a single aggregation by value, which avoids pairwise
joins. Values that occur in the same set of columns are then counted together, and only those
few column sets are exploded into pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.workspace import materialize

_KEY_TYPES = ("string", "bigint")


def unpivot_key_columns(dataset: str, rows: DataFrame) -> DataFrame:
    """Unpivot a table's string and bigint columns into ``dataset``, ``column_name`` and ``value``."""
    key_cols = [name for name, dtype in rows.dtypes if dtype in _KEY_TYPES]
    cells = F.map_from_arrays(
        F.lit(key_cols), F.array(*(column(name).cast("string") for name in key_cols))
    )
    return rows.select(
        F.lit(dataset).alias("dataset"), F.explode(cells).alias("column_name", "value")
    )


def discover_join_paths(
    cells: DataFrame,
    min_percent: int = 80,
    known_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Find column pairs where at least ``min_percent`` of the source's distinct values occur in the target.

    Values are compared as exact strings; nulls and empty strings are ignored. All counts are exact, and
    ``to_is_unique`` indicates that joining on the pair cannot fan out the source rows.

    ``known_columns`` lists the columns of datasets with a known schema. Their values are shuffled with
    a numeric ID instead of the dataset and column names. Unlisted columns are still discovered.
    """
    known_columns = known_columns or {}
    column_ref = F.struct("label", "is_repeated")
    column_sets = materialize(
        cells.where("value <> ''")
        .groupBy(_encode_column_id(known_columns).alias("label"), "value")
        .agg((F.count("*") > 1).alias("is_repeated"))
        .groupBy("value")
        .agg(F.sort_array(F.collect_list(column_ref)).alias("holders"))
        .groupBy("holders")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "holders",
            F.transform("holders", lambda ref: _decode_column_id(ref, known_columns)),
        )
    )
    column_stats = (
        column_sets.select("n", F.inline("holders"))
        .groupBy("dataset", "column_name")
        .agg(F.sum("n").alias("values"), (~F.bool_or("is_repeated")).alias("is_unique"))
    )
    source_cols = ["from_dataset", "from_column"]
    target_cols = ["to_dataset", "to_column"]
    return (
        column_sets.select(
            "n", "holders", F.inline("holders").alias(*source_cols, "from_repeats")
        )
        .select(
            "n", *source_cols, F.inline("holders").alias(*target_cols, "to_repeats")
        )
        .where("from_dataset <> to_dataset OR from_column <> to_column")
        .groupBy(*source_cols, *target_cols)
        .agg(F.sum("n").alias("shared_values"))
        .join(
            column_stats.drop("is_unique").toDF(*source_cols, "from_values"),
            source_cols,
        )
        .where(F.col("shared_values") * 100 >= F.col("from_values") * min_percent)
        .join(column_stats.toDF(*target_cols, "to_values", "to_is_unique"), target_cols)
        .select(
            *source_cols,
            *target_cols,
            "from_values",
            "to_values",
            "shared_values",
            "to_is_unique",
        )
    )


def _encode_column_id(known_columns: Mapping[str, Sequence[str]]) -> Column:
    """Encode a column as a compact string ID: its 1-based index in ``known_columns``, or else its qualified name."""
    dataset = F.col("dataset")
    column_name = F.col("column_name")
    id_exprs, offset = [], 0
    for known_dataset, names in known_columns.items():
        position = F.nullifzero(
            F.array_position(F.lit(list(names)).cast("array<string>"), column_name)
        )
        id_exprs.append(
            F.when(dataset == known_dataset, position + offset).cast("string")
        )
        offset += len(names)
    return F.coalesce(*id_exprs, _qualified_name(dataset, column_name))


def _qualified_name(dataset: Column, column_name: Column) -> Column:
    """Build a length-prefixed qualified name. Names may contain any character, so no delimiter is safe."""
    return F.concat(F.length(dataset).cast("string"), F.lit(":"), dataset, column_name)


def _decode_column_id(
    column_ref: Column, known_columns: Mapping[str, Sequence[str]]
) -> Column:
    """Decode the ``label`` field of ``column_ref`` into its dataset and column names."""
    lookup = [
        _qualified_name(F.lit(dataset), F.lit(name))
        for dataset, names in known_columns.items()
        for name in names
    ]
    resolved_name = F.element_at(
        F.array(*lookup).cast("array<string>"), column_ref["label"].try_cast("int")
    )
    parts = F.split(F.coalesce(resolved_name, column_ref["label"]), ":", 2)
    dataset_length = parts[0].cast("int")
    combined_name = parts[1]
    return F.struct(
        F.left(combined_name, dataset_length).alias("dataset"),
        F.substr(combined_name, dataset_length + 1).alias("column_name"),
        column_ref["is_repeated"].alias("is_repeated"),
    )
