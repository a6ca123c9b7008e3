"""Classify JSON payloads by shape so that none is silently dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import json_text
from quayside.functions.binding import with_computed_once
from quayside.sinks.folders import write_parquet
from quayside.workspace import materialize

USABLE_SHAPES = ("object", "empty_array", "object_array")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``shape``, loadable ``row_count`` and ``quarantined`` flag."""
    body = F.col("body")
    objects = F.col("_objects")
    row_count = F.col("row_count")
    first_char = json_text.first_character(body)
    array_shape = (
        F.when(objects.isNull(), "corrupt")
        .when(F.size(objects) == 0, "empty_array")
        .when(F.size(objects) == row_count, "object_array")
        .otherwise("other_array")
    )
    shape = (
        F.when(body.isNull() | body.rlike(r"\A\s*+\z"), "missing")
        .when(first_char == "[", array_shape)
        .when(first_char == "{", F.when(row_count == 1, "object").otherwise("corrupt"))
        .when(json_text.is_valid(body), "scalar")
        .otherwise("corrupt")
    )
    return (
        with_computed_once(payloads, _objects=json_text.payload_objects(body))
        .withColumn(
            "row_count",
            F.coalesce(F.array_size(F.array_compact(objects)), F.lit(0)).cast("bigint"),
        )
        .select(*payloads.columns, shape.alias("shape"), row_count)
        .withColumn("quarantined", ~F.col("shape").isin(*USABLE_SHAPES))
    )


def triage_payloads(
    payloads: DataFrame, quarantine_path: str, mode: str = "overwrite"
) -> DataFrame:
    """Quarantine unusable payloads with their raw body, and return the classification of every payload."""
    quarantined_body = F.when(F.col("quarantined"), F.col("body"))
    classified = materialize(
        classify_payloads(payloads).withColumn("body", quarantined_body)
    )
    write_parquet(classified.where("quarantined"), quarantine_path, mode)
    return classified.drop("body")
