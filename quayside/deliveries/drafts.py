"""Infer a draft schema file for deliveries that have none.

Spark's schema inference falls back to string on a single dirty value, so it rarely works on real data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import column
from quayside.functions.typed_text import PLAIN_FORMATS, TextFormats

# In priority order: the first type wins when several parse the same number of values.
_CANDIDATE_TYPES = ("bigint", "decimal", "date", "timestamp")
_NUMBER_TYPES = ("bigint", "decimal")


def draft_schema(
    df: DataFrame, formats: TextFormats = PLAIN_FORMATS, min_percent: int = 90
) -> DataFrame:
    """Infer schema file rows from string columns, counting unparseable values in ``bad_count``.

    Each column gets the type that parses the most non-null values, if it reaches ``min_percent``.
    Any number with a leading zero rules out numeric types, since a code like ``07`` would load as 7.
    """
    text = F.col("text")
    best = F.col("best")
    non_null_count = F.col("filled")

    def score_type(priority: int, dtype: str) -> Column:
        is_valid = formats.parse(text, dtype).isNotNull()
        bad_count = F.count(text) - F.count_if(is_valid)
        if dtype in _NUMBER_TYPES:
            bad_count = F.when(
                F.bool_or(is_valid & text.rlike("^0[0-9]")), F.count(text)
            ).otherwise(bad_count)
        return F.struct(
            bad_count.alias("misfits"),
            F.lit(priority).alias("preference"),
            F.lit(dtype).alias("kind"),
        )

    cells = df.select(
        F.posexplode(F.array(*map(column, df.columns))).alias("place", "text")
    )
    scores = cells.groupBy("place").agg(
        F.count("*").alias("row_count"),
        F.count(text).alias("filled"),
        F.least(
            *(score_type(i, dtype) for i, dtype in enumerate(_CANDIDATE_TYPES))
        ).alias("best"),
    )
    meets_threshold = (non_null_count > 0) & (
        (non_null_count - best["misfits"]) * 100 >= non_null_count * min_percent
    )
    return scores.select(
        (F.col("place") + 1).alias("column_no"),
        F.get(F.lit(df.columns), "place").alias("source_name"),
        F.when(meets_threshold, best["kind"])
        .otherwise("string")
        .alias("declared_type"),
        (non_null_count == F.col("row_count")).alias("is_required"),
        "row_count",
        F.when(meets_threshold, best["misfits"]).otherwise(0).alias("bad_count"),
    )
