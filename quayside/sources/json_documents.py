"""Read landed JSON responses from files or from a DataFrame with one response per row in ``body``.

Responses are parsed in parallel on the executors. A response with any malformed JSON produces no rows;
``quayside.finance.payloads`` and ``quayside.crm.pulls`` report those responses.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions import json_text
from quayside.functions.csv_text import strip_bom
from quayside.sources.delimited import to_path_list

Documents = str | Sequence[str] | DataFrame
RecordSchema = StructType | str

# Matches field names (left unchanged) and captures variant schema types that need a JSON schema equivalent.
_VARIANT_TYPE = re.compile(
    r"`(?:[^`]|``)*`|\w+: |(OBJECT<>|OBJECT|VARIANT|VOID|DECIMAL)(?:\(\d+,\d+\))?"
)
_JSON_TYPES = {
    "OBJECT<>": "STRING",
    "OBJECT": "STRUCT",
    "VARIANT": "STRING",
    "VOID": "STRING",
    "DECIMAL": "DOUBLE",
}


class NoRecordsError(ValueError):
    """Raised when there are no records to infer a schema from."""


def read_documents(
    spark: SparkSession, documents: Documents, json_lines: bool = False
) -> DataFrame:
    """Read responses into a ``body`` column, one row per file, or per line if ``json_lines`` is set."""
    if isinstance(documents, DataFrame):
        return documents
    text_df = spark.read.text(to_path_list(documents), wholetext=not json_lines)
    return text_df.select(strip_bom(F.col("value")).alias("body"))


def read_json_records(
    spark: SparkSession,
    pages: Documents,
    records_field: str = "records",
    schema: RecordSchema | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per object in each page's ``records_field`` array.

    If ``schema`` is omitted, it is inferred from all records. ``keep`` lists page columns to prepend
    to the output; it may include ``position``, the record's 0-based index within its page.
    """
    pages = read_documents(spark, pages)
    if schema is None:
        schema = infer_schema(
            pages, json_text.member_objects(F.col("body"), records_field)
        )
    return _explode_records(
        pages,
        json_text.member_records(F.col("body"), records_field, _record_type(schema)),
        keep,
    )


def read_json_payload(
    spark: SparkSession,
    payloads: Documents,
    schema: RecordSchema | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per object, where each payload is a single object or an array of objects."""
    payloads = read_documents(spark, payloads)
    if schema is None:
        schema = infer_schema(payloads, json_text.payload_objects(F.col("body")))
    return _explode_records(
        payloads, json_text.payload_records(F.col("body"), _record_type(schema)), keep
    )


def read_json_objects(
    spark: SparkSession,
    payloads: Documents,
    schema: RecordSchema | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per single-object payload, skipping array payloads."""
    objects_df = read_documents(spark, payloads).where(
        json_text.first_character(F.col("body")) == "{"
    )
    return read_json_payload(spark, objects_df, schema, keep)


def infer_schema(documents_df: DataFrame, json_objects: Column) -> StructType:
    """Infer a common schema for all JSON strings in the ``json_objects`` arrays in one distributed aggregation.

    Mixed integers and decimals widen to double. Other type conflicts, and fields that are always
    null or {}, fall back to string.
    """
    json_df = documents_df.select(F.explode(json_objects).alias("text"))
    variant_ddl = json_df.select(
        F.schema_of_variant_agg(F.try_parse_json("text"))
    ).first()[0]
    if variant_ddl in ("VOID", "OBJECT<>"):
        raise NoRecordsError("There is no record to infer a schema from; pass a schema")
    return StructType.fromDDL(
        _VARIANT_TYPE.sub(
            lambda match: _JSON_TYPES.get(match[1], match[0]), variant_ddl
        )
    )


def _record_type(schema: RecordSchema) -> str:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return f"struct<{struct_type.toDDL()}>"


def _explode_records(
    documents_df: DataFrame, records: Column, keep: Sequence[str]
) -> DataFrame:
    exploded_df = documents_df.select(
        "*", F.posexplode(records).alias("position", "record")
    )
    return exploded_df.where("record IS NOT NULL").select(*keep, "record.*")
