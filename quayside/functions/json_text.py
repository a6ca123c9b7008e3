"""Strict parsing of JSON response bodies.

Spark's JSON functions accept single quotes and ignore anything after the first value, so a
malformed response can appear valid. These functions require a body to be exactly one valid value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.binding import let
from quayside.functions.names import quoted

STRING_MARK = "s"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_STARTING_WITH_BRACE = r'"(?:\{|\\u007[bB])'


def parse_json_strict(body: Column, data_type: str) -> Column:
    """Parse ``body`` as ``data_type``, returning null unless it is exactly one valid JSON value of that type.

    The body is wrapped in an envelope that ends with its checksum. The parser only reaches the
    checksum if it has consumed exactly the body.
    """
    checksum = F.xxhash64(body)
    envelope = F.concat(
        F.lit('{"values":['),
        body,
        F.lit(',null],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"`values` array<{data_type}>, seal bigint, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        is_well_formed = (
            result["fault"].isNull()
            & (F.size(result["values"]) == 2)
            & (result["seal"] == checksum)
        )
        return F.when(is_well_formed, result["values"][0])

    return let(parsed, unwrap_if_valid)


def is_valid(body: Column) -> Column:
    return parse_json_strict(body, "string").isNotNull() | body.rlike(
        r"\A[ \t\r\n]*null[ \t\r\n]*\z"
    )


def first_character(body: Column) -> Column:
    """Return the first non-whitespace character, which identifies the type of a valid JSON value."""
    return F.substring(F.ltrim(body, F.lit(" \t\r\n")), 1, 1)


def array_objects(body: Column) -> Column:
    """Return the elements of a top-level array as JSON strings, with null for non-object elements."""
    return _objects(body, lambda text: parse_json_strict(text, "array<string>"))


def member_objects(body: Column, key: str) -> Column:
    """Like ``array_objects``, but for the array under ``key`` in a top-level object."""
    return _objects(
        body,
        lambda text: parse_json_strict(text, f"struct<{quoted(key)}:array<string>>")[
            key
        ],
    )


def payload_objects(body: Column) -> Column:
    """Extract the objects from a body that is either an array of objects or a single object."""
    first_char = first_character(body)
    return F.when(first_char == "[", array_objects(body)).when(
        first_char == "{", F.array(parse_json_strict(body, "string"))
    )


def member_records(body: Column, key: str, record_type: str) -> Column:
    """Like ``member_objects``, but parse each object as ``record_type``."""
    bulk_parsed = parse_json_strict(
        body, f"struct<{quoted(key)}:array<{record_type}>>"
    )[key]
    return _parse_records_with_fallback(
        bulk_parsed, member_objects(body, key), record_type
    )


def payload_records(body: Column, record_type: str) -> Column:
    """Like ``payload_objects``, but parse each object as ``record_type``."""
    single = let(
        parse_json_strict(body, record_type),
        lambda record: F.when(record.isNotNull(), F.array(record)),
    )
    bulk_parsed = F.when(first_character(body) == "{", single).otherwise(
        parse_json_strict(body, f"array<{record_type}>")
    )
    return _parse_records_with_fallback(bulk_parsed, payload_objects(body), record_type)


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with ``STRING_MARK``.

    This distinguishes the string ``"12"`` from the number ``12`` when both are parsed as text.
    """
    return F.regexp_replace(text, _STRING_PATTERN, f'"{STRING_MARK}$1"')


def unmark_string(text: Column) -> Column:
    return F.substr(text, F.lit(len(STRING_MARK) + 1))


def infer_marked_type(value: Column) -> Column:
    """Infer the type of a value read as text from ``mark_strings`` output. Return null for a JSON null."""
    return (
        F.when(value.startswith(STRING_MARK), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "bigint")
        .when(value.isNotNull(), "double")
    )


def _parse_records_with_fallback(
    bulk_parsed: Column, objects: Column, record_type: str
) -> Column:
    """Fall back to per-record parsing in the rare case that bulk parsing fails, so only invalid data is lost."""
    return F.coalesce(
        bulk_parsed, F.transform(objects, lambda text: F.from_json(text, record_type))
    )


def _objects(body: Column, parse_elements: Callable[[Column], Column]) -> Column:
    """Return the elements from ``parse_elements`` as JSON strings, replacing non-objects with null.

    Elements are parsed as text, so a string starting with a brace looks like an object. The rare
    body with such a string is parsed again with those braces removed to disambiguate them.
    """
    elements = parse_elements(body)
    sanitized_elements = parse_elements(
        F.regexp_replace(body, _STRING_STARTING_WITH_BRACE, '"')
    )
    return F.when(
        body.contains('"{') | body.contains('"\\u007'),
        F.zip_with(
            elements,
            sanitized_elements,
            lambda element, sanitized: F.when(sanitized.startswith("{"), element),
        ),
    ).otherwise(
        F.transform(elements, lambda element: F.when(element.startswith("{"), element))
    )
