"""Split CSV text into records and fields.

Spark's CSV reader does not expose line numbers, field counts or per-file headers. These expressions
preserve them, and operate on text stored in a column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_END = r"\r\n|\n|\r"
_RECORD_END = r"\r?\n"
# Possessive quantifiers keep Java's regex matcher iterative, avoiding stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_MULTILINE_RECORD = rf'((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))*+)(?:{_RECORD_END}|\z)'


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_records(text: Column, multiline: bool = False) -> Column:
    """Split a file into records, including blank ones. With ``multiline``, quoted fields may span lines."""
    if multiline:
        return F.regexp_extract_all(text, F.lit(_MULTILINE_RECORD), 1)
    # Normalize line endings: splitting on one literal character is several times faster than on a regex.
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return F.split(text, "\n")


def count_leading_blank_records(text: Column, multiline: bool = False) -> Column:
    """Count the blank records before the header."""
    terminator = _RECORD_END if multiline else _LINE_END
    return F.regexp_count(
        F.regexp_extract(text, rf"\A(?: *+(?:{terminator}))*+", 0), F.lit(terminator)
    )


def header_line(text: Column) -> Column:
    """Return the first non-blank line, or null if there is none."""
    return F.nullif(
        F.regexp_extract(text, r"\A(?: *+[\r\n])*+( *+[^\r\n]++)", 1), F.lit("")
    )


def is_blank(record: Column) -> Column:
    return F.trim(record) == ""


def split_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a record into fields and strip enclosing quotes. Empty fields are returned as empty strings."""
    if not delimiter or '"' in delimiter:
        raise ValueError(f"Not a usable CSV delimiter: {delimiter!r}")
    separator = re.escape(delimiter)
    unquoted_pattern = (
        f"[^{separator}]*+" if len(delimiter) == 1 else f".*?(?={separator})"
    )
    field_pattern = f'(?s)"?((?<="){_QUOTED_CONTENT}(?="{separator})|(?<!"){unquoted_pattern})"?{separator}'
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)), F.lit(field_pattern), 1
    )
    return (
        F.when(~record.contains('"'), F.split(record, separator))
        .when(~record.contains('""'), fields)
        .otherwise(_unescape_quotes(fields, absent_text=F.md5(record)))
    )


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at the 1-based ``position``, or null if it is empty or missing."""
    return F.nullif(F.get(fields, position - 1), F.lit(""))


def _unescape_quotes(fields: Column, absent_text: Column) -> Column:
    """Unescape doubled quotes in all fields at once; ``transform`` would disable whole-stage codegen."""
    joined = F.call_function("array_join", fields, absent_text)
    return F.split(F.replace(joined, F.lit('""'), F.lit('"')), absent_text)
