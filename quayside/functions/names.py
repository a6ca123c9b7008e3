"""Column name helpers: snake_case conversion, and quoting for names that contain dots or spaces."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns where snake_case inserts an underscore, applied in order: before a capitalised
# word, then between a lowercase letter or digit and an uppercase letter.
WORD_BOUNDARIES = ("(.)([A-Z][a-z]+)", "([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. ``OrderHTTPStatus`` to ``order_http_status``.

    Whitespace and repeated underscores are preserved, because landed tables depend on the exact output:
    ``Bank_Fee__c`` becomes ``bank__fee__c`` and ``Full Name`` becomes ``full _name``.
    """
    for boundary in WORD_BOUNDARIES:
        name = re.sub(boundary, r"\1_\2", name)
    return name.lower()


def snake_case_column(names: Column) -> Column:
    """Apply the ``snake_case`` conversion to the values of a string column."""
    for boundary in WORD_BOUNDARIES:
        # With (?d), Java's dot matches everything except a line feed, as Python's does.
        names = F.regexp_replace(names, f"(?d){boundary}", "$1_$2")
    return F.lower(names)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name looks like a nested field path."""
    return F.col(quoted(name))


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
