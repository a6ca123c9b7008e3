"""Helpers for evaluating an expensive expression only once per row.

The optimizer inlines an expression into every filter and branch that uses it. That is negligible
for a comparison, but multiplies the cost of parsing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_computed_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns through a single-row generator, which blocks predicate pushdown on them."""
    return rows.select(
        "*", F.inline(F.array(F.struct(*(v.alias(name) for name, v in values.items()))))
    )
