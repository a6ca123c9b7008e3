"""Strictly parse source strings into typed values.

A plain cast would trim whitespace, truncate decimals and accept ``2025-1`` as a date. Here, any value
that does not exactly match the expected format becomes null.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKED_TYPES = ("bigint", "decimal", "unsigned decimal", "date", "timestamp")
# Regex for each date format token. Year 0000 is not a valid calendar year.
_DATE_PARTS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
}
_ISO_DATE = "yyyy-MM-dd"
_TIME = " [0-9]{2}:[0-9]{2}:[0-9]{2}"


@dataclass(frozen=True)
class TextFormats:
    """The date format and decimal separator used by a source."""

    date: str = _ISO_DATE
    decimal_mark: str = "."

    def parse(self, text: Column, declared_type: str) -> Column:
        """Parse ``text`` as one of ``CHECKED_TYPES``, returning null if invalid. Other types pass through."""
        match declared_type:
            case "bigint":
                return _if_matches(text, "[0-9]{1,18}", text.try_cast("bigint"))
            case "decimal":
                pattern = (
                    f"-?[0-9]{{1,16}}(?:{re.escape(self.decimal_mark)}[0-9]{{1,2}})?"
                )
                normalized = F.replace(text, F.lit(self.decimal_mark), F.lit("."))
                return _if_matches(text, pattern, normalized.try_cast("decimal(18,2)"))
            case "unsigned decimal":
                return F.when(~text.startswith("-"), self.parse(text, "decimal"))
            case "date":
                return _if_matches(
                    text, self._date_pattern, self._as_iso(text).try_cast("date")
                )
            case "timestamp":
                timestamp = self._as_iso(text).try_cast("timestamp_ntz")
                return _if_matches(text, self._date_pattern + _TIME, timestamp)
            case _:
                return text

    def misfits(self, text: Column, declared_type: str) -> Column:
        """Return whether ``text`` is non-null but fails to parse as ``declared_type``."""
        if declared_type not in CHECKED_TYPES:
            return F.lit(False)
        return text.isNotNull() & self.parse(text, declared_type).isNull()

    @property
    def _date_pattern(self) -> str:
        return re.sub(
            "|".join(_DATE_PARTS),
            lambda token: _DATE_PARTS[token[0]],
            re.escape(self.date),
        )

    def _as_iso(self, text: Column) -> Column:
        if self.date == _ISO_DATE:
            return text
        return F.regexp_replace(
            text, rf"\A{self._date_pattern}", "${year}-${month}-${day}"
        )


PLAIN_FORMATS = TextFormats()


def _if_matches(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), value)
