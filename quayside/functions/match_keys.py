"""Normalize manually entered identifiers into match keys. Blank or invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def number_key(number: Column | str) -> Column:
    """Trim and uppercase a customer or document number."""
    return F.nullif(F.upper(F.trim(number)), F.lit(""))


def email_key(address: Column | str) -> Column:
    normalized = F.lower(F.trim(address))
    return F.when(normalized.contains("@"), normalized)


def phone_key(phone: Column | str) -> Column:
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
