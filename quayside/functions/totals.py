"""Control totals and checksums for data reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.names import column

_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def sum_money(amount: Column | str) -> Column:
    """Sum amounts with two decimal places exactly, using maximum precision to avoid overflow."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(value.cast("decimal(38,2)"))


def serialize_row(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` to JSON that is equal only for equal rows. Null differs from the empty string."""
    return F.to_json(
        F.struct(*(column(name).alias(str(i)) for i, name in enumerate(columns))),
        _MICROSECOND_FORMAT_OPTIONS,
    )


def content_digest(text: Column) -> Column:
    """Compute a 128-bit digest of a group's strings that is order-independent but sensitive to duplicates.

    It sums two hashes of each string, so only partial aggregates are shuffled, not rows.
    """
    return F.array(
        *(
            F.sum(F.xxhash64(F.lit(seed), text).cast("decimal(28,0)"))
            for seed in range(2)
        )
    )
