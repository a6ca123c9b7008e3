"""A CDC feed of inserts, updates and deletes, each with the row's full after-image."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import epoch_seconds
from quayside.operators.ordered import Scan, scan_groups
from quayside.operators.standardize import AUDIT_COLUMNS, normalize_column_names

# Maps the replication tool's header columns to feed column names.
HEADER_COLUMNS = {
    "header__change_seq": "change_seq",
    "header__change_oper": "change_oper",
    "header__timestamp": "changed_at",
}
_METADATA_COLUMNS = (*HEADER_COLUMNS.values(), "landed_at", *AUDIT_COLUMNS)


@dataclass(frozen=True)
class ChangeFeed:
    """CDC records with ``change_seq``, ``change_oper``, ``changed_at`` and the ``keys`` and ``values`` columns.

    Commit order is the lexicographic order of ``change_seq``, not timestamp or arrival order. Rows with the
    same sequence number are duplicates. Operation ``D`` is a delete; any other is a full-row upsert.
    """

    rows: DataFrame
    keys: Sequence[str]
    values: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> ChangeFeed:
        """Create a feed from raw or landed CDC records. ``keys`` are snake_case column names."""
        changes = normalize_column_names(df).withColumnsRenamed(HEADER_COLUMNS)
        return cls(
            changes,
            keys,
            [
                name
                for name in changes.columns
                if name not in (*_METADATA_COLUMNS, *keys)
            ],
        )

    def where(self, condition: Column) -> ChangeFeed:
        return replace(self, rows=self.rows.where(condition))

    def with_values(self, *value_cols: str) -> ChangeFeed:
        """Return a feed restricted to ``value_cols``, so that fewer columns are read and shuffled."""
        return replace(self, values=value_cols)

    def narrow_rows(self) -> DataFrame:
        """Select only the key, header and value columns."""
        return self.rows.select(*self.keys, *HEADER_COLUMNS.values(), *self.values)

    def in_sequence(self, **scans: Scan) -> DataFrame:
        """Deduplicate the changes and compute ``scans`` per key in commit order."""
        return scan_groups(
            self.narrow_rows(), self.keys, ["change_seq"], distinct=True, **scans
        )


def is_insert(operation_col: str = "change_oper") -> Column:
    return F.col(operation_col) == "I"


def is_delete(operation_col: str = "change_oper") -> Column:
    return F.col(operation_col) == "D"


def lag_seconds() -> Column:
    """Return the lag from commit to landing, with both truncated to seconds. Clock drift can make it negative."""
    return epoch_seconds(F.col("landed_at")) - epoch_seconds(F.col("changed_at"))
