"""Idempotent counters that do not double-count replayed batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_ID = "batch_id"


def idempotent_sum(counter_col: str) -> Column:
    """Add the batch's count to the stored count during a merge, unless the row already includes that batch.

    Each row records the last batch ID applied to it. The check is per row, so it stays correct when
    an interrupted run updated only some shards.
    """
    is_stored = F.col("is_stored")
    batch_id = F.col(BATCH_ID)
    is_already_applied = F.max(F.when(is_stored, batch_id)) >= F.max(batch_id)
    return F.when(
        is_already_applied, F.sum(F.when(is_stored, F.col(counter_col)))
    ).otherwise(F.sum(counter_col))
