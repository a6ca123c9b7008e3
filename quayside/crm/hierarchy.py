"""Resolve company hierarchies from the parent links of CRM accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.forest import resolve_roots
from quayside.workspace import materialize


def resolve_account_hierarchy(accounts: DataFrame) -> DataFrame:
    """Return the root account and depth of each account.

    ``link_state`` is ``ok``, ``dangling`` if the root references a missing parent, or
    ``ring`` if the parent chain contains a cycle and so has no root.
    """
    edges = materialize(
        accounts.select(F.col("id").alias("node"), F.col("parent_id").alias("parent"))
    )
    is_dangling = F.col("is_dangling")
    return resolve_roots(edges).select(
        F.col("node").alias("id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        F.when(is_dangling, "dangling")
        .when(~is_dangling, "ok")
        .otherwise("ring")
        .alias("link_state"),
    )
