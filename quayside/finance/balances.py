"""Trial balances, where a later pull replaces a whole slice (entity, scenario and period)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.layouts import TRIAL_BALANCE_CELL
from quayside.operators.latest import latest_per_key
from quayside.operators.standardize import normalize_column_names
from quayside.session import run_concurrently
from quayside.sinks.upsert import KeyedTable, value_shard
from quayside.sources.json_documents import read_json_payload
from quayside.workspace import stage

SLICE_KEYS = ("entity_code", "scenario", "time_period")
_PULL_ORDER = ("fetched_at", "payload_id")


@dataclass(frozen=True)
class BalanceTable:
    """A table of the cells from each slice's latest pull, with the pull history in ``<name>_pulls``.

    Both are sharded by period, so a restatement does not rewrite the files of closed periods.
    """

    name: str

    def restate(self, payloads: DataFrame) -> None:
        """Merge payloads in any order. A newer pull replaces its slices, deleting any cells it omits."""
        parsed = read_json_payload(
            payloads.sparkSession, payloads, TRIAL_BALANCE_CELL, keep=_PULL_ORDER
        )
        staged = stage(normalize_column_names(parsed))
        run_concurrently(
            payloads.sparkSession,
            lambda: self._pulls.upsert(
                staged.rows.select(*SLICE_KEYS, *_PULL_ORDER), version=["fetched_at"]
            ),
            lambda: self._cells.merge(staged.rows, _get_latest_pull_cells),
        )
        staged.discard()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current cells, each with the ``pull_count`` of its slice."""
        slice_key = F.struct(*SLICE_KEYS).alias("slice")
        counts = (
            self._pulls.read(spark)
            .groupBy(slice_key)
            .agg(F.count("*").alias("pull_count"))
        )
        return (
            self._cells.read(spark)
            .select("*", slice_key)
            .join(counts, "slice")
            .drop("slice")
        )

    @property
    def _cells(self) -> KeyedTable:
        return KeyedTable(self.name, SLICE_KEYS, value_shard("time_period"))

    @property
    def _pulls(self) -> KeyedTable:
        return KeyedTable(
            f"{self.name}_pulls", [*SLICE_KEYS, "payload_id"], self._cells.shard
        )


def _get_latest_pull_cells(cells: DataFrame) -> DataFrame:
    """Return the cells of each slice's latest pull. Each collected array is bounded by its payload's size."""
    pull_keys = [*_PULL_ORDER, "is_stored"]
    cell = F.struct(*cells.drop(*SLICE_KEYS, *pull_keys).columns)
    pulls = cells.groupBy(*SLICE_KEYS, *pull_keys).agg(
        F.collect_list(cell).alias("cells")
    )
    return latest_per_key(pulls, SLICE_KEYS, pull_keys).select(
        *SLICE_KEYS, F.inline("cells"), *_PULL_ORDER
    )
