"""Track opportunity sales stage transitions from a stream of overlapping CRM pulls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.crm.records import record_shard, parse_record_versions
from quayside.layouts import OPPORTUNITY, select_fields
from quayside.operators.latest import latest_per_key
from quayside.operators.ordered import previous_row, scan_groups
from quayside.sinks.upsert import KeyedTable
from quayside.streaming.runner import Schedule
from quayside.workspace import Stage, stage


@dataclass(frozen=True)
class StageTracker:
    """Stores every version of each opportunity in ``table``, along with the previous version's stage.

    Versions with an unchanged stage are kept too, since a late-arriving earlier version can turn them
    into a transition, or vice versa. Each batch recomputes transitions only for the opportunities it contains.
    """

    table: str

    def watch(self, pages_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        return schedule.for_each_batch(
            pages_df, lambda batch_df, _batch_id: self.apply(batch_df)
        )

    def apply(self, pages_df: DataFrame) -> None:
        records_df = parse_record_versions(
            pages_df, select_fields(OPPORTUNITY, "Id", "SystemModstamp", "StageName")
        )
        placeholder_cols = {
            "old_stage": F.lit(None).cast("string"),
            "is_change": F.lit(False),
        }
        incoming_df = records_df.dropna(subset="system_modstamp").withColumnRenamed(
            "stage_name", "new_stage"
        )
        staged_results: list[Stage] = [stage(incoming_df.withColumns(placeholder_cols))]

        def recompute_transitions(rows: DataFrame) -> DataFrame:
            staged_results.append(
                stage(
                    latest_per_key(
                        rows, ["id", "system_modstamp"], ["page_id", "position"]
                    )
                )
            )
            lagged_df = scan_groups(
                staged_results[-1].rows,
                ["id"],
                ["system_modstamp"],
                before=previous_row("new_stage"),
            )
            old_stage = F.col("before.new_stage")
            is_change = F.col("before").isNotNull() & ~old_stage.eqNullSafe(
                F.col("new_stage")
            )
            return lagged_df.withColumns(
                {"old_stage": old_stage, "is_change": is_change}
            ).drop("before")

        self._versions.merge(staged_results[0].rows, recompute_transitions)
        for staged in staged_results:
            staged.discard()

    def changes(self, spark: SparkSession) -> DataFrame:
        return (
            self._versions.read(spark)
            .where("is_change")
            .select("id", "system_modstamp", "old_stage", "new_stage")
        )

    @property
    def _versions(self) -> KeyedTable:
        return KeyedTable(self.table, ["id"], record_shard())
