"""Stream payment files from a drop folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.finance.payments import DELIVERY_ORDER
from quayside.functions.names import snake_case
from quayside.functions.typed_text import PLAIN_FORMATS
from quayside.session import run_concurrently
from quayside.sinks.folders import write_parquet
from quayside.sinks.upsert import KeyedTable, range_shard
from quayside.sources.delimited import parse_lines_by_header
from quayside.streaming.runner import Schedule
from quayside.streaming.tallies import BATCH_ID, idempotent_sum
from quayside.workspace import stage

FIELD_TYPES = {
    "PaymentID": "bigint",
    "InvoiceNo": "string",
    "PaidOn": "date",
    "AmountPaid": "decimal",
}


@dataclass(frozen=True)
class PaymentInbox:
    """Upserts each payment's latest valid line into ``table`` and writes invalid lines to ``quarantine``.

    A line is valid if its ID, date and amount all parse. Fields are resolved from each file's own
    header, and the result does not depend on file arrival order.
    """

    table: str
    quarantine: str

    def watch(self, files_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start processing a stream of packed files, such as the output of ``stream_whole_files``."""
        return schedule.for_each_batch(files_df, self.apply)

    def apply(self, files_df: DataFrame, batch_id: int) -> None:
        is_valid = (
            F.isnotnull("payment_id")
            & F.isnotnull("paid_on")
            & F.isnotnull("amount_paid")
        )
        parsed_df = parse_lines_by_header(files_df, list(FIELD_TYPES)).select(
            *(
                PLAIN_FORMATS.parse(F.col(name), dtype).alias(snake_case(name))
                for name, dtype in FIELD_TYPES.items()
            ),
            *DELIVERY_ORDER,
            "raw_line",
            F.lit(batch_id).cast("bigint").alias(BATCH_ID),
        )
        staged = stage(
            parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
        )
        rejected_df = staged.rows.where(~is_valid).select(
            *DELIVERY_ORDER, "raw_line", BATCH_ID
        )
        valid_df = (
            staged.rows.where(is_valid)
            .drop("raw_line")
            .withColumn("times_seen", F.lit(1).cast("bigint"))
        )
        run_concurrently(
            files_df.sparkSession,
            lambda: write_parquet(
                rejected_df, self.quarantine, "overwrite", [BATCH_ID], "dynamic"
            ),
            lambda: self._payments.merge(valid_df, _latest_payment_lines),
        )
        staged.discard()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._payments.read(spark).drop("modified_at", "line_no", BATCH_ID)

    @property
    def _payments(self) -> KeyedTable:
        return KeyedTable(self.table, ["payment_id"], range_shard("payment_id"))


def _latest_payment_lines(rows: DataFrame) -> DataFrame:
    line = F.struct("invoice_no", "paid_on", "amount_paid", *DELIVERY_ORDER)
    payments_df = rows.groupBy("payment_id").agg(
        F.max_by(line, F.struct(*DELIVERY_ORDER)).alias("line"),
        idempotent_sum("times_seen").alias("times_seen"),
        F.max(BATCH_ID).alias(BATCH_ID),
    )
    return payments_df.select("payment_id", "line.*", "times_seen", BATCH_ID)
