"""Load CSV files with their declared types, rejecting lines or files that fail validation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import with_computed_once
from quayside.functions.typed_text import PLAIN_FORMATS, TextFormats
from quayside.operators.frames import union_by_name
from quayside.plans.landing import LoadResult, land
from quayside.session import run_concurrently
from quayside.sinks.folders import Folder
from quayside.sources.declared import DeclaredColumn, DeclaredSchema, field_count
from quayside.sources.delimited import data_lines
from quayside.workspace import stage


@dataclass(frozen=True)
class TypedLoader:
    """Loads packed files, mapping their fields to the columns of ``schema`` by position."""

    schema: DeclaredSchema
    delimiter: str = ","
    formats: TextFormats = PLAIN_FORMATS
    multiline: bool = False
    mode: str = "overwrite"

    def load_good_lines(
        self, files: DataFrame, target: str, quarantine_path: str
    ) -> tuple[LoadResult, LoadResult]:
        """Load valid lines and quarantine the rest with their location, rejection reason and raw text."""
        is_valid = F.col("fault").isNull()
        lines = with_computed_once(
            self._lines(files), fault=self._fault(check_required=True)
        )
        rejection = F.struct(
            "file_path", "line_no", "fault.reason", "fault.source_name", "raw_line"
        )
        outputs = F.when(is_valid, F.struct(*self._values())).alias("good"), F.when(
            ~is_valid, rejection
        ).alias("bad")
        staged = stage(lines.select(*outputs))
        valid, rejected = (
            staged.rows.where(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in ("good", "bad")
        )
        load_result, quarantine_result = run_concurrently(
            files.sparkSession,
            lambda: self._land(valid, target),
            lambda: self._land(rejected, quarantine_path),
        )
        staged.discard()
        return load_result, quarantine_result

    def load_good_files(
        self, files: DataFrame, target: str, report_path: str
    ) -> tuple[LoadResult, LoadResult]:
        """Load only files with no malformed lines, and report whether each file was ``accepted``.

        Empty fields are allowed here, even in required columns.
        """
        is_invalid = self._fault(check_required=False).isNotNull().alias("is_bad")
        # Add a placeholder row per file so that files with no data lines still appear in the report.
        line_flags = union_by_name(
            [
                self._lines(files).select("file_path", is_invalid),
                files.select("file_path"),
            ]
        )
        counts = line_flags.groupBy("file_path").agg(
            F.count("is_bad").alias("data_lines"),
            F.count_if("is_bad").alias("bad_lines"),
        )
        report_result = self._land(
            counts.withColumn("accepted", F.col("bad_lines") == 0), report_path
        )
        rejected = (
            report_result.read_own().where(~F.col("accepted")).select("file_path")
        )
        accepted = files.join(rejected, "file_path", "anti")
        return (
            self._land(
                self._lines(accepted).select("file_path", *self._values()), target
            ),
            report_result,
        )

    def _lines(self, files: DataFrame) -> DataFrame:
        return data_lines(
            files.select("file_path", "file_text"), self.delimiter, self.multiline
        )

    def _values(self) -> list[Column]:
        return [
            column.value(self.formats).alias(column.source_name)
            for column in self.schema
        ]

    def _land(self, df: DataFrame, path: str) -> LoadResult:
        return land(df, "csv", Folder(path), self.mode)

    def _fault(self, check_required: bool) -> Column:
        """Return a line's first rejection ``reason`` and the ``source_name`` of the leftmost column causing it."""

        def build_error(reason: str, source_name: str | None) -> Column:
            return F.struct(
                F.lit(reason).alias("reason"),
                F.lit(source_name).cast("string").alias("source_name"),
            )

        def check_columns(
            reason: str, predicate: Callable[[DeclaredColumn], Column]
        ) -> list[Column]:
            return [
                F.when(predicate(column), build_error(reason, column.source_name))
                for column in self.schema
            ]

        return F.coalesce(
            F.when(
                F.size("fields") != field_count(self.schema),
                build_error("field_count", None),
            ),
            *check_columns(
                "missing",
                lambda c: c.text.isNull() & F.lit(check_required and c.is_required),
            ),
            *check_columns(
                "bad_value", lambda c: self.formats.misfits(c.text, c.declared_type)
            ),
        )
