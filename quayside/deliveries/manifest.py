"""A file manifest that detects duplicate content redelivered under a different name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.frames import union_by_name
from quayside.operators.joins import salted_join
from quayside.operators.latest import earliest_per_key
from quayside.sinks.tables import create_table, read_table, write_table
from quayside.workspace import stage

_CONTENT_KEYS = ["folder", "sha256"]
_MANIFEST_SCHEMA = """
    file_path string, folder string, modified_at timestamp_ntz, sha256 binary,
    original_path string, is_skipped boolean, byte_count bigint
"""


@dataclass(frozen=True)
class Manifest:
    """A table with one row per file. Content is identified by SHA-256, so old files are never reread."""

    spark: SparkSession
    table: str

    def entries(self) -> DataFrame:
        create_table(self.spark, self.table, StructType.fromDDL(_MANIFEST_SCHEMA))
        return read_table(self.spark, self.table)

    def register(self, files: DataFrame) -> None:
        """Append files that are not yet in the manifest.

        Among duplicates in a folder, an already registered file remains the original, since it may
        have been loaded. Otherwise the original is the first by delivery time and path.
        """
        registered = self.entries()
        digests = files.select(
            "file_path",
            "folder",
            "modified_at",
            F.unhex(F.sha2("file_text", 256)).alias("sha256"),
            F.octet_length("file_text").alias("byte_count"),
        )
        # Stage before the join, or the optimizer would shuffle the file contents before hashing them.
        staged = stage(digests)
        new_files = staged.rows.join(
            registered.select("file_path"), "file_path", "anti"
        )

        candidates = union_by_name(
            [registered.where(~F.col("is_skipped")), new_files]
        ).select(
            *_CONTENT_KEYS,
            F.isnull("original_path").alias("is_new"),
            "modified_at",
            "file_path",
        )
        originals = earliest_per_key(
            candidates, _CONTENT_KEYS, ["is_new", "modified_at", "file_path"]
        ).select(*_CONTENT_KEYS, F.col("file_path").alias("original_path"))
        is_duplicate = F.col("file_path") != F.col("original_path")
        write_table(
            salted_join(new_files, originals, _CONTENT_KEYS).withColumn(
                "is_skipped", is_duplicate
            ),
            self.table,
            "append",
        )
        staged.discard()

    def without_redeliveries(self, files: DataFrame) -> DataFrame:
        """Filter out files that the manifest marks as duplicates."""
        return files.join(
            self.entries().where("is_skipped").select("file_path"), "file_path", "anti"
        )
