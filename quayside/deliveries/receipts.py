"""Load statistics for every requested library file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans.landing import LoadResult
from quayside.sources.library import FileNames, get_file_sizes


def build_file_receipts(
    load_result: LoadResult, library: str, relative_urls: FileNames
) -> DataFrame:
    """Return ``byte_count`` and ``rows_landed`` (counted in the target) per requested file, including empty files.

    ``load_result`` must come from running ``sharepoint_job`` with ``with_origin``.
    """
    row_counts = (
        load_result.read_back()
        .groupBy("relative_url")
        .agg(F.count("*").alias("rows_landed"))
    )
    file_sizes = get_file_sizes(load_result.source.sparkSession, library, relative_urls)
    return file_sizes.join(row_counts, "relative_url", "left").fillna(
        {"rows_landed": 0}
    )
