"""Read document library files from a version history table or a mirrored folder."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.frames import create_literal_df
from quayside.operators.latest import latest_per_key
from quayside.session import get_shuffle_partitions

# A list of relative URLs, or a DataFrame with a ``relative_url`` column.
FileNames = Sequence[str] | DataFrame

_MAX_FILES_IN_ERROR = 10


class MissingFilesError(FileNotFoundError):
    """Raised when requested files are not in the library."""


def get_latest_versions(
    library_df: DataFrame, relative_urls: FileNames | None = None
) -> DataFrame:
    """Return the latest version by ``version_no`` of each requested file (default: all), as a download would."""
    if relative_urls is not None:
        requests_df = _to_requests_df(library_df.sparkSession, relative_urls)
        _raise_if_missing(
            requests_df.join(
                library_df.select("relative_url").distinct(), "relative_url", "anti"
            )
        )
        library_df = library_df.join(requests_df, "relative_url", "semi")
    versions_df = library_df.select("relative_url", "version_no", "file_text")
    return latest_per_key(versions_df, ["relative_url"], ["version_no"])


def read_named_files(
    spark: SparkSession, folder: str, relative_urls: FileNames | None = None
) -> DataFrame:
    """Read the requested files under ``folder`` (default: all) as ``relative_url``, ``byte_count`` and ``file_text``.

    Spark's readers skip empty files and names starting with ``_`` or ``.``, and treat brackets and
    asterisks as glob patterns. User files can have such names, so tasks open them through Arrow
    instead, which supports mounted folders, HDFS and the common object stores.
    """
    requests_df = (
        _list_files(spark, folder)
        if relative_urls is None
        else _to_requests_df(spark, relative_urls)
    )
    _raise_if_missing(
        get_file_sizes(spark, folder, requests_df).where("byte_count IS NULL")
    )
    return _open_files(folder, requests_df, with_text=True)


def get_file_sizes(
    spark: SparkSession, folder: str, relative_urls: FileNames
) -> DataFrame:
    """Return each distinct ``relative_url`` with its ``byte_count``, which is null if the file does not exist."""
    return _open_files(
        folder, _to_requests_df(spark, relative_urls), with_text=False
    ).drop("file_text")


def _open_files(folder: str, requests_df: DataFrame, with_text: bool) -> DataFrame:
    fs, root = _resolve_filesystem(folder)
    schema = pa.schema(
        {
            "relative_url": pa.string(),
            "byte_count": pa.int64(),
            "file_text": pa.string(),
        }
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (
            url for batch in batches for url in batch["relative_url"].to_pylist()
        ):
            info = fs.get_file_info(f"{root}/{(url or '').lstrip('/')}")
            text = None
            if with_text:
                with fs.open_input_stream(info.path, compression=None) as stream:
                    text = stream.read().decode(errors="replace")
            yield pa.record_batch(
                [[url], [info.size if info.is_file else None], [text]], schema=schema
            )

    partitioned_df = requests_df.repartition(
        get_shuffle_partitions(requests_df.sparkSession), "relative_url"
    )
    return partitioned_df.mapInArrow(
        read_partition, "relative_url string, byte_count long, file_text string"
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder``, excluding Hadoop ``.crc`` checksum files."""
    fs, root = _resolve_filesystem(folder)
    file_infos = (
        info
        for info in fs.get_file_info(FileSelector(root, recursive=True))
        if info.is_file
    )
    relative_urls = [
        info.path[len(root) + 1 :]
        for info in file_infos
        if not re.fullmatch(r"\..*\.crc", info.base_name)
    ]
    return _to_requests_df(spark, relative_urls)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    uri = (
        re.sub(r"\As3a:", "s3:", folder)
        if re.match(r"\w+:/", folder)
        else Path(folder).absolute()
    )
    fs, root = FileSystem.from_uri(uri)
    return fs, root.rstrip("/")


def _to_requests_df(spark: SparkSession, relative_urls: FileNames) -> DataFrame:
    if isinstance(relative_urls, DataFrame):
        return relative_urls.select("relative_url").distinct()
    return create_literal_df(
        spark,
        ({"relative_url": url} for url in dict.fromkeys(relative_urls)),
        "relative_url string",
    )


def _raise_if_missing(missing_df: DataFrame) -> None:
    if sample_rows := missing_df.orderBy(F.col("relative_url")).take(
        _MAX_FILES_IN_ERROR
    ):
        raise MissingFilesError(
            f"The library does not have {[row.relative_url for row in sample_rows]}"
        )
