"""Job builders for the six sources. Each validates its arguments and returns a job to ``run(spark)``."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.typed_text import PLAIN_FORMATS, TextFormats
from quayside.plans.landing import LandingJob, LoadResult
from quayside.sinks.folders import Folder, parse_partition_columns
from quayside.sinks.tables import Table, qualified_name
from quayside.sources.database import Database, validate_table_or_query, read_database
from quayside.sources.declared import (
    DeclaredSchema,
    read_csv_with_schema,
    read_schema_file,
)
from quayside.sources.delimited import Files, read_delimited
from quayside.sources.files import validate_file_type, read_landing_files
from quayside.sources.json_documents import (
    Documents,
    NoRecordsError,
    RecordSchema,
    read_documents,
    read_json_payload,
    read_json_records,
)
from quayside.sources.library import FileNames, get_latest_versions, read_named_files

# Input that is created lazily when the job runs, such as the result of an API request.
DataFrameFactory = Callable[[SparkSession], DataFrame]


def csv_job(
    directory: Files,
    target: str,
    delimiter: str = ",",
    mode: str = "overwrite",
    *,
    columns: Sequence[str] | None = None,
    declared: DeclaredSchema | None = None,
    schema_file: str | None = None,
    formats: TextFormats = PLAIN_FORMATS,
    multiline: bool = False,
) -> LandingJob:
    """Build a job that loads a directory of CSV files, each with a header, into a Parquet folder.

    All columns are read as strings unless ``declared`` or ``schema_file`` provides a schema.
    """

    def read(spark: SparkSession) -> DataFrame:
        schema = read_schema_file(spark, schema_file) if schema_file else declared
        if schema:
            return read_csv_with_schema(
                spark, directory, schema, delimiter, formats, multiline
            )
        return read_delimited(
            spark, directory, delimiter, columns=columns, multiline=multiline
        )

    return LandingJob(
        "etl_csv", "csv", _describe_source(directory), read, Folder(target), mode
    )


def sharepoint_job(
    library: str | DataFrame | DataFrameFactory,
    relative_urls: FileNames | None,
    target: str,
    mode: str = "overwrite",
    *,
    columns: Sequence[str] | None = None,
    with_origin: bool = False,
) -> LandingJob:
    """Build a job that loads the latest version of selected (or all) library CSV files into a Parquet folder.

    ``library`` is a folder that mirrors the document library, or a table of file versions. Files are
    read in place, so runs do not share a download location. File names are matched literally, and
    the run fails if a requested file is missing. ``with_origin`` adds a ``relative_url`` column.
    """

    def read(spark: SparkSession) -> DataFrame:
        if not isinstance(library, str):
            files = get_latest_versions(_resolve_source(spark, library), relative_urls)
        else:
            files = read_named_files(spark, library, relative_urls)
        return read_delimited(
            spark, files, columns=columns, keep=["relative_url"] if with_origin else ()
        )

    source = _describe_source(
        library
        if relative_urls is None or isinstance(relative_urls, DataFrame)
        else relative_urls
    )
    return LandingJob(
        "etl_sharepoint", "sharepoint", source, read, Folder(target), mode
    )


def sqlserver_job(
    connection: Database,
    target: str,
    table: str | None = None,
    query: str | None = None,
    partition_cols: str | Sequence[str] = (),
    mode: str = "overwrite",
) -> LandingJob:
    """Build a job that extracts a table, or the result of a non-empty query, to a Parquet folder.

    ``partition_cols`` are snake_case names, given as a list or a comma-separated string.
    """
    validate_table_or_query(table, query)
    folder = Folder(
        target,
        (
            parse_partition_columns(partition_cols)
            if isinstance(partition_cols, str)
            else partition_cols
        ),
    )

    def read(spark: SparkSession) -> DataFrame:
        return read_database(spark, connection, table, query)

    return LandingJob("etl_sqlserver", "sqlserver", query or table, read, folder, mode)


def qlik_job(
    path: Files,
    table: str,
    file_type: str = "parquet",
    catalog: str | None = None,
    mode: str = "append",
    *,
    table_format: str | None = None,
    merge_schema: bool = False,
    columns: Sequence[str] | None = None,
) -> LandingJob:
    """Build a job that loads CDC files into a catalog table. The changes are stored, not applied.

    With ``merge_schema``, the table gets the union of the columns in all Parquet files.
    """
    validate_file_type(file_type)
    target = Table(
        qualified_name(catalog, table), table_format, add_new_columns=merge_schema
    )

    def read(spark: SparkSession) -> DataFrame:
        return read_landing_files(
            spark, path, file_type, merge_schema=merge_schema, columns=columns
        )

    return LandingJob(
        "etl_qlik", "qlik_replicate", _describe_source(path), read, target, mode
    )


def salesforce_job(
    pages: Documents | DataFrameFactory,
    table: str,
    catalog: str | None = None,
    mode: str = "append",
    *,
    schema: RecordSchema | None = None,
    table_format: str | None = None,
    add_new_columns: bool = False,
    one_per_line: bool = False,
) -> LandingJob:
    """Build a job that loads all pages of a CRM query into a catalog table, preserving nested objects.

    Each file holds one page, or with ``one_per_line`` one page per line, which makes it splittable.
    Without ``schema``, the table schema evolves by adding new fields and widening types.
    """
    target = Table(
        qualified_name(catalog, table),
        table_format,
        (),
        add_new_columns,
        evolve=schema is None,
    )

    def read(spark: SparkSession) -> DataFrame:
        return _parse_documents(
            read_json_records,
            read_documents(spark, _resolve_source(spark, pages), one_per_line),
            schema,
            mode,
        )

    return LandingJob(
        "etl_salesforce", "salesforce", _describe_source(pages), read, target, mode
    )


def onestream_job(
    payloads: str | DataFrame | DataFrameFactory,
    endpoint: str,
    table: str,
    catalog: str | None = None,
    mode: str = "append",
    *,
    schema: RecordSchema | None = None,
    table_format: str | None = None,
    add_new_columns: bool = False,
    one_per_line: bool = False,
) -> LandingJob:
    """Build a job that loads the responses of one finance report endpoint into a catalog table.

    ``payloads`` is either a folder with responses stored under each endpoint's path (one per file,
    or ``one_per_line``) or a DataFrame with ``endpoint`` and ``body`` columns. Without ``schema``,
    the table schema evolves by adding new fields and widening types.
    """
    target = Table(
        qualified_name(catalog, table),
        table_format,
        (),
        add_new_columns,
        evolve=schema is None,
    )

    def read(spark: SparkSession) -> DataFrame:
        if isinstance(payloads, str):
            responses = read_documents(
                spark, _join_escaped_path(payloads, endpoint), one_per_line
            )
        else:
            responses = _resolve_source(spark, payloads).where(
                F.col("endpoint") == endpoint
            )
        return _parse_documents(read_json_payload, responses, schema, mode)

    return LandingJob("etl_onestream", "onestream", endpoint, read, target, mode)


def append_crm_records(
    spark: SparkSession,
    pages: Documents | DataFrameFactory,
    table: str,
    catalog: str | None = None,
    schema: RecordSchema | None = None,
) -> LoadResult:
    """Build and run a job that loads CRM pages. It always appends, so each call is a separate load."""
    return salesforce_job(pages, table, catalog, "append", schema=schema).run(spark)


def _parse_documents(
    reader: Callable[..., DataFrame],
    documents: DataFrame,
    schema: RecordSchema | None,
    mode: str,
) -> DataFrame:
    """Parse documents. Input without records has no inferable schema, so it is only allowed in append mode."""
    try:
        return reader(documents.sparkSession, documents, schema=schema)
    except NoRecordsError:
        if mode.lower() != "append":
            raise
        return documents.sparkSession.range(0).select()


def _resolve_source(
    spark: SparkSession, source: Documents | DataFrameFactory
) -> Documents:
    return source(spark) if callable(source) else source


def _join_escaped_path(folder: str, relative_path: str) -> str:
    """Escape glob characters in ``relative_path`` and join it to ``folder``."""
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", relative_path.lstrip("/"))
    return f"{folder.rstrip('/')}/{escaped_path}"


def _describe_source(source: Files | DataFrameFactory) -> str:
    """Return a short description of the source for the lineage log."""
    if isinstance(source, DataFrame):
        return f"table of {', '.join(source.columns)}"
    return (
        str(source)
        if isinstance(source, str) or callable(source)
        else ", ".join(source)
    )
