"""Ingest enterprise sources into a data lake with PySpark and maintain the landed data.

This module exports the ingestion API. Jobs that process landed data live in the subpackages.
"""

from quayside.functions.names import snake_case
from quayside.operators.standardize import (
    add_ingestion_metadata,
    normalize_column_names,
)
from quayside.plans.incremental import incremental_job
from quayside.plans.jobs import (
    append_crm_records,
    csv_job,
    onestream_job,
    qlik_job,
    salesforce_job,
    sharepoint_job,
    sqlserver_job,
)
from quayside.plans.landing import land
from quayside.plans.trigger import run_all
from quayside.session import build_session
from quayside.sinks.folders import Folder, write_parquet
from quayside.sinks.tables import Table, write_table
from quayside.sources.database import ExportedDatabase, JdbcDatabase, read_jdbc
from quayside.sources.delimited import read_delimited
from quayside.sources.files import read_landing_files
from quayside.sources.json_documents import read_json_payload, read_json_records
from quayside.sources.pulls import CrmQueries, LibraryDownload, ReportCall
from quayside.sources.services import Service

__all__ = [
    "CrmQueries",
    "ExportedDatabase",
    "Folder",
    "JdbcDatabase",
    "LibraryDownload",
    "ReportCall",
    "Service",
    "Table",
    "add_ingestion_metadata",
    "append_crm_records",
    "build_session",
    "csv_job",
    "incremental_job",
    "land",
    "normalize_column_names",
    "onestream_job",
    "qlik_job",
    "read_delimited",
    "read_jdbc",
    "read_json_payload",
    "read_json_records",
    "read_landing_files",
    "run_all",
    "salesforce_job",
    "sharepoint_job",
    "snake_case",
    "sqlserver_job",
    "write_parquet",
    "write_table",
]
