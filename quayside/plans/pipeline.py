"""Load a TOML pipeline config that defines the connections and landing jobs of one trigger.

A job's settings are passed as arguments to its builder in ``quayside.plans.jobs``. ``${NAME}`` in any
string value expands to that environment variable, which keeps secrets out of the file.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from quayside.functions.typed_text import TextFormats
from quayside.plans import jobs
from quayside.plans.incremental import incremental_job
from quayside.plans.landing import LandingJob, Target
from quayside.sinks.folders import Folder
from quayside.sinks.tables import Table
from quayside.sources.database import ExportedDatabase, JdbcDatabase
from quayside.sources.pulls import CrmQueries, LibraryDownload, ReportCall
from quayside.sources.services import Service

Settings = Mapping[str, Any]

_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")
# JDBC read partitioning depends on the table, so a job may override these connection settings.
_SPLIT_SETTINGS = ("split_column", "splits", "bounds", "cuts")


class PipelineError(ValueError):
    """Raised when a pipeline config is incomplete or inconsistent."""


@dataclass(frozen=True)
class Pipeline:
    jobs: Sequence[LandingJob]
    lineage: Target
    catalogue: str | None


def load_pipeline(path: str | Path, only: Sequence[str] = ()) -> Pipeline:
    """Validate the config file and build all its jobs, or just those named in ``only``.

    Environment variables used only by unselected jobs do not need to be set.
    """
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    job_settings = settings.get("jobs", {})
    if unknown_jobs := [name for name in only if name not in job_settings]:
        raise PipelineError(
            f"{path} has no job {unknown_jobs}; it has {list(job_settings)}"
        )
    pipeline_jobs = [
        _build_job(name, job_settings[name], settings.get("connections", {}))
        for name in only or job_settings
    ]
    return Pipeline(
        pipeline_jobs,
        _parse_lineage_target(settings),
        _expand_env_vars(settings.get("catalogue_table")),
    )


def _parse_lineage_target(settings: Settings) -> Target:
    match _expand_env_vars(settings.get("lineage_table")), _expand_env_vars(
        settings.get("lineage_folder")
    ):
        case str(table), None:
            return Table(table)
        case None, str(folder):
            return Folder(folder)
    raise PipelineError("A pipeline needs either lineage_table or lineage_folder")


def _build_job(
    name: str, settings: Settings, connections: Mapping[str, Settings]
) -> LandingJob:
    arguments = dict(settings)
    builder = _JOB_BUILDERS.get(arguments.pop("source", None))
    if builder is None:
        raise PipelineError(f"Job {name}: source must be one of {list(_JOB_BUILDERS)}")
    if connection := arguments.get("connection"):
        if connection not in connections:
            raise PipelineError(f"Job {name}: there is no connection {connection!r}")
        arguments["connection"] = connections[connection]
    try:
        return replace(builder(**_expand_env_vars(arguments)), name=name)
    except (TypeError, ValueError) as error:
        raise PipelineError(f"Job {name}: {error}") from error


def _expand_env_vars(setting: Any) -> Any:
    match setting:
        case str():
            return _ENV_VAR_PATTERN.sub(
                lambda env_match: _get_env_var(env_match[1]), setting
            )
        case list():
            return [_expand_env_vars(item) for item in setting]
        case dict():
            return {key: _expand_env_vars(value) for key, value in setting.items()}
    return setting


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise PipelineError(f"The environment variable {name} is not set")
    return os.environ[name]


def _build_csv_job(formats: Settings | None = None, **arguments: Any) -> LandingJob:
    return jobs.csv_job(formats=TextFormats(**(formats or {})), **arguments)


def _build_sqlserver_job(connection: Settings, **arguments: Any) -> LandingJob:
    builder = incremental_job if "modified_column" in arguments else jobs.sqlserver_job
    if "paths" in connection:
        return builder(ExportedDatabase(**connection), **arguments)
    database_factory = JdbcDatabase if "url" in connection else JdbcDatabase.sql_server
    partition_options = {
        name: arguments.pop(name) for name in _SPLIT_SETTINGS if name in arguments
    }
    return builder(database_factory(**{**connection, **partition_options}), **arguments)


def _build_salesforce_job(
    connection: Settings | None = None, soql: str | Sequence[str] = (), **arguments: Any
) -> LandingJob:
    if connection:
        queries = CrmQueries(
            Service.salesforce(**connection), [soql] if isinstance(soql, str) else soql
        )
        return jobs.salesforce_job(queries, **arguments)
    return jobs.salesforce_job(**arguments)


def _build_onestream_job(
    endpoint: str,
    connection: Settings | None = None,
    params: Mapping[str, str] | None = None,
    **arguments: Any,
) -> LandingJob:
    if connection:
        report_call = ReportCall(
            Service.onestream(**connection), endpoint, params or {}
        )
        return jobs.onestream_job(report_call, endpoint, **arguments)
    return jobs.onestream_job(endpoint=endpoint, **arguments)


def _build_sharepoint_job(
    connection: Settings | None = None,
    relative_urls: Sequence[str] | None = None,
    **arguments: Any,
) -> LandingJob:
    if connection:
        download = LibraryDownload(
            Service.sharepoint(**connection), relative_urls or ()
        )
        return jobs.sharepoint_job(download, relative_urls, **arguments)
    return jobs.sharepoint_job(relative_urls=relative_urls, **arguments)


_JOB_BUILDERS = {
    "csv": _build_csv_job,
    "sharepoint": _build_sharepoint_job,
    "sqlserver": _build_sqlserver_job,
    "qlik": jobs.qlik_job,
    "salesforce": _build_salesforce_job,
    "onestream": _build_onestream_job,
}
