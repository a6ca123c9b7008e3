"""Command-line interface to ingest the sources in a pipeline file or run a built-in job on a landing zone."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from quayside.plans.pipeline import PipelineError, load_pipeline
from quayside.plans.trigger import FAILED, run_all
from quayside.session import build_session
from quayside.sinks.folders import write_parquet
from quayside.sinks.modes import WRITE_MODES
from quayside.workspace import Workspace

# Takes a SparkSession and a landing zone directory, followed by optional settings.
ZoneJob = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "deliveries",
    "changes",
    "crm",
    "finance",
    "customers",
    "catalog",
    "lineage",
    "quality",
    "maintenance",
    "marts",
)


class UsageError(ValueError):
    """Raised when command-line options are invalid or inconsistent."""


def discover_zone_jobs() -> dict[str, ZoneJob]:
    """Return the landing zone job functions in the ``queries`` modules, keyed by name."""
    modules = (
        import_module(f"quayside.{package}.queries") for package in _JOB_PACKAGES
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_zone_job)
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if a landing job failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (PipelineError, UsageError) as error:
        parser.error(str(error))


def _land(options: argparse.Namespace) -> int:
    pipeline = load_pipeline(options.pipeline, options.job)
    trigger_ts = options.trigger or datetime.now(UTC)
    print(f"Trigger {trigger_ts.isoformat()}")
    runs = run_all(
        build_session(),
        pipeline.jobs,
        pipeline.lineage,
        trigger_ts,
        catalogue=pipeline.catalogue,
    )
    for run in runs:
        print(
            f"{run.job_name} {run.run_state}: {run.error_message or f'{run.row_count} rows to {run.target}'}"
        )
    return int(any(run.run_state == FAILED for run in runs))


def _run(options: argparse.Namespace) -> int:
    job = discover_zone_jobs()[options.name]
    settings = dict(options.set)
    if unknown := sorted(settings.keys() - _get_job_settings(job).keys()):
        raise UsageError(
            f"{options.name} has no setting {unknown}; it has {list(_get_job_settings(job))}"
        )
    if bool(options.lake) != bool(options.database):
        raise UsageError("--lake and --database go together")
    spark = build_session()
    if options.lake and "out" in inspect.signature(job).parameters:
        settings["out"] = Workspace(spark, options.lake, options.database)
    result = job(spark, options.zone, **settings)
    if options.output:
        write_parquet(result, options.output, options.mode)
    else:
        result.show()
    return 0


def _list(_options: argparse.Namespace) -> int:
    for name, job in discover_zone_jobs().items():
        settings = "".join(
            f" [{key}={default}]" for key, default in _get_job_settings(job).items()
        )
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}{settings}")
    return 0


def _get_job_settings(job: ZoneJob) -> dict[str, str]:
    """Return the job's configurable string parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, str)
    }


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _is_zone_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        "zone_dir" in signature.parameters
        and signature.return_annotation == "DataFrame"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Land enterprise sources in a data lake."
    )
    subparsers = parser.add_subparsers(required=True)

    land_parser = subparsers.add_parser(
        "land", help="run the landing jobs of a pipeline file"
    )
    land_parser.add_argument("pipeline", type=Path, help="the pipeline file")
    land_parser.add_argument(
        "--job", action="append", default=[], help="run only this job; may be repeated"
    )
    land_parser.add_argument(
        "--trigger",
        type=datetime.fromisoformat,
        help="trigger time; an earlier one is resumed",
    )
    land_parser.set_defaults(command=_land)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a landing zone"
    )
    run_parser.add_argument(
        "name",
        choices=discover_zone_jobs(),
        metavar="name",
        help="a job that `list` shows",
    )
    run_parser.add_argument("zone", help="the folder with the raw tables")
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job setting",
    )
    run_parser.add_argument(
        "--lake",
        help="folder for the job's targets; without it they go to working storage",
    )
    run_parser.add_argument("--database", help="catalog database for the job's tables")
    run_parser.add_argument(
        "--output",
        help="Parquet folder for the result; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--mode",
        choices=WRITE_MODES,
        default="error",
        help="what to do if that folder exists",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="show the ready-made jobs").set_defaults(
        command=_list
    )
    return parser
