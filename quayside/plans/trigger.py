"""Run several landing jobs from one trigger, log every run, and resume after an interruption."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.catalog.columns import register_datasets
from quayside.operators.frames import create_literal_df
from quayside.plans.landing import LandingJob, LoadResult, Target

_log = logging.getLogger(__name__)

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"
_EPOCH = datetime.fromtimestamp(0, UTC)
_START_COLUMNS = (
    "trigger_ts timestamp, attempt int, job_name string, ingested_at timestamp"
)
_RUN_COLUMNS = """
    run_id string, trigger_ts timestamp, attempt int, job_name string, source_system string,
    source string, target string, target_kind string, write_mode string, run_state string,
    row_count bigint, started_at timestamp, finished_at timestamp, error_message string
"""


@dataclass(frozen=True)
class RunRecord:
    """One row of the lineage log."""

    run_id: str
    trigger_ts: datetime
    attempt: int
    job_name: str
    source_system: str
    source: str
    target: str
    target_kind: str
    write_mode: str
    run_state: str
    row_count: int | None
    started_at: datetime
    finished_at: datetime
    error_message: str | None


@dataclass(frozen=True)
class TriggerProgress:
    """A trigger's attempt count, the ingestion timestamp of each started job, and the jobs that succeeded."""

    attempts: int
    stamps: dict[str, datetime]
    succeeded: set[str]


@dataclass(frozen=True)
class LineageLog:
    """A table or folder with one row per run. Job starts are recorded separately in ``<name>_starts``."""

    spark: SparkSession
    target: Target

    def runs(self) -> DataFrame:
        return self._read(self.target, _RUN_COLUMNS)

    def history(self) -> DataFrame:
        """Return the runs with the column names that the jobs in ``quayside.lineage`` expect."""
        renamed_df = self.runs().withColumnsRenamed(
            {"target": "target_dataset", "row_count": "rows_written"}
        )
        return renamed_df.withColumn("input_datasets", F.array("source"))

    def record_runs(self, runs: Sequence[RunRecord]) -> None:
        self._append(self.target, [asdict(run) for run in runs], _RUN_COLUMNS)

    def record_starts(
        self, trigger_ts: datetime, attempt: int, ingestion_times: dict[str, datetime]
    ) -> None:
        starts = [
            {
                "trigger_ts": trigger_ts,
                "attempt": attempt,
                "job_name": name,
                "ingested_at": ingested_at,
            }
            for name, ingested_at in ingestion_times.items()
        ]
        self._append(self._starts, starts, _START_COLUMNS)

    def progress(self, trigger_ts: datetime) -> TriggerProgress:
        matches_trigger = F.col("trigger_ts") == F.lit(trigger_ts)
        starts_df = self._read(self._starts, _START_COLUMNS).where(matches_trigger)
        starts = starts_df.select(
            "job_name", "attempt", F.unix_micros("ingested_at").alias("micros")
        ).collect()
        succeeded_df = self.runs().where(
            matches_trigger & (F.col("run_state") == SUCCEEDED)
        )
        return TriggerProgress(
            attempts=max((start.attempt for start in starts), default=0),
            stamps={
                start.job_name: _EPOCH + timedelta(microseconds=start.micros)
                for start in starts
            },
            succeeded={
                run.job_name for run in succeeded_df.select("job_name").collect()
            },
        )

    @property
    def _starts(self) -> Target:
        return replace(self.target, name=f"{self.target.name.rstrip('/')}_starts")

    def _read(self, target: Target, ddl: str) -> DataFrame:
        if target.exists(self.spark):
            return target.read(self.spark, StructType.fromDDL(ddl))
        return create_literal_df(self.spark, [], ddl)

    def _append(self, target: Target, rows: list[dict], ddl: str) -> None:
        """Append the rows as a single file, since there is at most one row per job."""
        target.write(create_literal_df(self.spark, rows, ddl).coalesce(1), "append")


# A run record and its load result, which is None if the job failed.
_JobOutcome = tuple[RunRecord, LoadResult | None]


def run_all(
    spark: SparkSession,
    jobs: Sequence[LandingJob],
    lineage: Target,
    trigger_ts: datetime | None = None,
    *,
    catalogue: str | None = None,
    parallel: bool = True,
) -> list[RunRecord]:
    """Run the jobs that have not yet succeeded for ``trigger_ts``, and return their run records.

    A failed job is logged and does not stop the others. Calling again with the same ``trigger_ts``
    resumes the trigger. Each job's ingestion timestamp is recorded before it starts, so an append
    interrupted before it was logged is detected in its target and not duplicated. The columns each
    job loaded are registered in the ``catalogue`` table under the job's name.
    """
    if len({job.name for job in jobs}) != len(jobs):
        raise ValueError("The jobs of a trigger need different names")
    trigger_ts = _to_utc(trigger_ts or datetime.now(UTC))
    lineage_log = LineageLog(spark, lineage)
    progress = lineage_log.progress(trigger_ts)
    pending = [job for job in jobs if job.name not in progress.succeeded]
    if not pending:
        return []

    attempt = progress.attempts + 1
    now = datetime.now(UTC)
    # Offset the timestamps by a microsecond to distinguish rows from jobs that share a target.
    ingestion_times = {
        job.name: progress.stamps.get(job.name, now + timedelta(microseconds=n))
        for n, job in enumerate(pending)
    }
    lineage_log.record_starts(trigger_ts, attempt, ingestion_times)
    # Writes to one Parquet location share a temporary folder, so jobs with the same target run serially.
    target_locks = {job.target.name: Lock() for job in pending}

    def run_job(job: LandingJob) -> _JobOutcome:
        with target_locks[job.target.name]:
            return _run_job(
                spark,
                job,
                trigger_ts,
                attempt,
                ingestion_times[job.name],
                resume=job.name in progress.stamps,
            )

    runs: list[RunRecord] = []
    batches = (
        _run_jobs_concurrently(spark, run_job, pending)
        if parallel
        else ([run_job(job)] for job in pending)
    )
    for outcomes in batches:
        if catalogue:
            register_datasets(
                spark,
                catalogue,
                {run.job_name: result.source for run, result in outcomes if result},
            )
        finished_runs = [run for run, _ in outcomes]
        lineage_log.record_runs(finished_runs)
        runs.extend(finished_runs)
    return runs


def _run_job(
    spark: SparkSession,
    job: LandingJob,
    trigger_ts: datetime,
    attempt: int,
    ingested_at: datetime,
    resume: bool,
) -> _JobOutcome:
    started_at = datetime.now(UTC)
    result = None
    error_message = None
    _log.info("Job %s %s", job.name, "resumes" if resume else "starts")
    try:
        result = (
            job.resume(spark, ingested_at) if resume else job.run(spark, ingested_at)
        )
    except Exception as error:
        _log.exception("Job %s failed", job.name)
        error_message = f"{type(error).__name__}: {error}"
    run = RunRecord(
        run_id=str(uuid.uuid4()),
        trigger_ts=trigger_ts,
        attempt=attempt,
        job_name=job.name,
        source_system=job.source_system,
        source=job.source,
        target=job.target.name,
        target_kind=job.target.kind,
        write_mode=job.mode,
        run_state=SUCCEEDED if result else FAILED,
        row_count=result.row_count if result else None,
        started_at=started_at,
        finished_at=datetime.now(UTC),
        error_message=error_message,
    )
    return run, result


def _run_jobs_concurrently(
    spark: SparkSession,
    run_job: Callable[[LandingJob], _JobOutcome],
    jobs: Sequence[LandingJob],
) -> Iterator[list[_JobOutcome]]:
    """Run all jobs concurrently and yield batches of outcomes as they complete.

    Only the caller writes the lineage log, since concurrent Parquet appends are unsafe.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {
            pool.submit(inheritable_thread_target(spark)(run_job), job) for job in jobs
        }
        while running:
            done, running = wait(running, return_when=FIRST_COMPLETED)
            yield [future.result() for future in done]


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
