"""Staging storage on the cluster's shared file system.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss, truncate the lineage of iterative plans, and give the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from functools import cached_property, wraps
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import string_literal

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result", bound=DataFrame | None)

# Stages owned by the innermost running function decorated with ``scoped_stages``.
_scope: ContextVar[list[Stage]] = ContextVar("scope")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may only be unset in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


class Workspace:
    """Output location for jobs: a root directory and a catalog database lazily created under it.

    Defaults to a new directory and database in staging storage, which is useful for trial runs.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else _new_folder_path(spark)
        self._database = database or _generate_unique_name()

    @cached_property
    def database(self) -> str:
        location = string_literal(self.path("tables"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {location}"
        )
        return self._database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


class Stage:
    """A DataFrame staged in its own directory, with its row ``count`` and per-condition counts in ``matches``."""

    def __init__(self, rows: DataFrame, conditions: Mapping[str, str]) -> None:
        spark = rows.sparkSession
        observation = Observation()
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
        self._spark = spark
        self.path = _new_folder_path(spark)
        _scope.get([]).append(self)
        rows.observe(
            observation, F.expr("count(*) AS _rows"), *count_exprs
        ).write.parquet(self.path)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)
        self.matches: dict[str, int] = observation.get
        self.count = self.matches.pop("_rows")

    def outlive_scope(self) -> None:
        """Exclude this stage from ``scoped_stages`` cleanup, even if the enclosing function fails."""
        _scope.get([self]).remove(self)

    def discard(self) -> None:
        """Delete the staging directory. Call this only when nothing reads from it any more."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def stage(rows: DataFrame, **conditions: str) -> Stage:
    """Write ``rows`` to shared storage, counting all rows and each SQL condition's matches in the same pass."""
    return Stage(rows, conditions)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so several steps can reuse an expensive result."""
    return stage(rows).rows


def scoped_stages(
    function: Callable[_Arguments, _Result],
) -> Callable[_Arguments, _Result]:
    """Decorate ``function`` to delete its stages on exit, except those its returned DataFrame still reads."""

    @wraps(function)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        created_stages: list[Stage] = []
        token, result = _scope.set(created_stages), None
        try:
            return (result := function(*args, **kwargs))
        finally:
            _scope.reset(token)
            input_files = (
                result.inputFiles() if created_stages and result is not None else []
            )
            referenced_dirs = {file.rsplit("/", 2)[-2] for file in input_files}
            for created_stage in created_stages:
                if created_stage.path.rsplit("/", 1)[-1] in referenced_dirs:
                    _scope.get([]).append(created_stage)
                else:
                    created_stage.discard()

    return wrapper


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def _new_folder_path(spark: SparkSession) -> str:
    return f"{get_shared_root(spark)}/{_generate_unique_name()}"


def _generate_unique_name() -> str:
    return f"quayside_{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, which work with any storage Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
