"""Predict load duration from the features available when a run starts.

Duration is a fixed startup overhead plus a cost that scales with bytes per worker, so on a log scale
it is flat for small inputs and linear for large ones. A ridge regression on a piecewise linear basis
fits that curve in one pass over the history. Residual corrections are then fitted per job, per job and
size class, and per target, and shrunk towards zero for groups with few runs. The corrections are stored
as DataFrames, so they scale to any number of jobs and targets.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.lineage.runs import succeeded
from quayside.operators.joins import salted_join
from quayside.operators.linear import LinearModel
from quayside.workspace import materialize, stage

# Knots of the piecewise linear basis, in log bytes per worker, plus extra knots for an unknown worker count.
_KNOTS = (11, 13, 15, 17, 19)
_KNOTS_WITHOUT_WORKERS = (12, 17)
# Grouping keys for the corrections, in order. Each level fits the residuals of the previous levels.
_CORRECTION_LEVELS = (("job_name",), ("job_name", "size_class"), ("target_dataset",))
# Shrink each correction as if its group had this many extra runs with zero residual.
_SHRINKAGE_RUNS = 2
# Clamp predictions to between one second and about 30 years.
_LOG_SECONDS_RANGE = (0.0, 20.7)


@dataclass(frozen=True)
class DurationModel:
    """A regression on log seconds (None if there is no training data) and a ``correction`` table per level."""

    regression: LinearModel | None
    corrections: Mapping[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, runs: DataFrame) -> DurationModel:
        """Fit the model on successful runs that took at least one second."""
        features = _with_regression_terms(
            runs.where(succeeded() & (duration_seconds() >= 1))
        )
        keys = dict.fromkeys(key for level in _CORRECTION_LEVELS for key in level)
        training = stage(
            features.select(
                *keys, "terms", F.log(duration_seconds()).alias("log_seconds")
            )
        )
        regression, corrections = None, {}
        if training.count:
            estimator = LinearRegression(
                solver="normal", regParam=1 / training.count, standardization=False
            )
            regression = LinearModel.fit(
                estimator, training.rows, "terms", F.col("log_seconds")
            )
            predictions = training.rows.withColumn("estimate", regression.score())
            correction = F.expr(
                f"sum(log_seconds - estimate) / (count(*) + {_SHRINKAGE_RUNS}) AS correction"
            )
            for level in _CORRECTION_LEVELS:
                corrections[level] = materialize(
                    predictions.groupBy(*level).agg(correction)
                )
                predictions = _apply_corrections(predictions, level, corrections[level])
        training.discard()
        return cls(regression, corrections)

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, including for runs with unseen or missing feature values."""
        if self.regression is None:
            return runs.withColumn("predicted_seconds", F.lit(None).cast("double"))
        predictions = (
            _with_regression_terms(runs)
            .withColumn("estimate", self.regression.score())
            .drop("terms")
        )
        for level, corrections in self.corrections.items():
            predictions = _apply_corrections(predictions, level, corrections)
        lower_bound, upper_bound = map(F.lit, _LOG_SECONDS_RANGE)
        seconds = F.exp(F.greatest(lower_bound, F.least(upper_bound, "estimate")))
        return predictions.select(*runs.columns, seconds.alias("predicted_seconds"))


def duration_seconds() -> Column:
    elapsed = (F.col("finished_at") - F.col("started_at")).cast("interval second")
    return elapsed.cast("decimal(20,6)").cast("double")


def _apply_corrections(
    predictions: DataFrame, level: tuple[str, ...], corrections: DataFrame
) -> DataFrame:
    joined = salted_join(predictions, corrections, level, "left")
    return joined.withColumn(
        "estimate", F.expr("estimate + zeroifnull(correction)")
    ).drop("correction")


def _with_regression_terms(runs: DataFrame) -> DataFrame:
    """Add the ``terms`` feature array and ``size_class``. Terms left undefined by null or invalid inputs are 0."""

    def hinge_expr(knot: int) -> str:
        return f"greatest(log_share - {knot}, 0)"

    terms = [
        *map(hinge_expr, _KNOTS),
        "zeroifnull(log_workers)",
        "IF(log_share IS NULL, 1, 0)",
        "IF(write_mode = 'append', 1, 0)",
        *(
            f"IF(log_workers IS NULL, {term}, 0)"
            for term in ["1", *map(hinge_expr, _KNOTS_WITHOUT_WORKERS)]
        ),
    ]
    log_features = runs.selectExpr(
        "*",
        "ln(workers) AS log_workers",
        "log1p(input_bytes) - zeroifnull(ln(workers)) AS log_share",
    )
    size_class = f"IF(log_share IS NULL, -1, ceil({hinge_expr(_KNOTS[0])}))"
    return log_features.selectExpr(
        "*", f"array({', '.join(terms)}) AS terms", f"{size_class} AS size_class"
    )
