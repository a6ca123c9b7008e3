"""Linear models trained with Spark ML and scored with native column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import column, quoted


@dataclass(frozen=True)
class LinearModel:
    """Weights for the feature array column ``terms``, kept as floats that are easy to store and inline in a query."""

    terms: str
    intercept: float
    weights: list[float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        features_col: str,
        label: Column,
    ) -> LinearModel:
        weight_cols = (
            [column(estimator.getWeightCol())] if estimator.isSet("weightCol") else []
        )
        features = array_to_vector(column(features_col)).alias("features")
        model = estimator.fit(
            df.select(features, label.cast("double").alias("label"), *weight_cols)
        )
        return cls(features_col, model.intercept, model.coefficients.toArray().tolist())

    def score(self) -> Column:
        """Return the weighted sum of the features plus the intercept (the log odds for a logistic model)."""
        products = (
            f"{quoted(self.terms)}[{i}] * {weight}D"
            for i, weight in enumerate(self.weights)
        )
        return F.expr(" + ".join(products)) + self.intercept
