"""Linear models trained with Spark ML, saved as tables and applied as column expressions.

Applying a model as a column expression keeps scoring inside whole-stage codegen and lets several
models share one pass over the events.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, greatest, least, lit

from eventloom.runtime import collect_bounded, create_local_dataframe
from eventloom.sources.results import load_result, save_result

Features = Mapping[str, Column]
MAX_MODELS = 1_000
_MODELS = "models"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and coefficients keyed by feature name."""

    intercept: float = 0.0
    coefficients: Mapping[str, float] = field(default_factory=dict)

    def predict(self, features: Features) -> Column:
        """Return the linear prediction, which for a classifier is the log-odds."""
        terms = (features[name] * weight for name, weight in self.coefficients.items())
        return sum(terms, lit(self.intercept))


def fit_log_odds(events: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a logistic regression on a boolean label; intercept-only with fewer than two classes."""
    n_total, n_positive = events.agg(count("*"), count_if(label)).first()
    if n_positive in (0, n_total):
        return LinearModel(math.log((n_positive + 1) / (n_total - n_positive + 1)))
    estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5)
    fitted = estimator.fit(_build_training_data(events, features, label))
    return LinearModel(
        fitted.intercept, dict(zip(features, fitted.coefficients.tolist()))
    )


def fit_least_squares(
    events: DataFrame, features: Features, label: Column
) -> LinearModel:
    """Fit a linear regression by the normal equations. On empty input the model predicts 0."""
    training_df = _build_training_data(events, features, label).persist()
    try:
        if training_df.isEmpty():
            return LinearModel()
        fitted = LinearRegression(solver="normal", regParam=1e-6).fit(training_df)
    finally:
        training_df.unpersist()
    return LinearModel(
        fitted.intercept, dict(zip(features, fitted.coefficients.tolist()))
    )


def _build_training_data(
    events: DataFrame, features: Features, label: Column
) -> DataFrame:
    vector = array_to_vector(array(*features.values()).cast("array<double>"))
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return events.select(
        vector.alias("features", metadata=metadata), label.cast("double").alias("label")
    )


def save_models(spark: SparkSession, path: str, models: Sequence[LinearModel]) -> None:
    """Save the models as one table, overwriting any existing models at ``path``."""
    rows = [
        (
            index,
            model.intercept,
            list(model.coefficients),
            list(model.coefficients.values()),
        )
        for index, model in enumerate(models)
    ]
    schema = "model int, intercept double, features array<string>, coefficients array<double>"
    save_result(path, _MODELS, create_local_dataframe(spark, rows, schema))


def load_models(spark: SparkSession, path: str) -> list[LinearModel]:
    """Load the models at ``path`` in the order they were saved."""
    rows = sorted(
        collect_bounded(load_result(spark, path, _MODELS), MAX_MODELS, "models")
    )
    return [
        LinearModel(row.intercept, dict(zip(row.features, row.coefficients)))
        for row in rows
    ]


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]`` so outliers cannot skew a fit or overflow a prediction."""
    return least(greatest(value, lit(low)), lit(high))
