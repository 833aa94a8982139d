"""Anomaly detection for events, based on the Mahalanobis distance."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from eventloom.functions.batches import as_matrix
from eventloom.functions.values import as_double
from eventloom.learning.linear import Features
from eventloom.runtime import collect_bounded, create_local_dataframe
from eventloom.sources.results import save_result
from eventloom.stats.correlations import compute_pairwise_moments

# Added to the diagonal of the correlation matrix to keep it invertible with collinear features.
_RIDGE = 1e-3
_TRIM_DEVIATIONS = 5
_MODEL_SCHEMA = (
    "features array<string>, mean array<double>, precision array<array<double>>"
)


@dataclass(frozen=True)
class GaussianModel:
    """A multivariate Gaussian over named features: its mean and inverse covariance matrix."""

    features: list[str]
    mean: list[float]
    precision: list[list[float]]

    @classmethod
    def fit(cls, events: DataFrame, features: Features) -> GaussianModel:
        """Fit the model in a single pass over the events."""
        n_features = len(features)
        moments = compute_pairwise_moments(
            events, list(features.values()), lit("")
        ).filter("n > 0")
        mean = np.zeros(n_features)
        covariance = np.zeros((n_features, n_features))
        for row in collect_bounded(moments, n_features * n_features, "covariances"):
            covariance[row.b, row.a] = row.sum_ab / row.n if row.both_vary else 0.0
            if row.a == row.b:
                mean[row.a] = row.mean_a

        stddev = np.sqrt(np.where(np.diag(covariance) > 0, np.diag(covariance), 1.0))
        scale = np.outer(stddev, stddev)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance / scale)
        precision = (
            (eigenvectors / (np.abs(eigenvalues) + _RIDGE)) @ eigenvectors.T / scale
        )
        return cls(list(features), mean.tolist(), precision.tolist())

    def assess(self, features: Features) -> Column:
        """Return a struct column with each event's ``anomaly_score`` and ``main_cause``."""
        names = self.features
        mean = np.array(self.mean)
        precision = np.array(self.precision)

        def score_batch(*columns: pa.Array) -> pa.Array:
            centered = np.nan_to_num(
                as_matrix(columns) - mean[:, None], posinf=0.0, neginf=0.0
            )
            contributions = centered * (precision @ centered)
            distance = pa.array(np.sqrt(np.maximum(contributions.sum(axis=0), 0.0)))
            top_feature = pa.array(names).take(contributions.argmax(axis=0))
            return pa.StructArray.from_arrays(
                [distance, top_feature], ["anomaly_score", "main_cause"]
            )

        score_udf = arrow_udf(score_batch, "anomaly_score double, main_cause string")
        # Mark the UDF nondeterministic, or Spark evaluates it for a filter and again for the output.
        return score_udf.asNondeterministic()(
            *(as_double(features[name]) for name in names)
        )


def score_anomalies(
    events: DataFrame, features: Features, model_path: str
) -> DataFrame:
    """Add ``anomaly_score``, the Mahalanobis distance from the inlier mean, and ``main_cause``.

    The distance accounts for correlations, so an unusual combination of common values also scores
    high. The model is refitted without the first fit's outliers, which would otherwise inflate the
    covariance and mask each other. ``main_cause`` names the feature that contributes most to the
    score. Null features are imputed with the mean so that failed reconstruction is not flagged.
    """
    initial_score = GaussianModel.fit(events, features).assess(features)[
        "anomaly_score"
    ]
    threshold = math.sqrt(
        len(features) + _TRIM_DEVIATIONS * math.sqrt(2 * len(features))
    )
    refitted = GaussianModel.fit(events.filter(initial_score <= threshold), features)

    model_df = create_local_dataframe(
        events.sparkSession, [astuple(refitted)], _MODEL_SCHEMA
    )
    model = GaussianModel(*save_result(model_path, "model", model_df).first())
    scored = events.withColumn("_assessment", model.assess(features))
    return scored.select("*", "_assessment.*").drop("_assessment")
