"""Supervised learning on labelled events: classification, measurement correction and reweighting.

Features must never be null or infinite; build them with ``clip`` and ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, exp, lit, log, pmod, when

from eventloom.learning.linear import (
    Features,
    LinearModel,
    fit_least_squares,
    fit_log_odds,
    clip,
    load_models,
    save_models,
)
from eventloom.runtime import run_concurrently

# Learned factors are clipped to [exp(-MAX_LOG_FACTOR), exp(MAX_LOG_FACTOR)].
MAX_LOG_FACTOR = 30.0

_Trainer = Callable[[DataFrame, Features, Column], LinearModel]


def assign_folds(events: DataFrame, folds: int = 2) -> DataFrame:
    """Assign each event a ``fold`` by its entry number, which is independent of its content."""
    return events.withColumn("fold", pmod("entry", lit(folds)).cast("int"))


def classify(
    events: DataFrame,
    features: Features,
    label: Column,
    model_path: str,
    folds: int = 2,
) -> DataFrame:
    """Add ``fold`` and ``score``, the out-of-fold predicted probability of ``label``."""
    events = assign_folds(events, folds)
    log_odds = _predict_out_of_fold(
        fit_log_odds, events, features, label, model_path, folds
    )
    return events.withColumn("score", 1 / (1 + exp(-log_odds)))


def correct_measurement(
    events: DataFrame,
    features: Features,
    measured: Column,
    true_value: Column,
    model_path: str,
    folds: int = 2,
) -> DataFrame:
    """Add ``fold`` and ``corrected``, the out-of-fold prediction of ``true_value``.

    ``measured`` and ``true_value`` must be positive. The model is trained on their log ratio, so it
    minimises relative error and predictions stay positive.
    """
    events = assign_folds(events, folds)
    label = log(true_value / measured)
    log_factor = _predict_out_of_fold(
        fit_least_squares, events, features, label, model_path, folds
    )
    return events.withColumn("corrected", measured * _clipped_exp(log_factor))


def learn_weights(
    events: DataFrame, features: Features, is_target: Column, model_path: str
) -> DataFrame:
    """Return non-target events with a ``learned_weight`` that reweights them to match the target.

    The odds of a classifier between the samples estimate their density ratio. Weights have mean 1.
    """
    spark = events.sparkSession
    save_models(spark, model_path, [fit_log_odds(events, features, is_target)])
    (model,) = load_models(spark, model_path)
    non_target = events.filter(~is_target)
    odds = _clipped_exp(model.predict(features))
    return non_target.withColumn(
        "learned_weight", odds / (non_target.agg(avg(odds)).first()[0] or 1.0)
    )


def _clipped_exp(log_value: Column) -> Column:
    return exp(clip(log_value, -MAX_LOG_FACTOR, MAX_LOG_FACTOR))


def _predict_out_of_fold(
    train_fn: _Trainer,
    events: DataFrame,
    features: Features,
    label: Column,
    path: str,
    folds: int,
) -> Column:
    """Train and save one model per held-out fold, then predict with the reloaded models."""
    spark, fold = events.sparkSession, col("fold")

    def train_fold(holdout_fold: int) -> LinearModel:
        return train_fn(events.filter(fold != holdout_fold), features, label)

    save_models(spark, path, run_concurrently(spark, train_fold, range(folds)))
    models = enumerate(load_models(spark, path))
    return coalesce(*(when(fold == k, model.predict(features)) for k, model in models))
