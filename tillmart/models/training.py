"""Shared helpers for time-based train/test splits and model fitting."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.scale.concurrency import map_concurrently
from tillmart.scale.staging import materialize

RIDGE_PENALTY = 1e-3
MIN_PARTITIONS = 4
POINTS_PER_PARTITION = 250_000
# With MLlib's default of two steps, a few extreme outliers can result in fewer than five centroids.
KMEANS_INIT_STEPS = 4


def with_age(
    sales: DataFrame, holdout_days: int, of: Column | str = "invoice_date"
) -> DataFrame:
    """Add ``age``: the days from each row to the cutoff, ``holdout_days`` before the latest sale.

    Rows with an age of 0 or more may be used for training; the rest are in the holdout period.
    """
    cutoff = sales.agg(F.date_sub(F.max("invoice_date"), holdout_days)).scalar()
    return sales.withColumn("age", F.datediff(cutoff, of))


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression of ``label`` on ``features`` and return its prediction expression."""
    return _fit_glm(train_df, features, label, "gaussian")


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression of a boolean ``label`` and return its probability expression."""
    return _fit_glm(train_df, features, label, "binomial")


def fit_kmeans(
    points: DataFrame, key: str, k: int, restarts: int = 3, **params
) -> KMeansModel:
    """Fit k-means deterministically on ``features`` and return the best of ``restarts`` runs.

    MLlib samples its initial centroids by row position, so the rows are partitioned and sorted by
    ``key``, with a partition count that depends only on the row count. Each run scans them several
    times, so they are persisted during the fit and shuffled only once.
    """
    num_partitions = max(
        MIN_PARTITIONS, math.ceil(points.count() / POINTS_PER_PARTITION)
    )
    partitioned = (
        points.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    estimators = [
        KMeans(k=k, seed=seed, initSteps=KMEANS_INIT_STEPS, **params)
        for seed in range(restarts)
    ]
    try:
        partitioned.count()
        features = partitioned.select("features")
        models = map_concurrently(
            points.sparkSession, estimators, lambda kmeans: kmeans.fit(features)
        )
    finally:
        partitioned.unpersist()
    return min(models.values(), key=lambda model: model.summary.trainingCost)


def _fit_glm(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a GLM by iteratively reweighted least squares, which needs few passes over the data.

    The model is returned as an arithmetic expression, so scoring stays in whole-stage codegen. The
    prediction is the label itself if the label is constant, and 0 if the training set is empty.
    """
    inputs = F.array(*[feature.cast("double") for feature in features])
    dataset = materialize(
        train_df.select(inputs, label.cast("double")).toDF("inputs", "label")
    )
    min_label, max_label = dataset.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    regression = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(dataset.withColumn("features", array_to_vector("inputs")))
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    linear_predictor = sum(terms, F.lit(model.intercept))
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
