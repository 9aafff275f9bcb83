"""Training helpers. A fitted linear model is returned as a SQL expression, so scoring is a plain projection."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_MAX_LOG_ODDS = 12
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4


def _with_feature_vector(rows: DataFrame, array: str) -> DataFrame:
    return rows.withColumn(
        "features", array_to_vector(expr(f"CAST({array} AS ARRAY<DOUBLE>)"))
    )


def _build_examples(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    return _with_feature_vector(
        rows.selectExpr("*", f"CAST({label} AS DOUBLE) AS label"),
        f"array({', '.join(features)})",
    )


def _weighted_sum(weights: Sequence[float], features: Sequence[str]) -> str:
    return " + ".join(
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(weights, features, strict=True)
    )


def fit_logistic_model(rows: DataFrame, features: Sequence[str], label: str) -> str:
    """A logistic model of the boolean ``label``, strictly between 0 and 1.

    Unless both outcomes occur there is nothing to tell apart, and the model is their smoothed rate.
    """
    total, positives = rows.selectExpr("count(*)", f"count_if({label})").first()
    if positives in (0, total):
        return f"{(positives + 1) / (total + 2)!r}D"
    examples = (
        _build_examples(rows, features, label).select("features", "label").persist()
    )
    try:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=4 / total, maxIter=10, tol=1e-3
        ).fit(examples)
    finally:
        examples.unpersist()
    log_odds = _weighted_sum(
        [model.intercept, *model.coefficients.toArray()], ["1", *features]
    )
    return f"1 / (1 + exp(-greatest(least({log_odds}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})))"


def fit_ridge_blend(rows: DataFrame, estimates: Sequence[str], actual: str) -> str:
    """The weighted sum of several ``estimates`` that best predicts ``actual``, by ridge regression.

    Errors grow with the amounts, so each row is weighted by the inverse of its size. Otherwise the largest
    account alone would decide the weights. The ridge pulls slightly towards the plain mean, which settles
    whatever the rows leave open, however few they are.
    """
    size = " + ".join(f"abs({estimate})" for estimate in estimates)
    products = (
        f"double({one}) * ({other}) / ({size} + 1)"
        for one in estimates
        for other in (*estimates, actual)
    )
    sums = rows.selectExpr(
        *(f"coalesce(sum({product}), 0)" for product in products)
    ).first()
    equations = np.reshape(sums, (len(estimates), -1))
    weights = np.linalg.lstsq(
        equations[:, :-1] + np.eye(len(estimates)),
        equations[:, -1] + 1 / len(estimates),
    )[0]
    return _weighted_sum(weights, estimates)


def cluster(
    points: DataFrame, key: str, vector: str, clusters: int, starts: int = 1
) -> DataFrame:
    """Add a ``cluster`` number to staged ``points``: the best of several starts of k-means on the array ``vector``.

    K-means draws its first centres partition by partition. The points are laid out by ``key`` and by their
    number alone, so the same points give the same clusters on any cluster and from any file layout.
    """
    count, differ = points.selectExpr(
        "count(*)", f"min(xxhash64({vector})) < max(xxhash64({vector}))"
    ).first()
    if not differ:
        return points.selectExpr("*", "0 AS cluster")
    partitions = max(_MIN_PARTITIONS, count // _ROWS_PER_PARTITION)
    laid_out = _with_feature_vector(
        points.repartition(partitions, key).sortWithinPartitions(key), vector
    )
    fitted = [
        KMeans(
            k=clusters, seed=seed, maxIter=40, tol=0.005, predictionCol="cluster"
        ).fit(laid_out)
        for seed in range(starts)
    ]
    best = min(fitted, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
    return best.transform(_with_feature_vector(points, vector)).drop("features")
