"""Logistic regression fitted with MLlib and applied as a plain column expression."""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lingomart.sources.scratch import cached

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    def log_odds(self, features: Features) -> Column:
        """Return the intercept plus the weighted sum of ``features``, which may be a subset."""
        terms = (
            value.cast("double") * self.weights[name]
            for name, value in features.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Features) -> Column:
        return 1 / (1 + F.exp(-self.log_odds(features)))


def fit_logistic(
    df: DataFrame, features: Features, label: Column, not_negative: Collection[str] = ()
) -> LogisticModel:
    """Fit a boolean ``label``, constraining the weights of ``not_negative`` features to be >= 0.

    Returns an intercept-only model if either class is missing from the training data.
    """
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
    if not_negative:
        bounds = [0.0 if name in not_negative else -math.inf for name in features]
        estimator.setLowerBoundsOnCoefficients(Matrices.dense(1, len(bounds), bounds))
    values = F.array(*(feature.cast("double") for feature in features.values()))
    columns = (
        array_to_vector(values).alias("features"),
        label.cast("double").alias("label"),
    )
    with cached(df.select(*columns)) as train_df:
        class_counts = (F.count_if(F.col("label") == outcome) for outcome in (1, 0))
        positives, negatives = train_df.agg(*class_counts).collect()[0]
        if not positives or not negatives:
            odds = (positives + 1) / (negatives + 1)
            return LogisticModel(math.log(odds), dict.fromkeys(features, 0.0))
        model = estimator.fit(train_df)
    return LogisticModel(
        model.intercept, dict(zip(features, model.coefficients.tolist()))
    )
