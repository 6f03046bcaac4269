"""Scorecards: logistic regression on binary features, the standard model in card risk.

Unlike a randomized tree ensemble, the fit doesn't depend on how rows are partitioned or ordered,
and it takes only a few passes over the data.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, lit

from cardflow.sources.scratch import materialize

Scorecard = GeneralizedLinearRegressionModel


def steps(value: Column, *thresholds: float) -> list[Column]:
    """Return one `value >= threshold` indicator per threshold, to model nonlinear effects."""
    return [value >= threshold for threshold in thresholds]


def as_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into a vector, encoding true as 1, and false and null as 0."""
    numeric_features = (
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    )
    return array_to_vector(array(*numeric_features))


def fit(df: DataFrame, features: Sequence[Column], label: Column) -> Scorecard:
    """Fit a logistic regression that predicts the probability that `label` is true."""
    examples = df.select(as_vector(features), label.cast("double")).toDF(
        "features", "label"
    )
    # Laplace smoothing: one all-zero example per class keeps the fit defined if a class is missing.
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(features)))
    prior = df.sparkSession.range(2, numPartitions=1).select(
        zero_vector, col("id").cast("double")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-2, predictionCol="score"
    )
    return estimator.fit(materialize(examples.union(prior), "examples"))


def with_score(
    model: Scorecard, df: DataFrame, features: Sequence[Column], output_col: str
) -> DataFrame:
    """Add the model's score, between 0 and 1, as the column `output_col`."""
    scored = model.transform(df.withColumn("features", as_vector(features)))
    return scored.withColumnRenamed("score", output_col).drop("features")
