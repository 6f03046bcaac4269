"""Estimate credit scores from income and card holdings, for imputation and outlier detection."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, when

from cardflow.functions.credit import usage_pct
from cardflow.functions.money import total
from cardflow.functions.predicates import has
from cardflow.models.scorecard import as_vector, steps
from cardflow.sources.scratch import materialize_with_metrics

# Midpoint of the usual 300 to 850 scale, predicted when the training set is empty.
_BASELINE_SCORE = 575.0


def _build_features() -> list[Column]:
    income = col("annual_income")
    mean_log_limit = col("mean_log_limit")
    limit_thresholds = (1_500, 3_500, 6_000, 9_000, 15_000, 22_000, 45_000)
    return [
        log(income),
        income > 0,
        mean_log_limit,
        mean_log_limit * mean_log_limit,
        has("mean_log_limit"),
        *steps(col("highest_limit"), *limit_thresholds),
        *steps(col("lowest_limit"), *limit_thresholds),
        *steps(col("usage_pct"), 5, 10, 20, 30, 40, 50, 70, 90),
        *steps(col("card_count"), 1, 2, 3, 5),
    ]


def predict_scores(
    customers: DataFrame, cards: DataFrame, test_every: int = 5
) -> DataFrame:
    """Return a `predicted_score` for every customer, using ridge regression.

    Scored customers whose id is a multiple of `test_every` get the `role` `test` and are held out,
    so their errors estimate out-of-sample accuracy.
    """
    score = col("credit_score")
    limit = when(col("credit_limit") > 0, col("credit_limit"))
    card_stats = cards.groupBy("customer_id").agg(
        count("*").alias("card_count"),
        avg(log(limit)).alias("mean_log_limit"),
        F.min(limit).alias("lowest_limit"),
        F.max(limit).alias("highest_limit"),
        usage_pct(total("current_balance"), total("credit_limit")).alias("usage_pct"),
    )
    role = when(score.isNull(), "missing").when(
        col("customer_id") % test_every == 0, "test"
    )
    rows = customers.join(card_stats, "customer_id", "left").select(
        "customer_id",
        role.otherwise("train").alias("role"),
        score,
        as_vector(_build_features()).alias("features"),
    )
    is_train = col("role") == "train"
    train_score = when(is_train, score)
    rows, metrics = materialize_with_metrics(
        rows, "holdings", low=F.min(train_score), high=F.max(train_score)
    )
    if metrics["low"] == metrics["high"]:
        constant_score = (
            _BASELINE_SCORE if metrics["low"] is None else float(metrics["low"])
        )
        return rows.withColumn("predicted_score", lit(constant_score)).drop("features")
    estimator = GeneralizedLinearRegression(
        labelCol="credit_score", predictionCol="predicted_score", regParam=1.0
    )
    return estimator.fit(rows.where(is_train)).transform(rows).drop("features")
