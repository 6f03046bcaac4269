"""Customer segmentation by purchase frequency, average amount and share of remote purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, log, stddev_pop

from cardflow.functions.places import zip_code
from cardflow.functions.predicates import has, is_paid_purchase
from cardflow.models.scorecard import as_vector
from cardflow.sources.scratch import materialize_with_metrics


def build_usage_profiles(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute `purchases`, `mean_amount` and `remote_share` for each customer with purchases."""
    card_totals = (
        transactions.where(is_paid_purchase())
        .groupBy("card_id")
        .agg(
            count("*").alias("purchases"),
            F.sum("amount").alias("spent"),
            count_if(zip_code("location").isNull()).alias("remote"),
        )
    )
    return (
        card_totals.join(cards.where(has("customer_id")), "card_id")
        .groupBy("customer_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            (F.sum("spent").cast("double") / F.sum("purchases")).alias("mean_amount"),
            (F.sum("remote") / F.sum("purchases")).alias("remote_share"),
        )
    )


def with_segments(
    profiles: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Add `segment` using k-means on standardized features, with counts and amounts log-scaled."""
    features = {
        "frequency": log("purchases"),
        "size": log("mean_amount"),
        "remoteness": col("remote_share"),
    }
    stat_exprs = {f"{name}_mean": avg(feature) for name, feature in features.items()}
    stat_exprs |= {
        f"{name}_spread": stddev_pop(feature) for name, feature in features.items()
    }
    profiles, metrics = materialize_with_metrics(
        profiles, "profiles", rows=count("*"), **stat_exprs
    )
    if not metrics["rows"]:
        return profiles.withColumn("segment", lit(0))

    scaled_features = [
        (feature - metrics[f"{name}_mean"]) / (metrics[f"{name}_spread"] or 1.0)
        for name, feature in features.items()
    ]
    features_df = profiles.withColumn("features", as_vector(scaled_features))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.02, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
