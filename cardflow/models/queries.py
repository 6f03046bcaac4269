"""Entry points that train and apply each model on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardflow.functions.times import truncate_to_day
from cardflow.models import (
    behavior,
    credit_scores,
    declines,
    forecast,
    fraud,
    merchant_names,
    recommendations,
    segments,
)
from cardflow.operators.authorization import build_card_terms
from cardflow.operators.keyed import lookup_join
from cardflow.risk.labels import deduplicate_labels
from cardflow.sources.dataset import Dataset
from cardflow.sources.scratch import ScratchFolder
from cardflow.streaming.sink import Sink


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Return fraud scores from `cutoff` on, joined to the transactions' eventual labels."""
    data = Dataset(spark, data_dir)
    card_terms = build_card_terms(data.cards, data.customers)
    scored = fraud.score_later_period(
        data.card_transactions, data.fraud_labels, card_terms, cutoff
    )
    labeled = lookup_join(
        scored, deduplicate_labels(data.fraud_labels), "transaction_id"
    )
    return labeled.select("seq", "transaction_id", "fraud_score", "is_fraud")


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Train and save a fraud model, then score transactions from `cutoff` on as a stream."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    card_terms = build_card_terms(data.cards, data.customers)
    model_path = (ScratchFolder(spark, "models") / "fraud").path
    fraud.train_row_model(
        data.card_transactions, data.fraud_labels, card_terms, cutoff
    ).save(model_path)
    stream_df = data.stream("card_transactions").where(
        truncate_to_day("timestamp") >= cutoff
    )
    fraud.start_scoring(stream_df, model_path, data, sink).awaitTermination()
    return sink.store.read(fraud.SCORES_TABLE)


def decline_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict the decline probability of ledger rows from `cutoff` on."""
    data = Dataset(spark, data_dir)
    card_terms = build_card_terms(data.cards, data.customers)
    return declines.train_and_score(data.stream_ledger, card_terms, cutoff)


def credit_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every customer's credit score from income and card holdings."""
    data = Dataset(spark, data_dir)
    return credit_scores.predict_scores(data.customers, data.cards)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into six segments by card usage."""
    data = Dataset(spark, data_dir)
    return segments.with_segments(
        segments.build_usage_profiles(data.card_transactions, data.cards)
    )


def merchant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Recommend five new merchants to each customer, based on visits before `cutoff`."""
    data = Dataset(spark, data_dir)
    visits = recommendations.visits(data.card_transactions, data.cards)
    return recommendations.recommend(
        visits.where(truncate_to_day("timestamp") < cutoff)
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2025, 1, 1),
    train_end: date = date(2025, 3, 17),
) -> DataFrame:
    """Forecast daily purchase counts per merchant region for the two weeks after `train_end`."""
    return forecast.forecast_purchases(
        Dataset(spark, data_dir).card_transactions, train_start, train_end
    )


def unusual_behavior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each card's last two weeks deviate from its own and its peers' history."""
    data = Dataset(spark, data_dir)
    since = behavior.get_recent_window_start(data.card_transactions)
    return behavior.score_unusual_behavior(
        data.card_transactions, data.cards, data.customers, since
    )


def merchant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants, store-numbered names and truncated names to canonical merchants."""
    return merchant_names.resolve_names(Dataset(spark, data_dir).card_transactions)
