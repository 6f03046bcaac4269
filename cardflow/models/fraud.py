"""Fraud models trained on labeled transactions, for batch and streaming scoring."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, try_divide
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.predicates import (
    has_required_fields,
    has,
    is_credit,
    is_purchase,
)
from cardflow.functions.rules import far_merchant
from cardflow.functions.times import truncate_to_day
from cardflow.models import scorecard
from cardflow.models.scorecard import Scorecard, steps
from cardflow.operators.authorization import enrich
from cardflow.operators.keyed import lookup_join
from cardflow.risk.labels import deduplicate_labels
from cardflow.risk.velocity import with_velocity_features
from cardflow.sources.scratch import materialize
from cardflow.sources.store import TableSource, Transaction
from cardflow.streaming.authorization import materialize_batch_cards, load_card_terms
from cardflow.streaming.sink import Sink

SCORES_TABLE = "fraud_scores"


def _build_row_features() -> list[Column]:
    """Build the features that depend only on a single enriched transaction."""
    abs_amount = F.abs("amount").cast("double")
    is_remote = ~has("merchant_zip")
    return [
        *steps(abs_amount, 1, 3, 5, 10, 25, 50, 100, 200, 400, 1000),
        *steps(try_divide(abs_amount, "credit_limit"), 0.001, 0.005, 0.02, 0.1, 0.5),
        *steps(hour("timestamp"), 1, 3, 5, 6, 8, 12, 18, 22),
        is_remote,
        is_remote & (abs_amount < 3),
        is_remote & (abs_amount >= 100),
        far_merchant(),
        is_purchase(),
        is_credit(),
        col("credit_limit") <= 0,
    ]


def _build_history_features() -> list[Column]:
    """Build features from card history. High velocity is a weaker signal on an always-busy card."""
    gap_seconds = col("seconds_since_previous")
    count_24h = col("count_24h")
    return [
        *steps(gap_seconds, 15, 60, 180, 600, 3600, 86400),
        *steps(col("count_1h"), 1, 2, 4, 8),
        *steps(count_24h, 1, 3, 10, 30),
        *steps(count_24h - col("count_1h"), 1, 5),
        gap_seconds.isNull(),
        col("new_merchant"),
        col("new_merchant") & (gap_seconds < 600) & (count_24h < 30),
    ]


def _filter_scorable(transactions: DataFrame) -> DataFrame:
    return transactions.where(has_required_fields() & has("timestamp"))


def _build_training_examples(
    rows: DataFrame, labels: DataFrame, cutoff: date
) -> DataFrame:
    """Join rows dated before `cutoff` to the labels available by then, avoiding label leakage."""
    known_labels = deduplicate_labels(
        labels.where(truncate_to_day("reviewed_at") < cutoff)
    )
    return lookup_join(
        rows.where(truncate_to_day("timestamp") < cutoff),
        known_labels,
        "transaction_id",
        "inner",
    )


def score_later_period(
    transactions: DataFrame, labels: DataFrame, card_terms: DataFrame, cutoff: date
) -> DataFrame:
    """Train on data before `cutoff` and add a `fraud_score` to rows on or after that date."""
    features = _build_row_features() + _build_history_features()
    rows = with_velocity_features(
        _filter_scorable(transactions).drop("related_transaction_id")
    )
    rows = materialize(
        enrich(rows, card_terms).drop("merchant_name", "location"), "fraud-features"
    )
    model = scorecard.fit(
        _build_training_examples(rows, labels, cutoff), features, col("is_fraud")
    )
    scoring_df = rows.where(truncate_to_day("timestamp") >= cutoff)
    return scorecard.with_score(model, scoring_df, features, "fraud_score")


def train_row_model(
    transactions: DataFrame, labels: DataFrame, card_terms: DataFrame, cutoff: date
) -> Scorecard:
    """Train a model on row-level features only, so that a stream can apply it without state."""
    examples = enrich(
        _build_training_examples(_filter_scorable(transactions), labels, cutoff),
        card_terms,
    )
    return scorecard.fit(examples, _build_row_features(), col("is_fraud"))


def score_rows(
    model: Scorecard, transactions: DataFrame, card_terms: DataFrame
) -> DataFrame:
    """Score transactions with a model from `train_row_model`."""
    rows = enrich(_filter_scorable(transactions), card_terms)
    scored = scorecard.with_score(model, rows, _build_row_features(), "fraud_score")
    return scored.select("seq", "transaction_id", "card_id", "fraud_score")


def start_scoring(
    transactions: DataFrame, model_path: str, master_tables: TableSource, sink: Sink
) -> StreamingQuery:
    """Load a saved row model and append each streamed transaction's score to `fraud_scores`."""
    model = Scorecard.load(model_path)

    def score_batch(batch: DataFrame, txn: Transaction) -> None:
        card_terms = load_card_terms(
            materialize_batch_cards(batch, master_tables), master_tables
        )
        txn.append(SCORES_TABLE, score_rows(model, batch, card_terms))

    return sink.start(transactions, score_batch)
