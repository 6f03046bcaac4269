"""Predict decline probability without the running balance, for when card state is unavailable."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from cardflow.functions.predicates import has, is_accepted, is_declined
from cardflow.functions.rules import over_limit, build_stateless_rules
from cardflow.functions.times import truncate_to_day
from cardflow.models import scorecard
from cardflow.models.scorecard import steps
from cardflow.operators.authorization import enrich


def _build_features() -> list[Column]:
    amount, limit, balance = (
        col(name).cast("double")
        for name in ("amount", "credit_limit", "current_balance")
    )
    # A credit can't exceed the limit, so utilization matters only for charges.
    utilization = when(amount > 0, try_divide(balance, limit))
    return [
        *build_stateless_rules().values(),
        over_limit(col("current_balance")),
        *steps(utilization, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1),
        *steps(try_divide(amount, limit - balance), 0.001, 0.003, 0.01, 0.05, 0.2, 0.5),
        *steps(try_divide(F.abs(amount), limit), 0.1, 0.25, 0.4, 0.6, 0.75, 1),
        *steps(amount, 0, 20, 50, 100, 300),
        ~has("merchant_zip"),
        limit <= 0,
    ]


def train_and_score(
    ledger: DataFrame, card_terms: DataFrame, cutoff: date
) -> DataFrame:
    """Train on authorization decisions before `cutoff` and add a `decline_score` to later rows."""
    decisions = enrich(ledger.where(is_accepted() | is_declined()), card_terms)
    features = _build_features()
    is_train = truncate_to_day("timestamp") < cutoff
    model = scorecard.fit(decisions.where(is_train), features, is_declined())
    scored = scorecard.with_score(
        model, decisions.where(~is_train), features, "decline_score"
    )
    return scored.select(
        "seq", "card_id", "decline_score", is_declined().alias("declined")
    )
