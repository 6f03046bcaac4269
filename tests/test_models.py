"""Tests that models are accurate on held-out data and free of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from cardflow.models import behavior, credit_scores, declines, forecast, fraud, queries
from cardflow.models.merchant_names import resolve_names
from cardflow.models.recommendations import visits
from cardflow.operators.authorization import build_card_terms
from cardflow.risk.labels import deduplicate_labels, fraud_rows
from cardflow.schemas import CARD_TRANSACTIONS, CARDS, CUSTOMERS
from cardflow.sources.dataset import Dataset
from tests import awkward, planted
from tests.support import assert_rows_equal, table, to_sorted_tuples

MARCH = date(2025, 3, 1)


@pytest.fixture
def sample_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("planted"), planted.tables())


@pytest.fixture(params=["sample_dir", "planted_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(df, score_col: str, label_col: str) -> float:
    labeled = to_pandas(df.select(score_col, label_col).dropna())
    is_positive = labeled[label_col].astype(bool)
    num_positives = is_positive.sum()
    u_statistic = (
        labeled[score_col].rank()[is_positive].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (~is_positive).sum())


def test_fraud_model_meets_auc_threshold_on_holdout(spark, folder):
    scored = queries.fraud_score_model(spark, folder)
    assert area_under_roc(scored, "fraud_score", "is_fraud") >= 0.8


def test_fraud_scores_do_not_leak_future_labels_or_rows(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    terms = build_card_terms(data.cards, data.customers)
    before_cutoff = "timestamp < TIMESTAMP_NTZ '2025-03-09 02:00'"
    flipped_label = col("is_fraud") != (col("reviewed_at").cast("date") >= MARCH)

    def compute_scores(transactions, labels):
        scored = fraud.score_later_period(transactions, labels, terms, MARCH)
        return scored.where(before_cutoff).select("seq", "fraud_score")

    expected = to_sorted_tuples(
        compute_scores(data.card_transactions, data.fraud_labels)
    )
    assert expected and all(0 <= score <= 1 for _, score in expected)
    modified_inputs = data.card_transactions.where(
        before_cutoff
    ), data.fraud_labels.withColumn("is_fraud", flipped_label)
    assert_rows_equal(compute_scores(*modified_inputs), expected)


def test_streaming_fraud_scores_match_batch_and_meet_auc_threshold(spark, folder):
    data = Dataset(spark, folder)
    terms = build_card_terms(data.cards, data.customers)
    model = fraud.train_row_model(
        data.card_transactions, data.fraud_labels, terms, MARCH
    )
    holdout = data.card_transactions.where(col("timestamp").cast("date") >= MARCH)
    streaming_scores = queries.stream_fraud_scoring(spark, folder)
    assert_rows_equal(
        streaming_scores, to_sorted_tuples(fraud.score_rows(model, holdout, terms))
    )
    labeled = streaming_scores.join(
        deduplicate_labels(data.fraud_labels), "transaction_id"
    )
    assert area_under_roc(labeled, "fraud_score", "is_fraud") >= 0.75


def test_decline_model_meets_auc_threshold_on_holdout(spark, folder):
    scored = queries.decline_risk_model(spark, folder)
    assert area_under_roc(scored, "decline_score", "declined") >= 0.72


def test_decline_model_handles_empty_training_set(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    terms = build_card_terms(data.cards, data.customers)
    scored = declines.train_and_score(data.stream_ledger, terms, date(2000, 1, 1))
    assert to_pandas(scored)["decline_score"].round(6).unique().tolist() == [0.5]


def test_credit_score_regression_beats_mean_baseline(spark, folder):
    predictions = to_pandas(queries.credit_score_regression(spark, folder))
    train, test = (
        predictions[predictions["role"] == role] for role in ("train", "test")
    )
    error = np.linalg.norm(test["predicted_score"] - test["credit_score"])
    assert error <= 0.8 * np.linalg.norm(
        train["credit_score"].mean() - test["credit_score"]
    )
    assert np.isfinite(predictions["predicted_score"]).all()


def test_holdout_credit_scores_do_not_affect_predictions(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    score_shift = when(col("customer_id") % 5 == 0, 99).otherwise(0)
    shifted_customers = data.customers.withColumn(
        "credit_score", col("credit_score") + score_shift
    )
    before, after = (
        credit_scores.predict_scores(customers, data.cards).drop("credit_score")
        for customers in (data.customers, shifted_customers)
    )
    assert_rows_equal(after, to_sorted_tuples(before))


def test_customer_segments_are_compact_and_converged(spark, folder):
    segments = to_pandas(queries.customer_segments(spark, folder))
    features = np.c_[
        np.log(segments["purchases"]),
        np.log(segments["mean_amount"]),
        segments["remote_share"],
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(segments["segment"])) == list(range(6))
    centroids = np.array(
        [features[segments["segment"] == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments["segment"]).mean() >= 0.95
    assert ((features - centroids[segments["segment"]]) ** 2).sum() <= (
        features**2
    ).sum() / 2


def count_recommendation_hits(spark, folder: str) -> tuple[int, int]:
    """Validate the recommendations and return hit counts for the model and a popularity baseline."""
    data = Dataset(spark, folder)
    train_merchants = defaultdict(set)
    test_merchants = defaultdict(set)
    all_visits = visits(data.card_transactions, data.cards)
    for customer, merchant, timestamp in to_sorted_tuples(
        all_visits, "customer_id merchant_name timestamp"
    ):
        (train_merchants if timestamp.date() < MARCH else test_merchants)[customer].add(
            merchant
        )
    visitor_counts = Counter(
        merchant for visited in train_merchants.values() for merchant in visited
    )
    popularity_ranking = sorted(
        visitor_counts, key=lambda merchant: (-visitor_counts[merchant], merchant)
    )
    recommendations = defaultdict(list)
    for customer, *rec in to_sorted_tuples(
        queries.merchant_recommendations(spark, folder)
    ):
        recommendations[customer].append(rec)

    assert set(recommendations) <= set(train_merchants)
    model_hits = baseline_hits = 0
    for customer, visited in train_merchants.items():
        baseline = [
            merchant
            for merchant in popularity_ranking[: len(visited) + 5]
            if merchant not in visited
        ][:5]
        ranks, merchants, scores = (
            [rec[i] for rec in recommendations[customer]] for i in range(3)
        )
        assert ranks == list(range(1, len(baseline) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(merchants) & visitor_counts.keys() - visited) == len(merchants)
        model_hits += len(test_merchants[customer].intersection(merchants))
        baseline_hits += len(test_merchants[customer].intersection(baseline))
    return model_hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, folder):
    model_hits, baseline_hits = count_recommendation_hits(spark, folder)
    assert model_hits > baseline_hits


def test_recommendation_count_is_limited_only_by_unvisited_merchants(
    spark, awkward_dir
):
    count_recommendation_hits(spark, awkward_dir)


def test_forecast_beats_regional_mean_baseline(spark, sample_dir):
    transactions = Dataset(spark, sample_dir).card_transactions
    predictions = to_pandas(queries.daily_volume_forecast(spark, sample_dir))
    start_date = date(2025, 1, 1)
    history = to_pandas(
        forecast.forecast_purchases(transactions, start_date, start_date, days=75)
    )
    region_means = (
        predictions["region"].map(history.groupby("region")["actual"].mean()).fillna(0)
    )
    error = (predictions["forecast"] - predictions["actual"]).abs().sum()
    assert error <= 0.7 * (region_means - predictions["actual"]).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    start_date = date(2025, 1, 6)
    weekday_counts = [1, 2, 3, 4, 5, 9, 0]
    days = [
        start_date + timedelta(n)
        for n in range(28)
        for _ in range(weekday_counts[n % 7])
    ]
    rows = [
        (str(day), "Online", "purchase")
        for day in [*days, *[start_date + timedelta(30)] * 50]
    ]
    rows += [(None, "Online", "purchase"), ("2025-02-04", "NY 10001", "purchase")]
    transactions = table(
        spark, CARD_TRANSACTIONS, "timestamp location transaction_type", *rows
    )
    expected = [
        ("unknown", start_date + timedelta(28 + n), weekday_counts[n], 50 * (n == 2))
        for n in range(7)
    ]
    actual = forecast.forecast_purchases(
        transactions, start_date, start_date + timedelta(27), days=7
    )
    assert_rows_equal(actual, expected)


def test_card_with_changed_behavior_has_highest_anomaly_score(spark):
    rng, rows = random.Random(6), []
    for card_id in range(40):
        for day in range(60):
            is_anomaly = card_id == 7 and day >= 46
            timestamp = datetime(
                2025, 1, 1, 3 if is_anomaly else rng.choice([9, 13, 19])
            ) + timedelta(day)
            merchant = (
                "Night Casino"
                if is_anomaly
                else rng.choice(["Bakery", "Fuel", "Market", None])
            )
            rows.append(
                (
                    card_id,
                    timestamp,
                    merchant,
                    900 if is_anomaly else rng.randint(5, 60),
                    "NY 10001",
                )
            )
    rows += [
        (None, datetime(2025, 3, 1), None, None, None),
        (8, datetime(2099, 1, 1), "", 9, ""),
    ]
    columns = "card_id timestamp merchant_name amount location"
    transactions = table(spark, CARD_TRANSACTIONS, columns, *rows)
    cards = table(
        spark, CARDS, "card_id card_type_id", *((card_id, 1) for card_id in range(39))
    )

    window_start = behavior.get_recent_window_start(transactions)
    assert window_start == date(2025, 2, 16)
    scored = behavior.score_unusual_behavior(
        transactions, cards, table(spark, CUSTOMERS, ""), window_start
    )
    ranked = to_pandas(scored).sort_values("score", ascending=False)
    assert len(ranked) == 40 and ranked["card_id"].iloc[0] == 7
    assert ranked["score"].iloc[0] > 2 * ranked["score"].iloc[1]


def test_cards_with_recent_fraud_have_higher_anomaly_scores(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    recent_transactions = data.card_transactions.where(
        "timestamp >= TIMESTAMP_NTZ '2025-03-18'"
    )
    fraud_cards = fraud_rows(recent_transactions, data.fraud_labels).select(
        "card_id", lit(True).alias("fraud")
    )
    scored = queries.unusual_behavior_scores(spark, sample_dir)
    labeled = scored.join(fraud_cards.distinct(), "card_id", "left").fillna(
        {"fraud": False}
    )
    assert area_under_roc(labeled, "score", "fraud") >= 0.7


def test_variant_and_truncated_names_resolve_to_canonical_merchant(spark):
    # Synthetic cases: (name, location, row count, expected merchant, expected match type).
    long_name = "Consolidated Northwestern Agricultural Equipment Wholesalers"
    cases = [
        ("Harborlight Café", "1 Quay", 20, "Harborlight Café", "canonical"),
        (" HARBORLIGHT  CAFE ", "1 Quay", 2, "Harborlight Café", "variant"),
        ("Harborlight Café #12", "9 Pier", 1, "Harborlight Café", "variant"),
        ('"Harborlight Café" 店', None, 1, "Harborlight Café", "variant"),
        (
            "Harborlight Café * " + "order " * 900,
            "1 Quay",
            1,
            "Harborlight Café",
            "variant",
        ),
        ("Harborlight C", "Online", 1, "Harborlight Café", "cut_off"),
        ("Harborlight Fuel", "2 Road", 9, "Harborlight Fuel", "canonical"),
        ("Harborlight", "2 Road", 1, "Harborlight Fuel", "cut_off"),
        ("Harborlig", "7 Lane", 1, "Harborlig", "canonical"),
        ("Northgate Market", "3 Gate", 30, "Northgate Market", "canonical"),
        ("Northgate Market Deli", "3 Gate", 4, "Northgate Market Deli", "canonical"),
        ("Studio 54", "4 Way", 3, "Studio 54", "canonical"),
        ("Studio 55", "4 Way", 3, "Studio 55", "canonical"),
        ("???", None, 1, "???", "canonical"),
        ("Bluebird Bakery", "5 Row", 3, "Bluebird Bakery", "canonical"),
        ("Bluebird Bakery 0421", "5 Row", 7, "Bluebird Bakery", "variant"),
        ("Łódź Market", "6 Plac", 5, "Łódź Market", "canonical"),
        ("Lodz Market", "Online", 2, "Łódź Market", "variant"),
        ("SQ * Harbor Tires", "Online", 4, "SQ * Harbor Tires", "canonical"),
        ("SQ * Quick Nails", "Online", 4, "SQ * Quick Nails", "canonical"),
        (long_name, "8 Mall", 9, long_name, "canonical"),
        (long_name[:42], "8 Mall", 1, long_name, "cut_off"),
        (long_name[:50], "8 Mall", 1, long_name, "cut_off"),
    ]
    rows = [case[:2] for case in cases for _ in range(case[2])] + [
        ("", "1 Quay"),
        (None, None),
    ]
    resolved = resolve_names(
        table(spark, CARD_TRANSACTIONS, "merchant_name location", *rows)
    )
    assert_rows_equal(
        resolved, [(name, *expected, count) for name, _, count, *expected in cases]
    )
