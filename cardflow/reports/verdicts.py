"""Performance reports and what-if analyses for the authorization rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from cardflow.functions.barriers import optimization_barrier
from cardflow.functions.money import total
from cardflow.functions.places import extract_last_zip_code, zip_code
from cardflow.functions.predicates import has_required_fields, has
from cardflow.functions.rules import far_merchant, outcome
from cardflow.functions.times import truncate_to_day
from cardflow.operators.authorization import (
    build_arrival_timelines,
    build_card_terms,
    judge,
)
from cardflow.operators.keyed import lookup_join
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.risk.labels import deduplicate_labels


def aggregate_daily_outcomes(decisions: DataFrame) -> DataFrame:
    """Aggregate daily acceptances and declines by rule, with each one's share of the day's rows."""
    return (
        decisions.groupBy(
            truncate_to_day("timestamp").alias("day"), outcome().alias("outcome")
        )
        .agg(count("*").alias("row_count"), total("amount").alias("total_amount"))
        .where(has("day"))
        .withColumn(
            "share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy("day")),
        )
    )


def aggregate_fraud_by_outcome(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate fraud labels by outcome to show caught fraud, missed fraud and false declines."""
    is_fraud = col("is_fraud")
    return (
        lookup_join(decisions, deduplicate_labels(labels), "transaction_id")
        .groupBy(outcome().alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_fraud).alias("fraud_rows"),
            count_if(~is_fraud).alias("good_rows"),
            total("amount", is_fraud).alias("fraud_amount"),
            avg(is_fraud.cast("int")).alias("fraud_rate"),
        )
    )


def replay_thresholds(
    transactions: DataFrame,
    card_terms: DataFrame,
    thresholds: Sequence[int] = (10, 25, 50, 75, 100),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replay authorization for each large-amount threshold and aggregate the outcomes.

    Each replay tracks its own balances. Rows are replicated per threshold only after the shuffle,
    so all replays share one shuffle.
    """
    window = build_arrival_timelines(transactions).sized_for(
        transactions, copies=len(thresholds)
    )
    enriched_df = window.attach(transactions.where(has_required_fields()), card_terms)
    scenarios = {"threshold_pct": lit(list(thresholds))}
    return (
        judge(
            enriched_df,
            window,
            policy,
            scenarios=scenarios,
            threshold_pct=col("threshold_pct"),
        )
        .groupBy("threshold_pct", outcome().alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("card_id").alias("card_count"),
            total("amount").alias("total_amount"),
        )
    )


def compute_limit_cut_impact(
    transactions: DataFrame,
    cards: DataFrame,
    settled_cards: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the transactions whose outcome differs between a card's old and settled limits.

    Both scenarios start from the settled balances. Only cards whose limit changed are evaluated.
    """
    old_limits = cards.select("card_id", col("credit_limit").alias("old_limit"))
    card_terms = (
        build_card_terms(settled_cards, customers)
        .withColumnRenamed("credit_limit", "new_limit")
        .join(old_limits, "card_id")
        .where("new_limit != old_limit")
    )

    window = build_arrival_timelines(transactions).sized_for(transactions, copies=2)
    enriched_df = window.attach(
        transactions.where(has_required_fields()), card_terms, "inner"
    )
    scenarios = {"credit_limit": array("old_limit", "new_limit")}

    def outcome_for_limit(limit_column: str) -> Column:
        return F.max(when(col("credit_limit") == col(limit_column), outcome()))

    return (
        judge(enriched_df, window, policy, scenarios=scenarios)
        .groupBy("seq", "card_id", "amount", "old_limit", "new_limit")
        .agg(
            outcome_for_limit("old_limit").alias("old_outcome"),
            outcome_for_limit("new_limit").alias("new_outcome"),
        )
        .where("old_outcome != new_outcome")
    )


def find_misparsed_zips(
    transactions: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return transactions the distance rule misclassifies by parsing a house number as the ZIP.

    The rule parses the first five-digit sequence in an address, but the actual ZIP is the last.
    False positives are labeled `wrongly_far` and false negatives `wrongly_near`.
    """

    def parse_zip_codes(column_name: str) -> Column:
        zip_codes = struct(
            zip_code(column_name).alias("read"),
            extract_last_zip_code(column_name).alias("real"),
        )
        return optimization_barrier(zip_codes)

    home_zips = customers.select(
        "customer_id", parse_zip_codes("address").alias("home")
    )
    home_zips = cards.join(home_zips, "customer_id").select("card_id", "home")
    valid_df = transactions.where(has_required_fields()).withColumn(
        "merchant", parse_zip_codes("location")
    )
    is_flagged_far, is_far = (
        far_merchant(f"home.{field}", f"merchant.{field}") for field in ("read", "real")
    )
    return (
        lookup_join(valid_df, home_zips, "card_id", "inner")
        .where(is_flagged_far != is_far)
        .select(
            "seq",
            "card_id",
            "amount",
            when(is_flagged_far, "wrongly_far")
            .otherwise("wrongly_near")
            .alias("finding"),
            col("home.real").alias("customer_zip"),
            col("merchant.real").alias("merchant_zip"),
        )
    )
