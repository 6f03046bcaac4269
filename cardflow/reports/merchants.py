"""Spending reports by merchant and region."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lower,
    row_number,
    trim,
    when,
)

from cardflow.functions.money import sum_charges_and_credits, null_to_zero, total
from cardflow.functions.places import classify_distance, or_unknown, region
from cardflow.functions.predicates import has, has_merchant, is_accepted, is_declined
from cardflow.functions.times import truncate_to_month
from cardflow.operators.authorization import enrich
from cardflow.operators.keyed import lookup_join
from cardflow.operators.set_similarity import find_similar_sets
from cardflow.sources.scratch import materialize


def decline_rates(ledger: DataFrame) -> DataFrame:
    """Aggregate attempts, declines and settled volume by trimmed, lowercased merchant name."""
    declined_count = count_if(is_declined())
    return (
        ledger.withColumn("merchant", lower(trim("merchant_name")))
        .where(col("merchant") != "")
        .groupBy("merchant")
        .agg(
            count("*").alias("attempts"),
            count_distinct("card_id").alias("card_count"),
            declined_count.alias("declined"),
            (declined_count / count("*")).alias("decline_rate"),
            *sum_charges_and_credits(null_to_zero(when(is_accepted(), col("amount")))),
        )
    )


def rank_merchants_by_region(
    ledger: DataFrame, card_terms: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` merchants by settled spend for each home region and month.

    Spark applies the rank limit in each task before the shuffle, so even a skewed region shuffles
    only its top rows.
    """
    home_regions = card_terms.select(
        "card_id", region("customer_zip").alias("region")
    ).where(has("region"))
    spending = ledger.where(is_accepted() & has("timestamp") & has_merchant())
    rank_window = Window.partitionBy("region", "month").orderBy(
        desc("net_amount"), "merchant_name"
    )
    return (
        lookup_join(spending, home_regions, "card_id", "inner")
        .groupBy(
            "region", truncate_to_month("timestamp").alias("month"), "merchant_name"
        )
        .agg(total("amount").alias("net_amount"), count("*").alias("row_count"))
        .withColumn("merchant_rank", row_number().over(rank_window))
        .where(col("merchant_rank") <= top_n)
        .select(
            "region",
            "month",
            "merchant_rank",
            "merchant_name",
            "net_amount",
            "row_count",
        )
    )


def aggregate_region_flows(transactions: DataFrame, card_terms: DataFrame) -> DataFrame:
    """Aggregate spend by home region, merchant region and distance class."""
    return (
        enrich(transactions.where(has("amount")), card_terms)
        .groupBy(
            or_unknown(region("customer_zip")).alias("home_region"),
            or_unknown(region("merchant_zip")).alias("merchant_region"),
            classify_distance(col("customer_zip"), col("merchant_zip")).alias(
                "distance"
            ),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("card_id").alias("card_count"),
            total("amount").alias("total_amount"),
        )
    )


def find_similar_merchants(
    transactions: DataFrame, threshold: Fraction = Fraction(1, 4), min_cards: int = 5
) -> DataFrame:
    """Return merchant pairs whose card sets have a Jaccard similarity of at least `threshold`."""
    valid_rows = transactions.where(has("card_id") & has_merchant())
    merchant_cards = valid_rows.select(
        col("merchant_name").alias("set"), col("card_id").alias("member")
    )
    pairs = find_similar_sets(
        materialize(merchant_cards.distinct(), "merchant-cards"), threshold, min_cards
    )
    return pairs.toDF("merchant_a", "merchant_b", "shared_cards", "similarity")
