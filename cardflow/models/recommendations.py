"""Recommend merchants to each customer based on their popularity among similar customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    least,
    left,
    lit,
    max_by,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from cardflow.functions.places import zip_code
from cardflow.functions.predicates import has, has_merchant, is_paid_purchase
from cardflow.operators.keyed import lookup_join
from cardflow.operators.timelines import SlicedWindow, sum_before
from cardflow.sources.scratch import materialize, materialize_with_metrics

_GLOBAL_COHORT = "everyone"
# Smooth each cohort with a prior of this many average customers to reduce noise in small cohorts.
_PRIOR_COHORT_SIZE = 10
# Below roughly this many visitors, being less popular no longer raises a merchant's affinity score.
_NICHE_POPULARITY_THRESHOLD = 20
_RANKS_PER_BLOCK = 64


def visits(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return paid purchases that have a timestamp and merchant, with the owner's `customer_id`."""
    owners = cards.where(has("customer_id")).select("card_id", "customer_id")
    purchases = transactions.where(
        is_paid_purchase() & has("timestamp") & has_merchant()
    )
    return lookup_join(purchases, owners, "card_id", "inner")


def recommend(past_visits: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the `top_k` best merchants that each customer hasn't visited yet.

    A customer is in up to three cohorts: all customers, those who shop mostly in the same ZIP area,
    and those with the same favorite niche merchant (one they visit often but few others do). Each
    cohort's top merchants are candidates, and a candidate's `score` sums its visitor share over the
    cohorts that proposed it. For a customer who has visited n merchants, a cohort's top n + `top_k`
    always include enough new ones, so the cost scales with visits, not customers times merchants.
    """
    visited = past_visits.groupBy("customer_id", "merchant_name").agg(
        count("*").alias("visits"),
        left(zip_code(F.min("location")), lit(3)).alias("area"),
    )
    visited = materialize(visited, "known-merchants")
    popularity = visited.groupBy("merchant_name").agg(count("*").alias("fame"))
    cohorts, metrics = materialize_with_metrics(
        _assign_cohorts(visited, popularity),
        "circles",
        customers=count_if(col("circle") == _GLOBAL_COHORT),
    )
    cohort_rankings = _rank_merchants_by_cohort(
        visited, cohorts, popularity, max(metrics["customers"], 1)
    )

    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "merchant_name"
    )
    return (
        lookup_join(
            _generate_candidate_ranks(cohorts, top_k),
            cohort_rankings,
            ["circle", "place"],
            "inner",
        )
        .groupBy("customer_id", "merchant_name")
        .agg(F.round(F.sum("share"), 12).alias("score"))
        .join(visited, ["customer_id", "merchant_name"], "left_anti")
        .withColumn("offer_rank", row_number().over(rank_window))
        .where(col("offer_rank") <= top_k)
        .select("customer_id", "offer_rank", "merchant_name", "score")
    )


def _generate_candidate_ranks(cohorts: DataFrame, top_k: int) -> DataFrame:
    """Generate the ranks (`place`) each cohort member needs, repartitioned in blocks to limit skew."""
    block_start = col("first")
    max_rank = col("known") + top_k - 1
    block_starts = explode(sequence(lit(0), max_rank, lit(_RANKS_PER_BLOCK)))
    rank = explode(
        sequence(block_start, least(block_start + _RANKS_PER_BLOCK - 1, max_rank))
    )
    blocks = cohorts.withColumn("first", block_starts).repartition(
        "customer_id", "first"
    )
    return blocks.select("customer_id", "circle", rank.alias("place"))


def _assign_cohorts(visited: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return one row per customer and cohort (`circle`), with their merchant count (`known`)."""

    def build_cohort_key(name: str, order_by: str) -> Column:
        top_value = max_by(name, when(has(name), struct(order_by, name)))
        return concat(lit(f"{name} "), top_value)

    # A merchant with a single visitor gets zero affinity, since it can't form a useful cohort.
    affinity = (
        col("visits")
        * (1 - 1 / col("fame"))
        / sqrt(col("fame") + _NICHE_POPULARITY_THRESHOLD)
    )
    area_cohort = build_cohort_key("area", "known")
    merchant_cohort = build_cohort_key("haunt", "devotion")
    return (
        lookup_join(visited, popularity, "merchant_name")
        .groupBy("customer_id", "area")
        .agg(
            count("*").alias("known"),
            F.max(affinity).alias("devotion"),
            max_by("merchant_name", struct(affinity, "merchant_name")).alias("haunt"),
        )
        .groupBy("customer_id")
        .agg(
            array(lit(_GLOBAL_COHORT), area_cohort, merchant_cohort).alias("circle"),
            F.sum("known").alias("known"),
        )
        .withColumn("circle", explode(array_compact("circle")))
    )


def _rank_merchants_by_cohort(
    visited: DataFrame, cohorts: DataFrame, popularity: DataFrame, customers: int
) -> DataFrame:
    """Rank each cohort's merchants by smoothed visitor `share`; `place` is the zero-based rank."""
    smoothed_visitors = col("count") + _PRIOR_COHORT_SIZE * col("fame") / customers
    visitor_counts = (
        visited.join(cohorts, "customer_id").groupBy("circle", "merchant_name").count()
    )
    visitor_counts = lookup_join(
        visitor_counts, popularity, "merchant_name"
    ).withColumn("negated", -smoothed_visitors)
    visitor_counts = materialize(visitor_counts.drop("count", "fame"), "followings")
    window = SlicedWindow.of(visitor_counts, ["circle"], ["negated", "merchant_name"])
    with_cohort_size = window.attach(visitor_counts, cohorts.groupBy("circle").count())
    share = -col("negated") / (col("count") + _PRIOR_COHORT_SIZE)
    ranked = window.scan(with_cohort_size, place=sum_before(lit(1)))
    return ranked.select("circle", "place", "merchant_name", share.alias("share"))
