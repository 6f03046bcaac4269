"""Portfolio reports: exposure, score band migration, and card type conformance and eligibility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    length,
    lit,
    row_number,
    sequence,
    signum,
    when,
)

from cardflow.functions.credit import usage_pct
from cardflow.functions.money import null_to_zero, total
from cardflow.functions.places import UNKNOWN, or_unknown, region
from cardflow.functions.predicates import has
from cardflow.operators.authorization import with_home_zip


def build_exposure_cube(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate limits, balances and utilization by card type and home region.

    Subtotal rows are labeled `all`.
    """
    is_over_limit = null_to_zero("current_balance") > null_to_zero("credit_limit")
    cube = (
        with_home_zip(cards, customers)
        .withColumn("card_type", or_unknown(col("card_type_id")))
        .withColumn("region", or_unknown(region("customer_zip")))
        .cube("card_type", "region")
        .agg(
            count("*").alias("card_count"),
            count_distinct("customer_id").alias("customer_count"),
            total("credit_limit").alias("total_limit"),
            total("current_balance").alias("total_balance"),
            usage_pct(total("current_balance"), total("credit_limit")).alias(
                "usage_pct"
            ),
            count_if(is_over_limit).alias("over_limit_cards"),
        )
    )
    return cube.fillna("all", ["card_type", "region"])


def compute_band_migration(rescored: DataFrame, band_width: int = 50) -> DataFrame:
    """Aggregate customer counts and balances by old and new score band from `rescore` output."""

    def to_band(score_column: str) -> Column:
        return (floor(col(score_column) / band_width) * band_width).cast("int")

    old_band_count = F.sum("customer_count").over(Window.partitionBy("old_band"))
    return (
        rescored.where(has("credit_score"))
        .groupBy(
            to_band("credit_score").alias("old_band"),
            to_band("new_score").alias("new_band"),
        )
        .agg(
            count("*").alias("customer_count"),
            total("total_balance").alias("total_balance"),
        )
        .withColumn("share", col("customer_count") / old_band_count)
    )


def check_type_conformance(
    cards: DataFrame, customers: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Check each card's limit and its customer's score against the ranges for its card type."""

    def check_range(column: str) -> Column:
        return (
            when(~has(column, "type_is_known"), UNKNOWN)
            .when(col(column) < col(f"{column}_min"), "below")
            .when(col(column) > col(f"{column}_max"), "above")
            .otherwise("within")
        )

    return (
        cards.join(
            card_types.withColumn("type_is_known", lit(True)), "card_type_id", "left"
        )
        .join(customers.select("customer_id", "credit_score"), "customer_id", "left")
        .select(
            "card_id",
            "card_type_id",
            "credit_limit",
            "credit_score",
            check_range("credit_limit").alias("limit_check"),
            check_range("credit_score").alias("score_check"),
        )
    )


def find_eligible_card_types(
    customers: DataFrame, cards: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Return the card types each customer qualifies for but does not hold, ranked by rewards rate.

    The range join runs on distinct scores and uses their signed bit length as the join key, so
    even an unbounded score range spans only a few buckets.
    """

    def signed_bit_length(value: Column) -> Column:
        return (signum(value) * length(F.bin(F.abs(value.cast("long"))))).cast("int")

    score = col("credit_score")
    min_score = coalesce("credit_score_min", lit(-(2**31)))
    max_score = coalesce("credit_score_max", lit(2**31 - 1))
    buckets = explode(
        sequence(signed_bit_length(min_score), signed_bit_length(max_score))
    )
    eligible_types = (
        customers.select(score, signed_bit_length(score).alias("magnitude"))
        .distinct()
        .join(card_types.withColumn("magnitude", buckets), "magnitude")
        .where(score.between(min_score, max_score))
        .select(score, "card_type_id", "rewards_rate")
    )
    join_keys = ["customer_id", "card_type_id"]
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("rewards_rate"), "card_type_id"
    )
    return (
        customers.join(eligible_types, "credit_score")
        .join(cards.select(*join_keys).distinct(), join_keys, "left_anti")
        .withColumn("offer_rank", row_number().over(rank_window))
        .select("customer_id", "card_type_id", "credit_score", "offer_rank")
    )
