"""Cardholder account reports: statements, daily balances and rewards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    last_day,
    lead,
    least,
    lit,
    when,
)

from cardflow.functions.money import sum_charges_and_credits, null_to_zero, total
from cardflow.functions.predicates import has, is_accepted
from cardflow.functions.times import truncate_to_day, truncate_to_month
from cardflow.operators.settlement import aggregate_net_by_card
from cardflow.schemas import MONEY_TOTAL
from cardflow.sources.scratch import materialize_with_metrics


def build_monthly_statements(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Build a statement for each card and month with settled transactions.

    Each statement's opening balance is the previous statement's closing balance.
    """
    net_amount = col("charges") + col("credits")
    running_total = F.sum(net_amount).over(
        Window.partitionBy("card_id").orderBy("month")
    )
    closing_balance = col("closing_balance")
    return (
        ledger.where(is_accepted() & has("timestamp"))
        .groupBy("card_id", truncate_to_month("timestamp").alias("month"))
        .agg(count("*").alias("row_count"), *sum_charges_and_credits(col("amount")))
        .join(cards, "card_id")
        .withColumn(
            "closing_balance",
            (null_to_zero("current_balance") + running_total).cast(MONEY_TOTAL),
        )
        .select(
            "card_id",
            "month",
            "row_count",
            (closing_balance - net_amount).cast(MONEY_TOTAL).alias("opening_balance"),
            "charges",
            "credits",
            closing_balance,
            (closing_balance > null_to_zero("credit_limit")).alias("over_limit"),
        )
    )


def summarize_daily_balances(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each card's average and peak end-of-day balance for each month in the ledger.

    No rows are generated for inactive days. Instead, each balance is weighted by the length of its
    interval, which runs from a posting day or the first of a month to the next such day. A card
    therefore has at most one interval per day.
    """
    daily_net = (
        ledger.where(is_accepted() & has("timestamp"))
        .groupBy("card_id", truncate_to_day("timestamp").alias("day"))
        .agg(total("amount").alias("net"))
        .join(cards, "card_id", "left_semi")
    )
    months = collect_set(truncate_to_month("day").cast("string"))
    daily_net, metrics = materialize_with_metrics(daily_net, "daily", months=months)
    first_days = explode(lit(sorted(metrics["months"])).cast("array<date>")).alias(
        "day"
    )
    month_starts = cards.select(
        "card_id", first_days, "current_balance", "credit_limit"
    )

    # Month-start rows have a null `net`, so they sort before postings on the same day.
    card_window = Window.partitionBy("card_id").orderBy("day", "net")
    opening_balance = first("current_balance").over(card_window)
    running_total = F.sum("net").over(card_window)
    balance = null_to_zero(opening_balance) + null_to_zero(running_total)
    interval_end = least(lead("day").over(card_window), date_add(last_day("day"), 1))
    balance_intervals = month_starts.unionByName(
        daily_net, allowMissingColumns=True
    ).select(
        "card_id",
        truncate_to_month("day").alias("month"),
        balance.cast(MONEY_TOTAL).alias("balance"),
        null_to_zero(first("credit_limit").over(card_window)).alias("limit"),
        datediff(interval_end, "day").alias("days"),
    )
    days_over_limit = when(col("balance") > col("limit"), col("days")).otherwise(0)
    weighted_sum = F.sum(col("balance") * col("days").cast("byte")).cast("double")
    return (
        balance_intervals.where(col("days") > 0)
        .groupBy("card_id", "month")
        .agg(
            (weighted_sum / F.sum("days")).alias("average_balance"),
            F.max("balance").alias("peak_balance"),
            F.sum(days_over_limit).cast("int").alias("days_over_limit"),
        )
    )


def compute_rewards(
    ledger: DataFrame, cards: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Compute each card's reward on settled net spend and whether it covers the annual fee."""
    reward = greatest("net_spend", lit(0)) * col("rewards_rate")
    return (
        cards.join(card_types, "card_type_id", "left")
        .join(aggregate_net_by_card(ledger), "card_id", "left")
        .select(
            "card_id",
            "card_type_id",
            null_to_zero("net_amount").alias("net_spend"),
            null_to_zero("rewards_rate").alias("rewards_rate"),
            null_to_zero("annual_fee").alias("annual_fee"),
        )
        .withColumn("reward", F.round(reward, 2).cast(MONEY_TOTAL))
        .withColumn("covers_fee", col("reward") >= col("annual_fee"))
    )
