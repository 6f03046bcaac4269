"""Simulations and backtests of the credit review, including repeated runs and double posting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when
from pyspark.sql.types import StructType

from cardflow.functions.credit import new_limit, posted_balance, score_change
from cardflow.functions.money import total
from cardflow.functions.predicates import has_required_fields, has, is_accepted
from cardflow.functions.times import truncate_to_month
from cardflow.operators.authorization import authorize, build_card_terms
from cardflow.operators.keyed import lookup_join
from cardflow.operators.settlement import (
    reduce_credit_limits,
    aggregate_net_by_card,
    with_new_scores,
)
from cardflow.operators.timelines import SlicedWindow, sum_overall
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.reports.ledger import verdict_count_exprs
from cardflow.schemas import MONEY, MONEY_TOTAL
from cardflow.session import create_empty_df
from cardflow.sources.scratch import ScratchFolder, materialize

_BACKTEST_SCHEMA = """month date, card_id bigint, approved bigint, declined bigint,
    current_balance decimal(18, 2), credit_limit decimal(18, 2), credit_score int"""


def simulate_double_posting(
    ledger: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the customers whose score change differs if accepted amounts are posted twice."""
    posting_counts = {"once": 1, "twice": 2}
    balance_exprs = {
        f"balance_{scenario}": (
            total("current_balance") + count * total("net_amount")
        ).cast(MONEY_TOTAL)
        for scenario, count in posting_counts.items()
    }
    score_change_exprs = {
        f"change_{scenario}": score_change(
            col(f"balance_{scenario}"), col("total_limit"), policy
        )
        for scenario in posting_counts
    }
    affected_customers = (
        cards.join(aggregate_net_by_card(ledger), "card_id", "left")
        .groupBy("customer_id")
        .agg(
            total("credit_limit").alias("total_limit"),
            *(balance.alias(name) for name, balance in balance_exprs.items()),
        )
        .withColumns(score_change_exprs)
        .where("change_once != change_twice")
        .join(customers, "customer_id", "left_semi")
    )
    limit = col("credit_limit")
    new_limits = {
        scenario: new_limit(limit, col(f"change_{scenario}"), policy)
        for scenario in posting_counts
    }
    limit_exprs = (
        total(new_limits[scenario]).alias(f"limit_{scenario}")
        for scenario in posting_counts
    )
    affected_cards = lookup_join(cards, affected_customers, "customer_id", "inner")
    return affected_cards.groupBy(
        "customer_id", *balance_exprs, *score_change_exprs
    ).agg(*limit_exprs)


def find_limits_cut_below_balance(
    cards: DataFrame, settled_cards: DataFrame
) -> DataFrame:
    """Return the cards that are over their limit only because settlement reduced it.

    Every charge on such a card is declined until its `shortfall` is paid off.
    """
    old_limits = cards.select("card_id", col("credit_limit").alias("old_limit"))
    shortfall = (
        (col("current_balance") - col("new_limit")).cast(MONEY).alias("shortfall")
    )
    return (
        settled_cards.withColumnRenamed("credit_limit", "new_limit")
        .join(old_limits, "card_id")
        .where("new_limit < current_balance AND current_balance <= old_limit")
        .select(
            "card_id",
            "customer_id",
            "current_balance",
            "old_limit",
            "new_limit",
            shortfall,
        )
    )


def simulate_repeated_reviews(
    cards: DataFrame,
    customers: DataFrame,
    num_reviews: int = 12,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return credit limits and scores after `num_reviews` reviews with no new spending.

    Each limit reduction raises utilization, which can trigger another reduction.

    Most customers' cards are shuffled once and keep that partitioning through all reviews. Only
    skewed customers, with too many cards for one task, are re-aggregated and materialized for
    each review.
    """
    customer_scores = customers.select("customer_id", "credit_score")

    def apply_all_reviews(accounts: DataFrame, window: SlicedWindow) -> DataFrame:
        df = window.attach(accounts, customer_scores, "inner")
        df = df.withColumn("last_change_round", lit(None).cast("int"))
        for review_number in range(1, num_reviews + 1):
            df = _apply_review(df, window, review_number, policy)
            df = materialize(df, "review") if window.has_busy_keys else df
        return df.select(
            "card_id",
            "customer_id",
            "credit_limit",
            "credit_score",
            "last_change_round",
        )

    accounts = cards.select("card_id", "customer_id", "credit_limit", "current_balance")
    return SlicedWindow.of(accounts, ["customer_id"], ["card_id"]).apart(
        accounts, apply_all_reviews
    )


def _apply_review(
    cards: DataFrame, window: SlicedWindow, review_number: int, policy: Policy
) -> DataFrame:
    limit = col("credit_limit")
    score_delta = col("change")
    reduced_limit = col("cut_limit")
    total_exprs = {
        "balance": sum_overall(col("current_balance")),
        "limits": sum_overall(limit),
    }
    last_change_round = when(reduced_limit != limit, review_number).otherwise(
        col("last_change_round")
    )
    return (
        window.scan(cards, **total_exprs)
        .withColumn("change", score_change(col("balance"), col("limits"), policy))
        .withColumn("cut_limit", new_limit(limit, score_delta, policy))
        .withColumns(
            {
                "credit_limit": reduced_limit,
                "credit_score": col("credit_score") + score_delta,
                "last_change_round": last_change_round,
            }
        )
        .drop(*total_exprs, "change", "cut_limit")
    )


def run_monthly_backtest(
    transactions: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Authorize and settle each month in order, carrying balances, limits and scores forward."""
    auth_columns = [
        "seq",
        "transaction_id",
        "card_id",
        "amount",
        "location",
        "transaction_type",
    ]
    valid_df = transactions.where(has_required_fields() & has("timestamp"))
    partitions = _partition_by_month(
        valid_df.select(*auth_columns, truncate_to_month("timestamp").alias("month"))
    )
    cards = cards.select("card_id", "customer_id", "credit_limit", "current_balance")
    customers = customers.select("customer_id", "address", "credit_score")

    results = create_empty_df(cards.sparkSession, StructType.fromDDL(_BACKTEST_SCHEMA))
    for month, month_df in partitions.items():
        ledger = authorize(month_df, build_card_terms(cards, customers), policy)
        posted = materialize(_post_and_count_verdicts(cards, ledger), "month-balances")
        rescored = materialize(
            with_new_scores(customers, posted, policy), "month-scores"
        )
        settled = reduce_credit_limits(posted, rescored, policy).withColumn(
            "month", to_date(lit(month))
        )
        cards = settled.select(*cards.columns)
        customers = rescored.select(*customers.columns)
        results = results.union(settled.select(*results.columns))
    return results


def _partition_by_month(df: DataFrame) -> dict[str, DataFrame]:
    """Write the rows partitioned by `month` and return one DataFrame per month.

    The input is scanned once, and each monthly cycle then reads only its own partition.
    """
    folder = ScratchFolder(df.sparkSession, "months")
    df.write.partitionBy("month").mode("append").parquet(folder.path)
    reader = df.sparkSession.read.schema(df.drop("month").schema)
    return {
        name.removeprefix("month="): reader.parquet(f"{folder.path}/{name}")
        for name in folder.names()
        if name.startswith("month=")
    }


def _post_and_count_verdicts(cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Post the ledger to card balances and count each card's approvals and declines.

    Both use a single aggregation, so the ledger does not need to be materialized.
    """
    activity = ledger.groupBy("card_id").agg(
        F.sum(when(is_accepted(), col("amount"))).alias("net_amount"),
        *verdict_count_exprs(),
    )
    balance = posted_balance(col("current_balance"), col("net_amount")).cast(MONEY)
    posted = cards.join(activity, "card_id", "left").withColumn(
        "current_balance", balance
    )
    return posted.fillna(0, ["approved", "declined"])
