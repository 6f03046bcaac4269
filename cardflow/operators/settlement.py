"""Settlement: approve the ledger, post it to the cards, rescore customers and reduce limits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from cardflow.functions.credit import new_limit, posted_balance, score_change, usage_pct
from cardflow.functions.money import null_to_zero, total
from cardflow.functions.predicates import APPROVED, PENDING, has, is_accepted
from cardflow.operators.keyed import lookup_join
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import MONEY, MONEY_TOTAL

# Flag column that a streaming consumer sets on ledger rows already applied to the stored balances.
POSTED = "posted"


def approve_pending(ledger: DataFrame) -> DataFrame:
    """Change `pending` to `approved` without rechecking any rules. Other statuses are unchanged."""
    status = col("status")
    return ledger.withColumn(
        "status", when(status == PENDING, APPROVED).otherwise(status)
    )


def aggregate_net_by_card(ledger: DataFrame) -> DataFrame:
    """Aggregate each card's accepted rows into a count, `posted_rows`, and a sum, `net_amount`.

    The sum is signed. Rows already flagged as `POSTED` are excluded.
    """
    if POSTED in ledger.columns:
        ledger = ledger.where(~col(POSTED).eqNullSafe(True))
    return (
        ledger.where(is_accepted())
        .groupBy("card_id")
        .agg(count("*").alias("posted_rows"), total("amount").alias("net_amount"))
    )


def with_postings(
    cards: DataFrame, net_amounts: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Add `posted_rows`, `net_amount` and `closing_balance` to every card.

    Args:
        cards: The card table. Amounts with no matching card are dropped.
        net_amounts: The result of `aggregate_net_by_card`.
        base: Opening balances, as `card_id` and `current_balance`, that override those in
            `cards`. A card without postings always keeps its balance from `cards`, even if null.
    """
    joined = cards.join(net_amounts, "card_id", "left")
    opening_balance = col("current_balance")
    if base is not None:
        base_balances = base.select("card_id", col("current_balance").alias("_base"))
        joined = joined.join(base_balances, "card_id", "left")
        opening_balance = when(has("net_amount"), col("_base")).otherwise(
            opening_balance
        )
    closing_balance = posted_balance(opening_balance, col("net_amount"))
    return joined.select(
        *cards.columns,
        coalesce("posted_rows", lit(0)).alias("posted_rows"),
        null_to_zero("net_amount").alias("net_amount"),
        closing_balance.cast(MONEY_TOTAL).alias("closing_balance"),
    )


def post_balances(
    cards: DataFrame, ledger: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Return the card table with the ledger's accepted amounts added to `current_balance`."""
    posted_cards = with_postings(cards, aggregate_net_by_card(ledger), base)
    closing_balance = col("closing_balance").cast(MONEY)
    return posted_cards.withColumn("current_balance", closing_balance).select(
        *cards.columns
    )


def aggregate_customer_totals(cards: DataFrame) -> DataFrame:
    """Compute `card_count`, `total_balance`, `total_limit` and `usage_pct` per card owner."""
    return (
        cards.where(has("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("card_count"),
            total("current_balance").alias("total_balance"),
            total("credit_limit").alias("total_limit"),
        )
        .withColumn("usage_pct", usage_pct(col("total_balance"), col("total_limit")))
    )


def rescore(
    customers: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add each customer's totals, `score_change` and `new_score`.

    Scores have no floor or ceiling. A customer without cards keeps their score.
    """
    score_delta = score_change(col("total_balance"), col("total_limit"), policy)
    return (
        customers.join(aggregate_customer_totals(cards), "customer_id", "left")
        .withColumn("score_change", score_delta)
        .withColumn("new_score", col("credit_score") + col("score_change"))
    )


def reduce_credit_limits(
    cards: DataFrame, rescored_customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reduce the limit of every card whose owner's score dropped, including cards with no activity.

    `rescored_customers` provides `score_change` and the new `credit_score`, and both are added to
    the cards. If the owner is unknown, they are null and the limit is unchanged.
    """
    owner_scores = rescored_customers.select(
        "customer_id", "score_change", "credit_score"
    )
    updated_limit = new_limit(col("credit_limit"), col("score_change"), policy)
    updated_cards = lookup_join(cards, owner_scores, "customer_id").withColumn(
        "credit_limit", updated_limit
    )
    return updated_cards.select(*cards.columns, "score_change", "credit_score")


def with_new_scores(
    customers: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the customer table with `credit_score` updated and `score_change` added."""
    rescored_customers = rescore(customers, cards, policy).withColumn(
        "credit_score", col("new_score")
    )
    return rescored_customers.select(*customers.columns, "score_change")


@dataclass(frozen=True)
class SettlementResult:
    """The output tables of a settlement.

    Attributes:
        ledger: The ledger with `pending` changed to `approved`.
        cards: All cards with updated balance and limit, and the owner's score change and new score.
        customers: All customers with their new score and score change.
    """

    ledger: DataFrame
    cards: DataFrame
    customers: DataFrame


def settle(
    ledger: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    base: DataFrame | None = None,
) -> SettlementResult:
    """Settle a ledger. The result depends only on the inputs, so a rerun never double-posts.

    Credit utilization is measured before limits are reduced. See `with_postings` for `base`.
    """
    posted_cards = post_balances(cards, ledger, base)
    rescored_customers = with_new_scores(customers, posted_cards, policy)
    return SettlementResult(
        approve_pending(ledger),
        reduce_credit_limits(posted_cards, rescored_customers, policy),
        rescored_customers,
    )
