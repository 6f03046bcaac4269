"""Expressions for balances, credit utilization, score changes and credit limit reductions."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, when

from cardflow.functions.money import null_to_zero
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import MONEY


def posted_balance(balance: Column, net_amount: Column) -> Column:
    """Add `net_amount` to the balance, treating null as 0. Return null if both are null."""
    return coalesce(null_to_zero(balance) + net_amount, balance)


def usage_pct(balance: Column, limit: Column) -> Column:
    """Return the balance as a percentage of the limit, or 0 if the limit is zero or negative.

    The result may be negative or above 100. It is for display only: decisions compare exact amounts.
    """
    return when(limit <= 0, 0.0).otherwise(
        (balance * 100).cast("double") / limit.cast("double")
    )


def is_utilization_above(balance: Column, limit: Column, threshold_pct: int) -> Column:
    """Check whether utilization is strictly above `threshold_pct`, using exact arithmetic."""
    return (limit > 0) & (balance * 100 > limit * threshold_pct)


def score_change(
    balance: Column, limit: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Return the score change for the utilization band, or 0 for negative or unknown utilization."""
    *bounded_bands, highest_band = policy.usage_bands
    score_delta = when(
        balance.isNull() | limit.isNull() | ((limit > 0) & (balance < 0)), 0
    )
    for band in bounded_bands:
        score_delta = score_delta.when(
            ~is_utilization_above(balance, limit, band.up_to_pct), band.score_change
        )
    return score_delta.otherwise(highest_band.score_change)


def new_limit(
    limit: Column, score_delta: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Return a card's credit limit after applying the cardholder's score change.

    Reduced limits are rounded half to even. A better score never raises the limit, and negative or
    null limits are unchanged.
    """
    result = when(limit < 0, limit)
    for band in policy.usage_bands:
        if band.limit_factor is not None:
            reduced_limit = bround(limit * lit(band.limit_factor), policy.limit_digits)
            result = result.when(
                score_delta == band.score_change, reduced_limit.cast(MONEY)
            )
    return result.otherwise(limit)
