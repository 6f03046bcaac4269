"""The four authorization rules, in evaluation order, and their decline messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from cardflow.functions.places import is_same_region
from cardflow.functions.predicates import PENDING, has, is_credit
from cardflow.policy import DEFAULT_POLICY, Policy

NEGATIVE_AMOUNT = "negative_amount"
LARGE_AMOUNT = "large_amount"
FAR_MERCHANT = "far_merchant"
OVER_LIMIT = "over_limit"


def negative_amount(policy: Policy = DEFAULT_POLICY) -> Column:
    """Rule 1: the amount is negative and the transaction is not a refund or cancellation."""
    return (col("amount") < 0) & ~is_credit(policy)


def large_amount(threshold_pct: Column | int) -> Column:
    """Rule 2: the absolute amount is at least `threshold_pct` percent of the credit limit."""
    return F.abs("amount") * 100 >= col("credit_limit") * threshold_pct


def far_merchant(
    customer_zip_col: str = "customer_zip", merchant_zip_col: str = "merchant_zip"
) -> Column:
    """Rule 3: the customer and merchant are in different regions. False if either ZIP is null."""
    return has(customer_zip_col, merchant_zip_col) & ~is_same_region(
        col(customer_zip_col), col(merchant_zip_col)
    )


def over_limit(balance: Column) -> Column:
    """Rule 4: the balance plus the amount exceeds the credit limit."""
    return balance + col("amount") > col("credit_limit")


def build_stateless_rules(
    policy: Policy = DEFAULT_POLICY, threshold_pct: Column | None = None
) -> dict[str, Column]:
    """Return the three rules that don't depend on the balance, keyed by name.

    `threshold_pct` overrides the policy's large-amount threshold.
    """
    threshold = policy.large_amount_pct if threshold_pct is None else threshold_pct
    return {
        NEGATIVE_AMOUNT: negative_amount(policy),
        LARGE_AMOUNT: large_amount(threshold),
        FAR_MERCHANT: far_merchant(),
    }


def first_matching_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule that matches, or null if none does."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def outcome() -> Column:
    """Return the authorization outcome: `pending`, or the name of the rule that declined the row."""
    return coalesce("decline_reason", lit(PENDING))


def format_decline_message(policy: Policy = DEFAULT_POLICY) -> Column:
    """Format the decline message with the offending values, or null if the row wasn't declined."""
    amount = col("amount")
    limit = col("credit_limit")
    # Message templates shown to cardholders and support staff, keyed by rule.
    templates = {
        NEGATIVE_AMOUNT: ("Negative amount for non-refunded/cancelled transaction", []),
        LARGE_AMOUNT: (
            "Amount %s is >= %s%% of credit limit %s",
            [F.abs(amount), lit(policy.large_amount_pct), limit],
        ),
        FAR_MERCHANT: (
            "Merchant location %s too far from customer %s",
            [col("merchant_zip"), col("customer_zip")],
        ),
        OVER_LIMIT: (
            "Pending balance %s exceeds credit limit %s",
            [col("pending_balance") + amount, limit],
        ),
    }

    def format_message(template: str, values: list[Column]) -> Column:
        format_args = (
            value.cast("string") for value in [col("transaction_id"), *values]
        )
        return format_string(f"Transaction %s declined: {template}", *format_args)

    reason = col("decline_reason")
    return coalesce(
        *(when(reason == rule, format_message(*templates[rule])) for rule in templates)
    )
