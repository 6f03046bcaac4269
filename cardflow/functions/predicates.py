"""Shared row predicates. String comparisons are case-sensitive: `PENDING` is not `pending`."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from cardflow.policy import DEFAULT_POLICY, Policy

PENDING = "pending"
APPROVED = "approved"
DECLINED = "declined"


def has(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def has_merchant() -> Column:
    """Check that the merchant name is neither null nor empty."""
    return col("merchant_name") != ""


def has_required_fields() -> Column:
    """Check that the fields required for authorization are non-null."""
    return has("transaction_id", "card_id", "amount")


def is_purchase() -> Column:
    """Check whether the transaction type is `purchase`, regardless of amount."""
    return col("transaction_type") == "purchase"


def is_paid_purchase() -> Column:
    """Check whether the transaction is a purchase with a positive amount."""
    return is_purchase() & (col("amount") > 0)


def is_credit(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether the transaction type is one of the policy's credit types; false if null."""
    return has("transaction_type") & col("transaction_type").isin(*policy.credit_types)


def is_accepted() -> Column:
    """Check whether the ledger row affects a balance, meaning it is pending or already settled."""
    return col("status").isin(PENDING, APPROVED)


def is_declined() -> Column:
    """Check whether the ledger row was declined."""
    return col("status") == DECLINED
