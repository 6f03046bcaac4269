"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cardflow.schemas import MONEY, MONEY_TOTAL


def null_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(Decimal(0)))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the signed amounts of the rows matching `condition`, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return null_to_zero(
        F.sum(amount if condition is None else when(condition, amount))
    ).cast(MONEY_TOTAL)


def sum_charges_and_credits(amount: Column) -> list[Column]:
    """Return aggregates that sum positive amounts as `charges` and negative amounts as `credits`."""
    return [
        total(amount, amount > 0).alias("charges"),
        total(amount, amount < 0).alias("credits"),
    ]


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * lit(Decimal("0.01"))).cast(MONEY)
