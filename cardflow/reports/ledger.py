"""Control totals, listings and audits of the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cardflow.functions.money import null_to_zero, total
from cardflow.functions.predicates import DECLINED, has, is_accepted, is_declined
from cardflow.operators.keyed import lookup_join
from cardflow.operators.settlement import approve_pending
from cardflow.operators.timelines import SlicedWindow, previous_row
from cardflow.schemas import MONEY_TOTAL


def compute_control_totals(ledger: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling settlement with the consumer's output."""
    return ledger.agg(
        F.count("*").alias("processed"),
        count_if(is_accepted()).alias("accepted"),
        count_if(is_declined()).alias("declined"),
        count_if(~is_accepted() & ~is_declined()).alias("other"),
        count_distinct("transaction_id").alias("distinct_transactions"),
        count_distinct("card_id").alias("distinct_cards"),
        total("amount", is_accepted()).alias("accepted_amount"),
    )


def verdict_count_exprs() -> list[Column]:
    """Return aggregate expressions that count `approved` and `declined` ledger rows."""
    approved = count_if(is_accepted())
    declined = count_if(is_declined())
    return [approved.alias("approved"), declined.alias("declined")]


def with_verdict_counts(cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each card's `approved` and `declined` counts from `verdict_count_exprs`."""
    counts = ledger.groupBy("card_id").agg(*verdict_count_exprs())
    return cards.join(counts, "card_id", "left").fillna(0, ["approved", "declined"])


def get_approved_transactions(
    ledger: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return settled rows that match a card and customer, with card number and customer name."""
    cardholders = cards.join(customers, "customer_id").select(
        "card_id", "name", "card_number"
    )
    enriched = lookup_join(
        approve_pending(ledger.where(is_accepted())), cardholders, "card_id", "inner"
    )
    return enriched.select(
        "seq", "name", "card_number", "transaction_id", "amount", "status"
    )


def take_lowest_ids(report: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` rows with the lowest transaction ids, as a deterministic spot check."""
    return report.orderBy(asc_nulls_last("transaction_id"), "seq").limit(count)


def find_balance_breaks(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Return rows whose balance differs from the previous balance plus the accepted amount.

    These breaks indicate missing rows or concurrent writers. A card's first row is checked
    against its stored balance.
    """
    card_window = SlicedWindow.of(ledger, ["card_id"], ["seq"])
    ledger_with_balance = card_window.attach(
        ledger, cards.select("card_id", "current_balance")
    )
    previous_balance = null_to_zero(
        coalesce("previous.pending_balance", "current_balance")
    )
    expected = (
        previous_balance + null_to_zero(when(is_accepted(), col("amount")))
    ).cast(MONEY_TOTAL)
    return (
        card_window.scan(
            ledger_with_balance, previous=previous_row("seq", "pending_balance")
        )
        .select(
            "seq",
            "card_id",
            col("previous.seq").alias("previous_seq"),
            expected.alias("expected_balance"),
            "pending_balance",
            (col("pending_balance") - expected).cast(MONEY_TOTAL).alias("difference"),
        )
        .where(col("difference") != 0)
    )


def find_duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Return transactions accepted more than once on a card, with the excess amount posted.

    Authorization does not deduplicate resent transactions, so support has to reverse the excess.
    """
    excess_amount = (total("amount") - min_by("amount", "seq")).cast(MONEY_TOTAL)
    return (
        ledger.where(is_accepted() & has("transaction_id"))
        .groupBy("card_id", "transaction_id")
        .agg(F.count("*").alias("postings"), excess_amount.alias("excess_amount"))
        .where(col("postings") > 1)
    )


def sample_for_audit(
    ledger: DataFrame, seed: int = 0, declined_weight: int = 10, other_weight: int = 100
) -> DataFrame:
    """Return a stratified sample for manual review, selecting rows with probability 1 / `weight`.

    Sampling is based on a hash of the seed and each row's `seq`, so the result is independent of
    partitioning and row order. `sampleBy` does not guarantee that.
    """
    weight = when(is_declined(), declined_weight).otherwise(other_weight)
    uniform = shiftrightunsigned(xxhash64(lit(seed).cast("long"), "seq"), 11) / 2**53
    return ledger.where(uniform * weight < 1).select(
        "seq",
        "transaction_id",
        "card_id",
        "amount",
        "status",
        when(is_declined(), DECLINED).otherwise("other").alias("stratum"),
        weight.alias("weight"),
    )
