"""Anomaly detection for individual charges and credits."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    datediff,
    lag,
    lit,
    make_date,
    struct,
    when,
)

from cardflow.functions.predicates import (
    has,
    has_merchant,
    is_credit,
    is_paid_purchase,
    is_purchase,
)
from cardflow.functions.times import truncate_to_day, seconds_between, interval_literal
from cardflow.operators.keyed import first_per_key, lookup_join
from cardflow.operators.timelines import (
    SLICE_COLUMN,
    SlicedWindow,
    previous_row,
    sum_before,
    sum_overall,
)
from cardflow.schemas import MONEY_TOTAL
from cardflow.sources.scratch import materialize

_CHARGE_KEY = ["card_id", "merchant_name", "amount"]


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Return purchases that repeat a card, merchant and amount within `within_seconds`.

    Rows are first deduplicated by transaction id, so redelivered transactions are not reported.
    """
    columns = ["transaction_id", "seq", "timestamp", "transaction_type", *_CHARGE_KEY]
    keyed_df = transactions.where(has("transaction_id")).select(*columns)
    is_eligible = is_paid_purchase() & has("timestamp", *_CHARGE_KEY)
    order_by = ["timestamp", "transaction_id"]
    window = SlicedWindow.of(keyed_df.where(is_eligible), _CHARGE_KEY, order_by)
    purchases = first_per_key(keyed_df, ["transaction_id"], ["seq"]).where(is_eligible)
    previous = col("previous")
    timestamp = col("timestamp")
    return (
        window.scan(purchases, previous=previous_row("transaction_id", "timestamp"))
        .where(
            timestamp - previous.timestamp <= interval_literal(seconds=within_seconds)
        )
        .select(
            "transaction_id",
            previous.transaction_id.alias("previous_transaction_id"),
            *_CHARGE_KEY,
            seconds_between(previous.timestamp, timestamp).alias("gap_seconds"),
        )
    )


def find_recurring_charges(
    transactions: DataFrame,
    min_charge_days: int = 3,
    gap_days: tuple[int, int] = (25, 35),
) -> DataFrame:
    """Return subscriptions: the same charge on at least `min_charge_days` dates, `gap_days` apart.

    Rows are first deduplicated by date, which bounds each window partition to one row per day.
    """
    gap = datediff(
        "day", lag("day").over(Window.partitionBy(*_CHARGE_KEY).orderBy("day"))
    )
    return (
        transactions.where(
            is_paid_purchase() & has("card_id", "timestamp") & has_merchant()
        )
        .select(*_CHARGE_KEY, truncate_to_day("timestamp").alias("day"))
        .distinct()
        .withColumn("on_schedule", gap.between(*gap_days))
        .groupBy(*_CHARGE_KEY)
        .agg(
            count("*").alias("charge_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            bool_and("on_schedule").alias("on_schedule"),
        )
        .where(col("on_schedule") & (col("charge_days") >= min_charge_days))
        .drop("on_schedule")
    )


def find_amount_outliers(
    transactions: DataFrame, mad_threshold: int = 10, min_purchases: int = 10
) -> DataFrame:
    """Return purchases more than `mad_threshold` MADs above their card's median amount.

    MAD is the median absolute deviation. Medians are exact. Cards with fewer than `min_purchases`
    purchases, or with a MAD of zero, are skipped.
    """
    purchases = transactions.where(is_paid_purchase() & has("card_id"))
    purchases = purchases.select("seq", "card_id", "amount")
    by_amount = SlicedWindow.of(purchases, ["card_id"], ["amount", "seq"])
    deviation = col("amount") - col("median_amount")
    mad = col("median_deviation")
    df = _with_median(purchases, by_amount, "median_amount").where(
        col("size") >= min_purchases
    )
    df = df.withColumn("deviation", F.abs(deviation))
    if by_amount.has_busy_keys:
        df = materialize(df, "deviations")
    by_deviation = by_amount.refined(df, ["card_id"], ["deviation", "seq"])
    return (
        _with_median(df, by_deviation, "median_deviation")
        .where((mad > 0) & (deviation > mad * mad_threshold))
        .select(
            *purchases.columns,
            col("median_amount").cast("double"),
            mad.cast("double"),
            (deviation.cast("double") / mad.cast("double")).alias("deviations"),
        )
    )


def _with_median(df: DataFrame, window: SlicedWindow, output_column: str) -> DataFrame:
    """Add each key's row count as `size` and the median of the window's first sort column."""
    one = lit(1)
    ranked = window.scan(
        window.sliced(df), below=sum_before(one), size=sum_overall(one)
    )
    # For an odd row count the middle row has weight 2; for an even count both have weight 1.
    weight = 2 - F.abs(2 * col("below") + 1 - col("size"))
    weighted_value = when(weight > 0, col(window.order[0]) * weight.cast("byte"))
    summed = window.scan(ranked, twice=sum_overall(weighted_value))
    median = (col("twice") * lit(Decimal("0.5"))).cast("decimal(22,4)")
    return summed.withColumn(output_column, median).drop("below", "twice", SLICE_COLUMN)


def match_credits_to_purchases(transactions: DataFrame) -> DataFrame:
    """Reconcile each refund and cancellation against the purchase it references.

    `refunded_total` is the cumulative amount refunded on that purchase, including the current row.
    """
    join_key = "related_transaction_id"
    credits = transactions.where(is_credit() & has("amount"))
    credits = credits.select("seq", join_key, "card_id", "amount")
    candidates = (
        transactions.where(has("transaction_id"))
        .withColumns({join_key: col("transaction_id"), "sale": is_purchase()})
        .select(*credits.columns, "sale")
    )
    originals = first_per_key(candidates, [join_key], ["seq"])
    originals = originals.select(
        join_key, struct("card_id", "amount", "sale").alias("original")
    )

    window = SlicedWindow.of(credits, [join_key], ["seq"])
    joined_df = window.scan(
        window.attach(credits, originals), before=sum_before(col("amount"))
    )
    original = col("original")
    refunded_total = when(has(join_key), -(col("before") + col("amount"))).cast(
        MONEY_TOTAL
    )
    outcome = (
        when(~has(join_key), "no_reference")
        .when(original.isNull(), "unknown_original")
        .when(_is_not_true(original.card_id == col("card_id")), "other_card")
        .when(_is_not_true(original.sale) | original.amount.isNull(), "not_purchase")
        .when(refunded_total > original.amount, "over_refunded")
        .otherwise("matched")
    )
    return joined_df.select(
        "seq",
        join_key,
        "amount",
        original.amount.alias("original_amount"),
        refunded_total.alias("refunded_total"),
        outcome.alias("outcome"),
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def find_use_outside_validity(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the transactions dated before their card's issue date or after its expiry month.

    The expiry check is skipped unless the value is exactly `MM/yy`, and the issue date check is
    skipped if that date is null.
    """
    expiry = col("expiration_date")
    year = expiry.substr(4, 2).cast("int") + 2000
    month = expiry.substr(1, 2).cast("int")
    is_well_formed = expiry.rlike(r"^(0[1-9]|1[0-2])/[0-9]{2}\z")
    last_day = when(is_well_formed, F.last_day(make_date(year, month, lit(1))))
    validity_periods = cards.select("card_id", "issue_date", last_day.alias("last_day"))

    days_before_issue = datediff("issue_date", truncate_to_day("timestamp"))
    days_after_expiry = datediff(truncate_to_day("timestamp"), "last_day")
    return (
        lookup_join(transactions, validity_periods, "card_id", "inner")
        .where((days_before_issue > 0) | (days_after_expiry > 0))
        .select(
            "seq",
            "transaction_id",
            "card_id",
            when(days_before_issue > 0, "before_issue")
            .otherwise("after_expiry")
            .alias("finding"),
            when(days_before_issue > 0, days_before_issue)
            .otherwise(days_after_expiry)
            .alias("days_outside"),
        )
    )
