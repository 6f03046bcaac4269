"""Card velocity features and impossible-travel detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from cardflow.functions.barriers import optimization_barrier
from cardflow.functions.places import extract_region
from cardflow.functions.predicates import has, is_purchase
from cardflow.functions.times import seconds_between, interval_literal
from cardflow.operators.timelines import (
    SlicedWindow,
    max_before,
    min_before,
    previous_row,
    sum_before,
)
from cardflow.schemas import MONEY_TOTAL

FEATURE_COLUMNS = [
    "count_1h",
    "count_24h",
    "amount_24h",
    "seconds_since_previous",
    "new_merchant",
]
_EVENTS_PER_ROW = 4


def with_velocity_features(transactions: DataFrame) -> DataFrame:
    """Add the `FEATURE_COLUMNS`, computed from the card's rows with strictly earlier timestamps.

    A sliding window frame is re-aggregated for every row, which is quadratic on a hot card. This
    uses a sweep line instead: each row is added to the running totals at its timestamp and removed
    from the hourly and daily totals 1 and 24 hours later. One sorted pass reads the totals before
    applying any updates with the same timestamp.
    """
    rows = transactions.where(has("card_id", "timestamp", "amount"))
    events = _explode_to_events(rows.select("card_id", "seq", "timestamp", "amount"))
    by_card = SlicedWindow.of(events, ["card_id"], ["at", "is_change", "seq"])
    return by_card.sized_for(rows, copies=_EVENTS_PER_ROW).apart(rows, _with_features)


def _explode_to_events(rows: DataFrame) -> DataFrame:
    """Explode each row into four events: one reads the running totals and three update them."""
    timestamp = col("timestamp")
    amount = col("amount")

    def build_event(
        event_time: Column, hour_delta: int, day_delta: int, row: Column | None = None
    ) -> Column:
        return struct(
            event_time.alias("at"),
            lit(row is None).alias("is_change"),
            lit(hour_delta).alias("hour"),
            lit(day_delta).alias("day"),
            lit(row).alias("row"),
        )

    events = array(
        build_event(timestamp, 0, 0, struct(*rows.columns)),
        build_event(timestamp, +1, +1),
        build_event(timestamp + interval_literal(hours=1), -1, 0),
        build_event(timestamp + interval_literal(hours=24), 0, -1),
    )
    return rows.select("card_id", "seq", amount, inline(events))


def _with_features(rows: DataFrame, by_card: SlicedWindow) -> DataFrame:
    timestamp = col("timestamp")
    day_delta = col("day")
    amount = col("amount")
    by_merchant = by_card.refined(
        rows, ["card_id", "merchant_name"], ["timestamp", "seq"]
    )
    if not by_card.has_busy_keys:
        # Repartition up front so both scans share one shuffle and rows are exploded after it.
        rows = by_card.spread(rows)

    seen_before = coalesce(col("first_visit") < timestamp, lit(False))
    visits = by_merchant.scan(rows, first_visit=min_before(timestamp))
    visits = visits.withColumn("new_merchant", when(has("merchant_name"), ~seen_before))
    running_totals = by_card.scan(
        _explode_to_events(visits.drop("first_visit")),
        count_1h=sum_before(col("hour")),
        count_24h=sum_before(day_delta),
        amount_24h=sum_before(when(day_delta > 0, amount).when(day_delta < 0, -amount)),
        previous_time=max_before(when(day_delta > 0, col("at"))),
    )
    return (
        running_totals.where(~col("is_change"))
        .select("row.*", "count_1h", "count_24h", "amount_24h", "previous_time")
        .withColumn("amount_24h", col("amount_24h").cast(MONEY_TOTAL))
        .withColumn(
            "seconds_since_previous", seconds_between(col("previous_time"), timestamp)
        )
        .select(*rows.columns, *FEATURE_COLUMNS)
    )


def find_rapid_region_changes(
    transactions: DataFrame, within_seconds: int = 3600
) -> DataFrame:
    """Return purchases within `within_seconds` of the card's previous one, in a different region.

    Purchases without a region, such as online ones, are skipped.
    """
    purchases = transactions.where(is_purchase() & has("card_id", "timestamp"))
    window = SlicedWindow.of(purchases, ["card_id"], ["timestamp", "seq"])
    purchases_with_region = purchases.withColumn(
        "region", optimization_barrier(extract_region("location"))
    )
    previous = col("previous")
    timestamp = col("timestamp")
    return (
        window.scan(
            purchases_with_region.where(has("region")),
            previous=previous_row("seq", "region", "timestamp"),
        )
        .where(col("region") != previous.region)
        .where(
            timestamp - previous.timestamp <= interval_literal(seconds=within_seconds)
        )
        .select(
            "seq",
            "card_id",
            "region",
            previous.seq.alias("previous_seq"),
            previous.region.alias("previous_region"),
            seconds_between(previous.timestamp, timestamp).alias("gap_seconds"),
        )
    )
