"""Windowed streaming aggregates, incrementally upserted into tables.

Hot keys are partially aggregated before the shuffle. Late rows are always counted, so there is no
watermark and state grows with the number of windows. `Sink` keeps that state off-heap in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.money import sum_charges_and_credits, total
from cardflow.functions.places import or_unknown
from cardflow.functions.predicates import has, has_merchant, is_declined
from cardflow.operators.keyed import lookup_join
from cardflow.sources.store import TableSource, Transaction
from cardflow.streaming.sink import Sink

MERCHANT_TOTALS_TABLE = "hourly_merchant_totals"
VELOCITY_ALERTS_TABLE = "velocity_alerts"
DECLINE_RATES_TABLE = "decline_rates"


def start_merchant_totals(transactions: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain hourly counts, charges and credits per merchant. Late rows update their window."""
    totals_df = (
        transactions.where(has("timestamp", "amount") & has_merchant())
        .groupBy(
            "merchant_name", window("timestamp", "1 hour")["start"].alias("hour_start")
        )
        .agg(count("*").alias("row_count"), *sum_charges_and_credits(col("amount")))
    )
    return sink.keep_current(
        totals_df, MERCHANT_TOTALS_TABLE, ["merchant_name", "hour_start"]
    )


def start_velocity_alerts(
    transactions: DataFrame,
    sink: Sink,
    at_least: int = 5,
    within: str = "10 minutes",
    checked_every: str = "5 minutes",
) -> StreamingQuery:
    """Emit an alert as soon as a card reaches `at_least` transactions in one sliding window."""
    window_start = window("timestamp", within, checked_every)["start"].alias(
        "window_start"
    )
    alerts_df = (
        transactions.where(has("card_id", "timestamp", "amount"))
        .groupBy("card_id", window_start)
        .agg(count("*").alias("row_count"), total("amount").alias("total_amount"))
        .where(col("row_count") >= at_least)
    )
    return sink.keep_current(
        alerts_df, VELOCITY_ALERTS_TABLE, ["card_id", "window_start"]
    )


def start_decline_rates(
    ledger: DataFrame, masters: TableSource, sink: Sink
) -> StreamingQuery:
    """Maintain the authorization count and decline rate per hour and card type.

    Each batch's counts are added to the stored ones. A streaming aggregation would disable
    adaptive query execution, which the join with the cards table needs to handle skewed cards.
    """
    key_columns = ["hour_start", "card_type"]

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        cards_df = masters.read_named_in("cards", batch, "card_id")
        counts_df = (
            lookup_join(batch, cards_df.select("card_id", "card_type_id"), "card_id")
            .groupBy(
                window("timestamp", "1 hour")["start"].alias("hour_start"),
                or_unknown(col("card_type_id")).alias("card_type"),
            )
            .agg(
                count("*").alias("processed"), count_if(is_declined()).alias("declined")
            )
        )
        stored_df = txn.store.read_or_empty(DECLINE_RATES_TABLE, like=counts_df)
        previous_df = stored_df.select(
            *key_columns, struct("processed", "declined").alias("before")
        )
        running_totals = {
            name: col(name) + coalesce(col("before")[name], lit(0))
            for name in ("processed", "declined")
        }
        updated_df = (
            counts_df.join(previous_df, key_columns, "left")
            .withColumns(running_totals)
            .drop("before")
        )
        decline_rate = col("declined") / col("processed")
        txn.upsert(
            DECLINE_RATES_TABLE,
            updated_df.withColumn("decline_rate", decline_rate),
            key_columns,
        )

    decisions_df = ledger.where(has("timestamp")).select(
        "card_id", "timestamp", "status"
    )
    return sink.start(decisions_df, process_batch)
