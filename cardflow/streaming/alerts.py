"""Alerts that depend on row arrival order.

Within a micro-batch, rows are scanned in `seq` order, with hot keys split across tasks. The state
between batches is a single value per key, stored in a table alongside the alerts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.credit import is_utilization_above
from cardflow.functions.money import null_to_zero, total
from cardflow.functions.predicates import has, is_accepted
from cardflow.functions.times import seconds_between, interval_literal
from cardflow.operators.keyed import lookup_join, filter_by_keys
from cardflow.operators.settlement import aggregate_customer_totals
from cardflow.operators.timelines import SlicedWindow, max_before, sum_before
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import MONEY_TOTAL
from cardflow.session import run_concurrently
from cardflow.sources.scratch import materialize
from cardflow.sources.store import TableSource, Transaction
from cardflow.streaming.sink import Sink

LATE_ARRIVALS_TABLE = "late_arrivals"
USAGE_ALERTS_TABLE = "usage_alerts"
_LATEST_TIMES_TABLE = "newest_card_times"
_STREAMED_AMOUNTS_TABLE = "streamed_customer_amounts"


def start_late_arrivals(
    transactions: DataFrame, sink: Sink, tolerance_seconds: int = 600
) -> StreamingQuery:
    """Append late-arriving transactions to `late_arrivals`.

    A row is late if its event time is more than `tolerance_seconds` behind the latest one seen for
    its card. Authorization follows arrival order, so these rows were authorized out of event-time
    order.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        event_time = col("timestamp")
        latest_time = col("newest_seen")
        stored_time = col("carried")
        latest_df = batch.groupBy("card_id").agg(F.max(event_time).alias("newest_seen"))
        state_df = txn.store.read_or_empty(_LATEST_TIMES_TABLE, like=latest_df)
        state_df = filter_by_keys(state_df, batch, "card_id").withColumnRenamed(
            "newest_seen", "carried"
        )
        window = SlicedWindow.of(batch, ["card_id"], ["seq"])
        late_df = (
            window.scan(window.attach(batch, state_df), in_batch=max_before(event_time))
            .withColumn("newest_seen", greatest("in_batch", stored_time))
            .where(
                latest_time - event_time > interval_literal(seconds=tolerance_seconds)
            )
            .withColumn("late_seconds", seconds_between(event_time, latest_time))
            .select(*batch.columns, "newest_seen", "late_seconds")
        )
        updates_df = latest_df.join(state_df, "card_id", "left")
        updates_df = updates_df.where(
            stored_time.isNull() | (latest_time > stored_time)
        ).drop("carried")
        run_concurrently(
            batch.sparkSession,
            lambda: txn.append(LATE_ARRIVALS_TABLE, late_df),
            lambda: txn.upsert(_LATEST_TIMES_TABLE, updates_df, ["card_id"]),
        )

    valid_df = transactions.where(has("card_id", "timestamp"))
    return sink.start(valid_df.select("seq", "card_id", "timestamp"), process_batch)


def start_usage_alerts(
    ledger: DataFrame, masters: TableSource, sink: Sink, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Append to `usage_alerts` when a customer crosses the high-utilization threshold up or down.

    Utilization is computed across all of the customer's cards, starting from their stored balances.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        cards_df = masters.read_named_in("cards", batch, "card_id")
        owners_df = cards_df.where(has("customer_id")).select("card_id", "customer_id")
        enriched_df = materialize(
            lookup_join(batch, owners_df, "card_id", "inner").drop("card_id"),
            "owned-rows",
        )
        batch_totals_df = enriched_df.groupBy("customer_id").agg(
            total("amount").alias("streamed")
        )
        state_df = txn.store.read_or_empty(
            _STREAMED_AMOUNTS_TABLE, like=batch_totals_df
        )
        state_df = filter_by_keys(
            state_df, enriched_df, "customer_id"
        ).withColumnRenamed("streamed", "carried")
        accounts_df = aggregate_customer_totals(
            masters.read_named_in("cards", enriched_df, "customer_id")
        )
        accounts_df = accounts_df.join(state_df, "customer_id", "left")
        running_total = (
            (col("streamed") + null_to_zero("carried"))
            .cast(MONEY_TOTAL)
            .alias("streamed")
        )
        updates_df = batch_totals_df.join(state_df, "customer_id", "left").select(
            "customer_id", running_total
        )
        run_concurrently(
            batch.sparkSession,
            lambda: txn.append(
                USAGE_ALERTS_TABLE,
                _find_threshold_crossings(enriched_df, accounts_df, policy),
            ),
            lambda: txn.upsert(_STREAMED_AMOUNTS_TABLE, updates_df, ["customer_id"]),
        )

    return sink.start(
        ledger.where(is_accepted()).select("seq", "card_id", "amount"), process_batch
    )


def _find_threshold_crossings(
    df: DataFrame, accounts_df: DataFrame, policy: Policy
) -> DataFrame:
    window = SlicedWindow.of(df, ["customer_id"], ["seq"])
    scanned_df = window.scan(
        window.attach(df, accounts_df), in_batch=sum_before(col("amount"))
    )
    balance_before = (
        col("total_balance") + null_to_zero("carried") + col("in_batch")
    ).cast(MONEY_TOTAL)
    balance_after = (balance_before + col("amount")).cast(MONEY_TOTAL)
    was_high, is_high = (
        is_utilization_above(balance, col("total_limit"), policy.high_usage_pct)
        for balance in (balance_before, balance_after)
    )
    return scanned_df.where(was_high != is_high).select(
        "seq",
        "customer_id",
        when(is_high, "up").otherwise("down").alias("direction"),
        balance_after.alias("total_balance"),
        "total_limit",
    )
