"""Entry points that run each streaming job to completion on a dataset and return its output table.

Jobs that depend on arrival order have their input replayed in several deliveries. The others
stream the table's files directly. Tables and checkpoints are written to the shared scratch space.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators.changes import with_version_columns
from cardflow.plans.serve import get_latest_results, serve
from cardflow.schemas import CUSTOMERS, ID, TIME
from cardflow.sources.dataset import Dataset
from cardflow.sources.folder_store import FolderStore
from cardflow.sources.replay import StreamReplay
from cardflow.streaming import (
    alerts,
    authorization,
    changes,
    matching,
    monitors,
    sessions,
)
from cardflow.streaming.sink import Sink

_VERDICT_COLUMNS = ["status", "decline_reason", "pending_balance"]
_OUTPUT_COLUMNS = ["seq", "transaction_id", "card_id", "amount", *_VERDICT_COLUMNS]
_SERVED_LIMITS_TABLE = "served_limits"


def _replay_as_stream(
    df: DataFrame,
    sink: Sink,
    start_query: Callable[[DataFrame, Sink], StreamingQuery],
    before_delivery: Callable[[DataFrame], None] | None = None,
    deliveries: int = 2,
) -> None:
    """Replay `df` in `seq` order through a single running query."""
    replay = StreamReplay(df, deliveries)
    query = start_query(replay.stream, replace(sink, every="0 seconds"))
    try:
        while replay.waiting:
            if before_delivery:
                before_delivery(replay.upcoming())
            replay.feed(query)
    finally:
        query.stop()


def stream_authorize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger that the consumer builds from the raw message topic."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    _replay_as_stream(
        data.transaction_messages,
        sink,
        lambda stream, query_sink: authorization.start_consumer(
            stream, data, query_sink
        ),
    )
    return sink.store.read(authorization.LEDGER_TABLE).select(*_OUTPUT_COLUMNS)


def stream_authorize_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of a query that restarts from its checkpoint for each delivery."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    replay = StreamReplay(data.card_transactions)
    while replay.waiting:
        replay.release()
        authorization.start_authorization(replay.stream, data, sink).awaitTermination()
    return sink.store.read(authorization.LEDGER_TABLE).select(*_OUTPUT_COLUMNS)


def stream_live_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card table after streaming authorization has updated its balances in place."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    cards = data.cards.withColumn("last_seq", lit(None).cast(ID))
    sink.store.refresh(cards=cards, customers=data.customers)
    _replay_as_stream(
        data.card_transactions,
        sink,
        lambda stream, query_sink: authorization.start_authorization(
            stream, query_sink.store, query_sink, live=True
        ),
    )
    return sink.store.read("cards").select(
        "card_id", "credit_limit", "current_balance", "last_seq"
    )


def stream_authorize_during_serving(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the ledger, with each message's applied limit, when results are served mid-stream.

    The consumer runs without a restart, and card results are written to its master store as they
    become due. Each message is checked against the latest limit with `updated_at` at or before its
    `received_at`, so the output is independent of the number of deliveries. Balances accumulate
    from the opening balances.
    """
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    masters = FolderStore.scratch(spark).refresh(
        cards=data.cards, customers=data.customers
    )
    results_df = data.card_updates.select(
        "seq", "card_id", "credit_limit", "updated_at"
    )

    def serve_due_results(delivery_df: DataFrame) -> None:
        cutoff = delivery_df.agg(F.max("received_at").cast("string")).first()[0]
        due_df = results_df.where(
            col("updated_at") <= lit(cutoff).cast("timestamp_ntz")
        )
        served_df = masters.read_or_empty(_SERVED_LIMITS_TABLE, like=results_df)
        with masters.transaction() as txn:
            txn.append(_SERVED_LIMITS_TABLE, due_df.subtract(served_df))

    def start_query(stream: DataFrame, query_sink: Sink) -> StreamingQuery:
        return authorization.start_consumer(
            stream, masters, query_sink, dated_limits=_SERVED_LIMITS_TABLE
        )

    _replay_as_stream(
        data.transaction_messages, sink, start_query, serve_due_results, deliveries
    )
    return sink.store.read(authorization.LEDGER_TABLE).select(
        *_OUTPUT_COLUMNS, "credit_limit"
    )


def stream_resume_on_served_balances(
    spark: SparkSession, data_dir: str, stop_at: str = "2025-03-25"
) -> DataFrame:
    """Return the ledger of a live consumer that is stopped, then resumed after results are served.

    The consumer stops before the first message received at or after `stop_at`. Served cards resume
    from their served limit and balance, and all other cards from their state after the first run.
    """
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    store = sink.store.refresh(cards=data.cards, customers=data.customers)
    after_stop_df = data.transaction_messages.where(
        col("received_at") >= lit(stop_at).cast(TIME)
    )
    resume_seq = after_stop_df.agg(F.min("seq")).first()[0]
    run_number = when(col("seq") >= lit(resume_seq), 2).otherwise(1)
    replay = StreamReplay(data.transaction_messages, delivery=run_number)

    def run_consumer(current_run: int) -> None:
        while replay.waiting and replay.waiting[0] <= current_run:
            replay.release()
        authorization.start_consumer(
            replay.stream, store, sink, live=True
        ).awaitTermination()

    run_consumer(1)
    serve(store, cards=get_latest_results(data.card_updates, "cards"))
    run_consumer(2)
    input_columns = ["transaction_id", "card_id", "amount", "credit_limit"]
    ledger = store.read(authorization.LEDGER_TABLE)
    return ledger.select(
        "seq", run_number.alias("run_number"), *input_columns, *_VERDICT_COLUMNS
    )


def stream_hourly_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's row count, charges and credits per clock hour."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    monitors.start_merchant_totals(
        data.stream("card_transactions"), sink
    ).awaitTermination()
    return sink.store.read(monitors.MERCHANT_TOTALS_TABLE)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which a card had at least five transactions."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    monitors.start_velocity_alerts(
        data.stream("card_transactions"), sink
    ).awaitTermination()
    return sink.store.read(monitors.VELOCITY_ALERTS_TABLE)


def stream_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed counts and the decline rate per clock hour and card type."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    monitors.start_decline_rates(
        data.stream("stream_ledger"), data, sink
    ).awaitTermination()
    return sink.store.read(monitors.DECLINE_RATES_TABLE)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's spending sessions, using a 30-minute inactivity gap."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    sessions.start_sessions(data.stream("card_transactions"), sink).awaitTermination()
    return sessions.read_sessions(sink.store)


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions, keeping the first valid message for each."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    _replay_as_stream(data.transaction_messages, sink, matching.start_deduplication)
    arrivals_df = sink.store.read(matching.FIRST_ARRIVALS_TABLE)
    return arrivals_df.select(
        "transaction_id", "seq", "received_at", "card_id", "amount"
    )


def stream_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds and cancellations matched to purchases from the preceding 30 days."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    matching.start_refund_pairing(
        data.stream("card_transactions"), sink
    ).awaitTermination()
    return sink.store.read(matching.REFUND_PAIRS_TABLE)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions over ten minutes behind the latest event time seen for their card."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    events_df = data.card_transactions.select("seq", "card_id", "timestamp")
    _replay_as_stream(events_df, sink, alerts.start_late_arrivals)
    return sink.store.read(alerts.LATE_ARRIVALS_TABLE)


def stream_utilization_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows at which a customer's utilization crossed 70 percent, up or down."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    _replay_as_stream(
        data.stream_ledger.select("seq", "card_id", "amount", "status"),
        sink,
        lambda stream, query_sink: alerts.start_usage_alerts(stream, data, query_sink),
    )
    return sink.store.read(alerts.USAGE_ALERTS_TABLE)


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table after merging the change stream into it."""
    data = Dataset(spark, data_dir)
    sink = Sink.scratch(spark)
    sink.store.refresh(customers=with_version_columns(data.customers))
    changes.start_merge(
        data.stream("customer_updates"), "customers", sink
    ).awaitTermination()
    return sink.store.read("customers").select(*CUSTOMERS.names, "updated_at")
