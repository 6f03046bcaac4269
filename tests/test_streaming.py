"""Tests that streaming jobs match batch results across micro-batches, restarts and failures."""

from collections import defaultdict
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from cardflow import catalog
from cardflow.operators.changes import with_version_columns
from cardflow.operators.messages import decode, get_valid_transactions
from cardflow.operators.timelines import SLICE_ROWS_SETTING
from cardflow.plans.serve import serve
from cardflow.schemas import CARD_TRANSACTIONS, CARDS, CUSTOMERS, MESSAGES
from cardflow.sources.dataset import Dataset
from cardflow.sources.folder_store import FolderStore
from cardflow.sources.replay import StreamReplay
from cardflow.sources.scratch import ScratchFolder
from cardflow.streaming import (
    alerts,
    authorization,
    changes,
    matching,
    monitors,
    sessions,
)
from cardflow.streaming.queries import stream_authorize_during_serving
from cardflow.streaming.sink import Sink
from tests import plain_model
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    records,
    settings,
    table,
    to_sorted_tuples,
)


def ignore_master_data(start_query):
    return lambda stream, _, sink: start_query(stream, sink)


def live_authorization(stream, _, sink):
    return authorization.start_authorization(stream, sink.store, sink, live=True)


def customer_merge(stream, _, sink):
    return changes.start_merge(stream, "customers", sink)


# Query name -> (source table, function that starts the query, output table)
JOBS = {
    "stream_authorize_messages": (
        "transaction_messages",
        authorization.start_consumer,
        authorization.LEDGER_TABLE,
    ),
    "stream_authorize_restart": (
        "card_transactions",
        authorization.start_authorization,
        authorization.LEDGER_TABLE,
    ),
    "stream_live_balances": ("card_transactions", live_authorization, "cards"),
    "stream_hourly_merchant_totals": (
        "card_transactions",
        ignore_master_data(monitors.start_merchant_totals),
        monitors.MERCHANT_TOTALS_TABLE,
    ),
    "stream_velocity_alerts": (
        "card_transactions",
        ignore_master_data(monitors.start_velocity_alerts),
        monitors.VELOCITY_ALERTS_TABLE,
    ),
    "stream_decline_rates": (
        "stream_ledger",
        monitors.start_decline_rates,
        monitors.DECLINE_RATES_TABLE,
    ),
    "stream_card_sessions": (
        "card_transactions",
        ignore_master_data(sessions.start_sessions),
        sessions.SESSIONS_TABLE,
    ),
    "stream_deduplicate_messages": (
        "transaction_messages",
        ignore_master_data(matching.start_deduplication),
        matching.FIRST_ARRIVALS_TABLE,
    ),
    "stream_refund_match": (
        "card_transactions",
        ignore_master_data(matching.start_refund_pairing),
        matching.REFUND_PAIRS_TABLE,
    ),
    "stream_late_arrivals": (
        "card_transactions",
        ignore_master_data(alerts.start_late_arrivals),
        alerts.LATE_ARRIVALS_TABLE,
    ),
    "stream_utilization_alerts": (
        "stream_ledger",
        alerts.start_usage_alerts,
        alerts.USAGE_ALERTS_TABLE,
    ),
    "stream_upsert_customers": ("customer_updates", customer_merge, "customers"),
}


class FlakyStore(FolderStore):
    """Store that raises just before or after a commit, based on the next entry in `failures`."""

    failures: list[str] = []

    def _try_commit(self, changes) -> bool:
        failure_point = self.failures.pop(0) if self.failures else None
        committed = failure_point != "before" and super()._try_commit(changes)
        if failure_point:
            raise OSError(f"lost {failure_point} the commit")
        return committed


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_despite_commit_failures(
    spark, awkward_dir, side_by_side, name
):
    side_by_side(partial(run_with_failures, spark, awkward_dir))


def run_with_failures(spark, awkward_dir: str, name: str) -> None:
    folder = ScratchFolder(spark, "unreliable").path
    source_table, start_query, output_table = JOBS[name]
    dataset = Dataset(spark, awkward_dir)
    store = FlakyStore(spark, f"{folder}/store")
    cards = dataset.cards.withColumn("last_seq", lit(None).cast("long"))
    store.refresh(cards=cards, customers=with_version_columns(dataset.customers))
    sink = Sink(store, f"{folder}/checkpoint")
    replay = StreamReplay(dataset.read(source_table), at_least=3)

    for failures in ([], ["before", "after"], []):
        replay.release()
        store.failures = list(failures)
        for failure_point in failures:
            with pytest.raises(StreamingQueryException, match=f"lost {failure_point}"):
                start_query(replay.stream, dataset, sink).awaitTermination()
        start_query(replay.stream, dataset, sink).awaitTermination()

    sql = catalog.get_expected_sql(name)
    actual_df = (
        sessions.read_sessions(store)
        if output_table == sessions.SESSIONS_TABLE
        else store.read(output_table)
    )
    assert_matches_sql(
        actual_df.select(*connect_duckdb(awkward_dir).sql(sql).columns),
        sql,
        awkward_dir,
    )


class MessageSource:
    """File stream source of synthetic messages for card 1, each given as `(seq, amount)`."""

    def __init__(self, spark, folder):
        self.spark, self.path = spark, str(folder)
        folder.mkdir()
        self.stream = spark.readStream.schema(MESSAGES).parquet(self.path)

    def deliver(self, *messages):
        payload_template = '{"transaction_id": "%s", "card_id": "1", "amount": "%s"}'
        rows = [(message[0], payload_template % message) for message in messages]
        batch_df = table(self.spark, MESSAGES, "seq payload", *rows)
        batch_df.coalesce(1).write.mode("append").parquet(self.path)


def build_single_card_tables(spark, limit):
    cards = table(spark, CARDS, "card_id credit_limit current_balance", (1, limit, 0))
    return {"cards": cards, "customers": table(spark, CUSTOMERS, "")}


@pytest.mark.parametrize(
    "slice_rows, passes", [(250_000, 2), (128, 3)], ids=["quiet", "busy"]
)
def test_batch_with_invalid_rows_is_scanned_once_before_authorization(
    spark, slice_rows, passes
):
    """Authorization takes one pass, plus another to propagate a hot card's balance across slices."""
    # Synthetic rows: one card near its limit, a duplicate ID, an unknown card and null values.
    rows = [(seq, seq, 1, 7 if seq % 3 else -5) for seq in range(600)]
    rows += [(600, 0, 1, -5), (601, 601, 2, 1)]
    invalid_rows = [(602, 602, None, 1), (603, None, 1, 1), (604, 604, 1, None)]
    columns = "seq transaction_id card_id amount"
    sink = Sink.scratch(spark)
    master_tables = build_single_card_tables(spark, 1000)
    sink.store.refresh(**master_tables)
    replay = StreamReplay(
        table(spark, CARD_TRANSACTIONS, columns, *rows, *invalid_rows), at_least=1
    )
    replay.release()
    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        query = authorization.start_authorization(replay.stream, sink.store, sink)
        query.awaitTermination()

    valid_records = records(table(spark, CARD_TRANSACTIONS, columns, *rows))
    expected = plain_model.compute_verdicts(
        valid_records, records(master_tables["cards"]), [], {}
    )
    ledger = sink.store.read(authorization.LEDGER_TABLE).select(
        "seq", "status", "pending_balance"
    )
    assert_rows_equal(
        ledger, ([row[column] for column in ledger.columns] for row in expected)
    )
    rows_read = sum(progress["numInputRows"] for progress in query.recentProgress)
    assert rows_read == passes * len(rows + invalid_rows)


@pytest.mark.parametrize("card_id", [1, None])
def test_card_id_scan_also_computes_hot_key_split_points(spark, card_id):
    rows = [(seq, card_id) for seq in range(1280)] + [(2000, 2), (2000, 2), (None, 3)]
    batch_df = table(spark, CARD_TRANSACTIONS, "seq card_id", *rows)
    with settings(spark, {SLICE_ROWS_SETTING: 128}):
        card_ids, timelines = authorization._get_card_ids_and_order(batch_df)
    assert set(to_sorted_tuples(card_ids)) == {(card_id,), (2,), (3,)}
    assert to_sorted_tuples(timelines.cuts, "card_id") == [(card_id,)]
    assert 8 <= timelines.most_slices <= 13


def test_empty_batch_produces_empty_ledger(spark):
    sink = Sink.scratch(spark)
    replay = StreamReplay(table(spark, CARD_TRANSACTIONS, ""))
    sink.store.refresh(**build_single_card_tables(spark, 1000))
    replay.release()
    authorization.start_authorization(
        replay.stream, sink.store, sink
    ).awaitTermination()
    assert to_sorted_tuples(sink.store.read(authorization.LEDGER_TABLE)) == []


def test_deduplicates_redelivered_messages_across_batches(spark, tmp_path):
    source = MessageSource(spark, tmp_path / "inbox")
    sink = Sink.scratch(spark)
    sink.store.refresh(**build_single_card_tables(spark, 1000))
    for batch in (
        [(1, 10), (3, 20), (4, "x")],
        [(3, 20), (4, "x"), (2, 5), (5, 1), (5, 1)],
    ):
        source.deliver(*batch)
        authorization.start_consumer(source.stream, sink.store, sink).awaitTermination()
    balances = to_sorted_tuples(
        sink.store.read(authorization.LEDGER_TABLE), "seq pending_balance"
    )
    assert balances == [(1, 10), (2, 35), (3, 30), (5, 36)]
    assert to_sorted_tuples(
        sink.store.read(authorization.QUARANTINE_TABLE), "seq reason"
    ) == [(4, "bad_amount")]
    assert sink.store.mark(authorization.PROCESSED_TABLE) == 4


def test_running_stream_applies_updated_limit_to_next_batch(spark, tmp_path):
    source = MessageSource(spark, tmp_path / "inbox")
    sink = replace(Sink.scratch(spark), every="0 seconds")
    sink.store.refresh(**build_single_card_tables(spark, 1000))
    query = authorization.start_consumer(source.stream, sink.store, sink)
    try:
        for batch_id, limit in enumerate([1000, 700, 2000]):
            serve(sink.store, cards=build_single_card_tables(spark, limit)["cards"])
            source.deliver((2 * batch_id, 300), (2 * batch_id + 1, 300))
            while sink.store.mark(authorization.PROCESSED_TABLE) != 2 * batch_id + 2:
                query.processAllAvailable()
    finally:
        query.stop()
    ledger = to_sorted_tuples(
        sink.store.read(authorization.LEDGER_TABLE), "seq credit_limit pending_balance"
    )
    expected = [
        (1000, 300),
        (1000, 600),
        (700, 600),
        (700, 600),
        (2000, 900),
        (2000, 1200),
    ]
    assert [row[1:] for row in ledger] == expected


def test_consumer_picks_up_updated_balance(spark, tmp_path):
    source = MessageSource(spark, tmp_path / "inbox")
    sink = Sink.scratch(spark)
    sink.store.refresh(**build_single_card_tables(spark, 1000))
    repaid_cards = build_single_card_tables(spark, 1000)["cards"].withColumn(
        "current_balance", lit(100)
    )
    for batch in ([(1, 400), (2, 400)], [(3, 300)], [(4, 300)]):
        source.deliver(*batch)
        authorization.start_consumer(source.stream, sink.store, sink).awaitTermination()
        serve(sink.store, cards=repaid_cards)
    balances = to_sorted_tuples(
        sink.store.read(authorization.LEDGER_TABLE), "seq pending_balance"
    )
    assert balances == [(1, 400), (2, 800), (3, 400), (4, 700)]


def test_lagging_partition_does_not_trigger_ledger_scan(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(authorization, "_stored_messages")
    source = MessageSource(spark, tmp_path / "inbox")
    sink = Sink.scratch(spark)
    sink.store.refresh(**build_single_card_tables(spark, 1000))
    messages = source.stream.withColumn("partition", col("seq") % 2)
    for batch in ([(1, 1), (100, 1)], [(3, 1), (102, 1)]):
        source.deliver(*batch)
        authorization.start_consumer(messages, sink.store, sink).awaitTermination()
    assert sink.store.mark(authorization.PROCESSED_TABLE) == 4


def test_late_row_rewrites_only_adjacent_sessions(spark):
    timestamps = [f"2025-01-{day:02} 23:45" for day in range(1, 20)] + [
        "2025-01-06 00:40"
    ]
    rows = [
        (seq, 1, ts, 1)
        for seq, ts in [*enumerate(timestamps), (100, "2025-01-06 00:10")]
    ]
    replay = StreamReplay(
        table(spark, CARD_TRANSACTIONS, "seq card_id timestamp amount", *rows)
    )
    sink, files_by_batch = Sink.scratch(spark), []
    while replay.waiting:
        replay.release()
        sessions.start_sessions(replay.stream, sink).awaitTermination()
        files_by_batch.append(
            set(sink.store.read(sessions.SESSIONS_TABLE).inputFiles())
        )
    assert to_sorted_tuples(sessions.read_sessions(sink.store), "row_count") == [
        (1,)
    ] * 18 + [(3,)]
    assert spark.read.parquet(*(files_by_batch[1] - files_by_batch[0])).count() == 2


def test_uses_rocksdb_state_store_in_default_session(spark, awkward_dir):
    default_session = spark.newSession()
    stream = Dataset(default_session, awkward_dir).stream("card_transactions")
    query = monitors.start_velocity_alerts(stream, Sink.scratch(default_session))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]


@pytest.mark.parametrize("name", ["2 deliveries", "4 deliveries", "7 deliveries"])
def test_authorizes_against_limit_as_of_receipt_time(
    spark, data_root, side_by_side, name
):
    side_by_side(partial(compare_with_a_loop, spark, f"{data_root}/sf0.01"))


def compare_with_a_loop(spark, folder: str, name: str) -> None:
    dataset = Dataset(spark, folder)
    updates_by_card = defaultdict(list)
    cards_by_id = {card["card_id"]: card for card in records(dataset.cards)}
    customers_by_id = {
        customer["customer_id"]: [customer] for customer in records(dataset.customers)
    }
    for update in records(dataset.card_updates.orderBy("updated_at", "seq")):
        updates_by_card[update["card_id"]].append(update)

    expected, balances = [], {}
    for message in records(
        get_valid_transactions(decode(dataset.transaction_messages)).orderBy("seq")
    ):
        card = dict(
            cards_by_id.get(message["card_id"], {"card_id": None, "customer_id": None})
        )
        for update in updates_by_card[message["card_id"]]:
            if update["updated_at"] <= message["received_at"]:
                card["credit_limit"] = update["credit_limit"]
        customers = customers_by_id.get(card["customer_id"], [])
        expected += plain_model.compute_verdicts([message], [card], customers, balances)

    ledger = stream_authorize_during_serving(
        spark, folder, deliveries=int(name.split()[0])
    )
    assert_rows_equal(
        ledger, ([row[column] for column in ledger.columns] for row in expected)
    )
