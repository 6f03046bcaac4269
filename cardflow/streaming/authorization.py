"""Streaming authorization of transactions or raw messages.

Each micro-batch runs through the same operator as the batch job, starting from the balances that
earlier batches wrote to the `pending_balances` table. Storing them in a table rather than in
per-key streaming state allows a hot card to be split across tasks, and commits the balances
atomically with the corresponding ledger rows.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators.authorization import (
    CARD_TERMS,
    LEDGER_COLUMNS,
    build_arrival_timelines,
    authorize,
    authorize_as_of,
    build_card_terms,
    get_closing_balances,
)
from cardflow.operators.messages import (
    decode,
    get_rejected_messages,
    get_valid_transactions,
)
from cardflow.operators.settlement import POSTED
from cardflow.operators.timelines import (
    SAMPLES_PER_SLICE,
    SlicedWindow,
    get_rows_per_slice,
)
from cardflow.plans.authorize import LEDGER_TABLE
from cardflow.plans.posting_log import LAST_POSTINGS_TABLE
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.session import observe_metrics, run_concurrently
from cardflow.sources.scratch import materialize, materialize_with_metrics
from cardflow.sources.store import Store, TableSource, Transaction
from cardflow.streaming.sink import Sink

BALANCES_TABLE = "pending_balances"
QUARANTINE_TABLE = "rejected_messages"
PROCESSED_TABLE = "processed_transactions"
_LATEST_SEQ_MARKER = "newest_message_seq"

log = logging.getLogger(__name__)


def start_authorization(
    transactions: DataFrame,
    masters: TableSource,
    sink: Sink,
    policy: Policy = DEFAULT_POLICY,
    live: bool = False,
) -> StreamingQuery:
    """Append an authorization decision for each streamed transaction to the sink's `ledger`.

    Cards and customers are reloaded for every micro-batch, so a newly served limit or balance
    takes effect without a restart. Each ledger row records the `credit_limit` it was checked
    against. The store's `processed_transactions` marker holds the running count of decisions.

    Args:
        live: Write running balances directly to the card table's `current_balance` and set its
            `last_seq` column, if present, to the card's last accepted row. The master tables must
            be in the sink's store. Ledger rows are then flagged as `posted`, so settlement reviews
            scores and limits without double-counting their amounts.
    """
    authorize_batch = _make_authorization_step(masters, sink, policy, live)

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        card_ids_df, window = _get_card_ids_and_order(batch)
        authorize_batch(batch, txn, card_ids_df, window)

    return sink.start(transactions, process_batch)


def start_consumer(
    messages: DataFrame,
    masters: TableSource,
    sink: Sink,
    policy: Policy = DEFAULT_POLICY,
    live: bool = False,
    dated_limits: str | None = None,
) -> StreamingQuery:
    """Authorize a stream of raw JSON messages, as `start_authorization` does for transactions.

    Invalid messages are quarantined in `rejected_messages` and don't affect balances. Redelivered
    messages are deduplicated by `seq`, both within and across batches.

    Args:
        dated_limits: Name of a card results table in `masters`, which may grow while the query
            runs. Each message is then checked against its card's latest limit with `updated_at`
            at or before its `received_at`, regardless of batch boundaries.
    """
    authorize_batch = _make_authorization_step(
        masters, sink, policy, live, dated_limits
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        decoded_df = _decode_new_messages(batch, txn)
        run_concurrently(
            batch.sparkSession,
            partial(txn.append, QUARANTINE_TABLE, get_rejected_messages(decoded_df)),
            partial(authorize_batch, get_valid_transactions(decoded_df), txn),
        )

    return sink.start(messages, process_batch)


def materialize_batch_cards(batch: DataFrame, masters: TableSource) -> DataFrame:
    """Materialize a micro-batch's cards so that downstream joins get accurate size statistics."""
    cards = masters.read_named_in("cards", batch, "card_id")
    return materialize(cards.select(*CARD_TERMS), "used-cards")


def load_card_terms(cards: DataFrame, masters: TableSource) -> DataFrame:
    """Return `build_card_terms` for the given cards, reading only the customers who own them."""
    return build_card_terms(
        cards, masters.read_named_in("customers", cards, "customer_id")
    )


def _get_card_ids_and_order(batch: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    """Return a micro-batch's card ids (with duplicates) and arrival-order window in one pass.

    Spark can't prune the columns of a micro-batch, so every pass is a full scan of the source.
    Rows are counted per card, and a sample retains `seq` to provide split points for hot cards.
    """
    rows_per_slice = get_rows_per_slice(batch.sparkSession)
    sample_interval = max(1, rows_per_slice // SAMPLES_PER_SLICE)
    # Unlike random sampling, hashing assigns a row to the same group when a task is retried.
    sampled_seq = when(xxhash64("card_id", "seq") % sample_interval == 0, col("seq"))
    counts_df = batch.groupBy("card_id", sampled_seq.alias("seq")).count()
    counts_df, metrics = materialize_with_metrics(
        counts_df, "card-counts", most=F.max("count")
    )
    may_be_skewed = (metrics["most"] or 0) + SAMPLES_PER_SLICE >= rows_per_slice
    sample_df = (
        counts_df.where(col("seq").isNotNull()) if may_be_skewed else counts_df.limit(0)
    )
    return counts_df.select("card_id"), build_arrival_timelines(
        sample_df, sample_interval
    )


def _make_authorization_step(
    masters: TableSource,
    sink: Sink,
    policy: Policy,
    live: bool,
    dated_limits: str | None = None,
) -> Callable[..., None]:
    if live and masters is not sink.store:
        raise ValueError(
            "live balances need the master tables and the ledger in the same store"
        )

    def authorize_batch(
        batch: DataFrame,
        txn: Transaction,
        card_ids_df: DataFrame | None = None,
        window: SlicedWindow | None = None,
    ) -> None:
        cards_df = materialize_batch_cards(
            batch if card_ids_df is None else card_ids_df, masters
        )
        terms_df = load_card_terms(cards_df, masters)
        if not live and sink.store.has(BALANCES_TABLE):
            terms_df = _with_carried_balances(terms_df, cards_df, masters, sink.store)
        if dated_limits and masters.has(dated_limits):
            limits_df = masters.read_named_in(dated_limits, cards_df, "card_id")
            decisions_df = authorize_as_of(
                batch, terms_df, limits_df, policy, time="received_at"
            )
        else:
            decisions_df = authorize(batch, terms_df, policy, window)
        closing_df = get_closing_balances(_append_verdicts(decisions_df, live, txn))
        if live:
            card_columns = masters.read("cards").columns
            update_columns = (
                name for name in closing_df.columns if name in card_columns
            )
            txn.update("cards", closing_df.select(*update_columns), ["card_id"])
        else:
            stored_df = cards_df.select(
                "card_id", col("current_balance").alias("stored_balance")
            )
            txn.upsert(
                BALANCES_TABLE, closing_df.join(stored_df, "card_id"), ["card_id"]
            )

    return authorize_batch


def _with_carried_balances(
    terms_df: DataFrame, cards_df: DataFrame, masters: TableSource, store: Store
) -> DataFrame:
    """Carry forward each card's running balance, unless the stored balance supersedes it.

    The stored balance takes precedence once all of the card's rows are posted, or if it was changed
    by anything other than posting some of those rows.
    """
    pending_df = store.read_named_in(BALANCES_TABLE, cards_df, "card_id")
    joined_df = terms_df.join(
        pending_df.withColumnRenamed("current_balance", "carried"), "card_id", "left"
    )
    stored_balance = col("current_balance")
    carry_forward = stored_balance.eqNullSafe(col("stored_balance"))
    if masters.has(LAST_POSTINGS_TABLE):
        joined_df = joined_df.join(
            masters.read_named_in(LAST_POSTINGS_TABLE, cards_df, "card_id"),
            "card_id",
            "left",
        )
        carry_forward |= stored_balance == col("posted_balance")
        carry_forward &= ~col("posted_seq").eqNullSafe(col("last_seq"))
    balance = coalesce(when(carry_forward, col("carried")), stored_balance)
    return joined_df.withColumn("current_balance", balance).select(*terms_df.columns)


def _append_verdicts(
    decisions_df: DataFrame, live: bool, txn: Transaction
) -> DataFrame:
    ledger_df = decisions_df.select(
        *LEDGER_COLUMNS, "credit_limit", lit(live).alias(POSTED)
    )
    ledger_df, observation = observe_metrics(ledger_df, rows=count("*"))
    appended_df = txn.append(LEDGER_TABLE, ledger_df)
    total_processed = (txn.store.mark(PROCESSED_TABLE) or 0) + observation.get["rows"]
    txn.set_mark(PROCESSED_TABLE, total_processed)
    log.info(
        "Processed %d transactions, %d in all", observation.get["rows"], total_processed
    )
    return appended_df


def _decode_new_messages(batch: DataFrame, txn: Transaction) -> DataFrame:
    """Decode a batch and drop messages that are already stored.

    A batch can contain such duplicates only if its lowest `seq` is at or below the high-water
    mark. If messages have a `partition` column, `seq` increases only within a partition, so each
    partition has its own high-water mark.
    """
    seq_bounds = {"first": F.min("seq"), "last": F.max("seq")}
    if "partition" in batch.columns:
        decoded_df = materialize(decode(batch, "partition"), "messages")
        seq_ranges = decoded_df.groupBy("partition").agg(*seq_bounds.values()).collect()
        seq_ranges = [
            (f"{_LATEST_SEQ_MARKER}:{partition}", min_seq, max_seq)
            for partition, min_seq, max_seq in seq_ranges
        ]
    else:
        decoded_df, metrics = materialize_with_metrics(
            decode(batch), "messages", **seq_bounds
        )
        seq_ranges = (
            []
            if metrics["last"] is None
            else [(_LATEST_SEQ_MARKER, metrics["first"], metrics["last"])]
        )

    overlap_starts = []
    for marker, min_seq, max_seq in seq_ranges:
        high_water_mark = txn.store.mark(marker)
        if high_water_mark is None or max_seq > high_water_mark:
            txn.set_mark(marker, max_seq)
        if high_water_mark is not None and min_seq <= high_water_mark:
            overlap_starts.append(min_seq)
    if not overlap_starts:
        return decoded_df
    return decoded_df.join(
        _stored_messages(txn.store, since=min(overlap_starts)), "seq", "left_anti"
    )


def _stored_messages(store: Store, since: int) -> DataFrame:
    stored_df = (
        store.read(LEDGER_TABLE)
        .select("seq")
        .union(store.read(QUARANTINE_TABLE).select("seq"))
    )
    return stored_df.where(col("seq") >= since)
