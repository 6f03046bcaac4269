"""Streaming message deduplication and refund-to-purchase matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.predicates import has, is_credit, is_purchase
from cardflow.functions.times import truncate_to_day, interval_literal
from cardflow.operators.messages import parse, get_valid_transactions
from cardflow.session import observe_metrics
from cardflow.sources.store import Transaction
from cardflow.streaming.sink import Sink

FIRST_ARRIVALS_TABLE = "first_arrivals"
REFUND_PAIRS_TABLE = "refund_pairs"
_PURCHASES_AND_CREDITS_TABLE = "purchases_and_credits"


def start_deduplication(messages: DataFrame, sink: Sink) -> StreamingQuery:
    """Append the first valid message for each transaction id to `first_arrivals`.

    `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all of them to one
    task. This aggregation keeps the lowest `seq` and combines duplicates before the shuffle. Seen
    ids are held in checkpointed streaming state; an id is new if it has appeared in only one batch.
    """
    transactions = get_valid_transactions(parse(messages))
    value_columns = (
        name for name in transactions.columns if name not in ("seq", "transaction_id")
    )
    seen_df = (
        transactions.withColumn("batch_time", current_timestamp())
        .groupBy("transaction_id")
        .agg(
            F.min(struct("batch_time", "seq", *value_columns)).alias("first"),
            F.max("batch_time").alias("last_batch_time"),
        )
    )
    new_df = seen_df.where(col("first.batch_time") == col("last_batch_time"))
    arrivals_df = new_df.select("transaction_id", "first.*").select(
        *transactions.columns
    )
    return sink.start_on_updates(
        arrivals_df, lambda batch, txn: txn.append(FIRST_ARRIVALS_TABLE, batch)
    )


def start_refund_pairing(
    transactions: DataFrame, sink: Sink, days: int = 30
) -> StreamingQuery:
    """Match each credit to the purchase it references and append the pair to `refund_pairs`.

    Both must be on the same card, with the credit at most `days` after the purchase. The pair is
    emitted when the second row arrives, however late. A stream-stream join would need unbounded
    state to guarantee that, so history is stored in a table and each batch reads only the date
    range it can match.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        history_df = txn.store.read_or_empty(_PURCHASES_AND_CREDITS_TABLE, like=batch)
        batch, observation = observe_metrics(
            batch, first=F.min("day"), last=F.max("day")
        )
        new_df = txn.append(_PURCHASES_AND_CREDITS_TABLE, batch)
        min_day = lit(observation.get["first"])
        max_day = lit(observation.get["last"])
        old_df = history_df.where(col("day").between(min_day - days, max_day + days))
        pairs_df = _join_purchases_to_credits(
            new_df.unionByName(old_df), new_df, days
        ).union(_join_purchases_to_credits(new_df, old_df, days))
        txn.append(REFUND_PAIRS_TABLE, pairs_df)

    purchase_id = when(is_purchase(), col("transaction_id"))
    purchase_id = purchase_id.when(is_credit(), col("related_transaction_id"))
    candidates_df = transactions.select(
        "seq",
        purchase_id.alias("transaction_id"),
        "card_id",
        "timestamp",
        "amount",
        is_credit().alias("is_credit"),
        unix_date(truncate_to_day("timestamp")).alias("day"),
    )
    return sink.start(
        candidates_df.where(has("transaction_id", "card_id", "timestamp")),
        process_batch,
    )


def _join_purchases_to_credits(
    purchase_source: DataFrame, credit_source: DataFrame, days: int
) -> DataFrame:
    join_keys = ["transaction_id", "card_id"]

    def select_side(df: DataFrame, side: str) -> DataFrame:
        prefixed_columns = (
            col(column).alias(f"{side}_{column}")
            for column in ("seq", "timestamp", "amount")
        )
        return df.where(col("is_credit") == (side == "credit")).select(
            *join_keys, *prefixed_columns
        )

    delay = col("credit_timestamp") - col("purchase_timestamp")
    return (
        select_side(purchase_source, "purchase")
        .join(select_side(credit_source, "credit"), join_keys)
        .where(delay.between(interval_literal(), interval_literal(days=days)))
        .select(
            "purchase_seq", "credit_seq", *join_keys, "purchase_amount", "credit_amount"
        )
    )
