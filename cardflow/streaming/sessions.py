"""Incremental sessionization of streamed card transactions."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, unix_date
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.money import total
from cardflow.functions.predicates import has
from cardflow.functions.times import (
    truncate_to_day,
    time_bucket_index,
    interval_literal,
)
from cardflow.sources.scratch import materialize
from cardflow.sources.store import Store, Transaction
from cardflow.streaming.sink import Sink

SESSIONS_TABLE = "card_sessions"
_SESSION_KEY = ["card_id", "session_start"]


def start_sessions(
    transactions: DataFrame, sink: Sink, gap_minutes: int = 30
) -> StreamingQuery:
    """Maintain the `card_sessions` table. A gap longer than `gap_minutes` starts a new session.

    Spark's `session_window` emits a session only after the watermark has closed it to late rows.
    Instead, each batch is merged with the stored sessions within the gap of its rows, so a late row
    can still extend a session or merge two. Only affected sessions are rewritten. If a session's
    start changes, its old row becomes a tombstone (`row_count` 0) that `read_sessions` filters out.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        # Rows in the same gap-sized time bucket always share a session. Pre-aggregating them
        # reduces even a hot card to one row per bucket.
        time_bucket = time_bucket_index(
            col("session_start"), minutes=gap_minutes
        ).alias("period")
        partials_df = _aggregate_sessions(batch.groupBy("card_id", time_bucket)).drop(
            "period"
        )
        affected_df = partials_df.limit(0)
        if txn.store.has(SESSIONS_TABLE):
            partials_df = materialize(partials_df, "session-pieces")
            stored_df = txn.store.read_named_in(SESSIONS_TABLE, partials_df, "card_id")
            affected_df = materialize(
                _find_sessions_within_gap(stored_df, partials_df, gap_minutes),
                "touched-sessions",
            )
        merged_df = _merge_sessions(partials_df.unionByName(affected_df), gap_minutes)
        tombstones_df = affected_df.join(
            merged_df, _SESSION_KEY, "left_anti"
        ).withColumn("row_count", lit(0))
        txn.upsert(SESSIONS_TABLE, merged_df.unionByName(tombstones_df), _SESSION_KEY)

    single_row_sessions_df = transactions.where(
        has("card_id", "timestamp", "amount")
    ).select(
        "card_id",
        col("timestamp").alias("session_start"),
        col("timestamp").alias("session_end"),
        lit(1).alias("row_count"),
        col("amount").alias("total_amount"),
    )
    return sink.start(single_row_sessions_df, process_batch)


def read_sessions(store: Store) -> DataFrame:
    """Return the current sessions, excluding tombstones."""
    return store.read(SESSIONS_TABLE).where(col("row_count") > 0)


def _find_sessions_within_gap(
    stored_df: DataFrame, partials_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the stored sessions within the gap of a new partial session.

    The range join is binned by day to avoid comparing every pair of a card's sessions.
    """

    def explode_days(start_col: str, end_col: str) -> Column:
        return explode(
            sequence(
                unix_date(truncate_to_day(start_col)),
                unix_date(truncate_to_day(end_col)),
            )
        )

    start = col("session_start")
    end = col("session_end")
    gap = interval_literal(minutes=gap_minutes)
    ranges_df = partials_df.select("card_id", start - gap, end + gap).toDF(
        "card", "earliest", "latest"
    )
    ranges_df = ranges_df.withColumn("reached_day", explode_days("earliest", "latest"))
    same_card_and_day = (col("card_id") == col("card")) & (
        col("day") == col("reached_day")
    )
    overlaps = same_card_and_day & (start <= col("latest")) & (end >= col("earliest"))
    current_df = stored_df.where(col("row_count") > 0)
    by_day_df = current_df.withColumn(
        "day", explode_days("session_start", "session_end")
    )
    return by_day_df.join(ranges_df, overlaps, "left_semi").drop("day").distinct()


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("row_count").alias("row_count"),
        total("total_amount").alias("total_amount"),
    )


def _merge_sessions(partials_df: DataFrame, gap_minutes: int) -> DataFrame:
    window = Window.partitionBy("card_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_sessions(
        partials_df.withColumn(
            "opens",
            col("session_start") - max_previous_end
            > interval_literal(minutes=gap_minutes),
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy("card_id", "session")
    ).drop("session")
