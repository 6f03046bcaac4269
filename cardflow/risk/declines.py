"""Detection of consecutive declines and of retries accepted after a decline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    col,
    count,
    explode,
    getbit,
    length,
    lit,
    sequence,
    when,
)

from cardflow.functions.money import total
from cardflow.functions.predicates import has, is_accepted, is_declined
from cardflow.functions.times import time_bucket_index, interval_literal
from cardflow.operators.keyed import lookup_join
from cardflow.operators.timelines import (
    SlicedWindow,
    max_before,
    sum_before,
    sum_overall,
)
from cardflow.sources.scratch import materialize

_PERIOD_KEY = ["card_id", "merchant_name", "period", "looks_ahead"]


def find_decline_streaks(ledger: DataFrame, min_declines: int = 3) -> DataFrame:
    """Return each card's streaks of at least `min_declines` declines, flagging `ongoing` ones."""
    # Gaps and islands: a streak and the row that ends it share a count of prior non-declined rows.
    window = SlicedWindow.of(ledger, ["card_id"], ["seq"])
    declined_seq = when(is_declined(), col("seq"))
    return (
        window.scan(ledger, run=sum_before((~is_declined()).cast("int")))
        .groupBy("card_id", "run")
        .agg(
            F.min(declined_seq).alias("first_seq"),
            F.max(declined_seq).alias("last_seq"),
            count(declined_seq).alias("declines"),
            total("amount", is_declined()).alias("declined_amount"),
            bool_and(is_declined()).alias("ongoing"),
        )
        .where(col("declines") >= min_declines)
        .drop("run")
    )


def retries(ledger: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Return declined charges followed by accepted ones on the same card and merchant.

    A retry arrives after the decline and has a timestamp up to `within_minutes` later. `is_split`
    is true if a decline has multiple retries, each for less than the declined amount.

    A range join of declines to retries would be quadratic on a hot card and merchant pair. The
    time and arrival-order conditions are evaluated with running totals instead, in O(n log n).
    """
    blocks = _bucket_by_arrival_order(_bucket_by_time_period(ledger, within_minutes))
    window = SlicedWindow.of(
        blocks, [*_PERIOD_KEY, "level", "block"], ["reach", "declined", "seq"]
    )
    retry_amount = when(~col("declined"), col("amount"))
    return (
        window.scan(
            blocks,
            found=sum_before((~col("declined")).cast("int")),
            found_amount=sum_before(retry_amount),
            largest=max_before(retry_amount),
        )
        .where(col("declined") & (col("found") > 0))
        .groupBy("seq", "card_id", "amount")
        .agg(
            F.sum("found").alias("retries"),
            total("found_amount").alias("retried_amount"),
            ((F.sum("found") > 1) & (F.max("largest") < col("amount"))).alias(
                "is_split"
            ),
        )
    )


def _bucket_by_time_period(ledger: DataFrame, minutes: int) -> DataFrame:
    """Bucket rows by time so that the retry time limit becomes a comparison on `reach`.

    Within a bucket, a retry is in range if and only if its `reach` is at most the decline's.

    Each period is as long as the allowed delay. A decline's retries fall either in the rest of its
    own period or in the next one up to the same offset, so each row is emitted once per case.
    Buckets with no decline followed by an accepted row are dropped, which prunes nearly all of them.
    """
    timestamp = col("timestamp")
    declined = col("declined")
    looks_ahead = col("looks_ahead")
    aligned_time = when(
        looks_ahead & ~declined, timestamp - interval_literal(minutes=minutes)
    ).otherwise(timestamp)
    since_epoch = aligned_time - lit("1970-01-01").cast("timestamp_ntz")
    bucketed_df = (
        ledger.where(has("timestamp", "merchant_name") & (col("amount") > 0))
        .where(is_accepted() | is_declined())
        .withColumn("declined", is_declined())
        .withColumn("looks_ahead", explode(lit([False, True])))
        .withColumn("period", time_bucket_index(aligned_time, minutes=minutes))
        .withColumn(
            "reach",
            when(looks_ahead, since_epoch)
            .otherwise(-since_epoch)
            .cast("decimal(18,6)"),
        )
        .select(*_PERIOD_KEY, "reach", "declined", "seq", "amount")
    )
    first_declined_seq = F.min(when(declined, col("seq")))
    last_accepted_seq = F.max(when(~declined, col("seq")))
    bucket_flags = bucketed_df.groupBy(*_PERIOD_KEY).agg(
        (first_declined_seq < last_accepted_seq).alias("mixed")
    )
    return materialize(
        lookup_join(bucketed_df, bucket_flags.where("mixed"), _PERIOD_KEY, "left_semi"),
        "retry-periods",
    )


def _bucket_by_arrival_order(df: DataFrame) -> DataFrame:
    """Split each bucket so that a decline and a later accepted row share exactly one block.

    Each row is numbered by the count of declines that arrived before it. An accepted row follows a
    decline if and only if its number is greater, that is, it has a 1 in the most significant bit
    where the two differ. Each bit position is therefore a `level`, at which declines with a 0 are
    grouped with accepted rows that have a 1 and the same higher bits.
    """
    decline_flag = col("declined").cast("int")
    numbered_df = SlicedWindow.of(df, _PERIOD_KEY, ["seq"]).scan(
        df, number=sum_before(decline_flag), declines=sum_overall(decline_flag)
    )
    levels = sequence(lit(0), length(F.bin("declines")) - 1)
    return (
        numbered_df.withColumn("level", explode(levels))
        .where((getbit("number", "level") == 0) == col("declined"))
        .withColumn(
            "block", call_function("shiftright", col("number"), col("level") + 1)
        )
    )
