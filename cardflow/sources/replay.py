"""Replay an archived table to a streaming job in arrival order, for backfills."""

import math
from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from cardflow.sources.scratch import ScratchFolder

ROWS_PER_DELIVERY = 500_000_000


def assign_delivery_number(rows: DataFrame, at_least: int) -> Column:
    """Return each row's zero-based delivery number by bucketing `seq` into equal-width ranges."""
    row_count, min_seq, max_seq = rows.agg(
        count("*"), F.min("seq"), F.max("seq")
    ).first()
    num_deliveries = max(at_least, math.ceil(row_count / ROWS_PER_DELIVERY))
    if not row_count:
        return lit(0)
    seq_offset = col("seq").cast("decimal(20,0)") - min_seq
    return call_function(
        "div", seq_offset, lit((max_seq - min_seq) // num_deliveries + 1)
    )


class StreamReplay:
    """Splits a table into deliveries and releases them to `stream` one at a time, in `seq` order.

    The file source processes files by modification time, which is unrelated to row order. Here
    each delivery is written in parallel without a shuffle, then moved into the source folder with
    a single rename, so no micro-batch contains a row that precedes one from an earlier batch.
    An optional `delivery` column, which must be non-decreasing in `seq`, overrides the default
    equal-width ranges.
    """

    def __init__(
        self, rows: DataFrame, at_least: int = 2, delivery: Column | None = None
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        folder = ScratchFolder(self._spark, "replay")
        self._held = folder / "held"
        self._released = folder / "released"
        if delivery is None:
            delivery = assign_delivery_number(rows, at_least)
        numbered_df = rows.withColumn("delivery", delivery)
        numbered_df.write.partitionBy("delivery").parquet(self._held.path)
        partition_values = (
            name.partition("delivery=")[2] for name in self._held.names()
        )
        self.waiting = deque(sorted(int(value) for value in partition_values if value))
        if not self.waiting:
            # Emit one batch even for an empty table, so that the job creates its tables.
            rows.write.parquet(f"{self._held.path}/delivery=0")
            self.waiting.append(0)
        self._released.make_folder()
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            f"{self._released.path}/*"
        )

    def upcoming(self) -> DataFrame:
        """Return the rows of the next delivery. They are readable only until it is released."""
        path = f"{self._held.path}/delivery={self.waiting[0]}"
        return self._spark.read.schema(self._schema).parquet(path)

    def release(self) -> None:
        """Move the next delivery into the stream's source folder."""
        delivery_number = self.waiting.popleft()
        (self._held / f"delivery={delivery_number}").move_to(
            self._released / str(delivery_number)
        )

    def feed(self, query: StreamingQuery) -> None:
        """Release the next delivery and wait until the running query has committed it."""
        self.release()
        # The first call can return early if a trigger listed the folder just before the release.
        query.processAllAvailable()
        query.processAllAvailable()
