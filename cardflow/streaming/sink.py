"""Exactly-once sink that commits streaming micro-batches to a store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardflow.sources import scratch
from cardflow.sources.folder_store import FolderStore
from cardflow.sources.store import CommitConflict, Store, Transaction

MAX_COMMIT_ATTEMPTS = 3

# Aggregations have no watermark, so their state would outgrow the default on-heap state store.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchStep = Callable[[DataFrame, Transaction], object]


@dataclass(frozen=True)
class Sink:
    """The output store, checkpoint location and trigger interval of a streaming job.

    A micro-batch's writes are committed atomically with its batch id. When Spark replays the last
    batch after a failure, the batch is skipped if it was already committed.

    Attributes:
        store: Holds the job's output tables and its state between batches.
        checkpoint: The checkpoint directory. Restarting with the same directory resumes the query.
        every: The trigger interval, such as "30 seconds". If unset, the job processes all
            available data and stops.
    """

    store: Store
    checkpoint: str
    every: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Sink":
        """Create a sink for a one-off run, with store and checkpoint in the shared scratch space."""
        store = FolderStore.scratch(spark)
        return cls(store, f"{store.folder.path}/checkpoint")

    def start(self, stream: DataFrame, process_batch: BatchStep) -> StreamingQuery:
        """Run `process_batch(batch, txn)` on each micro-batch of a stream without aggregation."""
        return self._start(stream, process_batch, "append")

    def start_on_updates(
        self, aggregated_df: DataFrame, process_batch: BatchStep
    ) -> StreamingQuery:
        """Run `process_batch` on the groups of a streaming aggregation updated in each micro-batch.

        Uses RocksDB unless the session already configures a state store provider.
        """
        conf = aggregated_df.sparkSession.conf
        for name, value in _STATE_STORE_SETTINGS.items():
            if conf.get(name, None) is None:
                conf.set(name, value)
        return self._start(aggregated_df, process_batch, "update")

    def keep_current(
        self, aggregated_df: DataFrame, table: str, key_columns: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the updated groups of a streaming aggregation into `table`."""
        return self.start_on_updates(
            aggregated_df, lambda batch, txn: txn.upsert(table, batch, key_columns)
        )

    def _start(
        self, stream: DataFrame, process_batch: BatchStep, output_mode: str
    ) -> StreamingQuery:
        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            marker = f"batches:{query_id}"
            if batch_id >= (self.store.mark(marker) or 0):
                self._commit(batch, process_batch, marker, batch_id + 1)
            elif output_mode == "update":
                # Spark saves aggregation state only when the batch is consumed, so force a read.
                batch.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def _commit(
        self,
        batch: DataFrame,
        process_batch: BatchStep,
        marker: str,
        next_batch_id: int,
    ) -> None:
        for attempts_left in reversed(range(MAX_COMMIT_ATTEMPTS)):
            try:
                with scratch.scope(), self.store.transaction() as txn:
                    process_batch(batch, txn)
                    txn.set_mark(marker, next_batch_id)
                return
            except CommitConflict:
                if not attempts_left:
                    raise
