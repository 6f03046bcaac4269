"""Message topics backed by Kafka or a folder. Both use the `schemas.KEYED_MESSAGES` schema."""

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    unix_micros,
)

from cardflow.schemas import KEYED_MESSAGES, TIME
from cardflow.session import observe_metrics
from cardflow.sources.files import Location

MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    """An append-only message log that preserves order per key."""

    def publish(self, messages: DataFrame) -> None:
        """Append `message_key` and `payload` of each row, ordered by `seq` within a key."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream the topic, starting from its earliest message."""


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    since_epoch = unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")
    return lit("1970-01-01").cast(TIME) + since_epoch


class FolderTopic:
    """A folder-backed topic. Each batch is published atomically as a Parquet table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._published = self.folder / "published"

    def publications(self) -> int:
        """Return the number of published batches."""
        return len(self._published.names())

    def last_seq(self) -> int | None:
        """Return the latest message's `seq`. Each batch's folder is named after its highest `seq`."""
        return max(map(int, self._published.names()), default=None)

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch without a shuffle, as `seq` defines order. Later batches are renumbered."""
        seq, last_seq = col("seq"), self.last_seq()
        if last_seq is not None:
            seq += last_seq + 1 - (messages.agg(F.min("seq")).first()[0] or 0)
        timestamped_df = messages.withColumns(
            {"seq": seq, "received_at": _to_utc_timestamp_ntz(current_timestamp())}
        )
        sorted_df = timestamped_df.select(*KEYED_MESSAGES.names).sortWithinPartitions(
            "seq"
        )
        sorted_df, observation = observe_metrics(sorted_df, last=F.max("seq"))
        staging = self.folder / f"drafts/{uuid.uuid4().hex}"
        sorted_df.write.parquet(staging.path)
        # Publish the first batch even if empty, so that consumers get a batch and create their tables.
        if observation.get["last"] is not None or last_seq is None:
            staging.move_to(self._published / str(observation.get["last"] or 0))

    def read(self) -> DataFrame:
        self._published.make_folder()
        reader = self.spark.read.schema(KEYED_MESSAGES).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._published.path)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(KEYED_MESSAGES).parquet(
            f"{self._published.path}/*"
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Return `key` and `value` for the Kafka sink, with each card's messages sorted in one partition.

    Kafka only preserves order per producer, so this is the one place where a card can't be split
    across tasks. The sort can spill to disk, and messages with a null key are spread by `seq`.
    """
    partition_key = coalesce("message_key", col("seq").cast("string"))
    sorted_df = messages.repartition(partition_key).sortWithinPartitions("seq")
    return sorted_df.select(
        col("message_key").alias("key"), col("payload").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `seq` is unique and increases within each partition."""
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("seq"),
        _to_utc_timestamp_ntz(col("timestamp")).alias("received_at"),
        col("value").cast("string").alias("payload"),
        col("key").cast("string").alias("message_key"),
    )


class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` connector, to which `options` are passed."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages: DataFrame) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(topic=self.name, **self.options).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            subscribe=self.name, **self.options
        )
        return from_kafka_records(reader.load())

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "startingOffsets", "earliest"
        )
        messages = from_kafka_records(
            reader.options(subscribe=self.name, **self.options).load()
        )
        return messages.withColumn("partition", col("seq") % MAX_KAFKA_PARTITIONS)
