"""Publish the transaction records of a CSV drop to a topic."""

from pyspark.sql import SparkSession

from cardflow.operators.messages import encode
from cardflow.sources.csv_drop import read_drop
from cardflow.sources.topics import Topic


def run_publish(
    spark: SparkSession, source: str, topic: Topic, multiline: bool = True
) -> None:
    """Publish each record as a JSON message keyed by card, preserving line order within a card.

    Records aren't validated, filtered or deduplicated here; that is left to the consumer.
    See `read_drop` for `source` and `multiline`.
    """
    topic.publish(encode(read_drop(spark, source, multiline, ["transactions"])))
