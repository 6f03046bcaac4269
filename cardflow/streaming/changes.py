"""Streaming upserts of change records into a master table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardflow.plans.serve import stage_merge
from cardflow.streaming.sink import Sink


def start_merge(updates: DataFrame, table: str, sink: Sink) -> StreamingQuery:
    """Upsert streamed rows into the sink's `cards` or `customers` table.

    The table must have the columns added by `with_version_columns`. Each row is compared with the
    stored version, so a stale, late-arriving update never overwrites a newer one, and the result
    is independent of arrival order and batch boundaries.
    """
    return sink.start(updates, lambda batch, txn: stage_merge(txn, table, batch))
