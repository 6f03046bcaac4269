"""Daily pipeline: publish, authorize, settle and serve consecutive days against one store.

The store holds the master tables, the cumulative ledger and a progress marker for each stage of a
day. Rerunning an interrupted day resumes it, and rerunning a completed day is a no-op.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get_json_object, lit

from cardflow.functions.money import total
from cardflow.functions.predicates import is_accepted, is_declined
from cardflow.functions.text_forms import try_parse
from cardflow.operators.settlement import SettlementResult
from cardflow.plans.authorize import LEDGER_TABLE
from cardflow.plans.posting_log import stage_balances, stage_postings
from cardflow.plans.serve import stage_results
from cardflow.plans.settle import prepare_settlement
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import TIME
from cardflow.sources.scratch import ScratchFolder, scope
from cardflow.sources.store import Store
from cardflow.sources.topics import FolderTopic
from cardflow.streaming.authorization import QUARANTINE_TABLE, start_consumer
from cardflow.streaming.sink import Sink

DAILY_TOTALS_TABLE = "daily_totals"

_OPEN_DAY_MARKER = "open_day"
_EARLIER_PUBLICATIONS_MARKER = "publications_before_open_day"
_SETTLED_SEQ_MARKER = "settled_message_seq"
_UNDATED = "undated"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Runs the daily pipeline against one store. Only one day may run at a time.

    Attributes:
        store: Holds `cards` and `customers`, and receives the ledger, the rejected messages and
            one row of control totals per day in `daily_totals`.
        folder: Directory that persists the topic and the consumer's checkpoint across days.
        live: Keep the stored balances current during the day. Each amount still counts once.
    """

    store: Store
    folder: str
    live: bool = False
    policy: Policy = DEFAULT_POLICY

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.store.spark, f"{self.folder}/topic")

    def is_closed(self, day: date) -> bool:
        return bool(self.store.mark(_closed_day_marker(day)))

    def run(self, day: date, messages_df: DataFrame) -> bool:
        """Run all stages on the day's encoded records. Return False if it is already closed."""
        if self.is_closed(day):
            return False
        self.publish(day, messages_df)
        self.consume()
        return self.close(day)

    def publish(self, day: date, messages_df: DataFrame) -> None:
        """Open the day and publish its messages, unless they are already published."""
        if self.is_closed(day):
            return
        if not self.store.mark(_OPEN_DAY_MARKER):
            with self.store.transaction() as txn:
                txn.set_mark(_OPEN_DAY_MARKER, day.toordinal())
                txn.set_mark(_EARLIER_PUBLICATIONS_MARKER, self.topic.publications())
        self._require_open(day)
        # Publishing is atomic, so the topic's publication count shows whether it succeeded.
        if self.topic.publications() == self.store.mark(_EARLIER_PUBLICATIONS_MARKER):
            self.topic.publish(messages_df)

    def consume(self) -> None:
        """Authorize the messages that haven't been processed yet."""
        sink = Sink(self.store, f"{self.folder}/checkpoint")
        query = start_consumer(
            self.topic.stream(), self.store, sink, self.policy, self.live
        )
        query.awaitTermination()

    def close(self, day: date) -> bool:
        """Settle the day and commit balances, limits and scores in one transaction.

        Scores and limits are recalculated once per day, even if no transactions were accepted.
        Return False if the day is already closed.
        """
        if self.is_closed(day):
            return False
        self._require_open(day)
        ledger_df = self._unsettled(self.store.read(LEDGER_TABLE))
        with scope(), self.store.transaction() as txn:
            new_postings_df = stage_postings(ledger_df, txn)
            if new_postings_df is None:
                new_postings_df = ledger_df.limit(0)
            stage_balances(new_postings_df, txn)
            result = prepare_settlement(new_postings_df, self.store, self.policy)
            totals = txn.append(
                DAILY_TOTALS_TABLE, self._totals(day, ledger_df, result)
            ).first()
            if (
                totals.published
                != totals.quarantined + totals.approved + totals.declined
            ):
                raise RuntimeError(
                    f"{day} has messages without a verdict; consume them first"
                )
            stage_results(
                txn, bulk=True, cards=result.cards, customers=result.customers
            )
            txn.set_mark(_SETTLED_SEQ_MARKER, self.topic.last_seq())
            txn.set_mark(_closed_day_marker(day), 1)
            txn.set_mark(_OPEN_DAY_MARKER, 0)
        return True

    def _require_open(self, day: date) -> None:
        open_day_ordinal = self.store.mark(_OPEN_DAY_MARKER)
        if not open_day_ordinal:
            raise ValueError(f"{day} hasn't been published")
        if open_day_ordinal != day.toordinal():
            raise ValueError(
                f"finish {date.fromordinal(open_day_ordinal)} before running {day}"
            )

    def _unsettled(self, df: DataFrame) -> DataFrame:
        last_settled_seq = self.store.mark(_SETTLED_SEQ_MARKER)
        return (
            df if last_settled_seq is None else df.where(col("seq") > last_settled_seq)
        )

    def _totals(
        self, day: date, ledger_df: DataFrame, result: SettlementResult
    ) -> DataFrame:
        metric_dfs = [
            self._unsettled(self.topic.read()).agg(count("*").alias("published")),
            self._unsettled(self.store.read(QUARANTINE_TABLE)).agg(
                count("*").alias("quarantined")
            ),
            ledger_df.agg(
                count_if(is_accepted()).alias("approved"),
                count_if(is_declined()).alias("declined"),
                total("amount", is_accepted()).alias("posted_amount"),
            ),
            result.cards.agg(
                total("current_balance").alias("total_balance"),
                total("credit_limit").alias("total_limit"),
            ),
            result.customers.agg(
                coalesce(F.sum("credit_score"), lit(0)).alias("total_score")
            ),
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        )
        totals_df = combined_df.agg(
            *(F.max(name).alias(name) for name in combined_df.columns)
        )
        return totals_df.select(lit(day.isoformat()).cast("date").alias("day"), "*")


def _closed_day_marker(day: date) -> str:
    return f"closed_day:{day}"


def partition_by_day(messages_df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield encoded records grouped by transaction date, earliest first, for a backfill.

    The records are written out once, so each day reads only its own partition. Records without a
    parseable timestamp are assigned to the last day; if no record has one, nothing is yielded.
    """
    spark = messages_df.sparkSession
    event_time = try_parse(get_json_object("payload", "$.timestamp"), TIME)
    day = coalesce(event_time.cast("date").cast("string"), lit(_UNDATED))
    dated_df = messages_df.withColumn("day", day)
    scratch_dir = ScratchFolder(spark, "days")
    dated_df.write.mode("append").partitionBy("day").parquet(scratch_dir.path)
    partition_values = [
        name.removeprefix("day=")
        for name in scratch_dir.names()
        if name.startswith("day=")
    ]
    if partition_values == [_UNDATED]:
        log.warning("No record has a readable time, so no day is run")
    days = [value for value in partition_values if value != _UNDATED]
    partitioned_df = spark.read.schema(dated_df.schema).parquet(scratch_dir.path)
    for iso_day in days:
        day_partitions = [iso_day, _UNDATED] if iso_day == days[-1] else [iso_day]
        yield date.fromisoformat(iso_day), partitioned_df.where(
            col("day").isin(day_partitions)
        ).drop("day")
