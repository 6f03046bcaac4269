"""Multi-stage jobs that can be restarted at any stage boundary.

Each stage commits its result to a work store and is skipped if that result already exists, so
rerunning an interrupted job resumes it.
"""

import secrets
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators.authorization import get_closing_balances
from cardflow.operators.settlement import SettlementResult, approve_pending
from cardflow.plans.authorize import LEDGER_TABLE, run_authorization
from cardflow.plans.load import run_load
from cardflow.plans.publish import run_publish
from cardflow.plans.serve import serve, stage_results
from cardflow.plans.settle import LEDGER_FILES, export_settlement, prepare_settlement
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import LEDGER_FILE
from cardflow.session import run_concurrently
from cardflow.sources.csv_results import write_csv
from cardflow.sources.folder_store import FolderStore
from cardflow.sources.store import Store, TableSource
from cardflow.sources.topics import FolderTopic
from cardflow.streaming.authorization import start_consumer
from cardflow.streaming.sink import Sink

PostingBase = Literal["opening", "live"]
POSTING_BASES = ("opening", "live")
SETTLED_LEDGER_TABLE = "settled_ledger"
_CYCLE_ID_MARKER = "cycle_id"


def ledger_stages(
    transactions: DataFrame,
    masters: TableSource,
    work: Store,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Create the cycle id, `ledger` and `settled_ledger` in the work store if they are missing."""
    if work.mark(_CYCLE_ID_MARKER) is None:
        work.set_mark(_CYCLE_ID_MARKER, secrets.randbits(63))
    if not work.has(LEDGER_TABLE):
        run_authorization(transactions, masters, work, policy)
    if not work.has(SETTLED_LEDGER_TABLE):
        work.refresh(**{SETTLED_LEDGER_TABLE: approve_pending(work.read(LEDGER_TABLE))})


def _run_settlement_stage(
    work: Store, masters: TableSource, base: PostingBase, policy: Policy
) -> SettlementResult:
    ledger_df = work.read(LEDGER_TABLE)
    cards_table = f"cards_from_{base}"
    customers_table = f"customers_from_{base}"
    if not work.has(cards_table):
        balances_df = get_closing_balances(ledger_df) if base == "live" else None
        result = prepare_settlement(ledger_df, masters, policy, balances_df)
        work.refresh(**{cards_table: result.cards, customers_table: result.customers})
    return SettlementResult(
        approve_pending(ledger_df), work.read(cards_table), work.read(customers_table)
    )


def run_cycle(
    transactions: DataFrame,
    target: Store,
    work: Store,
    base: PostingBase = "opening",
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Authorize `transactions` against the target's cards and customers, settle, and write back.

    Each cycle needs its own work store. The target records which cycles have been applied, so
    rerunning a completed cycle is a no-op, even after later cycles have run.

    Args:
        base: The balances that settlement posts to. With `opening`, each accepted amount counts
            once. With `live`, it is added to the post-authorization balance and is therefore
            double-counted; use that only to reproduce the figures of a system that posts at both
            stages.
    """
    if base not in POSTING_BASES:
        raise ValueError(f"base must be one of {POSTING_BASES}, not {base!r}")
    ledger_stages(transactions, target, work, policy)
    served_marker = f"served_cycle:{work.mark(_CYCLE_ID_MARKER)}"
    if not target.mark(served_marker):
        result = _run_settlement_stage(work, target, base, policy)
        with target.transaction() as txn:
            stage_results(txn, cards=result.cards, customers=result.customers)
            txn.set_mark(served_marker, 1)


def run_end_to_end(
    spark: SparkSession,
    source: str,
    target: Store,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    multiline: bool = True,
) -> SettlementResult:
    """Run the full pipeline on a CSV drop: load, publish, authorize as a stream, settle and serve.

    Both ledgers and the updated cards and customers are written to `output` as CSV with headers.
    Each run has a work store at `<output>/runs/<number>` for its topic, checkpoint and rejected
    messages. Rejected CSV records go to `target`. Once a run completes, the next call starts a
    new one.
    """
    runs_store = FolderStore(spark, f"{output}/runs")
    run_number = (runs_store.mark("finished") or 0) + 1
    run_dir = f"{output}/runs/{run_number}"
    work = FolderStore(spark, run_dir)
    topic = FolderTopic(spark, f"{run_dir}/topic")

    def load_if_needed() -> None:
        if not work.mark("loaded"):
            run_load(spark, source, target, multiline)
            work.set_mark("loaded", 1)

    def publish_if_needed() -> None:
        if topic.last_seq() is None:
            run_publish(spark, source, topic, multiline)

    run_concurrently(spark, load_if_needed, publish_if_needed)
    sink = Sink(work, f"{run_dir}/checkpoint")
    start_consumer(topic.stream(), target, sink, policy).awaitTermination()
    result = _run_settlement_stage(work, target, "opening", policy)
    run_concurrently(
        spark,
        partial(write_csv, work.read(LEDGER_TABLE), output, LEDGER_FILES, LEDGER_FILE),
        partial(export_settlement, result, output),
        partial(serve, target, cards=result.cards, customers=result.customers),
    )
    runs_store.set_mark("finished", run_number)
    return result
