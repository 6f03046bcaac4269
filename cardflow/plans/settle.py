"""Settlement job: post a ledger, update scores and limits, then store and export the results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardflow.operators.settlement import (
    SettlementResult,
    approve_pending,
    reduce_credit_limits,
    post_balances,
    with_new_scores,
)
from cardflow.plans.posting_log import POSTINGS_TABLE, get_unposted_rows
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import CARDS, CUSTOMERS, LEDGER_FILE
from cardflow.session import run_concurrently
from cardflow.sources.csv_results import write_csv
from cardflow.sources.folder_store import FolderStore
from cardflow.sources.scratch import materialize
from cardflow.sources.store import Store, TableSource

# The names of the exported result files.
LEDGER_FILES = "ledger"
SETTLED_LEDGER_FILES = "settled_ledger"
CARD_FILES = "settled_cards"
CUSTOMER_FILES = "settled_customers"


def prepare_settlement(
    ledger: DataFrame,
    masters: TableSource,
    policy: Policy = DEFAULT_POLICY,
    base: DataFrame | None = None,
) -> SettlementResult:
    """Settle like `settle`, but materialize intermediate results so each is computed only once."""
    posted = materialize(
        post_balances(masters.read("cards"), ledger, base), "posted-cards"
    )
    rescored = materialize(
        with_new_scores(masters.read("customers"), posted, policy), "rescored"
    )
    return SettlementResult(
        approve_pending(ledger),
        reduce_credit_limits(posted, rescored, policy),
        rescored,
    )


def export_settlement(
    result: SettlementResult, output: str, **with_cards: DataFrame
) -> None:
    """Write the settled ledger, cards and customers as CSV with headers, overwriting old files."""
    run_concurrently(
        result.ledger.sparkSession,
        partial(write_csv, result.ledger, output, SETTLED_LEDGER_FILES, LEDGER_FILE),
        partial(write_csv, result.cards, output, CARD_FILES, CARDS, **with_cards),
        partial(write_csv, result.customers, output, CUSTOMER_FILES, CUSTOMERS),
    )


def _settle_without_posting(
    ledger: DataFrame, masters: TableSource, policy: Policy
) -> SettlementResult:
    customers = masters.read("customers").withColumn("score_change", lit(0))
    return SettlementResult(
        ledger,
        reduce_credit_limits(masters.read("cards"), customers, policy),
        customers,
    )


def run_settlement(
    ledger: DataFrame,
    masters: TableSource,
    output: str,
    policy: Policy = DEFAULT_POLICY,
) -> SettlementResult:
    """Settle `ledger` against the master tables and write the results to the `output` directory.

    The master tables are not modified. New balances, limits and scores are committed atomically to
    the `cards` and `customers` tables of the store `<output>/tables`, and then exported. A rerun
    overwrites the outputs.

    If `masters` is a store, only the rows not yet posted to it are settled, and they are attached
    to the card files for `run_serve` to record. If there are none, the credit review is skipped
    and the results equal the master tables. Settling and serving can therefore be rerun safely on
    a growing ledger. `cardflow.plans.posting.settle_in_place` does both in one step.
    """
    if isinstance(masters, Store):
        unposted = materialize(get_unposted_rows(ledger, masters), "unposted")
        settle_fn = (
            _settle_without_posting if unposted.isEmpty() else prepare_settlement
        )
        attachments = {POSTINGS_TABLE: unposted}
    else:
        unposted = ledger
        settle_fn = prepare_settlement
        attachments = {}
    result = settle_fn(unposted, masters, policy)
    output_store = FolderStore(ledger.sparkSession, f"{output}/tables")
    output_store.refresh(cards=result.cards, customers=result.customers)
    stored_result = SettlementResult(
        approve_pending(ledger),
        output_store.read("cards"),
        output_store.read("customers"),
    )
    export_settlement(stored_result, output, **attachments)
    return stored_result
