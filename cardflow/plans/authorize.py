"""Authorize a batch of transactions and write the resulting ledger."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cardflow.functions.predicates import has_required_fields
from cardflow.operators.authorization import authorize, build_card_terms, to_ledger
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.session import observe_metrics
from cardflow.sources.store import Store, TableSource

LEDGER_TABLE = "ledger"
QUARANTINE_TABLE = "rejected_transactions"

log = logging.getLogger(__name__)


def run_authorization(
    transactions: DataFrame,
    masters: TableSource,
    target: Store,
    policy: Policy = DEFAULT_POLICY,
) -> int:
    """Authorize `transactions`, overwrite the target's `ledger`, and return its row count.

    Rows missing a transaction id, card id or amount are quarantined in `rejected_transactions`.
    """
    card_terms_df = build_card_terms(masters.read("cards"), masters.read("customers"))
    ledger_df, observation = observe_metrics(
        to_ledger(authorize(transactions, card_terms_df, policy)), rows=count("*")
    )
    target.refresh(
        **{
            LEDGER_TABLE: ledger_df,
            QUARANTINE_TABLE: transactions.where(~has_required_fields()),
        }
    )
    log.info("Processed %d transactions", observation.get["rows"])
    return observation.get["rows"]
