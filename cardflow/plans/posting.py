"""Post and settle a ledger directly in a store, applying each row exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardflow.functions.predicates import is_accepted
from cardflow.plans.posting_log import POSTINGS_TABLE, stage_balances, stage_postings
from cardflow.plans.serve import stage_results
from cardflow.plans.settle import prepare_settlement
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.sources.store import Store


def _require_seq(ledger_df: DataFrame) -> None:
    if not ledger_df.where(col("seq").isNull() & is_accepted()).isEmpty():
        raise ValueError("ledger rows need a seq to be posted exactly once")


def post_delivery(batch_df: DataFrame, store: Store) -> bool:
    """Post a batch's new accepted amounts to the store's `cards`. Return False if none are new."""
    _require_seq(batch_df)
    with store.transaction() as txn:
        new_postings_df = stage_postings(batch_df, txn)
        if new_postings_df is None:
            return False
        txn.update("cards", stage_balances(new_postings_df, txn), ["card_id"])
    return True


def settle_in_place(
    ledger_df: DataFrame, store: Store, policy: Policy = DEFAULT_POLICY
) -> bool:
    """Incrementally settle new ledger rows into the store's `cards` and `customers`.

    Balances, limits and scores are updated atomically. If the ledger has no new rows, as in a
    rerun, return False without recalculating scores or limits.
    """
    _require_seq(ledger_df)
    with store.transaction() as txn:
        new_postings_df = stage_postings(ledger_df, txn)
        if new_postings_df is None:
            return False
        stage_balances(new_postings_df, txn)
        result = prepare_settlement(new_postings_df, store, policy)
        stage_results(txn, cards=result.cards, customers=result.customers)
    return True


def get_posting_status(store: Store) -> DataFrame:
    """Return each stored card's balance, posted row count and highest posted `seq`."""
    posting_stats_df = (
        store.read(POSTINGS_TABLE)
        .groupBy("card_id")
        .agg(count("*").alias("posted_rows"), F.max("seq").alias("last_posted_seq"))
    )
    balances_df = store.read("cards").select("card_id", "current_balance")
    return balances_df.join(posting_stats_df, "card_id", "left").fillna(
        {"posted_rows": 0}
    )
