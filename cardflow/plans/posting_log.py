"""Track which ledger rows have been applied to the stored balances.

The store's `postings` table lists every applied row and is updated in the same transaction as the
balances. Batches and settlements may therefore repeat, overlap or arrive out of order. Rows are
keyed by `seq` and transaction id. A row that a live consumer has flagged as `posted` is recorded
like any other, but its amount is already included in the balance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from cardflow.functions.credit import posted_balance
from cardflow.functions.predicates import is_accepted
from cardflow.operators.settlement import POSTED, aggregate_net_by_card
from cardflow.schemas import MONEY
from cardflow.session import observe_metrics
from cardflow.sources.store import Store, Transaction

POSTINGS_TABLE = "postings"
# Each card's latest posted row and the resulting balance, read by running consumers.
LAST_POSTINGS_TABLE = "last_postings"


def get_unposted_rows(ledger_df: DataFrame, store: Store) -> DataFrame:
    """Return the accepted ledger rows not yet recorded in `postings`, in that table's schema."""
    if POSTED not in ledger_df.columns:
        ledger_df = ledger_df.withColumn(POSTED, lit(False))
    accepted_df = ledger_df.where(is_accepted())
    accepted_df = accepted_df.select(
        "seq", "transaction_id", "card_id", "amount", "status", POSTED
    )
    if not store.has(POSTINGS_TABLE):
        return accepted_df
    # Filtering on the ledger's `seq` range lets the scan skip older postings.
    min_seq, max_seq = accepted_df.agg(F.min("seq"), F.max("seq")).first()
    existing_df = store.read(POSTINGS_TABLE).where(
        col("seq").between(min_seq, max_seq) | col("seq").isNull()
    )
    join_key = struct("seq", "transaction_id")
    return accepted_df.join(
        existing_df.select(join_key.alias("known")),
        join_key == col("known"),
        "left_anti",
    )


def stage_postings(ledger_df: DataFrame, txn: Transaction) -> DataFrame | None:
    """Append the ledger's unposted rows to `postings` and return them, or None if it has none."""
    unposted_df, observation = observe_metrics(
        get_unposted_rows(ledger_df, txn.store), rows=count("*")
    )
    new_postings_df = txn.append(POSTINGS_TABLE, unposted_df)
    return new_postings_df if observation.get["rows"] else None


def stage_balances(new_postings_df: DataFrame, txn: Transaction) -> DataFrame:
    """Upsert each affected card's new balance into `last_postings`; return it as `current_balance`."""
    new_balance = posted_balance(col("current_balance"), col("net_amount")).cast(MONEY)
    balance_updates_df = (
        new_postings_df.groupBy("card_id")
        .agg(F.max("seq").alias("posted_seq"))
        .join(txn.store.read("cards"), "card_id")
        .join(aggregate_net_by_card(new_postings_df), "card_id", "left")
        .select("card_id", "posted_seq", new_balance.alias("posted_balance"))
    )
    upserted_df = txn.upsert(LAST_POSTINGS_TABLE, balance_updates_df, ["card_id"])
    return upserted_df.select("card_id", col("posted_balance").alias("current_balance"))
