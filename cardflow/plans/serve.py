"""Serving layer: apply settlement results to the tables that applications read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardflow.functions.predicates import has
from cardflow.operators.changes import VERSION_COLUMNS, get_rows_to_upsert
from cardflow.operators.keyed import last_per_key, update_by_key
from cardflow.plans.posting_log import POSTINGS_TABLE, stage_balances, stage_postings
from cardflow.schemas import CARD_UPDATES, CUSTOMER_UPDATES, MASTER_TABLES
from cardflow.session import run_concurrently
from cardflow.sources.csv_results import read_attachment, read_csv
from cardflow.sources.store import Store, Transaction

# The only columns that serving updates, by table.
SERVED_COLUMNS = {
    "cards": ["current_balance", "credit_limit"],
    "customers": ["credit_score"],
}
_RESULT_SCHEMAS = {"cards": CARD_UPDATES, "customers": CUSTOMER_UPDATES}


def _get_primary_key(table: str) -> str:
    return MASTER_TABLES[table].names[0]


def stage_results(
    txn: Transaction, *, bulk: bool = False, **results: DataFrame
) -> None:
    """Stage updates to the served columns of `cards` and `customers`.

    Each result must have one row per key. See `Transaction.update` for `bulk`.
    """

    def stage_update(table: str) -> None:
        key = _get_primary_key(table)
        txn.update(
            table, results[table].select(key, *SERVED_COLUMNS[table]), [key], bulk
        )

    run_concurrently(
        txn.store.spark, *(partial(stage_update, table) for table in results)
    )


def get_latest_results(results: DataFrame, table: str) -> DataFrame:
    """Deduplicate results by primary key, keeping the row with the highest `seq`."""
    key = _get_primary_key(table)
    columns = SERVED_COLUMNS[table]
    keyed_results = results.where(has(key)).select(key, "seq", *columns)
    return last_per_key(keyed_results, [key], ["seq", *columns])


def serve(target: Store, **results: DataFrame) -> None:
    """Apply `cards` and `customers` results in one transaction.

    Only matching rows are updated, and nothing is inserted. The values are absolute rather than
    deltas, so the operation is idempotent.
    """
    with target.transaction() as txn:
        stage_results(txn, **results)


def run_serve(spark: SparkSession, target: Store, **paths: str) -> bool:
    """Serve CSV result files with headers, given as `cards=<path>`, `customers=<path>` or both.

    Card files from `run_settlement` have their source ledger rows attached. In that case, only the
    unposted rows are applied to the stored balances, which preserves any updates that a streaming
    consumer has made in the meantime. If there are no unposted rows, the results were already
    served, so nothing changes and the function returns False.
    """

    def read_results(table: str) -> DataFrame:
        return get_latest_results(
            read_csv(spark, paths[table], _RESULT_SCHEMAS[table]), table
        )

    results = dict(
        zip(
            paths,
            run_concurrently(spark, *(partial(read_results, table) for table in paths)),
        )
    )
    postings = (
        read_attachment(spark, paths["cards"], POSTINGS_TABLE)
        if "cards" in paths
        else None
    )
    with target.transaction() as txn:
        if postings is not None:
            new_postings = stage_postings(postings, txn)
            if new_postings is None:
                return False
            stored_balances = target.read("cards").select("card_id", "current_balance")
            balances = update_by_key(
                stored_balances, stage_balances(new_postings, txn), ["card_id"]
            )
            results["cards"] = update_by_key(results["cards"], balances, ["card_id"])
        stage_results(txn, **results)
    return True


def stage_merge(txn: Transaction, table: str, updates: DataFrame) -> None:
    """Stage an upsert of full rows, keeping the latest version of each key.

    The stored table must have the columns added by `with_version_columns`.
    """
    key = _get_primary_key(table)
    existing_rows = txn.store.read_named_in(table, updates, key)
    if not set(VERSION_COLUMNS) <= set(existing_rows.columns):
        raise ValueError(
            f"merging into {table} needs the columns {', '.join(VERSION_COLUMNS)}"
        )
    txn.upsert(table, get_rows_to_upsert(existing_rows, updates, key), [key])


def run_merge(target: Store, table: str, updates: DataFrame) -> None:
    """Upsert result rows into `cards` or `customers` in one transaction."""
    with target.transaction() as txn:
        stage_merge(txn, table, updates)


def read_served_accounts(store: Store) -> DataFrame:
    """Return every stored card with its balance, credit limit and customer's credit score."""
    scores = store.read("customers").select("customer_id", *SERVED_COLUMNS["customers"])
    accounts = store.read("cards").join(scores, "customer_id", "left")
    return accounts.select(
        "card_id", "customer_id", *SERVED_COLUMNS["cards"], "credit_score"
    )


def read_card_directory(store: Store) -> DataFrame:
    """Return every stored card with its customer's address and card type name."""
    addresses = store.read("customers").select("customer_id", "address")
    card_types = store.read("credit_card_types").select(
        "card_type_id", col("name").alias("type_name")
    )
    card_columns = [
        "card_id",
        "customer_id",
        "credit_limit",
        "current_balance",
        "issue_date",
    ]
    return (
        store.read("cards")
        .join(card_types, "card_type_id", "left")
        .join(addresses, "customer_id", "left")
        .select(*card_columns, "address", "type_name")
    )
