"""Entry points that run a batch job, or one of its steps, on a dataset directory.

Jobs that persist data write to the shared scratch space and return what they wrote.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardflow.operators import authorization, changes, messages, settlement
from cardflow.plans import authorize, cycle, daily, posting, publish, serve, settle
from cardflow.reports.ledger import with_verdict_counts
from cardflow.schemas import CARDS, CUSTOMERS, DAY_TOTALS, LEDGER_FILE, MASTER_TABLES
from cardflow.session import create_empty_df, run_concurrently
from cardflow.sources.csv_results import read_csv, write_csv
from cardflow.sources.dataset import Dataset
from cardflow.sources.folder_store import FolderStore
from cardflow.sources.scratch import ScratchFolder
from cardflow.sources.store import Store
from cardflow.sources.topics import FolderTopic


def _round_trip_through_store(table: str, df: DataFrame) -> DataFrame:
    return FolderStore.scratch(df.sparkSession).refresh(**{table: df}).read(table)


def refresh_and_scan_store(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load the master tables into a store, refresh them again, and read back every card."""
    dataset = Dataset(spark, data_dir)
    store = store or FolderStore.scratch(spark)
    masters = {table: dataset.read(table) for table in MASTER_TABLES}
    return serve.read_card_directory(store.refresh(**masters).refresh(**masters))


def export_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer table to CSV and read it back."""
    export_dir = ScratchFolder(spark, "export").path
    path = write_csv(
        Dataset(spark, data_dir).customers, export_dir, "customers", CUSTOMERS
    )
    return read_csv(spark, path, CUSTOMERS)


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV transaction records and read the messages back with their JSON fields."""
    topic = FolderTopic(spark, ScratchFolder(spark, "topic").path)
    publish.run_publish(spark, f"{data_dir}/csv_lines.parquet", topic)
    published_df = messages.with_members(topic.read())
    return published_df.select(
        col("seq").alias("line_id"), "message_key", "payload", "members.*"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw messages and return the valid ones as typed transactions."""
    return messages.get_valid_transactions(
        messages.decode(Dataset(spark, data_dir).transaction_messages)
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the invalid messages, each with its payload and rejection reason."""
    decoded_df = messages.decode(Dataset(spark, data_dir).transaction_messages)
    return _round_trip_through_store(
        "rejected_messages", messages.get_rejected_messages(decoded_df)
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its card's owner, limit and balance, and both ZIP codes."""
    dataset = Dataset(spark, data_dir)
    card_terms_df = authorization.build_card_terms(dataset.cards, dataset.customers)
    return authorization.enrich(dataset.card_transactions, card_terms_df).select(
        "seq",
        "transaction_id",
        "card_id",
        "customer_id",
        "credit_limit",
        "current_balance",
        "customer_zip",
        "merchant_zip",
    )


def screen_stateless_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each transaction's violations of the amount sign, amount size and distance rules."""
    dataset = Dataset(spark, data_dir)
    card_terms_df = authorization.build_card_terms(dataset.cards, dataset.customers)
    return authorization.evaluate_stateless_rules(
        dataset.card_transactions, card_terms_df
    )


def authorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the ledger: each transaction's decision and resulting card balance."""
    dataset = Dataset(spark, data_dir)
    store = FolderStore.scratch(spark)
    authorize.run_authorization(dataset.card_transactions, dataset, store)
    return store.read(authorize.LEDGER_TABLE)


def decline_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an explanation for each declined transaction."""
    dataset = Dataset(spark, data_dir)
    card_terms_df = authorization.build_card_terms(dataset.cards, dataset.customers)
    return authorization.explain_declines(
        authorization.authorize(dataset.card_transactions, card_terms_df)
    )


def approve_pending_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve the ledger's pending rows, export the result to CSV, and return it."""
    settled_df = settlement.approve_pending(Dataset(spark, data_dir).stream_ledger)
    export_dir = ScratchFolder(spark, "export").path
    write_csv(settled_df, export_dir, settle.SETTLED_LEDGER_FILES, LEDGER_FILE)
    return settled_df


def post_card_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's balance before and after posting the ledger's accepted amounts."""
    dataset = Dataset(spark, data_dir)
    balances_df = dataset.cards.select("card_id", "current_balance")
    posted_df = settlement.with_postings(
        balances_df, settlement.aggregate_net_by_card(dataset.stream_ledger)
    )
    return posted_df.withColumnRenamed("current_balance", "opening_balance")


def customer_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's total balance, total limit and credit utilization."""
    return settlement.aggregate_customer_totals(Dataset(spark, data_dir).cards)


def rescore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's credit utilization and updated score after posting the ledger."""
    dataset = Dataset(spark, data_dir)
    posted_df = settlement.post_balances(dataset.cards, dataset.stream_ledger)
    old_score = col("credit_score").alias("old_score")
    rescored_df = settlement.rescore(dataset.customers, posted_df)
    return rescored_df.select(
        "customer_id", "usage_pct", old_score, "score_change", "new_score"
    )


def settle_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's balance and limit after settlement, with its owner's new score."""
    dataset = Dataset(spark, data_dir)
    output_dir = ScratchFolder(spark, "settlement").path
    return settle.run_settlement(
        dataset.stream_ledger, dataset, output_dir
    ).cards.select(
        "card_id",
        "customer_id",
        "current_balance",
        "credit_limit",
        "score_change",
        "credit_score",
    )


def settle_ledger_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the ledger directly into the stored master tables and return the served cards."""
    dataset = Dataset(spark, data_dir)
    store = FolderStore.scratch(spark).refresh(
        cards=dataset.cards, customers=dataset.customers
    )
    posting.settle_in_place(dataset.stream_ledger, store)
    return serve.read_served_accounts(store)


def upsert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the nightly updates, keeping each card's latest version, and return the card table."""
    dataset = Dataset(spark, data_dir)
    store = FolderStore.scratch(spark).refresh(
        cards=changes.with_version_columns(dataset.cards)
    )
    serve.run_merge(store, "cards", dataset.card_updates)
    return store.read("cards").select(*CARDS.names, "updated_at", "merge_action")


def card_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each card's credit limit history with validity periods (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    return _round_trip_through_store(
        "limit_history", changes.limit_history(dataset.cards, dataset.card_updates)
    )


def authorize_settle_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full cycle for each posting base and return the union of the served cards."""
    dataset = Dataset(spark, data_dir)
    work_store = FolderStore.scratch(spark)
    targets = {base: FolderStore.scratch(spark) for base in cycle.POSTING_BASES}
    masters = {"cards": dataset.cards, "customers": dataset.customers}
    # Both posting bases share one ledger, so build it first and let both cycles resume from it.
    run_concurrently(
        spark,
        partial(cycle.ledger_stages, dataset.card_transactions, dataset, work_store),
        *(partial(target.refresh, **masters) for target in targets.values()),
    )

    def run_for_base(base: cycle.PostingBase) -> DataFrame:
        cycle.run_cycle(dataset.card_transactions, targets[base], work_store, base)
        return serve.read_served_accounts(targets[base]).select(
            lit(base).alias("base"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(run_for_base, b) for b in targets)),
    )


def files_to_served_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV drop and return the served cards with decision counts."""
    target = FolderStore.scratch(spark)
    output_dir = ScratchFolder(spark, "run").path
    result = cycle.run_end_to_end(
        spark, f"{data_dir}/csv_lines.parquet", target, output_dir
    )
    return with_verdict_counts(serve.read_served_accounts(target), result.ledger)


def run_daily_cycles(
    spark: SparkSession, data_dir: str, live: bool = False
) -> DataFrame:
    """Process the CSV transactions day by day against one store and return daily control totals.

    The first day is then closed again to simulate a retry, which is a no-op.
    """
    dataset = Dataset(spark, data_dir)
    store = FolderStore.scratch(spark).refresh(
        cards=dataset.cards, customers=dataset.customers
    )
    runner = daily.DailyRun(store, ScratchFolder(spark, "daily").path, live)
    messages_by_day = dict(daily.partition_by_day(messages.encode(dataset.csv_lines)))
    for day, messages_df in messages_by_day.items():
        runner.run(day, messages_df)
    if messages_by_day:
        runner.close(min(messages_by_day))
    return store.read_or_empty(
        daily.DAILY_TOTALS_TABLE, like=create_empty_df(spark, DAY_TOTALS)
    )
