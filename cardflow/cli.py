"""The command line: `python -m cardflow <command>`, or this file under `spark-submit`.

A STORE is a folder or a `jdbc:` URL. A TOPIC is a folder or `kafka://host:port/name`. Their
options, credentials included, come from the Spark settings `spark.cardflow.jdbc.<option>` and
`spark.cardflow.kafka.<option>`. A TABLE is a Parquet path or a path to header CSV result files.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cardflow import catalog
from cardflow.operators.authorization import with_sequence
from cardflow.operators.messages import encode
from cardflow.plans import (
    archive,
    authorize,
    cycle,
    daily,
    load,
    posting,
    publish,
    serve,
    settle,
)
from cardflow.plans.database_refresh import run_database_refresh
from cardflow.schemas import LEDGER
from cardflow.session import build_session
from cardflow.sources.csv_drop import read_drop
from cardflow.sources.csv_results import read_csv
from cardflow.sources.files import Location
from cardflow.sources.folder_store import FolderStore
from cardflow.sources.jdbc_store import JdbcStore
from cardflow.sources.store import Store
from cardflow.sources.topics import FolderTopic, KafkaTopic, Topic
from cardflow.streaming.authorization import PROCESSED_TABLE, start_consumer
from cardflow.streaming.sink import Sink

Arguments = argparse.Namespace


def _get_connector_options(spark: SparkSession, connector: str) -> dict[str, str]:
    prefix = f"spark.cardflow.{connector}."
    settings = spark.sparkContext.getConf().getAll()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }


@cache
def _open_store(spark: SparkSession, address: str) -> Store:
    if address.startswith("jdbc:"):
        return JdbcStore(spark, address, _get_connector_options(spark, "jdbc"))
    return FolderStore(spark, address)


def _open_topic(spark: SparkSession, address: str) -> Topic:
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name, _get_connector_options(spark, "kafka"))
    return FolderTopic(spark, address)


def _read_ledger(spark: SparkSession, address: str) -> DataFrame:
    store = _open_store(spark, address)
    if isinstance(store, JdbcStore) or store.has(authorize.LEDGER_TABLE):
        return store.read(authorize.LEDGER_TABLE)
    if any(name.endswith(".csv") for name in Location(spark, address).names()):
        return read_csv(spark, address, LEDGER)
    return spark.read.parquet(address)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Refresh the master tables from CSV files."""
    load.run_load(
        spark, args.source, _open_store(spark, args.store), args.multiline
    ).show()


def _refresh_database(spark: SparkSession, args: Arguments) -> None:
    """Refresh the master tables of a database, with foreign keys enforced."""
    database = _open_store(spark, args.store)
    if not isinstance(database, JdbcStore):
        raise SystemExit("refresh-database needs a jdbc: URL as --store")
    run_database_refresh(spark, args.source, database, args.multiline).show()


def _load_transactions(spark: SparkSession, args: Arguments) -> None:
    """Load transaction CSV files into a typed table."""
    load.run_transaction_load(spark, args.source, _open_store(spark, args.store))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the records of transaction CSV files as JSON messages."""
    publish.run_publish(
        spark, args.source, _open_topic(spark, args.topic), args.multiline
    )


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Authorize a topic's messages as a stream, resuming from the last checkpoint."""
    sink = Sink(_open_store(spark, args.work), args.checkpoint, args.every)
    messages = _open_topic(spark, args.topic).stream()
    master_store = _open_store(spark, args.store)
    start_consumer(messages, master_store, sink, live=args.live).awaitTermination()
    print(f"Processed {sink.store.mark(PROCESSED_TABLE) or 0} transactions")


def _authorize(spark: SparkSession, args: Arguments) -> None:
    """Authorize a table of transactions in batch mode."""
    transactions = with_sequence(spark.read.parquet(args.transactions), args.order_by)
    master_store = _open_store(spark, args.store)
    work_store = _open_store(spark, args.work)
    print(
        f"Processed {authorize.run_authorization(transactions, master_store, work_store)} transactions"
    )


def _settle(spark: SparkSession, args: Arguments) -> None:
    """Settle new ledger entries into result files without modifying the master tables."""
    settle.run_settlement(
        _read_ledger(spark, args.ledger), _open_store(spark, args.store), args.output
    )


def _settle_in_place(spark: SparkSession, args: Arguments) -> None:
    """Settle new ledger entries directly into the master tables."""
    if not posting.settle_in_place(
        _read_ledger(spark, args.ledger), _open_store(spark, args.store)
    ):
        print("Nothing new to settle")


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Apply a settlement's card and customer result files to the master tables."""
    result_paths = {
        table: vars(args)[table] for table in serve.SERVED_COLUMNS if vars(args)[table]
    }
    if not result_paths:
        raise SystemExit("serve needs --cards, --customers or both")
    if not serve.run_serve(spark, _open_store(spark, args.store), **result_paths):
        print("Nothing new to serve")


def _day(spark: SparkSession, args: Arguments) -> None:
    """Publish, authorize, settle and serve one day's transaction files, unless the day is closed."""
    daily_run = daily.DailyRun(
        _open_store(spark, args.store), args.checkpoint, args.live
    )
    if daily_run.is_closed(args.day):
        print(f"{args.day} is closed already")
    else:
        daily_run.run(
            args.day,
            encode(read_drop(spark, args.source, args.multiline, ["transactions"])),
        )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Add new ledger entries to an archive partitioned by sale date."""
    archive.archive_delivery(_read_ledger(spark, args.ledger), args.archive)


def _cycle(spark: SparkSession, args: Arguments) -> None:
    """Authorize a table of transactions, settle the ledger and serve the results."""
    transactions = with_sequence(spark.read.parquet(args.transactions), args.order_by)
    cycle.run_cycle(
        transactions,
        _open_store(spark, args.store),
        _open_store(spark, args.work),
        args.base,
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the end-to-end pipeline from CSV files: load, publish, consume, settle and serve."""
    store = _open_store(spark, args.store)
    cycle.run_end_to_end(
        spark, args.source, store, args.output, multiline=args.multiline
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a dataset folder, and show or save its result."""
    result = catalog.queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


_OPTIONS = {
    "source": dict(required=True, help="folder of header CSV files"),
    "multiline": dict(
        action=argparse.BooleanOptionalAction,
        default=True,
        help="quoted fields may span lines",
    ),
    "store": dict(required=True, metavar="STORE", help="holds the master tables"),
    "work": dict(
        required=True, metavar="STORE", help="receives the ledger and rejected rows"
    ),
    "topic": dict(
        required=True, metavar="TOPIC", help="holds the transaction messages"
    ),
    "checkpoint": dict(required=True, help="folder for the stream's position"),
    "every": dict(help='keep running, at an interval such as "30 seconds"'),
    "live": dict(action="store_true", help="keep the stored card balances current"),
    "transactions": dict(required=True, help="Parquet table of transactions"),
    "order-by": dict(default="seq", help="their column that gives the arrival order"),
    "ledger": dict(required=True, metavar="STORE|TABLE", help="the ledger to settle"),
    "output": dict(required=True, help="folder for the result files"),
    "cards": dict(help="CSV result files of cards"),
    "customers": dict(help="CSV result files of customers"),
    "base": dict(
        choices=cycle.POSTING_BASES, default="opening", help="balances to post onto"
    ),
    "day": dict(
        required=True, type=date.fromisoformat, help="the business day, as 2025-04-01"
    ),
    "archive": dict(required=True, help="folder of the ledger archive"),
    "data": dict(required=True, help="folder of <table>.parquet files"),
    "save": dict(help="new folder for the result as Parquet"),
}


def _build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "cardflow", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        parser_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "formatter_class": formatter,
        }
        subparser = subparsers.add_parser(name, **parser_kwargs)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("run", _run, "source", "store", "output", "multiline")
    add_command("load", _load, "source", "store", "multiline")
    add_command("refresh-database", _refresh_database, "source", "store", "multiline")
    add_command("load-transactions", _load_transactions, "source", "store")
    add_command("publish", _publish, "source", "topic", "multiline")
    add_command(
        "consume", _consume, "topic", "store", "work", "checkpoint", "every", "live"
    )
    add_command("authorize", _authorize, "transactions", "order-by", "store", "work")
    add_command("settle", _settle, "ledger", "store", "output")
    add_command("settle-in-place", _settle_in_place, "ledger", "store")
    add_command("serve", _serve, "store", "cards", "customers")
    add_command(
        "day", _day, "day", "source", "store", "checkpoint", "live", "multiline"
    )
    add_command("archive", _archive, "ledger", "archive")
    add_command("cycle", _cycle, "transactions", "order-by", "store", "work", "base")
    query_parser = add_command("query", _query, "data", "save")
    queries = catalog.queries()
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    summaries = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    query_parser.epilog = "\n".join(summaries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardflow").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


if __name__ == "__main__":
    main()
