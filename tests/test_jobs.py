"""End-to-end job tests covering stored output, idempotency and failure recovery."""

import csv
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from cardflow import catalog, cli
from cardflow.operators.changes import with_version_columns
from cardflow.plans import authorize, cycle, posting, serve, settle
from cardflow.schemas import (
    CARD_UPDATES,
    CARDS,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    LEDGER_FILE,
)
from cardflow.sources.csv_results import write_csv
from cardflow.sources.dataset import Dataset
from cardflow.sources.folder_store import FolderStore
from tests.support import (
    assert_matches_sql,
    records,
    small_slices,
    table,
    to_sorted_tuples,
)

ACCOUNT_COLUMNS = "card_id, customer_id, current_balance, credit_limit, credit_score"
# The served card after processing the `drop` fixture: balance 400 + 400 + 200, 100% utilization.
EXPECTED_SERVED_ROWS = [(1, 1, 1000, 800, 675)]


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def masters(spark, data, tmp_path):
    store = FolderStore(spark, tmp_path / "masters")
    return store.refresh(cards=data.cards, customers=data.customers)


@pytest.fixture
def drop(tmp_path) -> str:
    """Write synthetic source CSVs for one card. The fourth transaction is deliberately malformed."""
    folder = tmp_path / "drop"
    folder.mkdir()
    files = {
        "customers": 'customer_id,address,credit_score\n1,"1 Oak St, Troy 12180",700\n',
        "cards": "card_id,customer_id,credit_limit,current_balance\n1,1,1000.0,400\n",
        "credit_card_types": "card_type_id,name\n1,Basic\n",
        "transactions": "transaction_id,card_id,amount\n9,1,400\n8,1,300\n7,01,200\n6,1,$5\n",
    }
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def read_exported_rows(folder: Path) -> list[dict]:
    lines_per_file = (
        part_file.read_text().splitlines(keepends=True)
        for part_file in folder.glob("*.csv")
    )
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def fail_once(monkeypatch, target, name: str) -> None:
    def unpatch_and_raise(*_, **__):
        monkeypatch.undo()
        raise InterruptedError

    monkeypatch.setattr(target, name, unpatch_and_raise)


def test_authorization_writes_every_row_to_ledger_or_quarantine(spark, data, tmp_path):
    store = FolderStore(spark, tmp_path)
    processed_count = authorize.run_authorization(data.card_transactions, data, store)
    ledger = to_sorted_tuples(store.read(authorize.LEDGER_TABLE), "seq")
    rejected = to_sorted_tuples(store.read(authorize.QUARANTINE_TABLE), "seq")
    assert processed_count == len(ledger) and rejected
    assert sorted(ledger + rejected) == to_sorted_tuples(data.card_transactions, "seq")


def test_task_retries_do_not_change_ledger_or_processed_count(
    spark, data, awkward_dir, tmp_path
):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    class FailingStore(FolderStore):
        def refresh(self, **tables):
            flaky_tables = {
                name: df.mapInArrow(fail_on_first_attempt, df.schema)
                for name, df in tables.items()
            }
            return super().refresh(**flaky_tables)

    store = FailingStore(spark, tmp_path)
    with small_slices(spark, 40):
        processed_count = authorize.run_authorization(
            data.card_transactions, data, store
        )
    expected_sql = catalog.get_expected_sql("authorize_transactions")
    assert processed_count == assert_matches_sql(
        store.read(authorize.LEDGER_TABLE), expected_sql, awkward_dir
    )


def test_settlement_rerun_overwrites_result_files(data, awkward_dir, tmp_path):
    for _ in range(2):
        result = settle.run_settlement(data.stream_ledger, data, str(tmp_path))
    expected_sql = catalog.expand_sql(
        f"SELECT {ACCOUNT_COLUMNS} FROM {{settle_ledger}}"
    )
    assert_matches_sql(
        result.cards.select(*ACCOUNT_COLUMNS.split(", ")), expected_sql, awkward_dir
    )
    for name, schema, source_df in [
        (settle.SETTLED_LEDGER_FILES, LEDGER_FILE, data.stream_ledger),
        (settle.CARD_FILES, CARDS, data.cards),
        (settle.CUSTOMER_FILES, CUSTOMERS, data.customers),
    ]:
        rows = read_exported_rows(tmp_path / name)
        assert list(rows[0]) == schema.names and len(rows) == source_df.count()
        assert all(row.get("status") != "pending" for row in rows)


def test_serve_updates_only_served_columns_of_matched_rows(spark, tmp_path):
    card_columns = "card_id card_number credit_limit current_balance"
    store = FolderStore(spark, tmp_path / "store").refresh(
        cards=table(spark, CARDS, card_columns, (1, "kept", 10, 1), (2, "", 20, 2)),
        customers=table(
            spark, CUSTOMERS, "customer_id name credit_score", (1, " kept ", 700)
        ),
    )
    card_updates = [
        (5, 1, "new", None, 5),
        (4, 1, "old", 40, 4),
        (6, 3, "", 0, 0),
        (7, None, "", 0, 0),
    ]
    updates = {
        "cards": table(spark, CARD_UPDATES, f"seq {card_columns}", *card_updates),
        "customers": table(
            spark,
            CUSTOMER_UPDATES,
            "seq customer_id name credit_score",
            (1, 1, 'a,"\nb', 901),
        ),
    }
    paths = {
        name: write_csv(df, str(tmp_path), name, df.schema)
        for name, df in updates.items()
    }
    for _ in range(2):
        serve.run_serve(spark, store, **paths)
        assert to_sorted_tuples(store.read("cards"), card_columns) == [
            (1, "kept", None, 5),
            (2, "", 20, 2),
        ]
        assert to_sorted_tuples(store.read("customers"), "name credit_score") == [
            (" kept ", 901)
        ]


def test_merge_is_idempotent(spark, data, tmp_path):
    store = FolderStore(spark, tmp_path).refresh(cards=with_version_columns(data.cards))
    serve.run_merge(store, "cards", data.card_updates)
    merged = to_sorted_tuples(store.read("cards"))
    serve.run_merge(store, "cards", data.card_updates)
    assert to_sorted_tuples(store.read("cards")) == merged


def test_posting_handles_duplicate_overlapping_and_out_of_order_batches(
    data, masters, awkward_dir
):
    batch_filters = [
        "seq >= 4000",
        "seq < 2000",
        "seq BETWEEN 1000 AND 5000",
        "seq < 2000",
        "false",
    ]
    for batch_filter in batch_filters:
        posting.post_delivery(data.stream_ledger.where(batch_filter), masters)
    expected_sql = catalog.expand_sql(
        "SELECT card_id, closing_balance::DECIMAL(18, 2) AS current_balance, posted_rows"
        " FROM {post_card_balances}"
    )
    status_df = posting.get_posting_status(masters).drop("last_posted_seq")
    assert_matches_sql(status_df, expected_sql, awkward_dir)


def test_settle_in_place_applies_exactly_once_after_failed_commit(
    data, masters, awkward_dir, monkeypatch
):
    fail_once(monkeypatch, masters, "_try_commit")
    with pytest.raises(InterruptedError):
        posting.settle_in_place(data.stream_ledger, masters)
    assert [posting.settle_in_place(data.stream_ledger, masters) for _ in range(2)] == [
        True,
        False,
    ]
    expected_sql = catalog.expand_sql(
        f"SELECT {ACCOUNT_COLUMNS} FROM {{settle_ledger}}"
    )
    assert_matches_sql(serve.read_served_accounts(masters), expected_sql, awkward_dir)


def test_settle_in_place_rejects_null_seq(data, masters):
    null_seq_ledger = data.stream_ledger.withColumn("seq", lit(None).cast("long"))
    with pytest.raises(ValueError, match="seq"):
        posting.settle_in_place(null_seq_ledger, masters)


def test_cycle_resumes_after_stage_failure_without_double_posting(
    spark, data, masters, awkward_dir, tmp_path, monkeypatch
):
    work_store = FolderStore(spark, tmp_path / "work")
    for stage in ("prepare_settlement", "stage_results"):
        fail_once(monkeypatch, cycle, stage)
        with pytest.raises(InterruptedError):
            cycle.run_cycle(data.card_transactions, masters, work_store)
    for _ in range(2):
        cycle.run_cycle(data.card_transactions, masters, work_store)
    expected_sql = f"SELECT {ACCOUNT_COLUMNS} FROM {{authorize_settle_serve}} WHERE base = 'opening'"
    assert_matches_sql(
        serve.read_served_accounts(masters),
        catalog.expand_sql(expected_sql),
        awkward_dir,
    )


def test_full_pipeline_resumes_after_stage_failure(spark, drop, tmp_path, monkeypatch):
    store = FolderStore(spark, tmp_path / "store")
    output_dir = tmp_path / "output"
    cli_args = [
        "run",
        "--source",
        drop,
        "--store",
        store.folder.path,
        "--output",
        str(output_dir),
    ]
    for stage in ("run_publish", "start_consumer", "prepare_settlement", "serve"):
        fail_once(monkeypatch, cycle, stage)
        with pytest.raises(InterruptedError):
            cli.main(cli_args)
    for _ in range(2):
        cli.main(cli_args)
        assert (
            to_sorted_tuples(serve.read_served_accounts(store)) == EXPECTED_SERVED_ROWS
        )
    for name, accepted_status in [
        ("ledger", "pending"),
        ("settled_ledger", "approved"),
    ]:
        statuses = {
            row["transaction_id"]: row["status"]
            for row in read_exported_rows(output_dir / name)
        }
        assert statuses == {"9": accepted_status, "8": "declined", "7": accepted_status}
    for run_id in ("1", "2"):
        rejected_df = FolderStore(spark, output_dir / "runs" / run_id).read(
            "rejected_messages"
        )
        assert [row["reason"] for row in records(rejected_df)] == ["bad_amount"]


@pytest.mark.parametrize(
    "live", [False, True], ids=["pending balances", "live balances"]
)
def test_daily_runs_post_each_amount_exactly_once(spark, drop, tmp_path, live):
    store = FolderStore(spark, tmp_path / "store")
    results_dir = tmp_path / "results"
    work_dir = f"{tmp_path}/store" if live else f"{tmp_path}/work"

    def run_cli(command: str) -> None:
        cli.main([*command.split(), "--store", store.folder.path])

    def submit_charges(*amounts: int) -> None:
        lines = [
            "transaction_id,card_id,amount",
            *(f"{amount},1,{amount}" for amount in amounts),
        ]
        Path(drop, "transactions.csv").write_text("\n".join(lines))
        cli.main(f"publish --source {drop} --topic {tmp_path}/topic".split())
        stream_args = f"--topic {tmp_path}/topic --checkpoint {tmp_path}/checkpoint"
        run_cli(f"consume {stream_args} --work {work_dir} {'--live' * live}")

    def read_account() -> tuple:
        return to_sorted_tuples(
            serve.read_served_accounts(store),
            "current_balance credit_limit credit_score",
        )[0]

    settle_command = f"settle --ledger {work_dir} --output {results_dir}"
    serve_command = f"serve --cards {results_dir}/settled_cards --customers {results_dir}/settled_customers"
    run_cli(f"load --source {drop}")
    submit_charges(200)
    for command in (
        settle_command,
        serve_command,
        serve_command,
        settle_command,
        serve_command,
    ):
        run_cli(command)
    assert read_account() == (600, 900, 685)

    # The stream keeps consuming between settle and serve, so a charge of 51 then exceeds the
    # credit limit.
    submit_charges(100)
    run_cli(settle_command)
    submit_charges(50)
    run_cli(serve_command)
    assert read_account() == (750 if live else 700, 800, 660)
    submit_charges(51, 49)
    for _ in range(2):
        run_cli(f"settle-in-place --ledger {work_dir}")
    assert read_account() == (400 + 200 + 100 + 50 + 49, 700, 635)


@pytest.mark.parametrize(
    "commands",
    [
        ["cycle --transactions {rows} --work {work}"],
        [
            "authorize --transactions {rows} --work {work}",
            "settle-in-place --ledger {work}",
        ],
    ],
    ids=["cycle", "authorize and settle in place"],
)
def test_cli_processes_transactions_table(masters, awkward_dir, tmp_path, commands):
    paths = {
        "rows": f"{awkward_dir}/card_transactions.parquet",
        "work": tmp_path / "work",
    }
    for command in commands:
        cli.main([*command.format(**paths).split(), "--store", masters.folder.path])
    expected_sql = f"SELECT {ACCOUNT_COLUMNS} FROM {{authorize_settle_serve}} WHERE base = 'opening'"
    assert_matches_sql(
        serve.read_served_accounts(masters),
        catalog.expand_sql(expected_sql),
        awkward_dir,
    )


def test_cli_settles_single_csv_ledger(masters, tmp_path):
    ledger_path = tmp_path / "ledger.csv"
    ledger_path.write_text(
        ",".join(LEDGER_FILE.names) + "\r\n1,1,Shop,,5.5,,purchase,,pending,5.5\r\n"
    )
    cli.main(
        f"settle --ledger {ledger_path} --store {masters.folder.path} --output {tmp_path}".split()
    )
    (row,) = read_exported_rows(tmp_path / settle.SETTLED_LEDGER_FILES)
    assert (row["amount"], row["status"]) == ("5.50", "approved")


def test_cli_runs_query_and_saves_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "processed_counts",
            "--data",
            awkward_dir,
            "--save",
            f"{tmp_path}/counts",
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/counts"), "processed") == [
        (600,)
    ]
