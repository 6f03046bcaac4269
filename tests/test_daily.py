"""Tests for consecutive daily runs against one store, including interruptions and reruns."""

from datetime import date

import pytest

from cardflow import catalog
from cardflow.operators.messages import encode
from cardflow.plans.daily import DAILY_TOTALS_TABLE, DailyRun
from cardflow.plans.queries import run_daily_cycles
from cardflow.schemas import CARDS, CUSTOMERS, DAY_TOTALS, KEYED_MESSAGES
from cardflow.sources.dataset import Dataset
from cardflow.sources.folder_store import FolderStore
from tests import plain_model
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    records,
    table,
    to_sorted_tuples,
)

CSV_TRANSACTIONS_SQL = """
WITH members AS (SELECT line_id AS seq, * FROM {csv_cells} WHERE table_name = 'transactions')
FROM {typed_transactions}
"""


def simulate_daily_cycles(spark, folder: str):
    data = Dataset(spark, folder)
    relation = connect_duckdb(folder).sql(catalog.expand_sql(CSV_TRANSACTIONS_SQL))
    rows = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    cards = records(data.cards)
    customers = records(data.customers)
    max_timestamp = max(row["timestamp"] for row in rows if row["timestamp"])
    for day in sorted({(row["timestamp"] or max_timestamp).date() for row in rows}):
        day_rows = [
            row for row in rows if (row["timestamp"] or max_timestamp).date() == day
        ]
        ledger = plain_model.compute_verdicts(day_rows, cards, customers)
        plain_model.settle(ledger, cards, customers)
        amounts = [row["amount"] for row in ledger if row["status"] == "pending"]
        counts = (
            len(day_rows),
            len(day_rows) - len(ledger),
            len(amounts),
            len(ledger) - len(amounts),
        )
        sum_columns = [
            (cards, "current_balance"),
            (cards, "credit_limit"),
            (customers, "credit_score"),
        ]
        totals = (
            sum(row[column] or 0 for row in table_rows)
            for table_rows, column in sum_columns
        )
        yield day, *counts, sum(amounts), *totals


@pytest.mark.parametrize("live", [False, True])
def test_daily_totals_match_reference_implementation(
    spark, data_root, side_by_side, live
):
    def check(live: bool) -> None:
        folder = f"{data_root}/sf0.01"
        totals = run_daily_cycles(spark, folder, live)
        assert totals.schema == DAY_TOTALS
        assert_rows_equal(totals, simulate_daily_cycles(spark, folder))

    side_by_side(check)


def test_daily_run_leaves_one_master_table_version_and_keeps_null_and_duplicate_keys(
    spark, tmp_path
):
    columns = "card_id customer_id card_type_id credit_limit current_balance"
    null_id_card = (None, 1, 8, 1000, 900)
    null_customer_card = (2, None, 9, None, None)
    duplicate_card = (3, 4, 9, 50, 1)
    store = FolderStore(spark, tmp_path / "store").refresh(
        cards=table(
            spark,
            CARDS,
            columns,
            (1, 1, 7, 1000, 500),
            null_id_card,
            null_customer_card,
            duplicate_card,
            duplicate_card,
        ),
        customers=table(
            spark, CUSTOMERS, "customer_id credit_score", (1, 700), (None, 600)
        ),
    )
    # Synthetic test data.
    payload = '{"transaction_id": 1, "card_id": 1, "amount": 300}'
    messages = table(spark, KEYED_MESSAGES, "seq payload", (1, payload), (2, None))
    DailyRun(store, str(tmp_path / "daily")).run(date(2025, 4, 1), messages)

    # Duplicate join keys fan out: each duplicate row matches every result row for that ID.
    expected_cards = [
        null_id_card,
        (1, 1, 7, 800, 800),
        null_customer_card,
        *[duplicate_card] * 4,
    ]
    assert to_sorted_tuples(store.read("cards"), columns) == expected_cards
    assert to_sorted_tuples(store.read("customers"), "customer_id credit_score") == [
        (None, 600),
        (1, 675),
    ]
    for name, schema in {"cards": CARDS, "customers": CUSTOMERS}.items():
        stored_df = store.read(name)
        assert stored_df.schema == schema
        assert len({path.rpartition("/")[0] for path in stored_df.inputFiles()}) == 1
