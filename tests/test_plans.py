"""Tests for column pruning and predicate pushdown in query plans."""

import re

import pytest

from cardflow import catalog


@pytest.mark.parametrize(
    "name, table, columns, pushed_filter",
    [
        ("post_card_balances", "stream_ledger", "card_id amount status", "In(status"),
        ("rescore_customers", "stream_ledger", "card_id amount status", "In(status"),
        (
            "daily_decline_reasons",
            "card_transactions",
            "seq transaction_id card_id timestamp amount location transaction_type",
            "IsNotNull(amount)",
        ),
        (
            "approx_amount_quantiles",
            "card_transactions",
            "card_id amount transaction_type",
            "EqualTo(transaction_type,purchase)",
        ),
        (
            "enrich_transactions",
            "customers",
            "customer_id address",
            "IsNotNull(customer_id)",
        ),
    ],
)
def test_scan_prunes_columns_and_pushes_down_filters(
    spark, awkward_dir, capsys, name, table, columns, pushed_filter
):
    catalog.queries()[name](spark, awkward_dir).explain("formatted")
    (scan,) = (
        node for node in capsys.readouterr().out.split("\n\n") if f"/{table}." in node
    )
    read_schema = scan.partition("ReadSchema: ")[2]
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert pushed_filter in scan
