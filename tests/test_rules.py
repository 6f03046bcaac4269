"""Example-based tests for authorization and settlement, with one row per rule edge case."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardflow.operators.authorization import (
    authorize,
    build_card_terms,
    get_closing_balances,
    explain_declines,
    with_sequence,
)
from cardflow.operators.settlement import settle
from cardflow.policy import Policy, UtilizationBand
from cardflow.schemas import CARD_TRANSACTIONS, CARDS, CUSTOMERS, LEDGER
from cardflow.sources.scratch import materialize
from tests.support import table, to_sorted_tuples

# (card_id, amount, location, transaction_type, expected decline_reason, expected pending_balance)
CASES = [
    (1, 400, "NY 10001", "purchase", None, 800),
    (1, 300, "NY 10001", "purchase", "over_limit", 800),
    (
        1,
        200,
        "NY 19999",
        "purchase",
        None,
        1000,
    ),  # exactly at the limit, after a decline
    (
        1,
        -600,
        "CA 90001",
        "purchase",
        "negative_amount",
        1000,
    ),  # rule 1 takes precedence over 2 and 3
    (
        1,
        -500,
        "CA 90001",
        "refund",
        "large_amount",
        1000,
    ),  # exactly half the limit; rule 2 precedes 3
    (1, -100, "CA 90001", "refund", "far_merchant", 1000),
    (
        1,
        100,
        "CA 90001",
        "purchase",
        "far_merchant",
        1000,
    ),  # rule 3 takes precedence over 4
    (1, -100, "Online", "cancellation", None, 900),
    (1, -10, "NY 10001", "Refund", "negative_amount", 900),
    (1, -10, "NY 10001", None, "negative_amount", 900),
    (2, 300, "CA 90001", "purchase", None, 1200),  # the customer has no ZIP
    (
        3,
        50,
        "NY 12180",
        "purchase",
        "far_merchant",
        0,
    ),  # the house number is parsed as the ZIP
    (3, 500, "CA 90001-1234", "purchase", None, 500),
    (99, 0, "NY 10001", "purchase", "large_amount", 0),  # unknown card
    (5, 0, "NY 10001", "purchase", "large_amount", 0),  # zero limit
    (6, -150, "NY 10001", "refund", None, -100),
    (
        6,
        20,
        "NY 10001",
        "refund",
        None,
        -80,
    ),  # the balance follows the amount's sign, not the type
    (
        7,
        0,
        "NY 10001",
        "purchase",
        "over_limit",
        1200,
    ),  # opening balance exceeds the limit
    (7, -100, "NY 10001", "refund", "over_limit", 1200),
    (7, -250, "NY 10001", "refund", None, 950),
    (7, 0, "NY 10001", "purchase", None, 950),
]


@pytest.fixture(scope="module")
def customers(spark):
    return table(
        spark,
        CUSTOMERS,
        "customer_id address credit_score",
        (1, "10 Oak St, Troy, NY 12180", 700),
        (2, "PO Box 9, Troy, NY", 700),
        (3, "90210 Elm St, Troy, NY 12180", 845),
        (4, "4 Ash St, Troy, NY 12180", 650),
        (5, "5 Fir St, Troy, NY 12180", 600),
        (6, "6 Yew St, Troy, NY 12180", 720),
        (7, "7 Bay St, Troy, NY 12180", 640),
    )


@pytest.fixture(scope="module")
def cards(spark):
    rows = [
        (1, 1, 1000, 400),
        (2, 2, 3000, 900),
        (3, 3, 5000, 0),
        (5, 5, 0, 0),
        (6, 6, 2000, 50),
    ]
    rows += [
        (7, 7, 1000, 1200),
        (8, 7, 1500, 400),
        (9, 77, 1000, 999),
        (10, None, None, None),
    ]
    return table(
        spark, CARDS, "card_id customer_id credit_limit current_balance", *rows
    )


@pytest.fixture(scope="module")
def transactions(spark):
    columns = "seq transaction_id card_id amount location transaction_type"
    rows = ((seq, 100 - seq, *case[:4]) for seq, case in enumerate(CASES))
    return table(
        spark, CARD_TRANSACTIONS, columns, *rows, (-1, None, 1, 50, "", "purchase")
    )


@pytest.fixture(scope="module")
def ledger(transactions, cards, customers):
    return materialize(
        authorize(transactions, build_card_terms(cards, customers)), "examples"
    )


def test_declines_on_first_failed_rule_and_otherwise_updates_balance(ledger):
    expected = [(seq, *case[4:]) for seq, case in enumerate(CASES)]
    assert to_sorted_tuples(ledger, "seq decline_reason pending_balance") == expected


def test_supports_custom_sequence_column(transactions, cards, customers):
    reversed_df = with_sequence(
        transactions.where("seq < 3").drop("seq"), "transaction_id"
    )
    ledger = authorize(reversed_df, build_card_terms(cards, customers))
    assert to_sorted_tuples(ledger, "seq pending_balance") == [
        (98, 600),
        (99, 900),
        (100, 900),
    ]


def test_downstream_filter_does_not_affect_running_balance(
    transactions, cards, customers
):
    ledger_df = authorize(transactions, build_card_terms(cards, customers))
    assert to_sorted_tuples(ledger_df.where(col("seq") == 2), "pending_balance") == [
        (1000,)
    ]


def test_decline_messages_include_failing_values(ledger):
    messages = dict(to_sorted_tuples(explain_declines(ledger), "seq message"))
    assert [messages[seq].partition(" declined: ")[::2] for seq in (1, 3, 4, 5)] == [
        ("Transaction 99", "Pending balance 1100.00 exceeds credit limit 1000.00"),
        ("Transaction 97", "Negative amount for non-refunded/cancelled transaction"),
        ("Transaction 96", "Amount 500.00 is >= 50% of credit limit 1000.00"),
        ("Transaction 95", "Merchant location 90001 too far from customer 12180"),
    ]


def test_settlement_updates_balances_scores_and_limits(ledger, cards, customers):
    result = settle(ledger, cards, customers)
    assert to_sorted_tuples(result.cards, "card_id current_balance credit_limit") == [
        (1, 900, 800),  # 850 is a tie and rounds down, to below the balance
        (2, 1200, 2800),
        (3, 500, 5000),  # a higher score does not raise the limit
        (5, 0, 0),
        (6, -80, 2000),
        (7, 950, 900),
        (
            8,
            400,
            1400,
        ),  # reduced despite having no transactions; 1350 is a tie and rounds up
        (9, 999, 1000),  # unknown customer
        (10, None, None),
    ]
    scores = to_sorted_tuples(result.customers, "customer_id credit_score")
    assert scores == [
        (1, 675),
        (2, 695),
        (3, 860),
        (4, 650),
        (5, 615),
        (6, 720),
        (7, 625),
    ]
    assert {status for (status,) in to_sorted_tuples(result.ledger, "status")} == {
        "approved",
        "declined",
    }


def test_settling_onto_live_balances_posts_twice(ledger, cards, customers):
    result = settle(ledger, cards, customers, base=get_closing_balances(ledger))
    balances = [
        balance
        for _, balance in to_sorted_tuples(result.cards, "card_id current_balance")
    ]
    assert balances == [1400, 1500, 1000, 0, -210, 700, 400, 999, None]


def test_utilization_band_upper_bounds_are_inclusive(spark):
    boundary_cases = [
        (-0.01, 0, 10000),
        (0, 15, 10000),
        (1000, 15, 10000),
        (1000.01, 10, 10000),
        (2000, 10, 10000),
        (2000.01, 5, 10000),
        (3000, 5, 10000),
        (3000.01, -5, 9500),
        (5000, -5, 9500),
        (5000.01, -15, 9000),
        (7000, -15, 9000),
        (7000.01, -25, 8500),
        (15000, -25, 8500),
    ]
    card_rows = ((n, n, 10000, case[0]) for n, case in enumerate(boundary_cases))
    cards = table(
        spark, CARDS, "card_id customer_id credit_limit current_balance", *card_rows
    )
    customers = table(
        spark, CUSTOMERS, "customer_id", *((n,) for n in range(len(boundary_cases)))
    )
    settled_df = settle(table(spark, LEDGER, ""), cards, customers).cards
    expected = [(n, *case[1:]) for n, case in enumerate(boundary_cases)]
    assert to_sorted_tuples(settled_df, "card_id score_change credit_limit") == expected


def test_balance_uses_exact_decimal_arithmetic(spark, customers):
    cards = table(
        spark, CARDS, "card_id credit_limit current_balance", (1, 1000, 999.7)
    )
    rows = [(1, 1, 1, 0.1), (2, 2, 1, 0.2), (3, 3, 1, 0.01)]
    df = table(spark, CARD_TRANSACTIONS, "seq transaction_id card_id amount", *rows)
    statuses = to_sorted_tuples(
        authorize(df, build_card_terms(cards, customers)), "seq status"
    )
    assert statuses == [(1, "pending"), (2, "pending"), (3, "declined")]


def test_custom_policy_applies_to_authorization_and_settlement(
    transactions, cards, customers
):
    bands = (UtilizationBand(60, 1), UtilizationBand(None, -1, Decimal("0.5")))
    policy = Policy(credit_types=("Refund",), large_amount_pct=35, usage_bands=bands)
    ledger = authorize(transactions, build_card_terms(cards, customers), policy)
    reasons = dict(to_sorted_tuples(ledger, "seq decline_reason"))
    assert [reasons[seq] for seq in (0, 1, 7, 8)] == [
        "large_amount",
        None,
        "negative_amount",
        None,
    ]
    settled_df = settle(ledger, cards, customers, policy).cards.where("card_id = 1")
    assert to_sorted_tuples(
        settled_df, "current_balance credit_limit credit_score"
    ) == [(890, 500, 699)]


@pytest.mark.parametrize(
    "bands",
    [
        [(50, 1), (30, -1), (None, -2)],
        [(30, 1), (50, -1)],
        [(30, 1), (None, 1)],
    ],
)
def test_policy_rejects_invalid_utilization_bands(bands):
    with pytest.raises(ValueError):
        Policy(usage_bands=tuple(UtilizationBand(*band) for band in bands))
