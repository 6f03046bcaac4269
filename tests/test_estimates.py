"""Tests that approximate aggregates and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import desc

from cardflow.reports import queries
from cardflow.reports.estimates import estimate_amount_quantiles
from cardflow.reports.ledger import sample_for_audit
from cardflow.schemas import CARD_TRANSACTIONS, CARDS
from cardflow.sources.dataset import Dataset
from tests.support import connect_duckdb, table, to_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def test_approx_cards_per_merchant_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT merchant_name, count(*), count(DISTINCT card_id) FROM card_transactions
           WHERE card_id IS NOT NULL AND merchant_name <> '' GROUP BY ALL ORDER BY ALL"""
    )
    estimated = to_sorted_tuples(queries.approx_cards_per_merchant(spark, folder))
    for (*actual, approx_count), (*expected, exact_count) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert actual == expected and approx_count == pytest.approx(
            exact_count, rel=0.05, abs=2
        )


def test_approx_amount_quantiles_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT card_type_id, list(amount ORDER BY amount)
           FROM card_transactions JOIN cards USING (card_id)
           WHERE transaction_type = 'purchase' AND amount > 0 AND card_type_id IS NOT NULL
           GROUP BY ALL ORDER BY card_type_id"""
    )
    estimated = to_sorted_tuples(queries.approx_amount_quantiles(spark, folder))
    for (actual_type, count, *quantiles), (expected_type, amounts) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert (actual_type, count) == (expected_type, len(amounts))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in amounts
            assert bisect_left(amounts, quantile) <= count * (probability + 0.001) + 1
            assert bisect_right(amounts, quantile) >= count * (probability - 0.001) - 1


def test_approx_rolling_active_cards_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""WITH used AS (
               SELECT timestamp::DATE AS used_on, card_id, count(*) AS uses FROM card_transactions
               WHERE card_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
           SELECT day, sum(uses) FILTER (used_on = day),
                  count(DISTINCT card_id) FILTER (used_on = day),
                  count(DISTINCT card_id) FILTER (used_on > day - 7), count(DISTINCT card_id)
           FROM (SELECT DISTINCT used_on AS day FROM used)
           JOIN used ON used_on BETWEEN day - 29 AND day GROUP BY day ORDER BY day""")
    estimated = to_sorted_tuples(queries.approx_rolling_active_cards(spark, folder))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.06, abs=3
        )


def test_audit_sample_has_expected_stratum_sizes_and_is_deterministic(spark, folder):
    ledger = Dataset(spark, folder).stream_ledger
    sample = to_sorted_tuples(queries.ledger_audit_sample(spark, folder))
    declined_count = ledger.where("status = 'declined'").count()
    strata = {
        ("declined", 10): declined_count,
        ("other", 100): ledger.count() - declined_count,
    }
    for stratum, row_count in strata.items():
        expected_size = row_count / stratum[1]
        assert abs(
            sum(row[-2:] == stratum for row in sample) - expected_size
        ) <= 5 * math.sqrt(expected_size)
    assert (
        to_sorted_tuples(
            sample_for_audit(ledger.repartition(5).sortWithinPartitions(desc("seq")))
        )
        == sample
    )
    assert to_sorted_tuples(sample_for_audit(ledger, seed=1)) != sample


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = {1: ["99999999999999.99"], 2: ["0.07"]}
    amounts[3] = [f"9999999999999999.{cents:02}" for cents in range(100)]
    rows = [
        (card_id, amount, "purchase")
        for card_id, card_amounts in amounts.items()
        for amount in card_amounts
    ]
    purchases = table(
        spark, CARD_TRANSACTIONS, "card_id amount transaction_type", *rows
    )
    cards = table(spark, CARDS, "card_id card_type_id", (1, 1), (2, 2), (3, 3))
    actual = [
        list(map(str, row[2:]))
        for row in to_sorted_tuples(estimate_amount_quantiles(purchases, cards))
    ]
    assert actual == [
        amounts[1] * 3,
        amounts[2] * 3,
        [amounts[3][i] for i in (49, 89, 98)],
    ]
