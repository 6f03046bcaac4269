"""Tests that jobs which fan out rows after a shuffle keep the row count per task bounded."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from cardflow.operators.authorization import build_card_terms
from cardflow.operators.timelines import TASK_ROWS_SETTING
from cardflow.reports import verdicts
from cardflow.risk.velocity import with_velocity_features
from cardflow.schemas import CARD_TRANSACTIONS, CARDS, CUSTOMERS
from tests.support import settings, small_slices, table, to_sorted_tuples

ROWS_PER_TASK = 1000


@pytest.fixture(scope="module")
def transactions(spark):
    """Return skewed transactions in which card 0 has a third of the rows."""
    rows = [
        (
            n,
            n,
            n % 1000 if n % 3 else 0,
            n % 70,
            f"2025-01-{n % 9 + 1:02} 12:{n % 59:02}",
        )
        for n in range(6000)
    ]
    return table(
        spark, CARD_TRANSACTIONS, "seq transaction_id card_id amount timestamp", *rows
    )


def get_max_task_size(df) -> int:
    arrow_table = df.withColumn("task", spark_partition_id()).toArrow()
    return max(arrow_table["task"].value_counts().field("counts").to_pylist())


@pytest.mark.parametrize("study, copies", [("thresholds", 5), ("limits", 2)])
def test_replay_partitions_are_sized_by_expanded_row_count(
    spark, transactions, monkeypatch, study, copies
):
    judge_spy = Mock(wraps=verdicts.judge)
    monkeypatch.setattr(verdicts, "judge", judge_spy)
    unskewed_df = transactions.where("card_id > 0")
    customers = table(spark, CUSTOMERS, "")
    old_cards, new_cards = (
        table(
            spark,
            CARDS,
            "card_id credit_limit",
            *((card_id, limit) for card_id in range(1000)),
        )
        for limit in (120, 100)
    )

    def run_replay() -> list[tuple]:
        if study == "thresholds":
            return to_sorted_tuples(
                verdicts.replay_thresholds(
                    unskewed_df, build_card_terms(old_cards, customers)
                )
            )
        return to_sorted_tuples(
            verdicts.compute_limit_cut_impact(
                unskewed_df, old_cards, new_cards, customers
            )
        )

    expected = run_replay()
    with settings(spark, {TASK_ROWS_SETTING: ROWS_PER_TASK}):
        assert run_replay() == expected != []
    assert get_max_task_size(judge_spy.call_args.args[0]) * copies < 2 * ROWS_PER_TASK


def test_velocity_partitions_are_sized_by_event_count_under_skew(spark, transactions):
    expected = to_sorted_tuples(with_velocity_features(transactions))
    with settings(spark, {TASK_ROWS_SETTING: ROWS_PER_TASK}), small_slices(
        spark, ROWS_PER_TASK // 4
    ):
        features_df = with_velocity_features(transactions)
    assert to_sorted_tuples(features_df) == expected
    assert get_max_task_size(features_df) * 4 < 2 * ROWS_PER_TASK
