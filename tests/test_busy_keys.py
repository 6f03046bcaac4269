"""Tests that a hot key holding a third of the rows is split across tasks without changing results."""

import random
from collections import defaultdict
from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, floor, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from cardflow.operators import running_balance, set_similarity, timelines
from cardflow.operators.authorization import authorize, build_card_terms
from cardflow.operators.keyed import lookup_join
from cardflow.operators.running_balance import STRETCH_ROWS_SETTING
from cardflow.operators.timelines import SLICE_COLUMN, SlicedWindow
from cardflow.schemas import CARD_TRANSACTIONS, CARDS, CUSTOMERS
from cardflow.streaming.sink import Sink
from tests import plain_model
from tests.support import (
    assert_rows_equal,
    records,
    settings,
    small_slices,
    table,
    to_sorted_tuples,
)

NUMBERS_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("key", "place", "value")]
)
# Force shuffle joins even for small inputs, and let AQE split their skewed partitions.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame in which key 0 holds a third of the rows, in one contiguous range."""
    key = when(col("id") < num_rows // 3, 0).otherwise(col("id") % 5000 + 1)
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), col("id").alias("place")
    )


def test_window_functions_are_exact_across_slices(spark):
    rng = random.Random(1)
    keys = [1, 1, 1, None, None, *range(2, 8)]
    rows = [
        (rng.choice(keys), n, rng.choice([None, None, rng.randint(-9, 9)]))
        for n in range(400)
    ]
    rows += [(8, n, 5 if n == 0 else None) for n in range(100)] + [(9, 0, None)]
    rows_by_key, expected = defaultdict(list), []
    for row in rows:
        rows_by_key[row[0]].append(row)
    for key_rows in rows_by_key.values():
        positions = [None, *(position for _, position, _ in key_rows), None]
        for i, row in enumerate(key_rows):
            preceding = [value for _, _, value in key_rows[:i] if value is not None]
            sums = sum(preceding), sum(value or 0 for _, _, value in key_rows)
            max_min_last = (
                (max(preceding), min(preceding), preceding[-1])
                if preceding
                else (None,) * 3
            )
            expected.append(
                (*row, *sums, *max_min_last, positions[i], positions[i + 2])
            )

    numbers_df = table(spark, NUMBERS_SCHEMA, "key place value", *rows)
    value = col("value")
    with small_slices(spark, 20):
        sliced_window = SlicedWindow.of(numbers_df, ["key"], ["place"])
    assert sliced_window.most_slices > 4
    for window in (sliced_window, sliced_window.uncut()):
        result_df = window.scan(
            numbers_df,
            so_far=timelines.sum_before(value),
            overall=timelines.sum_overall(value),
            greatest=timelines.max_before(value),
            least=timelines.min_before(value),
            last=timelines.last_before(value),
            previous=timelines.previous_row("place"),
            next=timelines.next_row("place"),
        )
        lag_lead_columns = {name: col(name).place for name in ("previous", "next")}
        assert_rows_equal(result_df.withColumns(lag_lead_columns), expected)


def test_slices_stay_near_target_size_and_only_hot_keys_are_split(spark):
    df = make_skewed_df(spark, 300_000)
    with small_slices(spark, 5_000):
        window = SlicedWindow.of(df, ["key"], ["place"])
    slice_sizes = to_sorted_tuples(
        window.sliced(df).groupBy("key", SLICE_COLUMN).count()
    )
    assert max(size for _, _, size in slice_sizes) < 10_000
    assert {key for key, slice_id, _ in slice_sizes if slice_id > 0} == {0}


def test_slices_grow_until_boundaries_fit_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(timelines, "MAX_CUTS", 10)
    with small_slices(spark, 500):
        assert (
            1
            < SlicedWindow.of(
                make_skewed_df(spark, 90_000), ["key"], ["place"]
            ).most_slices
            <= 11
        )


def test_supports_thousands_of_slices_per_key(spark):
    df = spark.range(20_000).select(lit(0).alias("key"), col("id").alias("place"))
    with small_slices(spark, 1):
        window = SlicedWindow.of(df, ["key"], ["place"])
    assert window.most_slices > 10_000
    result_df = window.scan(df, before=timelines.sum_before(lit(1)))
    assert result_df.where("before = place").count() == 20_000


def test_lookup_join_between_aggregations_splits_hot_key(spark, capsys):
    df = make_skewed_df(spark, 60_000)
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    with settings(
        spark, SHUFFLE_JOIN_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": False}
    ):
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").sum("place", "count"), capsys
        )


def test_lookup_join_in_micro_batch_splits_hot_key(spark, capsys, tmp_path):
    df, plans = make_skewed_df(spark, 60_000), []
    df.write.mode("append").parquet(str(tmp_path))

    def capture_join_plan(batch_df, _):
        plans.append(
            get_final_plan(
                lookup_join(batch_df, df.groupBy("key").count(), "key"), capsys
            )
        )

    with settings(spark, SHUFFLE_JOIN_CONF):
        stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path))
        Sink.scratch(spark).start(stream_df, capture_join_plan).awaitTermination()
    assert "skew=true" in plans[0]


def test_members_shared_by_all_sets_generate_no_candidate_pairs(spark):
    set_id = floor(col("id") / 16)
    position = col("id") % 16
    member = when(position < 6, -position).otherwise(col("id"))
    sets_df = spark.range(16 * 500).select(set_id.alias("id"), member.alias("member"))
    ranked_df = set_similarity._rank_members_by_frequency(
        sets_df.withColumn("size", lit(16))
    )
    assert set_similarity._generate_candidate_pairs(
        ranked_df, Fraction(1, 4), min_size=5
    ).isEmpty()


def make_hot_card_tables(spark, amounts: list[float], credit_limit: int):
    columns = "seq transaction_id card_id amount transaction_type"
    rows = [(n, n, 1, amount, "refund") for n, amount in enumerate(amounts)]
    rows += [(-n, n, 2 + n % 400, 30, "purchase") for n in range(1, 2000)]
    card_rows = [
        (1, credit_limit, 0.37),
        *((card_id, 100, 0) for card_id in range(2, 300)),
    ]
    cards_df = table(spark, CARDS, "card_id credit_limit current_balance", *card_rows)
    return (
        table(spark, CARD_TRANSACTIONS, columns, *rows),
        cards_df,
        table(spark, CUSTOMERS, ""),
    )


@pytest.mark.parametrize(
    "choices, limit, count, most_passes",
    [
        pytest.param([3.01, 7, -2.5], 10**6, 12_000, 1, id="far below the limit"),
        pytest.param(
            [1, 2, 3, 5, 8, -4], 5_000, 12_000, 4, id="reaches the limit and stays"
        ),
        pytest.param(
            [41.03, 17.77, 29.31, -37.19], 100, 2_000, 5, id="never forgets its start"
        ),
    ],
)
def test_hot_card_authorization_matches_reference_within_max_passes(
    spark, monkeypatch, choices, limit, count, most_passes
):
    confirm_spy = Mock(wraps=running_balance._confirm)
    monkeypatch.setattr(running_balance, "_confirm", confirm_spy)
    amounts = random.Random(2).choices(choices, k=count)
    transactions_df, cards_df, customers_df = tables = make_hot_card_tables(
        spark, amounts, limit
    )
    columns = ["seq", "decline_reason", "pending_balance"]
    expected = plain_model.compute_verdicts(*map(records, tables))

    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        STRETCH_ROWS_SETTING: 500,
    }
    with small_slices(spark, 125), settings(
        spark, SHUFFLE_JOIN_CONF | small_batch_conf
    ):
        decisions_df = authorize(
            transactions_df, build_card_terms(cards_df, customers_df)
        )
        assert_rows_equal(
            decisions_df.select(*columns),
            ([row[n] for n in columns] for row in expected),
        )
    assert 1 <= confirm_spy.call_count <= most_passes


def test_authorization_shuffles_transactions_once(spark, capsys):
    transactions_df, cards_df, _ = make_hot_card_tables(spark, [1] * 3000, 10**6)
    terms_df = cards_df.withColumn("customer_zip", col("card_number"))
    with small_slices(spark, 500), settings(
        spark, SHUFFLE_JOIN_CONF | {STRETCH_ROWS_SETTING: 1000}
    ):
        plan = get_final_plan(authorize(transactions_df, terms_df), capsys)
    # Expect one shuffle for transactions and one for cards, both salted by the slice column.
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 2 and all(SLICE_COLUMN in line for line in shuffles)
