"""Tests that iterative and sub-quadratic jobs match brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from cardflow import catalog
from cardflow.operators import set_similarity
from cardflow.operators.graphs import connected_components
from cardflow.reports import queries as reports
from cardflow.reports.merchants import find_similar_merchants
from cardflow.risk import queries as risk
from cardflow.risk.networks import (
    find_chain_roots,
    find_linked_customers,
    propagate_fraud_risk,
)
from cardflow.schemas import CARD_TRANSACTIONS, CARDS, CUSTOMERS
from cardflow.sources.dataset import Dataset
from tests import awkward, plain_model
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    records,
    small_slices,
    table,
    to_sorted_tuples,
)


def get_owner_score(card: dict, customers: list[dict]) -> int | None:
    scores = {
        customer["customer_id"]: customer["credit_score"] for customer in customers
    }
    return scores.get(card["customer_id"])


@pytest.mark.parametrize("slice_rows", [1000, 4])
def test_repeated_limit_reviews_match_reference(spark, awkward_dir, slice_rows):
    dataset = Dataset(spark, awkward_dir)
    customers = records(dataset.customers)
    cards = records(dataset.cards.join(dataset.customers, "customer_id", "left_semi"))
    last_changed_round = {}
    for review_round in range(1, 13):
        previous_limits = [card["credit_limit"] for card in cards]
        plain_model.settle([], cards, customers)
        changed_cards = (
            card
            for card, limit in zip(cards, previous_limits)
            if card["credit_limit"] != limit
        )
        last_changed_round |= {card["card_id"]: review_round for card in changed_cards}
    expected = (
        (
            c["card_id"],
            c["customer_id"],
            c["credit_limit"],
            get_owner_score(c, customers),
        )
        + (last_changed_round.get(c["card_id"]),)
        for c in cards
    )
    assert len(set(last_changed_round.values())) > 2
    with small_slices(spark, slice_rows):
        assert_rows_equal(reports.repeated_limit_reviews(spark, awkward_dir), expected)


def test_monthly_cycle_backtest_matches_reference(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    cards = records(dataset.cards)
    customers = records(dataset.customers)
    rows_by_month = defaultdict(list)
    for row in records(dataset.card_transactions.where("timestamp IS NOT NULL")):
        rows_by_month[row["timestamp"].date().replace(day=1)].append(row)
    expected = []
    for month in sorted(rows_by_month):
        ledger = plain_model.compute_verdicts(rows_by_month[month], cards, customers)
        plain_model.settle(ledger, cards, customers)
        counts = Counter((row["card_id"], row["status"]) for row in ledger)
        for card in cards:
            status_counts = (
                counts[card["card_id"], status] for status in ("pending", "declined")
            )
            state = (
                card["current_balance"],
                card["credit_limit"],
                get_owner_score(card, customers),
            )
            expected.append((month, card["card_id"], *status_counts, *state))
    assert_rows_equal(reports.monthly_cycle_backtest(spark, awkward_dir), expected)


def test_risk_propagation_matches_personalized_pagerank(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    fraud_ids = {
        label["transaction_id"]
        for label in records(dataset.fraud_labels.where("is_fraud"))
    }
    neighbors, seeds = defaultdict(set), set()
    for row in records(
        dataset.card_transactions.where("card_id IS NOT NULL AND merchant_name != ''")
    ):
        card = ("card", str(row["card_id"]))
        merchant = ("merchant", row["merchant_name"])
        neighbors[card].add(merchant)
        neighbors[merchant].add(card)
        if row["transaction_id"] in fraud_ids:
            seeds.add(card)
    scores = initial_scores = {node: (node in seeds) / len(seeds) for node in neighbors}
    for _ in range(10):
        contributions = {
            node: scores[node] / len(adjacent) for node, adjacent in neighbors.items()
        }
        scores = {
            n: 0.15 * initial_scores[n]
            + 0.85 * sum(map(contributions.get, neighbors[n]))
            for n in neighbors
        }

    expected = [(*node, score) for node, score in scores.items()]
    assert_rows_equal(risk.fraud_risk_propagation(spark, awkward_dir), expected)
    unseeded_df = propagate_fraud_risk(
        dataset.card_transactions, dataset.fraud_labels.limit(0), steps=2
    )
    assert_rows_equal(unseeded_df, [(*node, 0.0) for node in neighbors])


def test_chain_roots_with_long_chains_cycles_and_dangling_references(spark):
    parents = {0: None, 1000: 999_999, 2000: 2000, 3000: 3002, 3001: 3000, 3002: 3001}
    parents |= {
        n: n - 1 for n in [*range(1, 300), 1001, 1002, 2001, *range(3003, 3040)]
    }
    rows = [(n, n, parent) for n, parent in parents.items()] + [(9000, 0, 2000)]
    columns = "seq transaction_id related_transaction_id"
    transactions_df = table(spark, CARD_TRANSACTIONS, columns, *rows)
    expected = [(n, 0, n, "complete") for n in range(300)]
    expected += [(n, 1000, n - 1000, "dangling") for n in (1000, 1001, 1002)]
    expected += [(n, None, None, "loop") for n in parents if n >= 2000]
    assert_rows_equal(find_chain_roots(transactions_df), expected)


def test_connected_components_with_long_paths_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    pairs = [
        *itertools.pairwise(path),
        *(rng.sample(range(200, 500), 2) for _ in range(200)),
    ]
    component_by_node = {node: {node} for pair in pairs for node in pair}
    for src, dst in pairs:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high long, low long"
    )
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows_equal(connected_components(edges_df), expected)


def test_links_customers_by_normalized_contact_details(spark):
    # Synthetic contact details.
    customers = table(
        spark,
        CUSTOMERS,
        "customer_id phone_number email address",
        (4, "(555) 010-1", None, ""),
        (3, "5550101", " É@example.test", " "),
        (2, None, "é@EXAMPLE.test ", "1 Oak St"),
        (1, "000-000", "", " 1 OAK ST"),
        (5, "000000", "", "5550101"),
        (6, "５５５", "1 oak st", " "),
    )
    card_rows = [(1, 1, 100, 10), (2, 4, 200, None), (3, 4, None, 5), (4, 9, 1, 1)]
    cards = table(
        spark, CARDS, "card_id customer_id credit_limit current_balance", *card_rows
    )
    expected = [(n, 1, 4, 300, 15) for n in (1, 2, 3, 4)] + [
        (n, n, 1, 0, 0) for n in (5, 6)
    ]
    assert to_sorted_tuples(find_linked_customers(customers, cards)) == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(3, 5)])
@pytest.mark.parametrize("widespread_sets", [40, 200])
def test_finds_all_pairs_meeting_jaccard_threshold(
    spark, monkeypatch, threshold, widespread_sets
):
    monkeypatch.setattr(set_similarity, "_WIDESPREAD_SETS", widespread_sets)
    rng = random.Random(4)
    # Card 0 is used at every merchant, and sets of very different sizes overlap.
    sizes = [rng.choice([3, 4, 5, 6, 9, 16, 20, 24, 40]) for _ in range(150)]
    card_sets = {
        f"m{n}": {0, *rng.sample(range(size + 6), size)} for n, size in enumerate(sizes)
    }
    expected = []
    for left, right in itertools.combinations(
        sorted(n for n in card_sets if len(card_sets[n]) >= 5), 2
    ):
        overlap = len(card_sets[left] & card_sets[right])
        union_size = len(card_sets[left] | card_sets[right])
        if Fraction(overlap, union_size) >= threshold:
            expected.append((left, right, overlap, overlap / union_size))
    rows = [(name, card) for name in card_sets for card in [*card_sets[name], 0, None]]
    transactions_df = table(spark, CARD_TRANSACTIONS, "merchant_name card_id", *rows)
    assert_rows_equal(find_similar_merchants(transactions_df, threshold), expected)


def test_cards_shared_by_all_merchants_do_not_cause_quadratic_join(spark, monkeypatch):
    original_join = set_similarity._meetings
    join_row_counts = []

    def spy_on_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(set_similarity, "_meetings", spy_on_join)
    for num_merchants in (1500, 3000):
        # All merchants share 10 of their 30 cards; the first two also share the other 20.
        card_id_expr = "if(id % 30 < 10, -(id % 30), greatest(id div 30, 1) * 30 + id % 30) AS card_id"
        transactions_df = spark.range(30 * num_merchants).selectExpr(
            "string(id div 30) AS merchant_name", card_id_expr
        )
        assert_rows_equal(
            find_similar_merchants(transactions_df, Fraction(1, 4)),
            [("0", "1", 30, 1.0)],
        )
    assert join_row_counts[1] < 2.1 * join_row_counts[0]


def test_retries_after_decline_with_hot_card_merchant_pair(spark, tmp_path):
    rng = random.Random(5)
    ledger = [
        {
            "seq": seq,
            "card_id": 1,
            "merchant_name": "",
            "timestamp": datetime(1969, 12, 31, 23)
            + timedelta(minutes=5 * rng.randrange(20)),
            "amount": rng.randint(1, 50 if status == "pending" else 60),
            "status": status,
        }
        for seq, status in enumerate(rng.choices(["pending", "declined"], k=1500))
    ]
    dataset_dir = awkward.write_dataset(tmp_path, {"stream_ledger": ledger})
    with small_slices(spark, 50):
        result_df = risk.retries_after_decline(spark, dataset_dir)
    assert (
        assert_matches_sql(
            result_df, catalog.get_expected_sql("retries_after_decline"), dataset_dir
        )
        > 600
    )
