import numpy as np
import pyarrow as pa
import pytest

from cardflow.llm import linear, queries
from cardflow.llm.quality import LabelModel
from cardflow.llm.quality_signals import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    WordFeatures,
)
from tests.llm.brute_force import tokenize_on_whitespace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_stored_rows,
    with_edge_case_rows,
    write_dataset,
)


def get_labellers_voting_bad(text: str) -> set[str]:
    votes = WordFeatures(pa.array([text])).votes()[0]
    return {name for name, vote in zip(LABELING_FUNCTIONS, votes) if vote == BAD}


def test_labeling_functions_overlap():
    assert (
        get_labellers_voting_bad("The cat sat on a mat, and a dog lay by the door.")
        == set()
    )
    assert get_labellers_voting_bad("BUY NOW ### " * 20) >= {
        "with_symbols",
        "in_capitals",
        "in_repeated_pairs",
    }
    assert get_labellers_voting_bad("spam " * 60) >= {
        "same_as_previous",
        "in_repeated_pairs",
        "most_common",
    }


def test_votes_and_features_are_independent_of_batching():
    texts = ["a b a b", "b a b a.", *EDGE_CASE_TEXTS]
    batched = WordFeatures(pa.array(texts))
    for index, text in enumerate(texts):
        single = WordFeatures(pa.array([text], pa.string()))
        assert (single.votes()[0] == batched.votes()[index]).all()
        assert (single.features(64)[0] == batched.features(64)[index]).all()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.6, 0.95])
    accuracy_on_bad = np.array([0.7, 0.9, 0.85, 0.55, 0.6])
    is_good = rng.random((60_000, 1)) < 0.75
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_logistic_regression_fits_soft_labels_as_probabilities():
    features = np.random.default_rng(0).normal(size=(500, 3))
    probabilities = linear.sigmoid(features @ [2, -1, 0] + 0.5)
    model = linear.fit(features, probabilities, linear.logistic, 1e-3)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.03)


def test_accuracy_against_unseen_ground_truth_labels(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    is_kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, dataset_dir).collect()
    }
    labels = read_stored_rows(dataset_dir, "labels", "doc_id", "quality")
    assert (
        np.mean([is_kept_by_id[doc_id] for doc_id, is_good in labels if is_good]) > 0.98
    )
    assert (
        np.mean([is_kept_by_id[doc_id] for doc_id, is_good in labels if not is_good])
        < 0.07
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = with_edge_case_rows(["A plain and short text."])
    results = queries.quality_scores(spark, write_dataset(tmp_path, rows)).collect()
    assert [(r.doc_id, r.n_words) for r in results] == [
        (i, len(tokenize_on_whitespace(t))) for i, t in rows
    ]
    assert all(0 <= row.score <= (row.n_words > 0) for row in results)
