"""A weakly supervised quality classifier that needs no labeled data.

Overlapping heuristic labeling functions vote on every document. Expectation-maximization estimates
each function's accuracy from their agreement (Dawid and Skene, 1979), which turns a document's votes
into a posterior probability that it is good. These soft labels train a linear scorer over hashed
features, which also generalizes to documents on which the labeling functions abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardflow.llm import linear
from cardflow.llm.arrays import matrix_to_list_array
from cardflow.llm.corpus import text_sampling_hash
from cardflow.llm.quality_signals import BAD, GOOD, LABELING_FUNCTIONS, WordFeatures
from cardflow.llm.tasks import Columns, compute_text_columns, map_text_batches

_PLACE_VALUES = 3 ** np.arange(len(LABELING_FUNCTIONS))
# Smoothing prior for every estimate: a pseudo-count of votes and their assumed accuracy.
_PRIOR_VOTES, _PRIOR_ACCURACY = 4, 0.8
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents and each labeling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        good_accuracy = self.accuracy_on_good
        bad_accuracy = self.accuracy_on_bad
        log_likelihood_ratio = (votes == GOOD) @ np.log(
            good_accuracy / (1 - bad_accuracy)
        )
        log_likelihood_ratio -= (votes == BAD) @ np.log(
            bad_accuracy / (1 - good_accuracy)
        )
        return linear.sigmoid(
            log_likelihood_ratio + np.log(self.good_share / (1 - self.good_share))
        )

    @classmethod
    def estimate(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to distinct vote patterns and their counts by expectation-maximization."""

        def smoothed_rate(successes: np.ndarray, total: np.ndarray) -> np.ndarray:
            return (successes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (total + _PRIOR_VOTES)

        voted_good = votes == GOOD
        voted_bad = votes == BAD
        # Initialize by treating every document with at least two BAD votes as bad.
        good_counts = counts * (voted_bad.sum(axis=1) < 2).astype(float)
        for _ in range(_MAX_ITERATIONS):
            bad_counts = counts - good_counts
            model = cls(
                smoothed_rate(good_counts.sum(), counts.sum()),
                smoothed_rate(
                    good_counts @ voted_good, good_counts @ (voted_good | voted_bad)
                ),
                smoothed_rate(
                    bad_counts @ voted_bad, bad_counts @ (voted_good | voted_bad)
                ),
            )
            good_counts, previous_good_counts = (
                counts * model.posterior(votes),
                good_counts,
            )
            if np.allclose(good_counts, previous_good_counts, rtol=1e-6):
                break
        return model


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    scorer: linear.LinearModel


def fit_label_model(documents: DataFrame) -> LabelModel:
    """Fit the label model to the votes on all documents.

    Vote patterns are counted in Spark. At most 3^10 are collected, regardless of corpus size.
    """

    def count_patterns(batch: pa.RecordBatch) -> Columns:
        patterns = WordFeatures(batch["text"]).votes() @ _PLACE_VALUES
        return dict(zip(["pattern", "uses"], np.unique(patterns, return_counts=True)))

    pattern_counts = map_text_batches(
        documents.select("text"), count_patterns, "pattern long, uses long"
    )
    pattern_counts = (
        pattern_counts.groupBy("pattern")
        .agg(F.sum("uses"))
        .toArrow()
        .sort_by("pattern")
    )
    patterns, counts = (column.to_numpy() for column in pattern_counts.columns)
    return LabelModel.estimate(patterns[:, None] // _PLACE_VALUES % 3, counts)


def train_quality_model(
    documents: DataFrame,
    max_documents: int = 10_000,
    dimensions: int = 1024,
    penalty: float = 0.1,
) -> QualityModel:
    """Train on the `text` column alone. Empty input yields a model that scores every text 0.5.

    Args:
        max_documents: Maximum number of distinct texts sampled, with their posterior labels, to fit
            the scorer. The label model is always fitted on all documents.
        dimensions: The number of hashed features.
    """
    label_model = fit_label_model(documents)

    def featurize_and_label(texts: pa.Array) -> Columns:
        word_features = WordFeatures(texts)
        features = matrix_to_list_array(word_features.features(dimensions))
        return {
            "posterior": label_model.posterior(word_features.votes()),
            "features": features,
        }

    sampled_texts = documents.select("text", text_sampling_hash().alias("ticket"))
    sampled_texts = sampled_texts.where(
        col("ticket") * documents.count() < max_documents
    ).distinct()
    sample = compute_text_columns(
        sampled_texts,
        featurize_and_label,
        "posterior double, features array<float>",
        ["ticket"],
    )
    sample = sample.orderBy("ticket").limit(max_documents).toArrow()
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    scorer = linear.fit(
        features, sample["posterior"].to_numpy(), linear.logistic, penalty
    )
    return QualityModel(label_model, scorer)


def score_quality(
    documents: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the full `text` of each row, without a shuffle.

    A text that is null or has no words scores 0. Duplicate rows are preserved, and empty input gives
    empty output. Columns not in `keep` are dropped, and an output column overwrites a `keep` column
    of the same name.

    Returns:
        The `keep` columns, `n_words`, and `score`, the probability that the text is good.
    """
    scorer = model.scorer

    def score_batch(texts: pa.Array) -> Columns:
        word_features = WordFeatures(texts)
        margins = scorer.margins(
            word_features.features(len(scorer.weights)).astype(float)
        )
        return {
            "n_words": word_features.counts,
            "score": linear.sigmoid(margins) * (word_features.counts > 0),
        }

    return compute_text_columns(
        documents, score_batch, "n_words long, score double", keep
    )
