"""Toxicity scoring with a support vector machine (SVM) over a subsequence string kernel.

The kernel between two sentences is the sum of `string_kernel` over all their word pairs,
approximated using landmark words. A sentence's margin is therefore a sum of per-word contributions,
which each worker computes once per distinct word. A logistic model over a document's sentence
margins produces its score. See `toxicity_training` for model training.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardflow.llm.linear import LinearModel, sigmoid
from cardflow.llm.sentences import Sentences
from cardflow.llm.string_kernel import Landmarks
from cardflow.llm.tasks import Columns, compute_text_columns

_WORD_CACHE_SIZE = 1 << 21
# Pseudocount added to each document's sentence count to smooth the density feature.
_EXTRA_SENTENCES = 20


def compute_document_features(
    margins: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute each document's maximum sentence toxicity, and toxic sentence count and density."""
    toxicity = np.clip(margins + 0.5, 0, 1)
    max_toxicity = np.zeros(n_rows)
    np.maximum.at(max_toxicity, rows, np.clip((margins + 1) / 2, 0, 1))
    total_toxicity = np.bincount(rows, toxicity, n_rows)
    density = total_toxicity / (np.bincount(rows, minlength=n_rows) + _EXTRA_SENTENCES)
    return np.column_stack(
        (max_toxicity, np.log1p(total_toxicity), np.sqrt(density * _EXTRA_SENTENCES))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM with one weight per landmark, and a document-level calibration model."""

    landmarks: Landmarks
    machine: LinearModel
    calibration: LinearModel


class _Scorer:
    """Applies a model using a per-worker, direct-mapped cache of word margin contributions."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(_WORD_CACHE_SIZE, np.uint64), np.zeros(_WORD_CACHE_SIZE)

    def _word_values(self, sentences: Sentences) -> np.ndarray:
        cache_keys, cache_values = self._cache
        slots = sentences.hashes.view(np.int64) & (_WORD_CACHE_SIZE - 1)
        values = cache_values[slots]
        miss_indices = np.flatnonzero(cache_keys[slots] != sentences.hashes)
        _, first_indices, inverse = np.unique(
            sentences.hashes[miss_indices], True, True
        )
        uncached_words = sentences.spelled(miss_indices[first_indices])
        values[miss_indices] = self.model.landmarks.expand(
            uncached_words, self.model.machine.weights
        )[inverse]
        cache_keys[slots[miss_indices]], cache_values[slots[miss_indices]] = (
            sentences.hashes[miss_indices],
            values[miss_indices],
        )
        return values

    def score(self, texts: pa.Array) -> Columns:
        sentences = Sentences.of(texts)
        margins = np.add.reduceat(self._word_values(sentences), sentences.first_word)
        margins += self.model.machine.bias
        features = compute_document_features(margins, sentences.rows, len(texts))
        has_words = np.bincount(sentences.rows, minlength=len(texts)) > 0
        return {
            "score": sigmoid(self.model.calibration.margins(features)).round(9)
            * has_words,
            "toxic_sentences": np.bincount(
                sentences.rows[margins > 0], minlength=len(texts)
            ),
        }


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the toxicity of each `text` using all of its sentences, without a shuffle.

    A text that is null or has no letters scores 0. Duplicate rows are preserved, and empty input
    produces empty output. Columns not in `keep` are dropped, and a computed column replaces a
    `keep` column of the same name.

    Returns:
        The `keep` columns; `score`, the probability that the text is toxic; and
        `toxic_sentences`, the number of sentences the SVM classifies as toxic.
    """
    broadcast_scorer = documents.sparkSession.sparkContext.broadcast(_Scorer(model))
    schema = "score double, toxic_sentences long"
    return compute_text_columns(
        documents, lambda texts: broadcast_scorer.value.score(texts), schema, keep
    )
