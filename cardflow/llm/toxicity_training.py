"""Train the toxicity model on a bounded sample of labelled sentences or documents.

Every sentence of a clean text is a negative example. In a toxic text, the words that best explain
its label are flagged, and the sentences containing them are positive examples, used once unchanged
and once with a character inserted or dropped. The flagged words become kernel landmarks. So do the
clean words that cause false positives, whose sentences are added as hard negatives before refitting.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from cardflow.llm import linear
from cardflow.llm.arrays import mix64, counts_to_offsets, concat_ranges
from cardflow.llm.corpus import text_sampling_hash
from cardflow.llm.sentences import Sentences
from cardflow.llm.string_kernel import Landmarks
from cardflow.llm.tasks import split_batches
from cardflow.llm.toxicity import ToxicityModel, compute_document_features

_STEM_LENGTHS = (4, 5, 6, 7)
_ATTRIBUTION_ITERATIONS = 30
_FIT_ROUNDS = 3
# Assumed fraction of a toxic cue's occurrences that fall in toxic texts.
_INFORMATIVE_CUE_SHARE = 0.99
_CALIBRATION_PENALTY = 0.1


def sample_labeled_documents(
    documents: DataFrame, labels: DataFrame, max_per_label: int = 20_000
) -> DataFrame:
    """Return `text` and `toxic` for a sample of at most `max_per_label` document ids per label.

    The sampled ids are broadcast, so the corpus isn't shuffled. An id with both labels is toxic.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
    toxic, clean = (
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (True, False)
    )
    return documents.select("doc_id", "text").join(
        broadcast(toxic.union(clean)), "doc_id"
    )


def train_toxicity_model(
    labeled_df: DataFrame,
    max_characters: int = 4_000_000,
    max_sentences: int = 2_500,
    n_landmarks: int = 512,
    penalty: float = 1.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train on rows of `text` and `toxic` (0 or 1), which may be sentences or whole documents.

    Rows with a null are skipped and duplicates count once. If there are no toxic rows, the model
    never predicts toxic.

    Args:
        max_characters: Maximum number of characters per label in the training sample.
        max_sentences: Maximum examples of each kind: toxic, augmented, clean, and hard negative.
        n_landmarks: Maximum number of landmark words; at most half of them are toxic.
        penalty: SVM regularization strength, 1/C.
    """
    sample = _Sample.of(_collect_training_sample(labeled_df, max_characters))
    rng = np.random.default_rng(seed)

    def sample_indices(mask: np.ndarray) -> np.ndarray:
        return rng.permutation(np.flatnonzero(mask))[:max_sentences]

    is_toxic_word = _flag_toxic_words(sample)
    toxic_ids = sample_indices(np.logical_or.reduceat(is_toxic_word, sample.first_word))
    is_clean = ~sample.toxic[sample.rows]
    clean_ids = sample_indices(is_clean)
    augmented = _augment_with_typos(sample, toxic_ids, is_toxic_word, rng)
    landmark_ids = _top_positive_indices(
        np.bincount(sample.words[is_toxic_word]), n_landmarks // 2
    )
    clean_words = sample.words[np.repeat(is_clean, sample.lengths)]
    clean_counts = np.bincount(clean_words, minlength=len(sample.vocabulary))

    for rounds_left in reversed(range(_FIT_ROUNDS)):
        landmarks = Landmarks(sample.vocabulary.take(landmark_ids))
        examples = [sample.spelled(toxic_ids), augmented, sample.spelled(clean_ids)]
        targets = np.repeat([1.0, 0.0], [2 * len(toxic_ids), len(clean_ids)])
        svm = _fit_svm(landmarks, examples, targets, penalty)
        word_scores = landmarks.expand(sample.vocabulary, svm.weights)
        margins = (
            np.add.reduceat(word_scores[sample.words], sample.first_word) + svm.bias
        )
        if rounds_left:
            false_positive_scores = np.maximum(word_scores, 0) ** 2 * np.sqrt(
                clean_counts
            )
            false_positive_scores[landmark_ids] = 0
            budget = (n_landmarks - len(landmark_ids)) // rounds_left
            landmark_ids = np.append(
                landmark_ids, _top_positive_indices(false_positive_scores, budget)
            )
            clean_ids = np.union1d(
                clean_ids,
                _top_positive_indices((margins + 1) * is_clean, max_sentences // 2),
            )

    doc_features = compute_document_features(margins, sample.rows, len(sample.toxic))
    # Add a synthetic all-zero clean example to keep the calibrated score low at zero for any sample.
    doc_features = np.pad(doc_features, ((0, 1), (0, 0)))
    targets = np.append(sample.toxic, 0.0)
    calibrator = linear.fit(
        doc_features, targets, linear.logistic, _CALIBRATION_PENALTY
    )
    return ToxicityModel(landmarks, svm, calibrator)


def _collect_training_sample(labeled_df: DataFrame, max_characters: int) -> pa.Table:
    rows = labeled_df.select(
        (col("toxic").cast("int") > 0).alias("toxic"), "text"
    ).dropna()
    totals = rows.groupBy("toxic").agg(F.sum(length("text")).alias("total"))
    sampled = rows.join(broadcast(totals), "toxic").withColumn(
        "ticket", text_sampling_hash()
    )
    # Oversample by 2x, since duplicates count toward the total but are dropped from the sample.
    sampled = sampled.where(col("ticket") * col("total") < 2 * max_characters)
    sampled = sampled.where(length("text") <= max_characters).distinct()
    running_length = F.sum(length("text")).over(
        Window.partitionBy("toxic").orderBy("ticket")
    )
    capped = sampled.withColumn("so_far", running_length).where(
        col("so_far") <= max_characters
    )
    return capped.toArrow().sort_by([("ticket", "ascending"), ("toxic", "ascending")])


@dataclass(frozen=True)
class _Sample:
    """Dictionary-encoded words of the sample, by sentence; `rows` maps each sentence to its text."""

    toxic: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Sample":
        empty = np.zeros(0, np.int64)
        word_chunks = [pa.array([], pa.large_binary())]
        lengths = [empty]
        rows = [empty]
        row_offset = 0
        for batch in split_batches(table.to_batches()):
            sentences = Sentences.of(batch["text"])
            word_chunks.append(sentences.spelled())
            lengths.append(sentences.lengths)
            rows.append(sentences.rows + row_offset)
            row_offset += len(batch)
        encoded = pc.dictionary_encode(pa.concat_arrays(word_chunks))
        vocabulary = encoded.dictionary.cast(pa.string())
        word_ids = encoded.indices.to_numpy()
        toxic = table["toxic"].to_numpy()
        return cls(
            toxic, vocabulary, word_ids, np.concatenate(lengths), np.concatenate(rows)
        )

    @property
    def first_word(self) -> np.ndarray:
        return counts_to_offsets(self.lengths)[:-1]

    def places(self, sentence_ids: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_word[sentence_ids], self.lengths[sentence_ids])

    def spelled(self, sentence_ids: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return the decoded words of the given sentences and each sentence's word count."""
        return (
            self.vocabulary.take(self.words[self.places(sentence_ids)]),
            self.lengths[sentence_ids],
        )


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the largest positive values, at most `count` of them."""
    return np.argsort(-values, kind="stable")[
        : min(count, np.count_nonzero(values > 0))
    ]


def _build_cue_ids(vocabulary: pa.Array) -> np.ndarray:
    """Return each word's cue ids: one for the word and one per stem length (-1 if too short)."""
    columns = [np.arange(len(vocabulary))]
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    for stem_length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length)
        ).indices
        stem_ids = stems.to_numpy() + len(columns) * len(vocabulary)
        columns.append(np.where(word_lengths > stem_length, stem_ids, -1))
    return np.column_stack(columns)


def _compute_deduplication_weights(sample: _Sample) -> np.ndarray:
    """Weight each text so that a group of near-duplicates counts about as much as one text."""
    n_texts = max(len(sample.toxic), 1)
    hashes = np.add.reduceat(
        mix64(sample.words.astype(np.uint64) + 1), sample.first_word
    )
    sentence_ids = pd.factorize(hashes)[0]
    doc_freq = np.bincount(pd.unique(sentence_ids * n_texts + sample.rows) // n_texts)
    weighted_lengths = np.bincount(
        sample.rows, sample.lengths / doc_freq[sentence_ids], n_texts
    )
    return weighted_lengths / np.maximum(
        np.bincount(sample.rows, sample.lengths, n_texts), 1
    )


def _flag_significant_cues(counts: np.ndarray, toxic_counts: np.ndarray) -> np.ndarray:
    """Flag cues significantly associated with toxic texts, correcting for multiple comparisons."""
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    log_likelihood_ratio = toxic_counts * np.log(_INFORMATIVE_CUE_SHARE / base_rate)
    log_likelihood_ratio += (counts - toxic_counts) * np.log(
        (1 - _INFORMATIVE_CUE_SHARE) / (1 - base_rate)
    )
    return (log_likelihood_ratio > np.log1p(np.count_nonzero(counts))) & (
        base_rate < _INFORMATIVE_CUE_SHARE
    )


def _flag_toxic_words(sample: _Sample) -> np.ndarray:
    """Flag the words that best explain why their text is labelled toxic.

    Each iteration splits every toxic text's weight among its cues in proportion to their scores,
    then sets each cue's score to its attributed weight per text containing it, clean ones included.
    Words that merely co-occur with insults lose their share to them. So may an insult that mostly
    appears with others, so cues selected by `_flag_significant_cues` are flagged as well.
    """
    cues = _build_cue_ids(sample.vocabulary)
    weights = _compute_deduplication_weights(sample)
    n_cues, n_texts = cues.size + 1, len(weights)
    word_to_text = np.repeat(sample.rows, sample.lengths)
    word_ids, text_ids = np.divmod(
        pd.unique(sample.words * np.int64(n_texts) + word_to_text), n_texts
    )
    (counts, toxic_counts, doc_freq), toxic_pairs = np.zeros((3, n_cues)), []
    for column in cues.T:
        has_cue = column[word_ids] >= 0
        cue_ids = column[word_ids][has_cue]
        cue_text_ids = text_ids[has_cue]
        counts += np.bincount(cue_ids, weights[cue_text_ids], n_cues)
        toxic_counts += np.bincount(
            cue_ids, weights[cue_text_ids] * sample.toxic[cue_text_ids], n_cues
        )
        pairs = pd.unique(cue_ids * n_texts + cue_text_ids)
        doc_freq += np.bincount(pairs // n_texts, weights[pairs % n_texts], n_cues)
        toxic_pairs.append(pairs[sample.toxic[pairs % n_texts]])
    cue_ids, text_ids = np.divmod(np.concatenate(toxic_pairs), n_texts)
    cue_scores = np.ones(n_cues)
    for _ in range(_ATTRIBUTION_ITERATIONS):
        shares = (
            weights[text_ids]
            * cue_scores[cue_ids]
            / np.bincount(text_ids, cue_scores[cue_ids])[text_ids]
        )
        cue_scores = np.bincount(cue_ids, shares, n_cues) / (doc_freq + 2)
    in_toxic_text = sample.toxic[word_to_text]
    word_scores = cue_scores[cues].sum(axis=1)[sample.words] * in_toxic_text
    max_scores = np.zeros(n_texts)
    np.maximum.at(max_scores, word_to_text, word_scores)
    is_significant = (
        _flag_significant_cues(counts, toxic_counts)[cues].any(axis=1)[sample.words]
        & in_toxic_text
    )
    return (word_scores > max_scores[word_to_text] / 4) | is_significant


def _augment_with_typos(
    sample: _Sample,
    sentence_ids: np.ndarray,
    is_toxic_word: np.ndarray,
    rng: np.random.Generator,
) -> tuple[pa.Array, np.ndarray]:
    """Return the sentences with an inner character dropped or a `*` inserted in each toxic word."""
    words, lengths = sample.spelled(sentence_ids)
    words = words.to_pylist()
    for index in np.flatnonzero(is_toxic_word[sample.places(sentence_ids)]):
        word = words[index]
        pos = rng.integers(1, max(len(word) - 1, 2))
        should_drop = len(word) > 5 and rng.random() < 0.3
        words[index] = word[:pos] + (
            word[pos + 1 :] if should_drop else "*" + word[pos:]
        )
    return pa.array(words, pa.string()), lengths


def _compute_sentence_kernel(
    landmarks: Landmarks, words: pa.Array, lengths: np.ndarray
) -> np.ndarray:
    """Compute the sentence-by-landmark kernel matrix by summing over each sentence's words."""
    encoded = pc.dictionary_encode(words)
    offsets = counts_to_offsets(lengths)[:-1]
    word_kernel = landmarks.kernel(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    sums = np.zeros((len(lengths), len(landmarks)), np.float32)
    for pos in range(lengths.max(initial=0)):
        sums[lengths > pos] += word_kernel[word_ids[offsets[lengths > pos] + pos]]
    return sums


def _fit_svm(
    landmarks: Landmarks,
    examples: list[tuple[pa.Array, np.ndarray]],
    targets: np.ndarray,
    penalty: float,
) -> linear.LinearModel:
    """Fit an SVM on Nyström features and return it with one weight per landmark."""
    feature_map = landmarks.nystroem_map()
    features = [
        _compute_sentence_kernel(landmarks, *sentences) @ feature_map
        for sentences in examples
    ]
    svm = linear.fit(np.concatenate(features), targets, linear.squared_hinge, penalty)
    return linear.LinearModel(
        feature_map @ svm.weights, svm.bias if targets.any() else -1.0
    )
