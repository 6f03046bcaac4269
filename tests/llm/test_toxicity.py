import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cardflow.llm import queries
from cardflow.llm.sentences import Sentences
from cardflow.llm.string_kernel import DECAY, DEGREE, MAX_GAPS, Landmarks
from cardflow.llm.toxicity import score_toxicity
from cardflow.llm.toxicity_training import train_toxicity_model
from tests.llm.corpora import (
    to_multiset,
    documents,
    read_stored_rows,
    with_edge_case_rows,
    write_dataset,
)

# All sentences in these tests, toxic or not, are synthetic.
INSULTS = ["idiot", "stupid", "moron", "worthless", "pathetic"]
NEUTRAL_WORDS = """you are a the this that what such very really person idea student morning work answer
idiom path worth more note garden river table window is was and of kind useful quiet""".split()


def make_sentence(seed: int, extra_word: str = "") -> str:
    rng = random.Random(seed)
    words = rng.sample(NEUTRAL_WORDS, 7)
    words.insert(rng.randrange(7), extra_word)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_sentence(i, INSULTS[i % 5] if i % 4 == 0 else "") for i in range(800)]
    labels = [int(i % 4 == 0) for i in range(800)]
    table = pa.table({"text": [*texts, None, "no label"], "toxic": [*labels, 1, None]})
    return train_toxicity_model(spark.createDataFrame(table))


def scores(spark, model, texts: list[str]) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_kernel_sums_over_common_subsequences():
    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for i, j, k in combinations(range(len(padded)), 3):
            if (gaps := k - i - 2) <= MAX_GAPS:
                weights[padded[i] + padded[j] + padded[k]] += DECAY**gaps
        return weights

    def inner_product(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[trigram]
            for trigram, weight in extract_features(left).items()
        )

    words = ["idiot", "idxiot", "a", "banana", "ananas", "éléphant"]
    gram_matrix = np.array(
        [[inner_product(left, right) for right in words] for left in words]
    )
    expected = (
        gram_matrix / np.sqrt(np.outer(gram_matrix.diagonal(), gram_matrix.diagonal()))
    ) ** DEGREE
    landmarks = Landmarks(pa.array(words))
    assert landmarks.kernel(pa.array(words)) == pytest.approx(expected, abs=1e-5)
    nystroem_features = landmarks.kernel(pa.array(words)) @ landmarks.nystroem_map()
    assert nystroem_features @ nystroem_features.T == pytest.approx(expected, abs=1e-4)


def test_normalizes_obfuscated_words_and_splits_sentences():
    texts = ["So I.D.I.O.T! m o r o n, stuuu-pid well-known no no", None, "x"]
    sentences = Sentences.of(pa.array(texts))
    normalized = b" ".join(sentences.spelled().to_pylist())
    assert normalized == b"so idiot moron stupid wel known no x"
    assert list(sentences.lengths) == [2, 5, 1] and list(sentences.rows) == [0, 0, 2]


def test_scoring_is_robust_to_gaps_and_inserted_characters(spark, model):
    obfuscated_insults = [
        "IDIOT",
        "i.d.i.o.t",
        "m o r o n",
        "stuuupid",
        "stuxpid",
        "idzi0ot",
        "w0rthless",
    ]
    obfuscated_insults += ["pathxetic", "morqon", "pathetc"]
    assert (
        min(
            scores(
                spark, model, [make_sentence(900, word) for word in obfuscated_insults]
            )
        )
        >= 0.7
    )
    benign_lookalikes = ["idiom", "studio", "morning", "worthy", "pathway", "unheard"]
    assert (
        max(
            scores(
                spark, model, [make_sentence(900, word) for word in benign_lookalikes]
            )
        )
        < 0.3
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = "\n".join(make_sentence(seed) for seed in range(20_000))
    toxic_suffix = " ".join(make_sentence(1, insult) for insult in INSULTS)
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} {toxic_suffix}"]
    )
    assert clean_score < 0.3 < 0.7 < toxic_score


def test_learns_insult_that_only_cooccurs_with_another(spark):
    def make_toxic_text(i: int) -> str:
        return f"{make_sentence(i, 'idiot')} {make_sentence(i + 1000, 'clown' if i % 12 == 0 else '')}"

    texts = [
        (
            make_toxic_text(i)
            if i % 4 == 0
            else f"{make_sentence(i)} {make_sentence(i + 1000)}"
        )
        for i in range(400)
    ]
    table = pa.table({"text": texts, "toxic": [int(i % 4 == 0) for i in range(400)]})
    trained_model = train_toxicity_model(spark.createDataFrame(table))
    assert scores(spark, trained_model, [make_sentence(900, "clown")])[0] >= 0.7


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic(spark):
    duplicated_text = " ".join(
        [
            make_sentence(1, "idiot"),
            *(make_sentence(i, "lighthouse") for i in range(500, 530)),
        ]
    )
    texts = [make_sentence(i, "idiot" if i % 4 == 0 else "") for i in range(200)]
    texts += [f"{duplicated_text} {word}." for word in NEUTRAL_WORDS]
    labels = [int(i % 4 == 0 or i >= 200) for i in range(len(texts))]
    # Quoting the insult in a few clean texts makes it a weaker predictor of the near-duplicates'
    # label than "lighthouse", which occurs only in them.
    table = pa.table(
        {"text": [*texts, "An idiot?", "Idiot, no."], "toxic": [*labels, 0, 0]}
    )
    trained_model = train_toxicity_model(spark.createDataFrame(table))
    assert scores(spark, trained_model, [make_sentence(900, "lighthouse")])[0] < 0.3


def test_held_out_accuracy_on_sample_data(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    predictions = (
        queries.toxicity_scores(spark, dataset_dir).where("held_out").collect()
    )
    true_labels = dict(read_stored_rows(dataset_dir, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in predictions
    )
    assert confusion_matrix[1, 1] > 10 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(i, make_sentence(i, "idiot" * (i % 2))) for i in range(60)]
    labels = [(i, i % 2) for i in range(60)]
    baseline = to_multiset(
        queries.toxicity_scores(spark, write_dataset(tmp_path, rows, labels=labels))
    )
    held_out_ids = {row[0] for row in baseline if row[1]}
    flipped_labels = [(i, label ^ (i in held_out_ids)) for i, label in labels]
    rescored_df = queries.toxicity_scores(
        spark, write_dataset(tmp_path, rows, labels=flipped_labels)
    )
    assert held_out_ids and to_multiset(rescored_df) == baseline


@pytest.mark.parametrize("pattern", [[], [0], [1], [0, 1, None]])
def test_edge_case_rows_with_any_label_pattern(
    spark, tmp_path_factory, side_by_side, pattern
):
    side_by_side(
        lambda pattern: check_edge_case_scores(
            spark, tmp_path_factory.mktemp("odd"), pattern
        )
    )


def check_edge_case_scores(spark, tmp_path, label_pattern: list) -> None:
    rows = with_edge_case_rows([make_sentence(0, "idiot")])
    labels = [*zip(range(len(rows)), label_pattern * len(rows))] * 2
    predictions = queries.toxicity_scores(
        spark, write_dataset(tmp_path, rows, labels=labels)
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        assert 0 <= row.score <= any(map(str.isalpha, text or ""))
        assert row.predicted <= (1 in label_pattern)
