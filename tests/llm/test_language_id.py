import random

import pyarrow as pa
import pytest

from cardflow.llm import queries
from cardflow.llm.language_id import identify_languages, train_language_filters
from tests.llm.corpora import (
    to_multiset,
    documents,
    read_stored_rows,
    with_edge_case_rows,
    write_dataset,
)


def generate_synthetic_text(language: int, seed: int, n_words: int = 80) -> str:
    """Generate text in a synthetic language. Languages share an alphabet but differ in syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdgklmnprst") + language_rng.choice("aeiouyé")
        for _ in range(12)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(i, generate_synthetic_text(i % 11, i), f"l{i % 11}") for i in range(220)]
    rows += [(0, None, "l0"), (1, "unlabelled", None)]
    return train_language_filters(documents(spark, rows))


def test_held_out_accuracy_on_sample_data(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    true_languages = dict(read_stored_rows(dataset_dir, "documents", "doc_id", "lang"))
    held_out = (
        queries.document_languages(spark, dataset_dir).where("held_out").collect()
    )
    assert 200 < len(held_out) < 300
    assert sum(
        row.lang_pred == true_languages[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(i, generate_synthetic_text(i % 2, i), f"l{i % 2}") for i in range(60)]
    baseline = to_multiset(
        queries.document_languages(spark, write_dataset(tmp_path, rows))
    )
    held_out_ids = {row[0] for row in baseline if row[1]}
    relabeled_rows = [
        (i, text, "other" if i in held_out_ids else lang) for i, text, lang in rows
    ]
    assert held_out_ids
    assert (
        to_multiset(
            queries.document_languages(spark, write_dataset(tmp_path, relabeled_rows))
        )
        == baseline
    )


def test_supports_more_than_eight_languages(filters):
    predictions = filters.identify(
        pa.array([generate_synthetic_text(i, 1000 + i, 10).upper() for i in range(11)])
    )
    assert list(predictions["lang_pred"]) == [f"l{i}" for i in range(11)]
    assert predictions["score"].min() > 0.7


def test_prediction_uses_full_text(filters):
    text = f"{generate_synthetic_text(1, 0, 20_000)} {generate_synthetic_text(2, 0, 100_000)}"
    assert list(filters.identify(pa.array([text]))["lang_pred"]) == ["l2"]


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(0)

    def generate_noise(first_code_point: int, length: int) -> str:
        return "".join(
            chr(first_code_point + rng.randrange(2000)) for _ in range(length)
        )

    docs_df = documents(spark, [(1, generate_noise(0x4E00, 300_000), "crowded")])
    saturated_filters = train_language_filters(docs_df, min_share=0)
    assert saturated_filters.false_positives[0] > 0.5
    assert (
        saturated_filters.identify(pa.array([generate_noise(0xAC00, 5000)]))["score"][0]
        < 0.05
    )


def test_handles_edge_case_rows(spark, filters):
    rows = with_edge_case_rows([generate_synthetic_text(0, 0)])
    predictions = identify_languages(
        documents(spark, rows), filters, keep=["text", "score"]
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_tie_break_prefers_language_with_more_training_data(spark):
    docs_df = documents(spark, [(1, "same", "a"), (2, "same", "b"), (3, "same", "b")])
    assert list(
        train_language_filters(docs_df).identify(pa.array(["same"]))["lang_pred"]
    ) == ["b"]


def test_predicts_undetermined_without_training_labels(spark, tmp_path):
    result_df = queries.document_languages(
        spark, write_dataset(tmp_path, with_edge_case_rows(["a text"]))
    )
    assert set(to_multiset(result_df.select("lang_pred", "score"))) == {("und", 0.0)}
