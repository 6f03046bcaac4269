from functools import partial

import numpy as np
import pytest

from cardflow.llm import queries
from cardflow.llm.arrays import mix64
from cardflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cardflow.llm.similarity_sketch import sketches, stars
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
    write_dataset,
)


@pytest.mark.parametrize("unit", [1, 10, 400])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(unit):
    elements = mix64(np.arange(1, 300 * 4 * unit + 1, dtype=np.uint64)).reshape(300, -1)
    row_indices = np.repeat(np.arange(300), 3 * unit)
    overlapping_sets = elements[:, : 3 * unit], elements[:, unit:]
    left_sketches, right_sketches = (
        sketches(row_indices, hashes.ravel(), 300, 128) for hashes in overlapping_sets
    )
    jaccard_estimates = (left_sketches == right_sketches).mean(axis=1)
    assert left_sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(0.25 / 128)


def test_stars_link_each_id_to_min_id_of_connected_component():
    edges = stars(np.array([9, 7, 8, 3, 20, 5]), np.array([8, 3, 7, 9, 21, 5]))
    assert dict(zip(edges["high"], edges["low"])) == {7: 3, 8: 3, 9: 3, 21: 20}


def test_matches_brute_force_on_sample_data(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    expected = brute_force.near_duplicates(
        read_stored_rows(dataset_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.near_duplicates(spark, dataset_dir)) == expected


def test_handles_edge_case_rows_threshold_boundary_and_transitive_matches(
    spark, tmp_path
):
    words = generate_text(10, 104).split()
    chain_words = generate_text(11, 400).split()
    long_text = generate_text(12, 60_000)
    texts = [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        "a b c d",
        "A\tb  c d",
    ]
    texts += [
        "a b c",
        "É x",
        "é x",
        long_text,
        replace_random_words(long_text, 0, 500),
        "ab " * 7,
        *[generate_text(13, 20)] * 50,
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)
    ]
    rows = [*with_edge_case_rows(texts), (None, texts[0]), (900, "a b c"), (900, "é x")]
    result_df = queries.near_duplicates(spark, write_dataset(tmp_path, rows))
    assert to_multiset(result_df) == brute_force.near_duplicates(rows)


def test_skewed_doc_id_keeps_matches_from_all_its_texts(spark):
    texts = [generate_text(seed, 30) for seed in range(100, 180)]
    rows = [
        *enumerate(texts),
        *((40, text) for text in texts[1::2]),
        (2, texts[2]),
        (40, None),
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert to_multiset(result_df.drop("text_hash")) == brute_force.near_duplicates(rows)


@pytest.mark.parametrize("block_words", [2000, 200_000])
def test_finds_all_matches_among_edited_copies_and_shared_passages(
    spark, side_by_side, block_words
):
    side_by_side(partial(compare_on_loose_copies, spark))


def compare_on_loose_copies(spark, block_words: int) -> None:
    passages = [generate_text(seed, 25) for seed in range(20, 32)]
    texts = [
        replace_random_words(generate_text(10, 150), seed, 1 + seed % 6)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(11, 80)} {generate_text(100 + seed // 2, 30)} {seed}"
        for seed in range(100)
    ]
    texts += [f"{generate_text(12, 90)} {a} {b}" for a in passages for b in passages]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_words=block_words)
    )
    assert to_multiset(result_df.drop("text_hash")) == brute_force.near_duplicates(rows)
