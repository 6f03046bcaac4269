import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from cardflow.llm import queries
from cardflow.llm.phrases import find_anchored_runs
from cardflow.llm.repeats import remove_duplicate_substrings
from cardflow.llm.suffix_order import find_first_occurrences, compute_suffix_ranks
from cardflow.llm.texts import extract_spans, concat_text_bytes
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

TEXTS = st.lists(st.text("ab\0", min_size=12, max_size=60), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_suffix_ranks_match_lexicographic_order(texts):
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    ranks = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)), 1)}
    assert list(compute_suffix_ranks(*concat_text_bytes(pa.array(texts)))) == [
        ranks[s] for s in suffixes
    ]


@given(TEXTS, st.integers(3, 12), st.integers(2, 9))
@settings(deadline=None, database=None)
def test_finds_first_occurrence_of_each_substring(texts, length, spacing):
    data, offsets = concat_text_bytes(pa.array(texts))
    parse = find_anchored_runs(data, offsets, length, 3, spacing)
    phrases = extract_spans(data, parse.start, parse.anchor + 3)
    continuations = extract_spans(data, parse.anchor + 3, parse.end + length - 1)
    runs = zip(*find_first_occurrences(phrases, continuations, length))
    expected = {}
    for start, end in zip(offsets, offsets[1:]):
        for pos in range(start, end - length + 1):
            expected.setdefault(data[pos : pos + length], pos)
    actual = [
        parse.start[row] + pos for row, first, end in runs for pos in range(first, end)
    ]
    assert actual == list(expected.values())


def test_identical_strings_get_same_anchors_at_any_offset():
    passage = generate_text(1, 30_000)
    data, offsets = concat_text_bytes(pa.array([passage, "shifted", passage]))
    runs = find_anchored_runs(data, offsets, 100, 20, 64)
    anchors, duplicate_anchors = (
        runs.anchor[runs.row == row] - offsets[row] for row in (0, 2)
    )
    assert (
        list(anchors) == list(duplicate_anchors) and 30 < np.diff(anchors).mean() < 64
    )


def test_matches_brute_force_on_sample_data(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    expected = brute_force.repeated_passages(
        read_stored_rows(dataset_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.repeated_passages(spark, dataset_dir)) == expected


def test_edge_case_rows_and_boundaries(spark, tmp_path):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    texts = [
        passage,
        "unrelated",
        passage[:99],
        passage[:100],
        passage[:60],
        passage[60:120],
    ]
    texts += [
        f"{passage[:150]}#{passage[150:]}",
        f"è{passage[:99]}",
        f"¨{passage[:99]}",
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 200),
        passage[100:200] + passage[:100],
        *[generate_text(3, 50)] * 300,
    ]
    rows = [*with_edge_case_rows(texts), (None, passage), (-5, generate_text(3, 30))]
    result_df = queries.repeated_passages(
        spark, write_dataset(tmp_path, reversed(rows))
    )
    assert to_multiset(result_df) == brute_force.repeated_passages(rows)


@pytest.mark.parametrize(
    "length, busy_phrases", [(1, 4096), (14, 2), (40, 4096), (40, 3)]
)
def test_splitting_hot_anchors_preserves_results(
    spark, side_by_side, length, busy_phrases
):
    side_by_side(partial(compare_around_a_common_line, spark))


def compare_around_a_common_line(spark, length: int, busy_phrases: int) -> None:
    rng = random.Random(length)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    rows = [
        (i, f"{generate_noise()}a line that every document has in it{generate_noise()}")
        for i in range(200)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length, 8, busy_phrases
    )
    expected = brute_force.without_repeats(rows, length)
    summary_df = result_df.select("doc_id", "kept", size("spans"))
    assert to_multiset(summary_df) == Counter(
        (row[0], *result) for row, result in expected.items()
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    documents_df = documents(spark, [(1, "è middle é"), (2, "¨ middle è")])
    result_df = remove_duplicate_substrings(
        documents_df, length=10, whole_characters=True, keep=("score",)
    )
    assert to_multiset(result_df.where("doc_id = 2").select("kept", "score")) == {
        ("¨è".encode(), "clash"): 1
    }
