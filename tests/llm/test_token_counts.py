import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cardflow.llm import queries
from cardflow.llm.texts import WHITESPACE_WORD_PATTERN, Words
from cardflow.llm.token_counts import LengthTable, count_tokens
from tests.llm.corpora import (
    to_multiset,
    documents,
    read_stored_rows,
    with_edge_case_rows,
)

FRAGMENTS = [
    " ",
    " ",
    "   ",
    " " * 19,
    "▁",
    "\n",
    "\r\n",
    "\t",
    "\0",
    "\xa0",
    "the",
    "a",
    "é",
]
FRAGMENTS += [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "ﬁ",
    "internationalization",
    ");",
    "漢",
    "😀",
    "7",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


def count_tokens_unchunked(model_path: str, rows: list[tuple]) -> Counter:
    encode = SentencePieceProcessor(model_file=model_path).encode
    return Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def test_matches_sentencepiece_on_sample_data(spark, data_root, model_path):
    dataset_dir = f"{data_root}/sf0.01"
    expected = count_tokens_unchunked(
        model_path, read_stored_rows(dataset_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.token_counts(spark, dataset_dir)) == Counter(
        (*r, r[2] > 4096) for r in expected
    )


@pytest.mark.parametrize("table_entries", [0, 5, 10_000])
def test_edge_case_texts_with_any_lookup_table_size(spark, model_path, table_entries):
    rng = random.Random(0)
    rows = with_edge_case_rows(
        "".join(rng.choices(FRAGMENTS, k=i % 15)) for i in range(3000)
    )
    result_df = count_tokens(documents(spark, rows), model_path, table_entries)
    assert to_multiset(result_df) == count_tokens_unchunked(model_path, rows)


def test_length_table_requires_exact_key_match():
    table = LengthTable.of(pa.array(["a", "fifteen-bytes-1"]), np.array([1, 7]))
    query_text = "a a\0 fifteen-bytes-1 fifteen-bytes-2 fifteen-bytes-1+ fifteen-"
    assert list(
        table.look_up(Words.of(pa.array([query_text]), WHITESPACE_WORD_PATTERN))
    ) == [1, 0, 7, 0, 0, 0]
