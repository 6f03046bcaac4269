import numpy as np
import pyarrow as pa

from cardflow.llm import queries
from cardflow.llm.arrays import mix64
from cardflow.llm.decontamination import find_contamination
from cardflow.llm.hash_filter import HashFilter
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


def assert_matches_brute_force(spark, dataset_dir: str) -> None:
    rows = read_stored_rows(dataset_dir, "documents", "doc_id", "text")
    expected = brute_force.contamination(
        rows, read_stored_rows(dataset_dir, "benchmark", "item_id", "text")
    )
    assert to_multiset(queries.benchmark_contamination(spark, dataset_dir)) == expected


def test_matches_brute_force_on_sample_data(spark, data_root):
    assert_matches_brute_force(spark, f"{data_root}/sf0.01")


def test_handles_edge_case_documents_and_benchmark_items(spark, tmp_path):
    item = generate_text(1, 30)
    words = item.split()
    items = [
        (9, item),
        (10, item),
        (9, item),
        (2, "One"),
        (3, "two, three"),
        (4, "a b c d e f"),
    ]
    items += [
        (5, None),
        (6, " - "),
        (None, generate_text(2, 12)),
        (7, "ab " * 12),
        (7, generate_text(3, 10)),
    ]
    texts = [
        item.upper().replace(" ", ",\n"),
        " ".join(words[:9]),
        " ".join([*words[20:], "gap", *words[:10]]),
        " ".join(words[5:10] + words[:5]),
        "two three a b c d e",
        "a b c d e f",
        "ab " * 9,
        generate_text(2, 12),
        f"{generate_text(4, 100_000)} {generate_text(3, 10)}",
    ]
    assert_matches_brute_force(
        spark, write_dataset(tmp_path, with_edge_case_rows(texts), items)
    )


def test_handles_frequent_shingles_from_tiny_vocabulary(spark, tmp_path):
    rows = [(i, generate_text(i, 300, vocabulary=3)) for i in range(40)]
    items = [(i, generate_text(100 + i, 4 + i, vocabulary=3)) for i in range(20)]
    assert_matches_brute_force(spark, write_dataset(tmp_path, rows, items))


def test_empty_benchmark_flags_no_documents(spark, tmp_path):
    assert_matches_brute_force(
        spark, write_dataset(tmp_path, with_edge_case_rows(["some text"]))
    )


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    item = generate_text(1, 10)
    single_edit_texts = [replace_random_words(item, seed, 1) for seed in range(30)]
    docs_df = documents(
        spark,
        enumerate(
            [*single_edit_texts, replace_random_words(item, 0, 6), generate_text(2, 10)]
        ),
    )
    benchmark_df = spark.createDataFrame(pa.table({"item_id": ["q"], "text": [item]}))
    results = (
        find_contamination(docs_df, benchmark_df, min_containment=0.6)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_ids for row in results] == [["q"]] * 30 + [[], []]
    assert results[0].hit_words == list(range(10))


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(1, 105_001, dtype=np.uint64))
    inserted_df = spark.createDataFrame(
        pa.table({"hash": hashes[:5000].view(np.int64)})
    )
    matched_indices = HashFilter.of(inserted_df, "hash", 5000).passing(hashes)
    assert (
        list(matched_indices[:5000]) == list(range(5000))
        and len(matched_indices) < 5050
    )
