from collections import Counter

import numpy as np
import pytest

from cardflow.llm import queries
from cardflow.llm.draws import permute_indices, sample_shard_counts
from cardflow.llm.mixing import allocate_capped_targets, mix_sources
from tests.llm.brute_force import tokenize_on_whitespace
from tests.llm.corpora import (
    to_multiset,
    documents,
    generate_text,
    with_edge_case_rows,
    write_dataset,
)
from tests.support import settings


def assert_targets_met(usage_df) -> dict:
    sampled_words, targets = Counter(), {}
    for row in usage_df.collect():
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
        targets[row.source] = row.target
    assert sampled_words == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    return targets


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        list(
            permute_indices(
                np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
            )
        )
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0] != permutations[1] != sorted(permutations[1])


def test_shard_counts_approximate_multinomial_and_sum_to_quotas():
    quotas = np.array([50_000, 20_000, 0, 10_001])
    counts, offsets = map(
        np.array, zip(*(sample_shard_counts(quotas, s, 400, 1) for s in range(201)))
    )
    assert list(counts.sum(axis=0)) == list(quotas)
    assert list(counts.sum(axis=1)) == [400] * 200 + [1]
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert 0.7 < counts[:200, 0].std() / np.sqrt(400 * 5 / 8 * 3 / 8) < 2


def test_redistributes_excess_until_no_source_exceeds_cap():
    targets = allocate_capped_targets(
        np.array([10, 100, 890, 0]), np.array([5.0, 2, 1, 5]), 1000, 3
    )
    assert list(targets) == [30, 300, 670, 0]


def test_meets_targets_deterministically_on_sample_data(spark, data_root):
    usage_df = queries.source_mix(spark, f"{data_root}/sf0.01")
    targets = assert_targets_met(usage_df)
    assert targets["src0"] / targets["src10"] == pytest.approx(5)
    assert sum(targets.values()) == pytest.approx(
        usage_df.groupBy().sum("size").first()[0]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        rerun_rows = to_multiset(queries.source_mix(spark, f"{data_root}/sf0.01"))
    assert rerun_rows == to_multiset(usage_df)


def test_handles_edge_case_rows_and_source_sort_order(spark, tmp_path):
    sources = ["B", "a", "\uffff", "😀", None]
    rows = [
        (100 + i, generate_text(i, 40_000), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [(*row, None, "a") for row in with_edge_case_rows(["twice over"])]
    usage_df = queries.source_mix(spark, write_dataset(tmp_path, rows))
    expected_sizes = Counter(
        (row[0], len(tokenize_on_whitespace(row[1]))) for row in rows
    )
    assert to_multiset(usage_df.select("doc_id", "size")) == expected_sizes
    targets = assert_targets_met(usage_df)
    assert [targets[s] / targets["\uffff"] for s in sources] == pytest.approx(
        [5, 2, 1, 5, 2]
    )


def test_block_contents_match_reported_usage(spark):
    def make_text(doc_id: int) -> str:
        return "\n ".join(f"{doc_id}:{position}" for position in range(doc_id * 7 % 90))

    sources = ["hot", "hot", "hot", "small", "unnamed"]
    docs_df = documents(
        spark, [(i, make_text(i), None, sources[i % 5]) for i in range(300)]
    )
    mix = mix_sources(docs_df, {"hot": 1, "small": 1}, block_words=32, shard_slots=50)
    assert assert_targets_met(mix.usage())["unnamed"] == 0
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    assert set(word_counts.values()) == {1, 2, 3}
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(block.n_words != 32 for block in blocks) <= 4
    for block in blocks:
        assert len(block.text.split()) == block.n_words
        segments = block.text.split("\n\n")
        assert all(
            segment in make_text(i)
            for segment, i in zip(segments, block.doc_ids, strict=True)
        )
