import os
from collections import Counter

import pytest

import corpus_pipeline
from cardflow.llm import queries
from cardflow.llm.corpus import materialize_with_cleanup
from cardflow.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
    write_dataset,
)

QUERIES = """license_scan benchmark_contamination source_mix document_languages quality_scores
token_counts repeated_passages toxicity_scores near_duplicates nearest_vectors""".split()


def run_stages(spark, dataset_dir: str) -> list:
    """Run the pipeline and return the input DataFrame followed by the output of each stage."""
    stage_dfs = [queries.read_table(spark, dataset_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], dataset_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return stage_dfs


def texts(table) -> list[tuple]:
    return list(to_multiset(table.select("doc_id", "text")).elements())


def test_each_stage_processes_previous_stage_output(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    *stage_dfs, blocks = run_stages(spark, dataset_dir)
    input_rows, identified, deduplicated, trimmed, decontaminated = map(
        texts, stage_dfs
    )

    assert set(identified) <= set(input_rows) and len(identified) > 0.99 * len(
        input_rows
    )
    canonical_ids = {
        row[0] for row in brute_force.near_duplicates(identified) if row[3]
    }
    assert sorted(deduplicated) == sorted(
        row for row in identified if row[0] in canonical_ids
    )

    trimmed_by_id = dict(trimmed)
    expected_trimmed = brute_force.without_repeats(deduplicated, 100)
    for (doc_id, text), (retained_bytes, n_spans) in expected_trimmed.items():
        assert doc_id in trimmed_by_id or not retained_bytes.strip()
        assert (
            doc_id not in trimmed_by_id
            or 0
            <= len(trimmed_by_id[doc_id].encode()) - len(retained_bytes)
            <= 6 * n_spans
        )
        assert n_spans or trimmed_by_id[doc_id] == text
    assert stage_dfs[3].where("n_chars != length(text)").isEmpty()

    contamination = brute_force.contamination(
        trimmed, read_stored_rows(dataset_dir, "benchmark", "item_id", "text")
    )
    assert sorted(decontaminated) == sorted(
        (row[0], trimmed_by_id[row[0]]) for row in contamination if not row[5]
    )
    assert len(decontaminated) < len(trimmed) <= len(deduplicated) < len(identified)

    total_words = sum(
        len(brute_force.tokenize_on_whitespace(text)) for _, text in decontaminated
    )
    blocks = blocks.collect()
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        total_words, abs=20
    )
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= set(
        dict(decontaminated)
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (*row, "xx")
        for row in with_edge_case_rows(
            generate_text(seed, 60) for seed in range(10, 30)
        )
    ]
    rows += [
        (100, "κείμενο σε γλώσσα που κανείς δεν έμαθε", None),
        (101, generate_text(40, 60), None),
    ]
    stage_dfs = run_stages(
        spark,
        write_dataset(tmp_path, rows, items=[(1, generate_text(12, 15)), (2, None)]),
    )
    languages = dict(to_multiset(stage_dfs[1].select("doc_id", "lang")).keys())
    assert 100 not in languages and languages[101] == "xx"
    assert all(any(map(str.isalpha, text)) for _, text in texts(stage_dfs[1]))
    counts_by_id = Counter(doc_id for doc_id, _ in texts(stage_dfs[4]))
    assert (counts_by_id[0], counts_by_id[1], counts_by_id[2], counts_by_id[None]) == (
        1,
        2,
        0,
        1,
    )
    assert stage_dfs[4].where("rest != 'clash' OR kept != 'clash'").isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, side_by_side, name
):
    rows = with_edge_case_rows([generate_text(1, 50), generate_text(2, 50)])
    dataset_dir = write_dataset(tmp_path, rows, items=[(1, "One!"), (None, None)])
    trimmed_texts = {"x" * 70_000: "x", "ab " * 30_000: "ab "}
    expected = {
        "language_id": [row for row in rows if any(map(str.isalpha, row[1] or ""))],
        "near_dedup": [row for row in set(rows) if row[1] != "ONE"],
        "suffix_array_dedup": [
            (doc_id, trimmed_texts.get(text, text)) for doc_id, text in rows
        ],
        "decontamination": [row for row in rows if row[1] not in ("one", "ONE")],
        "mixing": [
            word
            for _, text in rows
            for word in brute_force.tokenize_on_whitespace(text)
        ],
    }

    def assert_stage_output(name: str) -> None:
        stage = dict(corpus_pipeline.STAGES)[name]
        result_df = stage(
            spark, queries.read_table(spark, dataset_dir, "documents"), dataset_dir
        )
        if name == "mixing":
            actual = brute_force.tokenize_on_whitespace(
                " ".join(block.text for block in result_df.collect())
            )
        else:
            actual = texts(result_df)
        assert Counter(actual) == Counter(expected[name])

    side_by_side(assert_stage_output)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_tables(spark, tmp_path, side_by_side, name):
    dataset_dir = write_dataset(tmp_path)

    def assert_empty_result(name: str) -> None:
        assert getattr(queries, name)(spark, dataset_dir).collect() == []

    side_by_side(assert_empty_result)


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(10), "step"))
        intermediates.extend(intermediates[0].inputFiles())
        return intermediates[0].groupBy().sum()

    assert to_multiset(materialize_with_cleanup(spark, "total", build)) == {(45,): 1}
    assert not any(
        os.path.exists(file.removeprefix("file:")) for file in intermediates[1:]
    )
