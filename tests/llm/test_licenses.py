import pytest

from cardflow.llm import queries
from cardflow.llm.license_templates import NOTICES, Template
from cardflow.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    generate_text,
    read_stored_rows,
    with_edge_case_rows,
    write_dataset,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
MIT = brute_force.tokenize_normalized(
    next(notice.text for notice in NOTICES if notice.label == "mit")
)


def spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    results = (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (m.label, m.first_word, m.n_words, round(m.similarity, 2))
            for m in row.matches
        ]
        for row in results
    ]


def test_finds_base_phrases_in_sample_data(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    result_df = queries.license_scan(spark, dataset_dir)
    expected = brute_force.scan_base_licenses(
        read_stored_rows(dataset_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(result_df.select(BASE_COLUMNS)) == expected
    labels = {"", "apache", "cc-by,cc-by-nc", "gpl", "mit", "reserved"}
    assert set(to_multiset(result_df.select("labels", "score"))) == {
        (x, float(x != "")) for x in labels
    }


def test_finds_base_phrases_in_edge_case_rows(spark, tmp_path):
    rows = with_edge_case_rows(
        [
            "CC-BY cc by CC_BY cc cc by by",
            "All rights\n\nRESERVED",
            "general public",
            "general public general public license license",
            "écc by, all rights reservedé, cc by",
            generate_text(1, 200_000) + " cc by",
            "all rights reserved " * 3000,
        ]
    )
    result_df = queries.license_scan(spark, write_dataset(tmp_path, rows))
    assert to_multiset(
        result_df.select(BASE_COLUMNS)
    ) == brute_force.scan_base_licenses(rows)


def test_matches_notice_despite_insertions_deletions_and_substitutions(spark):
    def pad_with_filler(*words: str) -> str:
        return " ".join([generate_text(1, 50), *words, generate_text(2, 50)])

    texts = [
        pad_with_filler(*MIT),
        pad_with_filler(*MIT[:9], "very", "kind", *MIT[9:20], *MIT[21:]),
        pad_with_filler(*MIT[:12], "changed", *MIT[13:]),
        " ".join(MIT[2:]),
        pad_with_filler(*MIT, *MIT),
    ]
    assert len(MIT) == 29
    assert spans(spark, texts) == [
        [("mit", 50, 29, 1.0)],
        [("mit", 50, 30, 0.9)],
        [("mit", 50, 29, 0.97)],
        [("mit", 0, 27, 0.93)],
        [("mit", 50, 29, 1.0), ("mit", 79, 29, 1.0)],
    ]


def test_rejects_truncated_and_reversed_notices(spark):
    truncated_notice = " ".join([*MIT[:19], generate_text(1, 30)])
    assert spans(spark, [truncated_notice, " ".join(reversed(MIT))]) == [[], []]


def test_supports_custom_templates(spark):
    templates = [Template("single", "Proprietary"), Template("echo", "no no no")]
    matches = spans(spark, ["PROPRIETARY: no no no no"], templates=templates)
    assert matches == [
        [("single", 0, 1, 1.0), ("echo", 1, 3, 1.0), ("echo", 2, 3, 1.0)]
    ]
    with pytest.raises(ValueError, match="no words"):
        spans(spark, ["text"], templates=[Template("blank", "...")])


def test_plan_has_single_file_scan_and_no_python_udfs(spark, data_root):
    plan = (
        queries.license_scan(spark, f"{data_root}/sf0.001")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("FileScan") == 1
    assert "Arrow" not in plan.toString() and "Python" not in plan.toString()
