"""Helpers for building small synthetic corpora, with edge-case rows every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "... --- !!!",
    "12 345 6789",
    "İstanbul ÉCOLE école ß ǅ",
    "nul\x00inside and\xa0no break\x1cspaces\x85here",
    "漢字だけの文章です。😀😀😀",
    "x" * 70_000,
    "ab " * 30_000,
]

# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """text_hash words hash at start end size count score n_words group bucket block rest
kept label template share weight lane rank found_doc_id ticket total digest firsts""".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. Different seeds share no passage unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"e{seed}x{position}"
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Return `(doc_id, text)` rows for the given texts and `EDGE_CASE_TEXTS`.

    Also appends a duplicate row, a row with a duplicate ID and two rows with null IDs.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(9001, 40)),
        (None, generate_text(9002, 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples holding the leading columns of `DOCUMENTS_SCHEMA`."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(3)
    )


def write_dataset(
    dataset_dir, rows: Iterable[tuple] = (), items=(), labels=(), vectors=()
) -> str:
    """Write a Parquet dataset, adding `CONFLICTING_COLUMNS` to each table, and return its path."""

    def make_table(column_types: dict, records: Iterable[tuple]) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in records], pa.schema(column_types)
        )

    tables = {
        "documents": make_document_table(rows),
        "benchmark": make_table({"item_id": "int64", "text": "string"}, items),
        "labels": make_table({"doc_id": "int64", "toxic": "int32"}, labels),
        "embeddings": make_table(
            {"vec_id": "int64", "embedding": pa.list_(pa.float32())}, vectors
        ),
    }
    for name, table in tables.items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["clash"] * len(table), pa.string())
            )
        pq.write_table(table, f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


def read_stored_rows(dataset_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{dataset_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def to_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame into a `Counter` of row tuples."""
    return Counter(zip(*df.toArrow().to_pydict().values()))
