"""Check that corpus queries match the columns, types and rows of their DuckDB reference SQL."""

from collections import Counter

import duckdb
import pytest

from cardflow import catalog
from cardflow.llm import queries
from tests.llm.corpora import to_multiset

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
}


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicates", "nearest_vectors"]
)
def test_matches_duckdb_on_sample_data(spark, data_root, side_by_side, name):
    dataset_dir = f"{data_root}/sf0.001"

    def assert_matches_duckdb(name: str) -> None:
        connection = duckdb.connect()
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{dataset_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(catalog.get_expected_sql(name))
        result_df = getattr(queries, name)(spark, dataset_dir)
        expected_types = (
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        )
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert to_multiset(result_df) == Counter(expected.fetchall())

    side_by_side(assert_matches_duckdb)
