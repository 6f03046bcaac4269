"""Tests that every query with reference SQL returns the same rows as DuckDB."""

from functools import partial
from pathlib import Path

import pytest

from cardflow import catalog
from tests import awkward
from tests.support import assert_matches_sql, small_slices

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in catalog.find_sql_files()]


def compare(spark, folder: str, name: str) -> None:
    row_count = assert_matches_sql(
        QUERIES[name](spark, folder), catalog.get_expected_sql(name), folder
    )
    assert row_count > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_root, side_by_side, name):
    side_by_side(partial(compare, spark, f"{data_root}/sf0.01"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_with_nulls_and_duplicates(spark, data_root, side_by_side, name):
    if not Path(data_root, "odd").exists():
        pytest.skip("the sample datasets include none named odd")
    side_by_side(partial(compare, spark, f"{data_root}/odd"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys_sliced(
    spark, awkward_dir, side_by_side, name
):
    with small_slices(spark, 60):
        side_by_side(partial(compare, spark, awkward_dir))


@pytest.mark.parametrize("name", ["stream_refund_match", "average_daily_balances"])
def test_matches_sql_on_boundary_dates(spark, tmp_path, monkeypatch, name):
    start_times = [
        *awkward.STARTS,
        "0001-01-02 00:00",
        "1582-10-10 01:00",
        "9999-12-20 23:00",
    ]
    monkeypatch.setattr(awkward, "STARTS", start_times)
    compare(spark, awkward.write_dataset(tmp_path, awkward.tables()), name)
