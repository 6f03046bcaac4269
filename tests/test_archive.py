"""Tests that the ledger archive stores each row exactly once, partitioned by day."""

import pytest

from cardflow.plans.archive import archive_delivery, summarize_archive, read_archive
from cardflow.schemas import LEDGER
from tests.support import table, to_sorted_tuples


def test_appends_only_new_rows_and_touches_only_their_partitions(spark, tmp_path):
    def archive_and_get_mtimes(*rows: tuple) -> dict:
        batch_df = table(spark, LEDGER, "seq timestamp card_id amount status", *rows)
        archive_delivery(batch_df, str(tmp_path))
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    sunday_row = (1, "2024-03-10 02:30", 7, 10, "pending")
    monday_row = (5, "2024-03-11 00:00", 7, 20, "PENDING")
    late_row = (9, "2024-03-10 23:59:59", 8, -4, "approved")
    null_timestamp_row = (3, None, 7, 1, "declined")
    mtimes_before = archive_and_get_mtimes(sunday_row, monday_row)
    mtimes_after = archive_and_get_mtimes(
        monday_row, late_row, late_row, null_timestamp_row
    )
    assert mtimes_before.items() < mtimes_after.items()
    modified_partitions = {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert modified_partitions == {"day=2024-03-10", "day=unknown"}
    assert (
        archive_and_get_mtimes(sunday_row, monday_row)
        == archive_and_get_mtimes()
        == mtimes_after
    )
    with pytest.raises(ValueError, match="need a seq"):
        archive_and_get_mtimes((None, *sunday_row[1:]))
    assert to_sorted_tuples(summarize_archive(read_archive(spark, str(tmp_path)))) == [
        ("2024-03-10", 2, 2, 2, 6, 1, 9),
        ("2024-03-11", 1, 1, 0, 0, 5, 5),
        ("unknown", 1, 1, 0, 0, 3, 3),
    ]
