"""Tests for reassembling multiline CSV records in the partitions that read them.

All files are synthetic, and some are deliberately malformed.
"""

import csv
import io
import random

import pytest
from pyspark.sql.functions import lit
from cardflow.sources import csv_files
from tests.support import settings, to_sorted_tuples


def get_bytes_written(spark) -> int:
    """Return the total bytes the local Spark session has written to files."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesWritten() for stats in fs_stats)


def read_bytes(spark) -> int:
    """Return the total bytes the local Spark session has read from files."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


@pytest.mark.parametrize(
    "block_bytes, batch_rows", [(700, 7), (10**6, 3), (10**6, 10_000)]
)
def test_records_are_reassembled_across_block_and_batch_boundaries(
    spark, tmp_path, block_bytes, batch_rows
):
    rng = random.Random(2)
    expected = []
    line_offset = 0
    field_choices = [
        "a",
        '12"',
        '"b,\n"',
        '"\n\n"',
        '"c\n""\nd"',
        '"' + "long\n" * 300 + '"',
    ]
    # Every line of the second file toggles the quote state, so record boundaries can't be
    # inferred from a single block.
    fields_per_file = [
        rng.choices(field_choices, [20, 20, 20, 20, 20, 2], k=200),
        ['"b\n,"'] * 200,
        ["e"] * 500,
    ]
    for file_index, fields in enumerate(fields_per_file):
        text = "".join(f"{n},{field}\n" for n, field in enumerate(fields))
        (tmp_path / f"{file_index}.csv").write_text(text)
        reader = csv.reader(io.StringIO(text))
        lines = text.splitlines()
        start_line = 0
        for _ in reader:
            expected.append(
                (
                    line_offset + start_line + 1,
                    "\n".join(lines[start_line : reader.line_num]),
                    False,
                )
            )
            start_line = reader.line_num
        line_offset += len(lines)
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, spark_conf):
        records_df = csv_files.read_records(
            spark.read.text(str(tmp_path), lineSep="\n"), lit("cards")
        )
    assert to_sorted_tuples(records_df, "line_id line unclosed") == expected
