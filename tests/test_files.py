"""Tests for CSV ingestion, CSV exports and topics. The malformed records are synthetic."""

import csv
import gzip
import itertools
import json
import random
from collections import defaultdict
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, spark_partition_id
from cardflow.operators.messages import (
    decode,
    encode,
    get_rejected_messages,
    get_valid_transactions,
)
from cardflow.plans.publish import run_publish
from cardflow.plans.queries import publish_transactions
from cardflow.schemas import CARDS, CUSTOMERS, KEYED_MESSAGES, LEDGER, TRANSACTIONS
from cardflow.sources import csv_files
from cardflow.sources.csv_results import read_csv, write_csv
from cardflow.sources.dataset import Dataset
from cardflow.sources.topics import FolderTopic, from_kafka_records, to_kafka_records
from tests.support import assert_rows_equal, records, settings, table, to_sorted_tuples


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    characters = ["a", " ", ",", '"', "\\", "\n", "\r", "#", "\t", "\0", "\ufeff", "😀"]
    texts = [
        "".join(text)
        for n in range(5)
        for text in itertools.product(characters, repeat=n)
    ]
    rows = [
        (n, text, -0.5) for n, text in enumerate([*texts, "NULL", "long " * 50_000])
    ]
    customers = table(spark, CUSTOMERS, "customer_id name annual_income", *rows)
    path = write_csv(customers, str(tmp_path), "customers", CUSTOMERS)

    round_trip_df = read_csv(spark, path, CUSTOMERS).select(
        "customer_id", "name", "annual_income"
    )
    assert_rows_equal(
        round_trip_df, [(n, text or None, income) for n, text, income in rows]
    )
    parsed_rows = {}
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            csv.field_size_limit(10**6)
            parsed_rows |= {
                int(row.pop("customer_id")): row for row in csv.DictReader(file)
            }
    empty_row = dict.fromkeys(CUSTOMERS.names[1:], "")
    assert parsed_rows == {
        n: empty_row | {"name": text, "annual_income": "-0.50"} for n, text, _ in rows
    }


def test_csv_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    ledger = table(
        spark, LEDGER, "seq timestamp", (1, "2025-03-09 02:30:00.000001"), (2, None)
    )
    path = write_csv(ledger, str(tmp_path), "ledger", LEDGER)
    write_csv(
        read_csv(spark, path, LEDGER).where("seq = 1"), str(tmp_path), "ledger", LEDGER
    )
    with pytest.raises(Exception, match="broken on purpose"):
        failing_df = ledger.withColumn("status", raise_error("broken on purpose"))
        write_csv(failing_df, str(tmp_path), "ledger", LEDGER)
    assert records(read_csv(spark, path, LEDGER)) == records(ledger.where("seq = 1"))


def test_read_csv_resolves_columns_by_name_and_rejects_invalid_values(spark, tmp_path):
    header = ",".join(reversed(CARDS.names))
    (tmp_path / "good.csv").write_text(
        f"{header}\r\n,120.30000000000001,900.0,,,,,4\r\n"
    )
    (tmp_path / "bad.csv").write_text(f"{header}\n,1.00,n/a,,,,,4\n")
    valid_df = read_csv(spark, str(tmp_path / "good.csv"), CARDS)
    assert str(to_sorted_tuples(valid_df, "card_id current_balance")[0][1]) == "120.30"
    with pytest.raises(
        SparkRuntimeException, match="unfit value in column credit_limit: n/a"
    ):
        read_csv(spark, str(tmp_path / "bad.csv"), CARDS).collect()
    with pytest.raises(SparkRuntimeException, match="lacks the column name"):
        read_csv(spark, str(tmp_path / "good.csv"), CUSTOMERS).collect()


def test_large_result_file_is_split_across_tasks(spark, tmp_path):
    rows = [(n, f"first line\nline {n}") for n in range(2000)]
    customers = table(spark, CUSTOMERS, "customer_id address", *rows).coalesce(1)
    path = write_csv(customers, str(tmp_path), "customers", CUSTOMERS)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8000}):
        assert (
            to_sorted_tuples(read_csv(spark, path, CUSTOMERS), "customer_id address")
            == rows
        )
        lines_df = spark.read.text(path, lineSep="\n")
        records_df = csv_files.read_records(lines_df, lit("customers"), numbered=False)
    assert records_df.select("line_id.block").distinct().count() > 5


def test_publish_emits_every_record_with_raw_values(spark, awkward_dir):
    lines_df = Dataset(spark, awkward_dir).csv_lines.where(
        "table_name = 'transactions'"
    )
    headers, expected = {}, {}
    for line_id, file_name, line in to_sorted_tuples(
        lines_df, "line_id file_name line"
    ):
        fields = next(csv.reader([line]))
        if file_name not in headers:
            headers[file_name] = fields
        elif line:
            parsed_fields = {
                name: text or None for name, text in zip(headers[file_name], fields)
            }
            expected[line_id] = dict.fromkeys(headers[file_name]) | parsed_fields

    published = records(publish_transactions(spark, awkward_dir))
    assert len(published) == len(expected)
    for message in published:
        expected_payload = expected[message["line_id"]]
        assert json.loads(message["payload"]) == expected_payload
        assert all(
            message[name] == expected_payload[name] for name in TRANSACTIONS.names
        )
        card_id_text = (expected_payload["card_id"] or "").strip().removesuffix(".0")
        assert message["message_key"] == (
            str(int(card_id_text)) if card_id_text.isdigit() else None
        )


def test_publish_preserves_order_across_runs(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path / "topic")
    for transaction_ids in ([5, 3], [], [4, 1]):
        lines = [
            "transaction_id,card_id,amount",
            *(f"{transaction_id},1,1" for transaction_id in transaction_ids),
        ]
        (tmp_path / "transactions.csv").write_text("\n".join(lines))
        run_publish(spark, str(tmp_path), topic)
    consumed = to_sorted_tuples(
        get_valid_transactions(decode(topic.read())), "seq transaction_id"
    )
    assert [transaction_id for _, transaction_id in consumed] == [5, 3, 4, 1]


def test_kafka_records_are_partitioned_by_card_and_ordered_by_seq(spark):
    rows = [(seq, str(seq % 7), str(seq)) for seq in reversed(range(200))]
    messages = table(spark, KEYED_MESSAGES, "seq message_key payload", *rows)
    seqs_by_key_and_task = defaultdict(list)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for row in records(
            to_kafka_records(messages).withColumn("task", spark_partition_id())
        ):
            seqs_by_key_and_task[row["key"], row["task"]].append(int(row["value"]))
    assert sorted(seqs_by_key_and_task.values()) == [
        list(range(key, 200, 7)) for key in range(7)
    ]


def test_kafka_offsets_map_to_unique_increasing_seq(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=timezone.utc)
    partition_offsets = [(0, 0), (1, 0), (0, 1)]
    kafka_records = spark.createDataFrame(
        [
            (b"7", "é".encode(), partition, offset, noon)
            for partition, offset in partition_offsets
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    first, other_partition, second = records(from_kafka_records(kafka_records))
    assert first == {
        "seq": 0,
        "received_at": datetime(2025, 3, 9, 12),
        "payload": "é",
        "message_key": "7",
    }
    assert first["seq"] < other_partition["seq"] < second["seq"]
