"""Tests that both store backends behave the same. The database is Derby, embedded in the test JVM."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from cardflow.plans.queries import refresh_and_scan_store
from cardflow.schemas import CARDS
from cardflow.sources import folder_store, scratch
from cardflow.sources.files import Location
from cardflow.sources.folder_store import FolderStore
from cardflow.sources.store import CommitConflict
from tests.support import settings, table, to_sorted_tuples

CARD_COLUMNS = "card_id card_number credit_limit"


def cards(spark, *rows):
    return table(spark, CARDS, CARD_COLUMNS, *rows)


def test_compacts_patches_and_preserves_reader_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_store, "MAX_PATCHES", 2)
    store = FolderStore(spark, tmp_path).refresh(cards=cards(spark, (0, "a", 0)))
    snapshot_df = store.read("cards")
    for batch_id in range(1, 5):
        with store.transaction() as txn:
            txn.upsert(
                "cards",
                cards(spark, (0, "a", batch_id), (batch_id, "b", 0)),
                ["card_id"],
            )
    latest_df = FolderStore(spark, tmp_path).read("cards")
    assert to_sorted_tuples(latest_df, "card_id credit_limit") == [
        (0, 4),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert to_sorted_tuples(snapshot_df, CARD_COLUMNS) == [(0, "a", 0)]
    unused_folders = store.unused_folders()
    assert len(unused_folders) == 3
    assert not any(
        folder in path for folder in unused_folders for path in latest_df.inputFiles()
    )


def test_small_batches_keep_commit_size_bounded_without_rewriting_table(
    spark, tmp_path
):
    balances = spark.range(1000).select(
        col("id").alias("card_id"), lit(-1).alias("balance")
    )
    store = FolderStore(spark, tmp_path).refresh(balances=balances)
    initial_files = set(store.read("balances").inputFiles())
    for batch_id in range(50):
        batch_df = spark.range(1, numPartitions=1).select(
            lit(batch_id % 40), lit(batch_id)
        )
        with store.transaction() as txn:
            txn.append("ledger", batch_df.toDF("card_id", "seq"))
            txn.upsert("balances", batch_df.toDF("card_id", "balance"), ["card_id"])
    commit_sizes = [
        commit.stat().st_size for commit in sorted(tmp_path.glob("commits/[0-9]*.json"))
    ]
    assert len(commit_sizes) == 51 and max(commit_sizes[25:]) <= max(commit_sizes[:25])
    reopened_store = FolderStore(spark, tmp_path)
    assert initial_files <= set(reopened_store.read("balances").inputFiles())
    expected = dict.fromkeys(range(1000), -1) | {
        batch_id % 40: batch_id for batch_id in range(50)
    }
    assert to_sorted_tuples(reopened_store.read("balances")) == list(expected.items())
    assert to_sorted_tuples(reopened_store.read("ledger"), "seq") == [
        (batch_id,) for batch_id in range(50)
    ]


def test_commit_file_is_not_overwritten_after_stale_existence_check(
    spark, tmp_path, monkeypatch
):
    commit_file = Location(spark, tmp_path) / "1.json"
    commit_file.publish_text("first")
    monkeypatch.setattr(Location, "exists", lambda _: False)
    with pytest.raises(FileExistsError):
        commit_file.publish_text("second")
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "1.json": "first"
    }


def test_concurrent_writers_conflict_only_on_same_table(spark, tmp_path):
    store = FolderStore(spark, tmp_path)
    other_store = FolderStore(spark, tmp_path)
    with store.transaction() as txn:
        txn.replace("cards", cards(spark, (1, "a", 10)))
        other_store.refresh(spare=cards(spark))
    with pytest.raises(CommitConflict), store.transaction() as txn:
        txn.append("cards", cards(spark, (2, "b", 20)))
        other_store.refresh(cards=cards(spark, (3, "c", 30)))
    assert store.has("spare") and to_sorted_tuples(
        store.read("cards"), CARD_COLUMNS
    ) == [(3, "c", 30)]


def test_scope_cleans_up_only_its_own_scratch_folders(spark):
    unscoped_folder = scratch.ScratchFolder(spark, "lasting")
    with scratch.scope():
        scoped_folder = scratch.ScratchFolder(spark, "passing")
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert scratch.materialize(spark.range(3), "numbers").count() == 3
    assert list(Path(tmp_path).glob("cardflow-numbers-*/*.parquet"))
