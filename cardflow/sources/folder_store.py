"""A store of Parquet tables in one folder, on any file system with an atomic rename.

Spark writes every change to a new subfolder. A commit is one small, numbered JSON file, so it is
atomic across all tables. It lists each table's latest part and links to the commit that lists the
previous part. Nothing is overwritten or deleted: readers keep the snapshot they started with, and
a failed job leaves the tables unchanged.

Upserts and updates write only the changed rows, as patches that are merged on read. Beyond
`MAX_PATCHES`, the small recent patches are compacted together. The base table is rewritten only
when the ratio of patch rows to base rows reaches `COMPACTION_THRESHOLD`, or by a `bulk` update,
whose patch would be as large as the table and slow down every later read.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from cardflow.operators.keyed import update_by_key
from cardflow.sources.files import Location
from cardflow.sources.scratch import ScratchFolder
from cardflow.sources.store import (
    StagedChange,
    ChangeKind,
    CommitConflict,
    Store,
    Transaction,
)

MAX_PATCHES = 8
COMPACTION_THRESHOLD = 0.25


class FolderStore(Store):
    """Stores tables under `folder`, which is created by the first commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._seen = (0, {"tables": {}, "marks": {}})
        self._earlier_entries: dict[tuple, dict] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "FolderStore":
        """Create an empty store in the shared scratch space."""
        return cls(spark, ScratchFolder(spark, "store").path)

    def has(self, table: str) -> bool:
        return table in self._state()["tables"]

    def mark(self, name: str) -> int | None:
        return self._state()["marks"].get(name)

    def read(self, table: str) -> DataFrame:
        entry = self._state()["tables"].get(table)
        if entry is None:
            raise KeyError(f"{self.folder.path} has no table {table}")
        return self._rows(entry)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        txn = _FolderTransaction(self, self._state())
        yield txn
        while not self._try_commit(txn):
            pass

    def unused_folders(self) -> list[str]:
        """List the subfolders the latest commit doesn't reference, for a retention job to remove.

        Active readers may still need recently replaced ones, and active writers their staged ones.
        """
        entries = self._state()["tables"].values()
        referenced = {
            part
            for entry in entries
            for part in self._all_parts(entry) + entry["patches"]
        }
        data_dir = self.folder / "data"
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names()
            if name not in referenced
        ]

    def _commit_file(self, version: int) -> Location:
        return self.folder / f"commits/{version:012d}.json"

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and state, using exponential search to avoid listing commits."""
        cached_version, state = self._seen
        version, step = cached_version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != cached_version:
            state = json.loads(self._commit_file(version).read_text())
        self._seen = (version, state)
        return version, state

    def _state(self) -> dict:
        return self._latest()[1]

    def _parts(self, schema: StructType, parts: list[str]) -> DataFrame:
        paths = (f"{self.folder.path}/data/{part}" for part in parts)
        return self.spark.read.schema(schema).parquet(*paths)

    def _all_parts(self, entry: dict) -> list[str]:
        parts = list(entry["parts"])
        while parent_ref := tuple(entry.get("earlier", ())):
            if parent_ref not in self._earlier_entries:
                version, table = parent_ref
                commit = json.loads(self._commit_file(version).read_text())
                self._earlier_entries[parent_ref] = commit["tables"][table] | {
                    "schema": None
                }
            entry = self._earlier_entries[parent_ref]
            parts += entry["parts"]
        return parts

    def _newest_rows(
        self, schema: StructType, key: list[str], patches: list[str]
    ) -> DataFrame:
        """Return each key's rows from the latest patch that contains the key."""
        if len(patches) == 1:
            return self._parts(schema, patches)
        patch_dfs = (
            self._parts(schema, [patch]).withColumn("_patch", lit(index))
            for index, patch in enumerate(patches)
        )
        recency_rank = rank().over(Window.partitionBy(*key).orderBy(desc("_patch")))
        latest_df = (
            reduce(DataFrame.union, patch_dfs)
            .withColumn("_age", recency_rank)
            .where("_age = 1")
        )
        return latest_df.select(*schema.names)

    def _rows(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        key = entry["key"]
        patches = entry["patches"]
        base_df = self._parts(schema, self._all_parts(entry))
        if not patches:
            return base_df
        unchanged_df = base_df.join(
            self._parts(schema, patches).select(*key), key, "left_anti"
        )
        return unchanged_df.select(*schema.names).union(
            self._newest_rows(schema, key, patches)
        )

    def _try_commit(self, txn: "_FolderTransaction") -> bool:
        """Write the next commit. Return False if another writer committed that version first."""
        version, state = self._latest()
        write_set = {
            "tables": [change.table for change in txn.changes],
            "marks": txn.marks,
        }
        for section, names in write_set.items():
            for name in names:
                if state[section].get(name) != txn.began_at[section].get(name):
                    raise CommitConflict(
                        f"{name} changed in {self.folder.path} meanwhile"
                    )

        tables = dict(state["tables"])
        for change in txn.changes:
            entry = tables.get(change.table)
            if entry and change.kind == "append":
                entry = entry | {"parts": [], "earlier": [version, change.table]}
            tables[change.table] = _apply_change_to_entry(
                txn.compacted.get(change.table, entry), change
            )
        content = json.dumps({"tables": tables, "marks": state["marks"] | txn.marks})
        try:
            self._commit_file(version + 1).publish_text(content)
        except FileExistsError:
            return False
        return True


def _apply_change_to_entry(entry: dict | None, change: StagedChange) -> dict:
    if entry is None or change.kind == "replace":
        schema = change.rows.schema.jsonValue()
        return {"schema": schema, "parts": [change.staged_at], "key": [], "patches": []}
    if change.kind == "append":
        return entry | {"parts": [*entry["parts"], change.staged_at]}
    return entry | {
        "key": list(change.key),
        "patches": [*entry["patches"], change.staged_at],
    }


class _FolderTransaction(Transaction):
    store: FolderStore

    def __init__(self, store: FolderStore, snapshot: dict):
        super().__init__(store)
        self.began_at = snapshot
        self.compacted: dict[str, dict] = {}

    def update(
        self, table: str, rows: DataFrame, key: Sequence[str], bulk: bool = False
    ) -> None:
        if bulk and table in self.began_at["tables"]:
            existing_df = self.store._rows(self.began_at["tables"][table])
            columns = (col(f.name).cast(f.dataType) for f in existing_df.schema)
            self.replace(table, update_by_key(existing_df, rows, key).select(*columns))
        else:
            super().update(table, rows, key)

    def _stage(
        self, kind: ChangeKind, table: str, rows: DataFrame, key: tuple[str, ...]
    ) -> StagedChange:
        entry = self.began_at["tables"].get(table)
        if entry is None or kind == "replace":
            return self._write(kind, table, rows, key)

        if entry["patches"] and entry["key"] != list(key):
            entry = self.compacted[table] = self._rewritten(table, entry)
        elif len(entry["patches"]) >= MAX_PATCHES:
            entry = self.compacted[table] = self._with_fewer_patches(table, entry)
        if kind == "update":
            updated_cols = (name for name in rows.columns if name not in key)
            rows = self.store._rows(entry).drop(*updated_cols).join(rows, list(key))
        columns = (
            col(f.name).cast(f.dataType) for f in StructType.fromJson(entry["schema"])
        )
        return self._write(kind, table, rows.select(*columns), key)

    def _rewritten(self, table: str, entry: dict) -> dict:
        return _apply_change_to_entry(
            None, self._write("replace", table, self.store._rows(entry), ())
        )

    def _with_fewer_patches(self, table: str, entry: dict) -> dict:
        """Compact the latest patches, stopping at one that is over twice their combined size."""
        store = self.store
        schema = StructType.fromJson(entry["schema"])
        patches = entry["patches"]
        row_counts = [store._parts(schema, [patch]).count() for patch in patches]
        if (
            sum(row_counts)
            >= COMPACTION_THRESHOLD
            * store._parts(schema, store._all_parts(entry)).count()
        ):
            return self._rewritten(table, entry)
        merge_start = len(patches) - 2
        while merge_start and row_counts[merge_start - 1] <= 2 * sum(
            row_counts[merge_start:]
        ):
            merge_start -= 1
        merged_df = store._newest_rows(schema, entry["key"], patches[merge_start:])
        staged = self._write("upsert", table, merged_df, ())
        return entry | {"patches": [*patches[:merge_start], staged.staged_at]}

    def _write(
        self, kind: ChangeKind, table: str, rows: DataFrame, key: tuple[str, ...]
    ) -> StagedChange:
        part = f"{table}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.store.folder.path}/data/{part}")
        return StagedChange(
            kind, table, key, part, self.store._parts(rows.schema, [part])
        )
