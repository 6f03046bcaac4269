"""The backend-agnostic interface that jobs use to read and write stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators.keyed import filter_by_keys
from cardflow.session import run_concurrently

ChangeKind = Literal["replace", "append", "upsert", "update"]


class TableSource(ABC):
    """A source of named tables, such as a `Store` or a `Dataset`."""

    @abstractmethod
    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    def read_named_in(self, table: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Read the rows whose `key` appears in `keys_df`, such as the cards in a micro-batch."""
        return filter_by_keys(self.read(table), keys_df, key)


class CommitConflict(RuntimeError):
    """Another writer changed the same table or mark first. Nothing was committed."""


@dataclass(frozen=True)
class StagedChange:
    """Uncommitted rows that Spark has written to the staging location `staged_at`."""

    kind: ChangeKind
    table: str
    key: tuple[str, ...]
    staged_at: str
    rows: DataFrame


class Transaction(ABC):
    """A set of changes to one or more tables that is committed atomically.

    Write methods stage their rows eagerly and, except for `update`, return the staged data so that
    later steps can reuse it without recomputation. A transaction changes each table at most once.
    """

    def __init__(self, store: "Store"):
        self.store = store
        self.changes: list[StagedChange] = []
        self.marks: dict[str, int] = {}

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`."""
        return self._change("replace", table, rows)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table."""
        return self._change("append", table, rows)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert `rows`, replacing all existing rows with the same non-null key."""
        return self._change("upsert", table, rows, key)

    def update(
        self, table: str, rows: DataFrame, key: Sequence[str], bulk: bool = False
    ) -> None:
        """Update matching rows with the columns of `rows`, which has one row per key; never insert.

        `bulk` is a hint that most of the table will match. It affects only performance.
        """
        self._change("update", table, rows, key)

    def set_mark(self, name: str, value: int) -> None:
        """Record progress, such as a stream's last micro-batch, atomically with the changes."""
        self.marks[name] = value

    def _change(
        self, kind: ChangeKind, table: str, rows: DataFrame, key: Sequence[str] = ()
    ) -> DataFrame:
        if not (table.isascii() and table.isidentifier()):
            raise ValueError(f"{table!r} is not a plain table name")
        if any(change.table == table for change in self.changes):
            raise ValueError(f"this transaction has already changed {table}")
        if kind == "update" and not self.store.has(table):
            raise KeyError(f"the store has no table {table}")
        change = self._stage(kind, table, rows, tuple(key))
        self.changes.append(change)
        return change.rows

    @abstractmethod
    def _stage(
        self, kind: ChangeKind, table: str, rows: DataFrame, key: tuple[str, ...]
    ) -> StagedChange:
        """Write the rows to a staging location that is not yet visible to readers."""


class Store(TableSource):
    """A set of named tables, plus named integer markers ("marks") that track job progress."""

    spark: SparkSession

    @abstractmethod
    def mark(self, name: str) -> int | None:
        """Return the last committed value of the mark `name`, or None if it is unset."""

    @abstractmethod
    def transaction(self) -> AbstractContextManager[Transaction]:
        """Return a context manager that commits its changes if the block exits without an error."""

    def read_or_empty(self, table: str, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `like` if it is missing."""
        return self.read(table) if self.has(table) else like.limit(0)

    def set_mark(self, name: str, value: int) -> None:
        """Commit a mark in its own transaction."""
        with self.transaction() as txn:
            txn.set_mark(name, value)

    def refresh(self, **tables: DataFrame) -> Self:
        """Overwrite all the given tables in one transaction."""
        with self.transaction() as txn:
            writes = (
                partial(txn.replace, table, rows) for table, rows in tables.items()
            )
            run_concurrently(self.spark, *writes)
        return self
