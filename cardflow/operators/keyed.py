"""Lookups and one-row-per-key selections that hold up when one key has most of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from cardflow.functions.barriers import optimization_barrier, with_barrier_columns
from cardflow.functions.predicates import has

Keys = str | Sequence[str]


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join `rows` to a `table` with one row per key, so that a busy key can be split.

    Adaptive execution broadcasts `table` if it turns out small, and otherwise splits the skewed
    partitions of `rows`. But it leaves a busy key in one task if the join shares its partitioning
    with a grouping by the same keys just before or after it. Passing the keys through a generator,
    on the way in and on the way out, hides that partitioning from the planner.

    Args:
        how: `left`, `left_semi` or `inner`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fresh_keys = {key: col(key) for key in keys}
    rows = rows if how == "left" else rows.where(has(*keys))
    return with_barrier_columns(
        join_without_left_broadcast(
            rows, with_barrier_columns(table, fresh_keys), keys, how
        ),
        fresh_keys,
    )


def join_without_left_broadcast(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """A join in which no size estimate, however poor, makes `rows` the side that is broadcast.

    To that end an inner join runs as a left join and a filter that the optimizer can't fold back.
    """
    if how != "inner":
        return rows.join(table, keys, how)
    joined = rows.join(table.withColumn("_found", lit(True)), keys, "left")
    marked = joined.withColumn("_found", optimization_barrier(col("_found")))
    return marked.where("_found").drop("_found")


def filter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The part of `table` whose key occurs in `rows`.

    A stream cuts large tables down like this before it joins them, so that a small micro-batch
    costs a scan of them and no shuffle.
    """
    return lookup_join(table, rows.select(key).distinct(), key, "left_semi").select(
        *table.columns
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pick: Callable[..., Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    picked = rows.groupBy(*keys).agg(pick(values, struct(*order)).alias("picked"))
    return picked.select(*keys, "picked.*").select(*rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's lowest row by `order`. Copies are reduced before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's highest row by `order`. Copies are reduced before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def update_by_key(
    table: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite the columns that `updates` has in the rows it matches, and insert nothing.

    `updates` holds at most one row per key. A null in it overwrites like any other value.
    """
    columns = [name for name in updates.columns if name not in keys]
    update = col("_update")
    packed = updates.select(*keys, struct(*columns).alias("_update"))
    values = {c: when(update.isNotNull(), update[c]).otherwise(col(c)) for c in columns}
    return (
        table.join(packed, list(keys), "left")
        .withColumns(values)
        .select(*table.columns)
    )
