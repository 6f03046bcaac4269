"""Change tracking for master tables: versioned upserts, snapshot diffs and SCD Type 2 history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, max_by, struct, when
from pyspark.sql.types import StringType

from cardflow.functions.predicates import has
from cardflow.functions.text_forms import empty_as_null
from cardflow.operators.keyed import last_per_key
from cardflow.operators.timelines import (
    SlicedWindow,
    next_row,
    previous_row,
    sum_before,
)
from cardflow.schemas import ID, TIME

VERSION_COLUMNS = ["updated_at", "update_seq", "merge_action"]


def with_version_columns(df: DataFrame) -> DataFrame:
    """Add the version columns used by merges. The initial null version sorts before any update."""
    defaults = [lit(None).cast(TIME), lit(None).cast(ID), lit("unchanged")]
    return df.withColumns(dict(zip(VERSION_COLUMNS, defaults)))


def get_rows_to_upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update per key, if the key is new or the update is newer than `target`.

    `target` must have the columns added by `with_version_columns`. Updates are ordered by
    `updated_at`, then `seq`. Stale and duplicate updates are dropped, so replays are idempotent.
    `merge_action` is `inserted`, `updated` or, if only the version differs, `unchanged`.
    """
    values = struct(*(name for name in target.columns if name not in VERSION_COLUMNS))
    version = struct("updated_at", "update_seq")
    existing = target.select(key, values.alias("_values"), version.alias("_version"))
    valid_updates = updates.where(has(key)).withColumnRenamed("seq", "update_seq")
    merge_action = (
        when(col("_version").isNull(), "inserted")
        .when(values == col("_values"), "unchanged")
        .otherwise("updated")
    )
    return (
        last_per_key(valid_updates, [key], ["updated_at", "update_seq"])
        .join(existing, key, "left")
        .where(col("_version").isNull() | (version > col("_version")))
        .withColumn("merge_action", merge_action)
        .select(*target.columns)
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key that was `added`, `removed` or `changed` between two snapshots.

    `changed_columns` lists the columns that differ, and the `old` and `new` structs hold both
    versions. Empty strings and nulls compare equal because CSV extracts can't distinguish them.
    """
    value_fields = [field for field in old_df.schema if field.name != key]
    values = struct(
        *(
            (
                empty_as_null(col(f.name)).alias(f.name)
                if f.dataType == StringType()
                else f.name
            )
            for f in value_fields
        )
    )
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = (
        when(~before[f.name].eqNullSafe(after[f.name]), f.name) for f in value_fields
    )
    return (
        old_df.select(key, values.alias("old"))
        .join(new_df.select(key, values.alias("new")), key, "full")
        .where(~before.eqNullSafe(after))
        .withColumn("change", change_type)
        .withColumn(
            "changed_columns", when(has("old", "new"), concat_ws(",", *changed_columns))
        )
    )


def build_limit_history(cards: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `credit_limit` set at each `valid_from` for every known card.

    The stored limit is the initial record, with a null `valid_from`. Updates with the same
    timestamp are deduplicated, keeping the last to arrive.
    """
    initial_limits = cards.select(
        "card_id", lit(None).cast(TIME).alias("valid_from"), "credit_limit"
    )
    updated_limits = (
        updates.groupBy("card_id", col("updated_at").alias("valid_from"))
        .agg(max_by("credit_limit", "seq").alias("credit_limit"))
        .join(cards, "card_id", "left_semi")
    )
    return initial_limits.unionByName(updated_limits)


def limit_history(cards: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each card's limits as numbered SCD Type 2 versions with no gaps or overlaps."""
    update_times = updates.select("card_id", col("updated_at").alias("valid_from"))
    window = SlicedWindow.of(update_times, ["card_id"], ["valid_from"])
    history = window.scan(
        build_limit_history(cards, updates), before=previous_row("credit_limit")
    )
    limit_changes = history.where(~col("before").eqNullSafe(struct("credit_limit")))
    versions = window.scan(
        limit_changes, earlier=sum_before(lit(1)), after=next_row("valid_from")
    )
    return versions.select(
        "card_id",
        (col("earlier") + 1).cast("int").alias("version"),
        "credit_limit",
        "valid_from",
        col("after.valid_from").alias("valid_to"),
    )
