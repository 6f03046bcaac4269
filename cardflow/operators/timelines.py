"""Skew-resistant window functions for data in which one key holds a large share of the rows.

A plain window sends all of a key's rows to one task. `SlicedWindow` samples the rows to detect
hot keys and range-partitions each one, by its sort order, into slices of about
`spark.cardflow.sliceRows` rows. Windows then run per slice and are merged with partial aggregates
from the key's other slices (one row per slice), so results are exact for any choice of boundaries.
Without hot keys, the plan is the plain window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from cardflow.functions.barriers import optimization_barrier
from cardflow.operators.keyed import join_without_left_broadcast

SLICE_ROWS_SETTING = "spark.cardflow.sliceRows"
DEFAULT_SLICE_ROWS = 250_000
TASK_ROWS_SETTING = "spark.cardflow.taskRows"
DEFAULT_TASK_ROWS = 1_000_000
SAMPLES_PER_SLICE = 32
# Caps the size of every broadcast in this module. The slice size grows until the boundaries fit.
MAX_CUTS = 100_000

# Slices of a hot key are numbered from 1. All rows of a non-skewed key are in slice 0.
SLICE_COLUMN = "_slice"
_BOUNDARIES_COLUMN = "_cuts"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and merged across slices.

    Attributes:
        value: The input expression, evaluated for each row.
        over: The window function, applied both to a slice's rows and to a key's partial aggregates.
        summary: Builds a slice's partial aggregate from the value and the sort key.
        merge: Combines the result within a slice with the result across the key's slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one, lit(0)) + coalesce(other, lit(0))


def _build_aggregate_measure(
    value: Column, agg_func: Callable, frame: Callable, merge: Callable
) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda v, window: agg_func(v).over(frame(window)),
        lambda v, _: agg_func(v),
        merge,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Sum over the key's preceding rows, or 0 if there are none."""
    return _build_aggregate_measure(value, F.sum, _before, _null_safe_add)


def sum_overall(value: Column) -> WindowMeasure:
    """Sum over all of the key's rows, or 0 if every value is null."""
    return _build_aggregate_measure(
        value,
        F.sum,
        _unbounded_frame,
        lambda slice_sum, key_sum: coalesce(key_sum, slice_sum, lit(0)),
    )


def max_before(value: Column) -> WindowMeasure:
    """Maximum over the key's preceding rows, or null if there is none."""
    return _build_aggregate_measure(value, F.max, _before, greatest)


def min_before(value: Column) -> WindowMeasure:
    """Minimum over the key's preceding rows, or null if there is none."""
    return _build_aggregate_measure(value, F.min, _before, least)


def last_before(value: Column) -> WindowMeasure:
    """Last non-null value among the key's preceding rows."""
    return WindowMeasure(
        value,
        lambda v, window: last(v, ignorenulls=True).over(_before(window)),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Struct of `columns` from the previous row (lag), or null for the key's first row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce
    )


def next_row(*columns: str) -> WindowMeasure:
    """Struct of `columns` from the next row (lead), or null for the key's last row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce
    )


def _left_join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a broadcast lookup table of at most one row per slice, using null-safe equality."""
    aliases = {key: f"_bounded_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined_df = rows.join(
        broadcast(lookup_df.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined_df.drop(*aliases.values())


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows per slice. Keys with fewer rows don't need splitting."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _sample_slice_boundaries(
    positions_df: DataFrame,
    keys: Sequence[str],
    slice_rows: int,
    downsample_factor: int,
) -> DataFrame:
    """Sample slice boundaries that are about `slice_rows` rows apart within each key."""
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    rank = row_number().over(Window.partitionBy(*keys).orderBy("position"))
    sample_df = positions_df.sample(
        fraction=downsample_factor * stride / slice_rows, seed=0
    )
    return (
        sample_df.withColumn("rank", rank).where(col("rank") % stride == 0).drop("rank")
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys` and ordered by `order`, with hot keys split into slices.

    Rows that tie on `order` stay in the same slice, and their relative order is undefined.

    Attributes:
        cuts: One row per hot key, holding its sorted slice boundaries.
        most_slices: The maximum number of slices of any key.
        slice_rows: The target number of rows per slice.
        tasks: The number of shuffle partitions, or None to let Spark decide.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_slices: int = 1
    slice_rows: int = DEFAULT_SLICE_ROWS
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        downsample_factor: int = 1,
    ) -> Self:
        """Detect hot keys and their slice boundaries in one pass over the key and order columns.

        Boundaries affect only performance, so `rows` may be any cheap superset of the rows to be
        processed. It may also be a 1-in-`downsample_factor` sample, provided that it has at least
        `SAMPLES_PER_SLICE` rows per slice.
        """
        spark = rows.sparkSession
        slice_rows = get_rows_per_slice(spark)
        positions_df = rows.select(*keys, struct(*order).alias("position"))
        while True:
            boundaries = (
                _sample_slice_boundaries(
                    positions_df, keys, slice_rows, downsample_factor
                )
                .limit(MAX_CUTS + 1)
                .toArrow()
            )
            if boundaries.num_rows <= MAX_CUTS:
                break
            slice_rows = max(
                2 * slice_rows, 2 * downsample_factor * positions_df.count() // MAX_CUTS
            )
        if not boundaries.num_rows:
            return cls(tuple(keys), tuple(order))
        sorted_boundaries = sort_array(collect_list("position")).alias(
            _BOUNDARIES_COLUMN
        )
        boundaries_by_key = (
            spark.createDataFrame(boundaries, positions_df.schema)
            .coalesce(1)
            .groupBy(*keys)
        )
        boundary_counts = (
            boundaries.group_by(keys)
            .aggregate([([], "count_all")])["count_all"]
            .to_pylist()
        )
        return cls(
            tuple(keys),
            tuple(order),
            boundaries_by_key.agg(sorted_boundaries),
            max(boundary_counts) + 1,
            slice_rows,
        )

    @property
    def has_busy_keys(self) -> bool:
        return self.cuts is not None

    @property
    def unit(self) -> list[str]:
        """The partition columns: the keys, plus the slice number if there are hot keys."""
        return [*self.keys, SLICE_COLUMN] if self.has_busy_keys else list(self.keys)

    def uncut(self) -> Self:
        """Return a copy without slicing, for rows known to contain no hot keys."""
        return SlicedWindow(self.keys, self.order, tasks=self.tasks)

    def sized_for(self, rows: DataFrame, copies: int) -> Self:
        """Return this window sized for a job that expands each input row into `copies` rows.

        Spark sizes tasks by shuffle bytes and can't account for rows generated after the shuffle.
        This targets about `spark.cardflow.taskRows` expanded rows per task.
        """
        spark = rows.sparkSession
        rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        num_tasks = math.ceil(rows.count() * copies / rows_per_task)
        if num_tasks <= 1:
            return self
        return replace(
            self, tasks=max(num_tasks, spark.sparkContext.defaultParallelism)
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition sliced rows by the `unit` columns."""
        if self.tasks is None:
            return rows.repartition(*self.unit)
        return rows.repartition(self.tasks, *self.unit)

    def refined(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Build a window over the same rows with the same or finer-grained keys, in any order.

        If this window has no hot keys, the new one can't have any, so sampling is skipped.
        """
        return (
            self.of(rows, keys, order)
            if self.has_busy_keys
            else SlicedWindow((*keys,), (*order,))
        )

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, Self], DataFrame]
    ) -> DataFrame:
        """Apply `transform` separately to non-skewed and hot keys, and union the results.

        Non-skewed keys use the `uncut` window. This scans `rows` twice, which pays off when
        slicing would add shuffles to the transform.
        """
        if not self.has_busy_keys:
            return transform(rows, self)
        joined_df = _left_join_null_safe(rows, self.cuts, self.keys)
        non_skewed_df = joined_df.where(col(_BOUNDARIES_COLUMN).isNull()).drop(
            _BOUNDARIES_COLUMN
        )
        skewed_df = joined_df.where(col(_BOUNDARIES_COLUMN).isNotNull()).drop(
            _BOUNDARIES_COLUMN
        )
        return transform(non_skewed_df, self.uncut()).unionByName(
            transform(skewed_df, self)
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN` by binary search over each key's boundaries, if there are hot keys."""
        if not self.has_busy_keys:
            return rows
        slice_id = col(SLICE_COLUMN)
        sort_key = struct(*self.order)
        rows = _left_join_null_safe(rows, self.cuts, self.keys)
        rows = rows.withColumn(
            SLICE_COLUMN, col(_BOUNDARIES_COLUMN).isNotNull().cast("int")
        )
        for power in reversed(range((self.most_slices - 1).bit_length())):
            reaches_boundary = (
                try_element_at(_BOUNDARIES_COLUMN, slice_id + (2**power - 1))
                <= sort_key
            )
            rows = rows.withColumn(
                SLICE_COLUMN,
                when(reaches_boundary, slice_id + 2**power).otherwise(slice_id),
            )
        return rows.drop(_BOUNDARIES_COLUMN).withColumn(
            SLICE_COLUMN, optimization_barrier(slice_id)
        )

    def attach(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Slice `rows` and join a lookup table that has one row per key.

        The slice number salts the join: a hot key's lookup row is replicated for each slice.
        The result is partitioned by `unit`, so a window over it needs no second shuffle.
        """
        if self.has_busy_keys:
            slice_ids = sequence(lit(1), array_size(_BOUNDARIES_COLUMN) + 1)
            salt = explode(coalesce(slice_ids, array(lit(0))))
            lookup_df = _left_join_null_safe(lookup_df, self.cuts, self.keys)
            lookup_df = lookup_df.withColumn(SLICE_COLUMN, salt).drop(
                _BOUNDARIES_COLUMN
            )
        return join_without_left_broadcast(
            self.spread(self.sliced(rows)), lookup_df, self.unit, how
        )

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure, computed over each key's ordered rows.

        An existing slice column is preserved. With hot keys the input is scanned twice, so
        materialize it first if it is expensive to compute.
        """
        slice_window = Window.partitionBy(*self.unit).orderBy(*self.order)
        local_columns = {
            name: m.over(m.value, slice_window) for name, m in measures.items()
        }
        if not self.has_busy_keys:
            return rows.withColumns(
                {
                    name: m.merge(local_columns[name], lit(None))
                    for name, m in measures.items()
                }
            )

        if SLICE_COLUMN not in rows.columns:
            return self.scan(self.sliced(rows), **measures).drop(SLICE_COLUMN)
        sort_key = struct(*self.order)
        partial_aggs_df = (
            rows.where(col(SLICE_COLUMN) > 0)
            .groupBy(*self.unit)
            .agg(
                *(
                    m.summary(m.value, sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carry = struct(
            *(m.over(col(name), key_window).alias(name) for name, m in measures.items())
        )
        carry_df = partial_aggs_df.select(*self.unit, carry.alias("_carry"))
        merged_columns = {
            name: m.merge(col(name), col("_carry")[name])
            for name, m in measures.items()
        }
        if self.tasks is not None:
            rows = self.spread(rows)
        joined_df = _left_join_null_safe(
            rows.withColumns(local_columns), carry_df, self.unit
        )
        return joined_df.withColumns(merged_columns).drop("_carry")
