"""Optimization barriers implemented with single-row generators.

Catalyst pushes a filter below a projection by inlining the projected expression at every
reference. It also fuses adjacent projections into one Java method, which the JVM won't JIT-compile
beyond 8 KB. Neither optimization crosses a generator.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, inline, struct


def optimization_barrier(value: Column) -> Column:
    """Wrap `value` so that Catalyst can't inline it. Use in `select` or `withColumn`."""
    return explode_outer(array(value))


def with_barrier_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but behind an optimization barrier. The new columns come first."""
    new_columns_struct = struct(*(value.alias(name) for name, value in columns.items()))
    other_columns = (name for name in df.columns if name not in columns)
    return df.select(inline(array(new_columns_struct)), *other_columns)
