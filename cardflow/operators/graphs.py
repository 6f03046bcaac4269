"""Graph algorithms as iterative joins. Each iteration is materialized to shared scratch storage."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from cardflow.functions.predicates import has
from cardflow.operators.keyed import lookup_join
from cardflow.sources.scratch import materialize_with_metrics


def resolve_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by following `parent` links.

    Uses pointer jumping, so a chain of n links takes about log2(n) iterations, and only unresolved
    nodes are rewritten. If an iteration resolves no nodes, only cyclic paths remain.

    Args:
        parent_links: One row per node that has a parent.

    Returns:
        `node`; `end`, its root; `before_end`, the root's child on that path; and `hops`, the
        distance from `node` to `end`. Nodes in a cycle, or leading into one, are excluded.
    """
    paths = parent_links.select(
        "node",
        col("parent").alias("end"),
        col("node").alias("before_end"),
        lit(1).cast("long").alias("hops"),
        lit(False).alias("finished"),
    )
    resolved = paths.limit(0)
    while True:
        path_lookup = paths.union(resolved).select(
            col("node").alias("end"),
            struct("end", "before_end", "hops", "finished").alias("onward"),
        )
        extended_paths = lookup_join(paths, path_lookup, "end").select(
            "node",
            coalesce("onward.end", "end").alias("end"),
            coalesce("onward.before_end", "before_end").alias("before_end"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.finished", lit(True)).alias("finished"),
        )
        extended_paths, metrics = materialize_with_metrics(
            extended_paths, "walks", finished=count_if("finished"), walks=count("*")
        )
        resolved = resolved.union(extended_paths.where("finished"))
        if metrics["finished"] in (0, metrics["walks"]):
            return resolved.drop("finished")
        paths = extended_paths.where(~col("finished"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the minimum id it is connected to.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It converges quickly even on long chains, and the edge count never grows.

    Args:
        edges: Pairs of ids as `high` and `low`, where `high` > `low`.

    Returns:
        One row per node, excluding the minimum node of each component.
    """
    star_steps = cycle([_small_star, _large_star])
    steps_without_change = 0
    while steps_without_change < 2:
        edges, metrics = materialize_with_metrics(
            next(star_steps)(edges), "stars", moved=count_if("moved")
        )
        steps_without_change = 0 if metrics["moved"] else steps_without_change + 1
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its minimum neighbor."""
    min_neighbors = _find_min_neighbors(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbors, "low").select(
        "high", coalesce("lowest", "low").alias("low"), has("lowest").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbors to its minimum neighbor."""
    is_moved = col("low") != col("lowest")
    new_high = when(is_moved, col("low")).otherwise(col("high"))
    return (
        lookup_join(edges, _find_min_neighbors(edges), "high")
        .select(
            new_high.alias("high"), col("lowest").alias("low"), is_moved.alias("moved")
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
