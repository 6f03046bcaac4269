"""Exact top-k maximum inner product search using cover trees over both queries and data.

Queries and data are hash-partitioned into blocks of bounded size, and each block is indexed once.
A task searches one query tree against a sequence of data trees, retaining the best scores between
them so the threshold for pruning node pairs keeps rising. Nothing is broadcast, so the number of
queries is not limited.
"""

import io
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from cardflow.functions.barriers import with_barrier_columns
from cardflow.llm.arrays import counts_to_group_ids, concat_ranges
from cardflow.llm.corpus import materialize_with_cleanup
from cardflow.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from cardflow.llm.tasks import Columns, map_groups, map_partitions
from cardflow.sources.scratch import materialize, materialize_with_metrics

# Data trees are replicated once per query tree, so query blocks are larger by this factor.
_QUERY_BLOCK_FACTOR = 4


def quantize(vector_col: str, scale: int) -> Column:
    """Map each component to the long `floor(scale * x)`. Return null if any is null or non-finite."""
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(vector_col, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    block_components: int = 500_000,
    leaf_size: int = 128,
) -> DataFrame:
    """Find up to `k` data vectors with the highest inner product for each query.

    Ties are broken by the smaller ID, and a query never matches its own ID. Rows with a null ID,
    vector or component are dropped. Shorter vectors are zero-padded. Duplicate data rows are
    separate candidates, and duplicate queries each get their own results. Other columns are
    ignored, and the result is empty if either input is empty. Scores saturate at the bounds of a
    long.

    Args:
        queries, data: DataFrames with `vec_id` and an integer `vector`, e.g. from `quantize`.
        block_components: Approximate number of vector components per data tree.
        leaf_size: Maximum number of vectors per leaf.

    Returns:
        The columns `query_id`, `rank` (1-based), `vec_id` and `score`.
    """
    spark = data.sparkSession

    def build_top_k() -> DataFrame:
        (query_df, query_metrics), (data_df, data_metrics) = _materialize_valid_vectors(
            queries
        ), _materialize_valid_vectors(data)
        dimensions = max(
            query_metrics["dimensions"] or 1, data_metrics["dimensions"] or 1
        )
        rows_per_block = max(block_components // dimensions, 1)
        n_query_blocks = (
            query_metrics["rows"] // (_QUERY_BLOCK_FACTOR * rows_per_block) + 1
        )
        n_data_blocks = data_metrics["rows"] // rows_per_block + 1
        # Materialize so that query row indices are consistent across lanes, even on task retries.
        query_trees = materialize(
            _build_trees(query_df, n_query_blocks, dimensions, leaf_size), "trees"
        )
        data_trees = _build_trees(data_df, n_data_blocks, dimensions, leaf_size)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_lanes = min(n_data_blocks, -(-n_partitions // n_query_blocks))
        candidates_df = _search_trees(
            query_trees, n_query_blocks, data_trees, n_lanes, k
        )
        rank_window = Window.partitionBy("block", "row").orderBy(
            desc("score"), "vec_id"
        )
        ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
        return ranked_df.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    return materialize_with_cleanup(spark, "top-k", build_top_k)


def _materialize_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    df = vectors.select(col("vec_id").cast("long").alias("vec_id"), "vector")
    df = with_barrier_columns(
        df, {"vector": col("vector").cast("array<long>")}
    ).dropna()
    df = df.where(forall("vector", lambda x: x.isNotNull()))
    metrics = {"rows": F.count("*"), "dimensions": F.max(size("vector"))}
    return materialize_with_metrics(df, "vectors", **metrics)


def _serialize_tree(tree: CoverTree) -> bytes:
    smallest_dtype = np.min_scalar_type(min(tree.points.min(), ~tree.points.max()))
    buffer = io.BytesIO()
    np.savez(
        buffer, **tree._replace(points=tree.points.astype(smallest_dtype))._asdict()
    )
    return buffer.getvalue()


def _deserialize_tree(tree_bytes: bytes) -> CoverTree:
    return CoverTree(**np.load(io.BytesIO(tree_bytes)))


def _build_trees(
    vectors: DataFrame, n_blocks: int, dimensions: int, leaf_size: int
) -> DataFrame:
    """Hash-partition the vectors and return one row per `block` with its serialized `tree`."""

    def index_block(block: pa.RecordBatch) -> Columns:
        block = block.sort_by([("vec_id", "ascending"), ("dealt", "ascending")])
        sizes = block["vector"].value_lengths().to_numpy()
        points = np.zeros((len(block), dimensions), np.int64)
        points[counts_to_group_ids(sizes), concat_ranges(0, sizes)] = (
            block["vector"].flatten().to_numpy()
        )
        tree = CoverTree.build(block["vec_id"].to_numpy(), points, leaf_size)
        return {"block": block["block"][:1], "tree": [_serialize_tree(tree)]}

    hashed_df = vectors.withColumn("dealt", xxhash64("vec_id", "vector"))
    hashed_df = hashed_df.withColumn("block", pmod("dealt", lit(n_blocks)))
    return map_groups(
        hashed_df, "block", index_block, "block long, tree binary", tasks=n_blocks
    )


def _search_trees(
    query_trees: DataFrame,
    n_query_blocks: int,
    data_trees: DataFrame,
    n_lanes: int,
    k: int,
) -> DataFrame:
    """Return each query's top `k` candidates per lane, where a lane is a shard of the data trees."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for (block, _), tree_rows in groupby(
            rows, lambda row: (row["block"], row["lane"])
        ):
            first_row = next(tree_rows)
            if first_row["is_data"]:
                continue
            searcher = DualTreeSearch(_deserialize_tree(first_row["tree"]), k)
            for row in tree_rows:
                searcher.visit(_deserialize_tree(row["tree"]))
            row, slot = np.nonzero(searcher.scores != NO_SCORE)
            yield {
                "block": np.full(len(row), block),
                "row": row,
                "query_id": searcher.queries.ids[row],
                "vec_id": searcher.ids[row, slot],
                "score": searcher.scores[row, slot],
            }

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    query_df = query_trees.select("block", explode_range(n_lanes), lit(False), "tree")
    data_df = data_trees.select(
        explode_range(n_query_blocks), col("block") % n_lanes, lit(True), "tree"
    )
    trees_df = query_df.union(data_df).toDF("block", "lane", "is_data", "tree")
    trees_df = trees_df.repartition(n_query_blocks * n_lanes, "block", "lane")
    schema = "block long, row int, query_id long, vec_id long, score long"
    return map_partitions(
        trees_df.sortWithinPartitions("block", "lane", "is_data"),
        search_partition,
        schema,
    )
