"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

Documents whose sketches match on an entire band share a bucket. Buckets are never capped or
exploded into candidate pairs:

1. Exact duplicates are deduplicated before banding.
2. Each bucket's members are compared with a pivot, its most central member. This resolves a cluster
   of close copies of any size in linear time.
3. In buckets that still contain multiple groups, members are pruned if their overlap with all other
   groups combined is too small to reach the similarity threshold.
4. The remaining members are compared in bounded-size tiles, skipping pairs within the largest group.

Each task emits only the edges needed to connect its matches, and the final groups are the connected
components of those edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from cardflow.llm import similarity_sketch as sets
from cardflow.llm.arrays import matrix_to_list_array
from cardflow.llm.corpus import DOC_KEY, materialize_with_cleanup, select_with_doc_key
from cardflow.llm.tasks import (
    Columns,
    carried,
    compute_text_columns,
    map_groups,
    map_partitions,
    map_text_batches,
)
from cardflow.llm.texts import WHITESPACE_WORD_PATTERN, Words
from cardflow.operators.graphs import connected_components
from cardflow.operators.keyed import first_per_key, lookup_join
from cardflow.sources.scratch import materialize, materialize_with_metrics

# A document's weight is its word count. This floor also bounds the number of documents per block.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    Attributes:
        shingle: Number of words per shingle.
        percent: Minimum Jaccard similarity of two documents' shingle sets for them to be linked.
        bands, band_size: LSH banding parameters. With the defaults, the false negative rate is about
            1 in 200,000 for a pair at 75 percent similarity, and 1 in 20 million at 80 percent.
        block_words: Approximate number of words on each side of a comparison tile.
    """

    shingle: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4
    block_words: int = 200_000


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the smallest id in its connected component of verified matches.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the
    shingle size forms a single shingle. Null texts and texts without words never match. Each input
    row produces one output row. Rows with the same id are treated as one document, with the matches
    of all its texts. Rows with a null id belong to no group and are kept. Other columns are ignored.

    Returns:
        The `corpus.DOC_KEY` columns, `n_shingles`, `component_id`, and `kept`, which flags the
        representative document of each group.
    """
    corpus = select_with_doc_key(documents)

    def build() -> DataFrame:
        sketches = _compute_sketches(corpus, config)
        originals = sketches.where(col("doc_id") == col("original"))
        members = materialize(_get_bucket_members(originals), "buckets")
        texts = materialize(_get_candidate_texts(corpus, members), "candidates")
        pivot_links = _find_verified_links(
            _build_pivot_tiles(members, config), texts, config
        )
        components = _compute_components(
            pivot_links.union(_link_duplicate_ids(sketches))
        )
        unresolved = _find_unresolved_members(
            _assign_components(members, components, "doc_id"), texts, config
        )
        nodes = sketches.drop("buckets").withColumn(
            "original", coalesce("original", "doc_id")
        )
        labeled = _assign_components(nodes, components, "original")
        if unresolved is not None:
            links = _find_verified_links(
                _build_block_tiles(unresolved, config), texts, config
            )
            labeled = _assign_components(labeled, _compute_components(links), "group")
        component_id = col("group").alias("component_id")
        is_kept = col("doc_id").eqNullSafe(component_id).alias("kept")
        return labeled.select(*DOC_KEY, "n_shingles", component_id, is_kept)

    return materialize_with_cleanup(documents.sparkSession, "near-duplicates", build)


def _compute_sketches(corpus: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute `n_shingles`, `weight`, `buckets` and `original`, the smallest id with the same text."""

    def sketch_batch(texts: pa.Array) -> Columns:
        words = Words.of(texts, WHITESPACE_WORD_PATTERN)
        rows, hashes = sets.hash_distinct_shingles(words, config.shingle)
        signatures = sets.sketches(
            rows, hashes, len(texts), config.bands * config.band_size
        )
        return {
            "n_shingles": np.bincount(rows, minlength=len(texts)),
            "weight": np.maximum(words.counts, _MIN_WEIGHT),
            "buckets": matrix_to_list_array(
                sets.compute_band_hashes(signatures, config.bands).view(np.int64)
            ),
        }

    with_digest = corpus.withColumn("digest", unhex(sha2("text", 256)))
    schema = "n_shingles long, weight long, buckets array<long>"
    sketches = materialize(
        compute_text_columns(with_digest, sketch_batch, schema, [*DOC_KEY, "digest"]),
        "sketches",
    )
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sketches = sketches.withColumn("digest", when(is_linkable, col("digest")))
    original_ids = sketches.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return lookup_join(sketches, original_ids, "digest").drop("digest")


def _link_duplicate_ids(sketches: DataFrame) -> DataFrame:
    """Link each id that appears in multiple rows to the `original` id of each of its texts."""
    originals = sketches.select("doc_id", col("original").alias("group")).dropna()
    duplicate_ids = (
        sketches.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    links = lookup_join(originals, duplicate_ids, "doc_id", "left_semi").where(
        "doc_id != group"
    )
    return links.select("doc_id", "group").toDF("high", "low")


def _get_bucket_members(originals: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id`, `weight` and `population` for buckets with more than one row."""
    members = originals.select(explode("buckets").alias("bucket"), "doc_id", "weight")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("population"))
    return lookup_join(
        members, bucket_sizes.where(col("population") > 1), "bucket", "inner"
    )


def _get_candidate_texts(corpus: DataFrame, members: DataFrame) -> DataFrame:
    candidate_ids = materialize(members.select("doc_id").distinct(), "candidate-ids")
    return (
        corpus.select("doc_id", "text")
        .join(candidate_ids, "doc_id", "left_semi")
        .distinct()
    )


def _blocks(weight: Column, config: SimilarityConfig) -> Column:
    return ceil(weight / config.block_words)


def _build_pivot_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles that each pair a pivot (the `probe`) with one block of its buckets' members.

    A bucket's pivot is the member whose buckets have the largest total size. It lies near the center
    of a cluster of copies and is usually the same across all bands.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("population").alias("centrality"))
    most_central = max_by("doc_id", struct("centrality", "doc_id")).alias("pivot")
    pivots = members.join(centrality, "doc_id").groupBy("bucket").agg(most_central)
    pivot_pairs = lookup_join(members, pivots, "bucket").where(
        col("doc_id") != col("pivot")
    )
    pivot_pairs = materialize(
        pivot_pairs.select("pivot", "doc_id", "weight").distinct(), "spokes"
    )
    block_counts = pivot_pairs.groupBy("pivot").agg(
        _blocks(F.sum("weight"), config).alias("blocks")
    )
    member_blocks = lookup_join(pivot_pairs, block_counts, "pivot").select(
        "pivot", "doc_id", pmod(xxhash64("doc_id"), col("blocks")).alias("block")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    return member_blocks.union(block_counts.select("pivot", "pivot", block_ids)).select(
        xxhash64("pivot", "block").alias("tile"),
        "doc_id",
        col("doc_id").alias("group"),
        (col("doc_id") == col("pivot")).alias("probe"),
    )


def _find_verified_links(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link the `group` of each probe to the groups of the similar documents in its tile."""

    def compare_tile(tile: pa.RecordBatch) -> Columns:
        probes = np.flatnonzero(tile["probe"].to_numpy(zero_copy_only=False))
        words = Words.of(tile["text"], WHITESPACE_WORD_PATTERN)
        groups = tile["group"].to_numpy()
        left, right = sets.find_similar_pairs(
            words, config.shingle, probes, config.percent
        )
        return sets.stars(groups[left], groups[right])

    return map_groups(
        tiles.join(texts, "doc_id"), "tile", compare_tile, "high long, low long"
    )


def _compute_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component`, first contracting adjacent links in memory to save iterations."""

    def contract_links(batch: pa.RecordBatch) -> Columns:
        return sets.stars(batch["high"].to_numpy(), batch["low"].to_numpy())

    sorted_links = links.repartition("high").sortWithinPartitions("high")
    contracted = map_partitions(
        sorted_links, lambda batches: map(contract_links, batches), links.schema
    )
    return connected_components(materialize(contracted, "links"))


def _assign_components(
    df: DataFrame, components: DataFrame, node_col: str
) -> DataFrame:
    """Set `group` to the component of `node_col`, falling back to its own value if it has no links."""
    joined = lookup_join(df, components.withColumnRenamed("node", node_col), node_col)
    return joined.withColumn("group", coalesce("component", node_col)).drop("component")


def _filter_multi_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` occurs in more than one group."""
    key_flags = df.groupBy(key).agg((F.min("group") != F.max("group")).alias("mixed"))
    return lookup_join(df, key_flags.where("mixed").select(key), key, "left_semi")


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame | None:
    """Return the bucket members that could still link two groups, or None if there are none.

    Prunes by an upper bound on Jaccard similarity. A document's intersection with a candidate is at
    most its overlap with all other groups combined, and the candidate adds to their union at least
    the shingles it shares with no other group. This eliminates documents that share only a passage,
    and most that fall just below the threshold.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"], WHITESPACE_WORD_PATTERN)
        rows, hashes = sets.hash_distinct_shingles(words, config.shingle)
        shingle_columns = {"size": np.bincount(rows)[rows], "shingle": hashes}
        return carried(batch, ["doc_id", "group"], rows) | shingle_columns

    members = materialize(_filter_multi_group_keys(members, "bucket"), "mixed-buckets")
    member_texts = texts.join(members.select("doc_id", "group").distinct(), "doc_id")
    shingles = map_text_batches(
        member_texts,
        explode_shingles,
        "doc_id long, group long, size long, shingle long",
    )
    overlaps = (
        _filter_multi_group_keys(shingles, "shingle").groupBy("doc_id", "size").count()
    )

    def can_meet_threshold(union_size: Column) -> Column:
        return 100 * col("count") >= config.percent * union_size

    candidates = materialize(
        members.join(overlaps.where(can_meet_threshold(col("size"))), "doc_id"), "able"
    )
    min_unshared = candidates.groupBy("bucket").agg(
        F.min(col("size") - col("count")).alias("unshared")
    )
    unresolved = lookup_join(candidates, min_unshared, "bucket").where(
        can_meet_threshold(col("size") + col("unshared"))
    )
    unresolved = unresolved.groupBy("doc_id", "bucket", "group").agg(
        F.max("weight").alias("weight")
    )
    unresolved, metrics = materialize_with_metrics(
        unresolved, "undecided", rows=count("*")
    )
    return unresolved if metrics["rows"] else None


def _build_block_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its largest group.

    Members of the other groups are hashed into the first `outer` blocks, each of which is compared
    with itself and every later block. Buckets with identical members are deduplicated.
    """
    groups = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight"), bit_xor(xxhash64("doc_id")).alias("roster")
    )
    n_outer = _blocks(F.sum("weight") - F.max("weight"), config)
    buckets = groups.groupBy("bucket").agg(
        max_by("group", struct("weight", "group")).alias("largest"),
        n_outer.alias("outer"),
        (n_outer + _blocks(F.max("weight"), config)).alias("blocks"),
        bit_xor("roster").alias("roster"),
    )
    buckets = first_per_key(buckets.where(col("outer") > 0), ["roster"], ["bucket"])

    doc_hash = xxhash64("doc_id")
    n_outer = col("outer")
    block = col("block")
    inner_block = n_outer + pmod(doc_hash, col("blocks") - n_outer)
    assigned_block = when(col("group") == col("largest"), inner_block).otherwise(
        pmod(doc_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(block < n_outer, col("blocks")).otherwise(n_outer) - 1
    )
    member_blocks = lookup_join(members, buckets, "bucket", "inner").withColumn(
        "block", assigned_block
    )
    return member_blocks.withColumn("partner", explode(partner_blocks)).select(
        xxhash64("bucket", least(block, "partner"), greatest(block, "partner")).alias(
            "tile"
        ),
        "doc_id",
        "group",
        (block <= col("partner")).alias("probe"),
    )
