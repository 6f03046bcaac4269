"""Weighted mixing of data sources into shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. Each output shard samples how many
of its slots go to each source. A source fills its slots from one pseudorandom permutation of its
blocks per epoch, so no block repeats until all have been used. Slots are joined to blocks by index.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardflow.llm.arrays import counts_to_group_ids, concat_ranges
from cardflow.llm.corpus import DOC_KEY, select_with_doc_key
from cardflow.llm.draws import SamplingSchedule
from cardflow.llm.tasks import (
    Columns,
    carried,
    compute_text_columns,
    map_partitions,
    map_text_batches,
)
from cardflow.llm.texts import WHITESPACE_WORD_PATTERN, Words
from cardflow.sources.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

MAX_SOURCES = 1_000_000
_BLOCK_KEY = ["source_index", "block"]


def make_cyclic_weights(*pattern: float) -> Weights:
    """Return a function that assigns weights to the sources by cycling through `pattern`."""
    return lambda sources: np.resize(pattern, len(sources))


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: int
) -> np.ndarray:
    """Allocate `total` by weight, capping at `max_epochs * sizes` and redistributing the excess."""
    targets = max_epochs * sizes * (weights > 0).astype(float)
    uncapped = weights > 0
    while uncapped.any():
        allocations = (
            (total - targets[~uncapped].sum()) * weights / weights[uncapped].sum()
        )
        exceeds_cap = uncapped & (allocations > targets)
        if not exceeds_cap.any():
            return np.where(uncapped, allocations, targets)
        uncapped &= ~exceeds_cap
    return targets


@dataclass(frozen=True)
class DataMixture:
    """A sampled data mixture. `usage` reports on it without shuffling text; `blocks` builds it.

    Attributes:
        sources: One row per source, with `source`, `source_index`, `source_size`, `target`,
            `last_cut` and `n_lanes`.
        slots: One row per slot, with `shard`, `slot`, `source_index`, `epoch`, `block` and
            `n_words`.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    slots: DataFrame
    block_words: int
    seed: int

    def usage(self) -> DataFrame:
        """Report the number of words sampled (`taken`) from each input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.
        """
        start = col("start")
        end = col("start") + col("size")
        spanned_blocks = sequence(
            *(floor(offset / self.block_words) for offset in (start, end - 1))
        )
        segments = self._laid_out(self.sizes).withColumn(
            "block", explode_outer(when(col("size") > 0, spanned_blocks))
        )
        block_start = col("block") * self.block_words
        overlap = least(end, block_start + col("n_words")) - greatest(
            start, block_start
        )
        sampled_words = when(
            col("n_words").isNotNull() & (overlap > 0), overlap
        ).otherwise(0)
        report_columns = ["doc_id", "size", "source_size", "target"]
        return (
            segments.join(self.slots, _BLOCK_KEY, "left")
            .groupBy("source", "lane", "place", *report_columns)
            .agg(F.sum(sampled_words).alias("taken"))
            .select(*report_columns, "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return `shard`, `slot`, `source`, `epoch`, `n_words`, `doc_ids` and `text` for each slot.

        Whitespace within documents is preserved, and documents are separated by a blank line. Only
        a source's last block and its final draw may have fewer than `block_words` words.
        """
        with_offsets = self._laid_out(_with_word_counts(self.documents, "text")).where(
            col("size") > 0
        )
        segments = _split_at_block_boundaries(with_offsets, self.block_words)
        sorted_segments = sort_array(collect_list(struct("at", "doc_id", "text")))
        packed = (
            segments.repartition(*_BLOCK_KEY)
            .groupBy(*_BLOCK_KEY)
            .agg(sorted_segments.alias("pieces"))
        )
        sampled_segments = F.filter(
            "pieces", lambda segment: segment["at"] < col("n_words")
        )
        slot_blocks = packed.join(self.slots, _BLOCK_KEY).join(
            broadcast(self.sources), "source_index"
        )
        return slot_blocks.select(
            *("shard", "slot", "source", "epoch", "n_words"),
            array_distinct(sampled_segments["doc_id"]).alias("doc_ids"),
            array_join(sampled_segments["text"], "").alias("text"),
        )

    def _in_lanes(self, df: DataFrame) -> DataFrame:
        sources = broadcast(self.sources.withColumnRenamed("source", "known"))
        joined = df.join(sources, col("source").eqNullSafe(col("known"))).drop("known")
        return joined.withColumn("lane", pmod(self._shuffled(), col("n_lanes")))

    def _shuffled(self) -> Column:
        return xxhash64(lit(self.seed), *DOC_KEY)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add `start`, each document's word offset within its concatenated source.

        A source with n documents is hashed into sqrt(n) buckets (`lane`), so neither cumulative
        sum, within or across buckets, processes more than about sqrt(n) rows per window partition.
        """
        totals = self._in_lanes(self.sizes).groupBy("source_index", "lane")
        totals = totals.agg(F.sum("size").alias("total"))
        source_window = Window.partitionBy("source_index").orderBy("lane")
        bucket_start = F.sum("total").over(source_window) - col("total")
        bucket_offsets = totals.select(
            "source_index", "lane", bucket_start.alias("lane_start")
        )
        bucket_window = Window.partitionBy("source_index", "lane").orderBy(
            self._shuffled(), *DOC_KEY
        )
        cumulative_size = F.sum("size").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        start = col("lane_start") + cumulative_size - col("size")
        bucketed = self._in_lanes(df).join(
            bucket_offsets, ["source_index", "lane"], "left"
        )
        return bucketed.withColumns(
            {"start": start, "place": row_number().over(bucket_window)}
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_slots: int = 4096,
    seed: int = 0,
) -> DataMixture:
    """Sample a deterministic mixture that meets each source's target, rounded to whole words.

    Words are split on ASCII whitespace. Null is treated as a separate source, and null or empty
    texts have size 0. Every row counts as a document, including duplicates and rows with a null ID.
    Long documents span multiple blocks. Other columns are ignored, and empty input produces an
    empty mixture.

    Args:
        documents: DataFrame with `doc_id`, `text` and `source` columns. Per-source metadata is held
            in memory and broadcast, so more than `MAX_SOURCES` sources raise an error.
        weights: A mapping from source to weight, where missing sources get 0, or a function that
            returns the weights for the list of sources, sorted by code point with null last.
        budget: Size of the mixture as a multiple of the corpus size.
        max_epochs: Maximum number of times a word may be sampled.
    """
    spark = documents.sparkSession
    documents = select_with_doc_key(documents, "source")
    sizes = materialize(_with_word_counts(documents), "sizes")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    totals = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighing them"
        )

    names = totals["source"].to_pylist()
    source_sizes = totals["size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    word_budget = budget * source_sizes.sum()
    targets = allocate_capped_targets(
        source_sizes, np.array(source_weights, float), word_budget, max_epochs
    )
    rounded_targets = np.rint(targets).astype(np.int64)
    schedule = SamplingSchedule(
        source_sizes, rounded_targets, block_words, shard_slots, seed
    )
    source_metadata = {
        "source": totals["source"],
        "source_index": np.arange(len(names), dtype=np.int32),
        "source_size": source_sizes,
        "target": targets,
        "last_cut": schedule.last_cuts(),
        "n_lanes": np.ceil(np.sqrt(totals["rows"].to_numpy())).astype(np.int64),
    }
    sources = spark.createDataFrame(pa.table(source_metadata))
    return DataMixture(
        documents, sizes, sources, _sample_slots(spark, schedule), block_words, seed
    )


def _with_word_counts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    def count_words(texts: pa.Array) -> Columns:
        return {"size": Words.of(texts, WHITESPACE_WORD_PATTERN, lower=False).counts}

    return compute_text_columns(
        documents, count_words, "size long", [*DOC_KEY, "source", *extra_columns]
    )


def _sample_slots(spark: SparkSession, schedule: SamplingSchedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    schema = (
        "shard long, slot int, source_index int, epoch int, block long, n_words long"
    )
    return materialize(
        map_partitions(spark.range(schedule.n_shards), generate_slots, schema), "slots"
    )


def _split_at_block_boundaries(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries and at the end of their source's final draw."""

    def split_into_segments(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"], WHITESPACE_WORD_PATTERN, lower=False)
        rows = counts_to_group_ids(words.counts)
        position = concat_ranges(batch["start"].to_numpy(), words.counts)
        is_segment_start = (position % block_words == 0) | (
            position == batch["last_cut"].to_numpy()[rows]
        )
        is_segment_start[words.offsets[:-1]] = True
        first_word = np.flatnonzero(is_segment_start)
        block, block_offset = np.divmod(position[first_word], block_words)
        # A segment that starts mid-block includes the separator from the previous segment.
        is_mid_block = block_offset > 0
        is_mid_document = first_word > words.offsets[rows[first_word]]
        starts = np.where(
            is_mid_block & is_mid_document,
            words.ends[first_word - 1],
            words.starts[first_word],
        )
        ends = words.ends[np.roll(first_word, -1) - 1]
        separators = np.where(is_mid_block & ~is_mid_document, b"\n\n", b"").tolist()
        texts = [
            separator + words.data[start:end]
            for separator, start, end in zip(separators, starts, ends)
        ]
        segment_columns = {"block": block, "at": block_offset, "text": texts}
        return (
            carried(batch, ["doc_id", "source_index"], rows[first_word])
            | segment_columns
        )

    schema = "source_index int, block long, at int, doc_id long, text string"
    projected = documents.select("doc_id", "source_index", "start", "last_cut", "text")
    return map_text_batches(projected, split_into_segments, schema)
