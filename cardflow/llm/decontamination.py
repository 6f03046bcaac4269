"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of (word shingle, offset) pairs. A passage
that meets the containment threshold must contain one of the set's few rarest shingles (the prefix),
so only prefix shingles are joined with the corpus. Candidates whose window would extend beyond the
document are dropped, and the rest are verified word by word.

The corpus is scanned twice, to count shingles and to probe, and full texts are never shuffled. Only
bounded-size Bloom filters are broadcast, so there is no limit on the size of the benchmark.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from cardflow.functions.barriers import with_barrier_columns
from cardflow.llm.arrays import counts_to_group_ids, concat_ranges
from cardflow.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    materialize_with_cleanup,
    join_on_doc_key,
    select_with_doc_key,
    split_normalized_words,
)
from cardflow.llm.hash_filter import HashFilter
from cardflow.llm.tasks import (
    Columns,
    carried,
    map_partitions,
    map_text_batches,
    split_batches,
)
from cardflow.llm.texts import PLAIN_WORD_PATTERN, Words, hash_shingles
from cardflow.sources.scratch import materialize, materialize_with_metrics


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shingle_size: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the words in each document that are covered by a match of a benchmark window.

    Matching ignores case and ASCII punctuation. Returns one row per input row, including duplicates
    and rows with a null ID. Null and empty texts have no words in either input. Items with a null
    ID contribute to `hit_words` but not to `item_ids`, and a window shared by several items is
    attributed to all of them. Long texts are not truncated. Other columns are ignored, and an empty
    benchmark produces no matches.

    Args:
        documents: DataFrame with `doc_id` and `text` columns.
        benchmark: DataFrame with `item_id` and `text` columns.
        window_size: Number of consecutive item words per window. A shorter item forms one window.
        shingle_size: Number of words per shingle. A shorter window forms one shingle.
        min_containment: Minimum fraction of a window's shingles that a passage of the same length
            must contain at the same offsets. 1 requires an exact match; with the default sizes,
            0.6 allows any one word to differ.

    Returns:
        A DataFrame with the `corpus.DOC_KEY` columns, `n_words`, and the sorted arrays `hit_words`
        (zero-based positions) and `item_ids`.
    """
    if not (0 < min_containment <= 1 and 0 < shingle_size <= window_size):
        raise ValueError(
            "containment must lie in (0, 1], and a shingle must fit into a window"
        )
    corpus = select_with_doc_key(documents)
    width = least("size", lit(shingle_size))
    n_shingles = col("size") - width + 1
    min_matches = ceil(n_shingles * min_containment - 1e-9)

    def build_result() -> DataFrame:
        windows, metrics = materialize_with_metrics(
            _build_benchmark_windows(benchmark, window_size),
            "windows",
            widths=collect_set(width),
            rows=count("*"),
        )
        widths = sorted(metrics["widths"]) or [shingle_size]
        shingles = materialize(
            _build_window_shingles(windows, widths), "window-shingles"
        )
        counts = _count_corpus_shingles(
            corpus, HashFilter.of(shingles, "hash", 2 * metrics["rows"]), widths
        )
        prefixes = materialize(
            _select_rarest_shingles(shingles, counts, n_shingles - min_matches + 1),
            "prefixes",
        )
        prefix_filter = HashFilter.of(prefixes, "hash", metrics["rows"])
        probes = materialize(
            _build_probes(corpus, prefix_filter, widths, shingle_size, window_size),
            "probes",
        )
        occurrences = _find_occurrences(probes, prefixes, width, min_matches)
        return _aggregate_per_document(
            probes, materialize(occurrences, "occurrences"), windows
        )

    return materialize_with_cleanup(
        documents.sparkSession, "contamination", build_result
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return `item_id`, `text` and `size` for each distinct sliding window of each item."""
    items = with_barrier_columns(
        benchmark.select("item_id", "text"), {"words": split_normalized_words("text")}
    )
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    window_words = explode(
        transform(starts, lambda start: F.slice("words", start, window_size))
    )
    return (
        items.select("item_id", window_words.alias("words"))
        .select(
            "item_id",
            array_join("words", " ").alias("text"),
            size("words").alias("size"),
        )
        .where(col("size") > 0)
        .distinct()
    )


def _iter_shingles(words: Words, widths: Sequence[int]) -> Iterator[tuple]:
    """Yield (width, row indices, first word indices, hashes) for the shingles of each width."""
    word_hashes = words.hashes()
    for width in widths:
        counts = np.maximum(words.counts - width + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        yield width, counts_to_group_ids(counts), starts, hash_shingles(
            word_hashes, starts, width
        )


def _build_window_shingles(windows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute the `offset` and `hash` of every shingle in each distinct window."""

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], PLAIN_WORD_PATTERN)
            for width, rows, starts, hashes in _iter_shingles(words, widths):
                width_mask = np.minimum(words.counts, widths[-1])[rows] == width
                shingle_columns = {
                    "offset": (starts - words.offsets[rows])[width_mask],
                    "hash": hashes[width_mask],
                }
                yield carried(
                    batch, ["text", "size"], rows[width_mask]
                ) | shingle_columns

    distinct_windows = windows.select("text", "size").distinct()
    return map_partitions(
        distinct_windows,
        shingle_partition,
        "text string, size int, offset int, hash long",
    )


def _count_corpus_shingles(
    corpus: DataFrame, bloom_filter: HashFilter, widths: Sequence[int]
) -> DataFrame:
    """Count the corpus occurrences of each shingle that passes the Bloom filter."""
    broadcast_filter = corpus.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        by_width = _iter_shingles(Words.of(batch["text"], PLAIN_WORD_PATTERN), widths)
        candidate_hashes = np.concatenate(
            [hashes[broadcast_filter.value.passing(hashes)] for *_, hashes in by_width]
        )
        return dict(
            zip(["hash", "uses"], np.unique(candidate_hashes, return_counts=True))
        )

    partial_counts = map_text_batches(
        corpus.select("text"), count_batch, "hash long, uses long"
    )
    return partial_counts.groupBy("hash").agg(F.sum("uses").alias("uses"))


def _select_rarest_shingles(
    shingles: DataFrame, counts: DataFrame, prefix_length: Column
) -> DataFrame:
    """Select each window's `prefix_length` rarest shingles, then drop those not in the corpus."""
    by_rarity = Window.partitionBy("text").orderBy(
        asc_nulls_first("uses"), "hash", "offset"
    )
    ranked = shingles.join(counts, "hash", "left").withColumn(
        "rank", row_number().over(by_rarity)
    )
    return ranked.where((col("rank") <= prefix_length) & (col("uses") > 0)).drop(
        "rank", "uses"
    )


def _build_probes(
    corpus: DataFrame,
    bloom_filter: HashFilter,
    widths: Sequence[int],
    shingle_size: int,
    window_size: int,
) -> DataFrame:
    """Return the corpus shingles that pass the Bloom filter, with their surrounding context.

    Also emits one placeholder row with a null `hash` per input row.
    """
    broadcast_filter = corpus.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], PLAIN_WORD_PATTERN)
            null_columns = dict.fromkeys(
                ["hash", "at", "context_at", "context"], pa.nulls(len(batch))
            )
            yield {name: batch[name] for name in DOC_KEY} | {
                "n_words": words.counts
            } | null_columns
            for width, rows, starts, hashes in _iter_shingles(words, widths):
                hit_indices = broadcast_filter.value.passing(hashes)
                rows = rows[hit_indices]
                starts = starts[hit_indices]
                margin = window_size - width if width == shingle_size else 0
                context_starts = np.maximum(starts - margin, words.offsets[rows])
                context_ends = np.minimum(
                    starts + width + margin, words.offsets[rows + 1]
                )
                yield carried(batch, DOC_KEY, rows) | {
                    "n_words": words.counts[rows],
                    "hash": hashes[hit_indices],
                    "at": starts - words.offsets[rows],
                    "context_at": context_starts - words.offsets[rows],
                    "context": words.passages(context_starts, context_ends - 1),
                }

    schema = f"{DOC_KEY_SCHEMA}, n_words long, hash long, at int, context_at int, context string"
    return map_partitions(corpus, probe_partition, schema)


def _find_occurrences(
    probes: DataFrame, prefixes: DataFrame, width: Column, min_matches: Column
) -> DataFrame:
    """Find the positions where a passage matches at least `min_matches` of a window's shingles."""
    start = col("at") - col("offset")
    in_bounds = (start >= col("context_at")) & (start + col("size") <= col("n_words"))
    passage = F.slice(
        split_normalized_words("context"), start - col("context_at") + 1, col("size")
    )
    candidates = with_barrier_columns(
        probes.join(prefixes, "hash").where(in_bounds),
        {"passage": passage, "wording": split("text", " ")},
    )
    matching_positions = F.filter(
        sequence(lit(1), col("size") - width + 1),
        lambda pos: F.slice("passage", pos, width) == F.slice("wording", pos, width),
    )
    verified = candidates.where(size(matching_positions) >= min_matches)
    return verified.select(*DOC_KEY, "text", "size", start.alias("start"))


def _aggregate_per_document(
    probes: DataFrame, occurrences: DataFrame, windows: DataFrame
) -> DataFrame:
    word_position = explode(sequence("start", col("start") + col("size") - 1))
    hit_words = occurrences.select(*DOC_KEY, word_position.alias("word"))
    hit_items = occurrences.select(*DOC_KEY, "text").distinct().join(windows, "text")
    hits = hit_words.unionByName(
        hit_items.select(*DOC_KEY, "item_id"), allowMissingColumns=True
    )
    hits_per_document = hits.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("word")).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    all_documents = probes.where(col("hash").isNull()).select(*DOC_KEY, "n_words")
    coalesced_arrays = {
        name: coalesce(name, array()) for name in ("hit_words", "item_ids")
    }
    return join_on_doc_key(all_documents, hits_per_document).withColumns(
        coalesced_arrays
    )
