"""Exact substring deduplication using suffix arrays over a prefix-free parse.

1. Parsing is most effective on repetitive text, so a prefilter first excludes substrings that cannot
   be duplicates: those containing a winnowed window that occurs only once in the corpus.
2. Rolling-hash triggers split the remaining segments into phrases. Equal substrings have the same
   trigger at the same offset, so the parse is sharded by the trigger that ends each phrase. The
   `share` column is the shard key.
3. Within each shard, the suffix arrays of the dictionary and the parse give the corpus suffix order,
   and from that the first occurrence of every substring (`suffix_order`).
4. Any substring that is neither unique nor a first occurrence is a duplicate and is removed.

Only first occurrences are passed downstream, so map-side aggregation drops the copies of a passage.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    substring,
    xxhash64,
)

from cardflow.llm.arrays import (
    changes,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    runs,
)
from cardflow.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    materialize_with_cleanup,
    join_on_doc_key,
    select_with_doc_key,
)
from cardflow.llm.phrases import MAX_LENGTH, find_anchored_runs
from cardflow.llm.suffix_order import find_first_occurrences
from cardflow.llm.tasks import (
    Columns,
    carried,
    map_partitions,
    map_text_batches,
    align_batches_to_groups,
)
from cardflow.llm.texts import extract_spans, concat_text_bytes, hash_spans
from cardflow.operators.keyed import first_per_key, lookup_join
from cardflow.sources.scratch import materialize, materialize_with_metrics

_RANGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"
_OCCURRENCE_ORDER = ["anonymous", *DOC_KEY, "start"]
_MAX_STRINGS_PER_SEGMENT = 1 << 18
_PHRASE_BATCH_SIZE = 4096
_RESERVED_COLUMNS = (*DOC_KEY, "text", "firsts", "n_bytes", "spans", "kept")
_RESULT_SCHEMA = "n_bytes long, spans array<struct<start: int, end: int>>, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 100,
    trigger_spacing: int = 64,
    skew_threshold: int = 4096,
    whole_characters: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross
    document boundaries, and are matched against the original input. Each input row produces one
    output row. Null text is treated as empty. Null ids sort last, different texts with the same id
    are ordered by hash, and rows with identical id and text are treated as the same document.
    Columns not in `keep` are ignored.

    Args:
        documents: DataFrame with `doc_id` and `text`, which is processed as UTF-8 bytes.
        trigger_spacing: The mean distance between triggers, in bytes.
        skew_threshold: A trigger with more distinct occurrences than this is split across tasks.
        whole_characters: Preserve characters only partly covered by a span, so `kept` is valid UTF-8.
        keep: Additional columns to pass through. Names reserved by this operator are skipped.

    Returns:
        `doc_id`, the `keep` columns, `n_bytes`, the maximal removed `spans` as `start` and `end`
        byte offsets, and the remaining bytes in `kept`.
    """
    if not 1 <= length < MAX_LENGTH:
        raise ValueError(f"length must be at least 1 and below {MAX_LENGTH}")
    corpus = select_with_doc_key(documents)

    def build() -> DataFrame:
        unique_ranges = materialize(_find_unique_ranges(corpus, length), "unique")
        segments = materialize(
            _deduplicate_by_content(
                _extract_candidate_segments(corpus, unique_ranges, length), "text"
            ),
            "stretches",
        )
        phrases = materialize(
            _parse_phrases(segments, length, trigger_spacing), "parse"
        )
        shards = _split_skewed_triggers(phrases, length, skew_threshold)
        return _collect_ranges_per_document(
            unique_ranges.union(_find_first_occurrence_ranges(shards, length))
        )

    first_occurrences = materialize_with_cleanup(
        documents.sparkSession, "first-strings", build
    )
    input_df = select_with_doc_key(
        documents, *(name for name in keep if name not in _RESERVED_COLUMNS)
    )
    return _remove_duplicate_spans(
        join_on_doc_key(input_df, first_occurrences), length, whole_characters
    )


def _find_unique_ranges(corpus: DataFrame, length: int) -> DataFrame:
    """Find start-offset ranges of provably unique substrings. Hash collisions only cause false negatives."""
    window = max(length * 2 // 5, 1)

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        data, offsets = concat_text_bytes(batch["text"])
        anchored_runs = find_anchored_runs(data, offsets, length, window)
        row_offsets = offsets[anchored_runs.row]
        return carried(batch, DOC_KEY, anchored_runs.row) | {
            "hash": hash_spans(
                data, anchored_runs.anchor, anchored_runs.anchor + window
            ),
            "range": (anchored_runs.start - row_offsets) << 32
            | (anchored_runs.end - row_offsets),
        }

    def merge_adjacent_ranges(batch: pa.RecordBatch) -> Columns:
        starts, ends = np.divmod(batch["range"].to_numpy(), 1 << 32)
        doc_ids = batch["doc_id"]
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        is_range_start = changes(
            has_id, doc_ids.fill_null(0).to_numpy(), batch["text_hash"].to_numpy()
        )
        is_range_start[1:] |= starts[1:] != ends[:-1]
        first_rows = np.flatnonzero(is_range_start)
        is_range_end = np.roll(is_range_start, -1)
        return carried(batch, DOC_KEY, first_rows) | {
            "start": starts[first_rows],
            "end": ends[is_range_end],
        }

    location_cols = [*DOC_KEY, "range"]
    fingerprints = map_text_batches(
        corpus, compute_fingerprints, f"hash long, {DOC_KEY_SCHEMA}, range long"
    )
    location_aggs = (first(name).alias(name) for name in location_cols)
    hash_counts = fingerprints.groupBy("hash").agg(
        F.count("*").alias("uses"), *location_aggs
    )
    unique_ranges = hash_counts.where(col("uses") == 1).select(location_cols)
    sorted_ranges = unique_ranges.repartition(*DOC_KEY).sortWithinPartitions(
        location_cols
    )
    return map_partitions(
        sorted_ranges,
        lambda batches: map(merge_adjacent_ranges, batches),
        _RANGE_SCHEMA,
    )


def _collect_ranges_per_document(start_ranges: DataFrame) -> DataFrame:
    """Collect each document's ranges into `firsts`, a sorted array of alternating starts and ends."""
    bounds = flatten(collect_list(array("start", "end")))
    return start_ranges.groupBy(*DOC_KEY).agg(sort_array(bounds).alias("firsts"))


def _find_complement_runs(
    excluded_ranges: pa.ListArray, text_sizes: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start byte and end byte of each run of substrings starting outside `excluded_ranges`."""
    counts = excluded_ranges.value_lengths().fill_null(0).to_numpy() + 2
    offsets = counts_to_offsets(counts)
    bounds = np.zeros(offsets[-1], np.int64)
    is_interior = np.ones(offsets[-1], bool)
    is_interior[offsets[:-1]] = is_interior[offsets[1:] - 1] = False
    bounds[is_interior], bounds[offsets[1:] - 1] = (
        excluded_ranges.flatten().to_numpy(),
        text_sizes - length + 1,
    )
    starts, ends = bounds[0::2], bounds[1::2]
    is_nonempty = starts < ends
    return (
        counts_to_group_ids(counts // 2)[is_nonempty],
        starts[is_nonempty],
        ends[is_nonempty] + length - 1,
    )


def _extract_candidate_segments(
    corpus: DataFrame, unique_ranges: DataFrame, length: int
) -> DataFrame:
    """Extract the `text` and `start` of each run of possible duplicates, splitting long runs."""

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        data, offsets = concat_text_bytes(batch["text"])
        rows, starts, ends = _find_complement_runs(
            batch["firsts"], np.diff(offsets), length
        )
        n_segments = (ends - starts - length) // _MAX_STRINGS_PER_SEGMENT + 1
        rows, starts, ends = (
            np.repeat(column, n_segments) for column in (rows, starts, ends)
        )
        starts += _MAX_STRINGS_PER_SEGMENT * concat_ranges(0, n_segments)
        ends = np.minimum(ends, starts + _MAX_STRINGS_PER_SEGMENT + length - 1)
        texts = [
            data[start:end]
            for start, end in zip(offsets[rows] + starts, offsets[rows] + ends)
        ]
        return carried(batch, DOC_KEY, rows) | {"start": starts, "text": texts}

    with_unique_ranges = join_on_doc_key(
        corpus, _collect_ranges_per_document(unique_ranges)
    )
    return map_text_batches(
        with_unique_ranges,
        extract_segments,
        f"{DOC_KEY_SCHEMA}, start int, text binary",
    )


def _deduplicate_by_content(df: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate rows on `content_cols`, keeping the earliest occurrence."""
    with_null_flag = df.withColumn("anonymous", col("doc_id").isNull())
    return first_per_key(with_null_flag, content_cols, _OCCURRENCE_ORDER).drop(
        "anonymous"
    )


def _parse_phrases(segments: DataFrame, length: int, spacing: int) -> DataFrame:
    """Return each distinct `phrase` and `sequel` pair with the hash of the phrase's closing trigger.

    `sequel` holds the bytes after the phrase, up to the end of the phrase's last substring.
    """
    window = max(length // 5, 1)

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = concat_text_bytes(batch["text"])
        anchored_runs = find_anchored_runs(data, offsets, length, window, spacing)
        phrase_end = anchored_runs.anchor + window
        return carried(batch, DOC_KEY, anchored_runs.row) | {
            "share": hash_spans(data, anchored_runs.anchor, phrase_end),
            "phrase": extract_spans(data, anchored_runs.start, phrase_end),
            "sequel": extract_spans(data, phrase_end, anchored_runs.end + length - 1),
            "start": batch["start"].to_numpy()[anchored_runs.row]
            + anchored_runs.start
            - offsets[anchored_runs.row],
        }

    schema = f"share long, phrase binary, sequel binary, {DOC_KEY_SCHEMA}, start int"
    return _deduplicate_by_content(
        map_text_batches(segments, parse_batch, schema), "share", "phrase", "sequel"
    )


def _split_skewed_triggers(phrases: DataFrame, length: int, max_rows: int) -> DataFrame:
    """Split skewed shards until each has at most `max_rows` rows, keeping equal substrings colocated."""
    unskewed_dfs, width = [], length
    while width > 1:
        skewed_keys = phrases.groupBy("share").count().where(col("count") > max_rows)
        skewed_keys, metrics = materialize_with_metrics(
            skewed_keys, "busy", shares=F.count("*")
        )
        if not metrics["shares"]:
            break
        with_counts = lookup_join(phrases, skewed_keys, "share")
        width = max(width // 6, 1)
        unskewed_dfs.append(
            with_counts.where(col("count").isNull()).select(phrases.columns)
        )
        phrases = materialize(
            _split_phrases_into_cells(with_counts.where("count > 0"), length, width),
            "narrowed",
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, phrases)


def _split_phrases_into_cells(phrases: DataFrame, length: int, width: int) -> DataFrame:
    """Split phrases into cells of `width` substrings, aligned to the trigger.

    The substrings in a cell have all but `width - 1` of their bytes in common. The common bytes are
    hashed into the new shard key, so at width 1 a shard holds a single substring and is deduplicated
    to one row.
    """
    phrase_length = F.length("phrase")
    text = concat("phrase", "sequel")
    max_start = F.length(text) - length
    cells = sequence(
        floor((phrase_length - max_start) / width), floor(phrase_length / width)
    )
    common_start = (phrase_length - col("cell") * width).cast("int")
    first_start = greatest(common_start - width + 1, lit(0))
    last_start = least(common_start, max_start)
    split_phrases = phrases.withColumn("cell", explode(cells)).select(
        xxhash64("cell", substring(text, common_start + 1, length - width + 1)).alias(
            "share"
        ),
        substring("phrase", first_start + 1, phrase_length - first_start).alias(
            "phrase"
        ),
        substring("sequel", 1, last_start + length - phrase_length).alias("sequel"),
        *DOC_KEY,
        (col("start") + first_start).alias("start"),
    )
    return _deduplicate_by_content(split_phrases, "share", "phrase", "sequel")


def _find_first_occurrence_ranges(shards: DataFrame, length: int) -> DataFrame:
    """Find the start-offset ranges of substrings that have no earlier occurrence."""
    sort_keys = [(name, "ascending") for name in (*DOC_KEY, "start")]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, "share"):
            shard_starts = runs(batch["share"].to_numpy())[0]
            chunk_bounds = [
                *shard_starts[changes(shard_starts // _PHRASE_BATCH_SIZE)],
                len(batch),
            ]
            for chunk_start, chunk_end in zip(chunk_bounds, chunk_bounds[1:]):
                chunk = batch[chunk_start:chunk_end].sort_by(sort_keys)
                rows, starts, ends = find_first_occurrences(
                    chunk["phrase"], chunk["sequel"], length
                )
                phrase_offsets = chunk["start"].to_numpy()[rows]
                yield carried(chunk, DOC_KEY, rows) | {
                    "start": phrase_offsets + starts,
                    "end": phrase_offsets + ends,
                }

    partitioned = shards.repartition("share").sortWithinPartitions("share")
    return map_partitions(partitioned, process_partition, _RANGE_SCHEMA)


def _remove_duplicate_spans(
    df: DataFrame, length: int, whole_characters: bool
) -> DataFrame:
    passthrough_df = df.drop("text_hash", "text", "firsts")
    passthrough_cols = passthrough_df.columns

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        data, offsets = concat_text_bytes(batch["text"])
        text = np.frombuffer(data, np.uint8)
        rows, starts, ends = _find_complement_runs(
            batch["firsts"], np.diff(offsets), length
        )
        is_span_start = changes(rows)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        row_offsets = offsets[rows]
        for _ in range(3 * whole_characters):
            starts += (text[row_offsets + starts] >> 6 == 0b10) & (starts < ends)
            ends -= (text[row_offsets + ends] >> 6 == 0b10) & (starts < ends)
        bounds = np.sort(
            np.concatenate(
                (offsets[:-1], row_offsets + starts, row_offsets + ends, offsets[1:])
            )
        )
        kept_segments = (
            data[start:end] for start, end in bounds.reshape(-1, 2).tolist()
        )
        n_spans = np.bincount(rows, minlength=len(batch))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return {name: batch[name] for name in passthrough_cols} | {
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, n_spans),
            "kept": [b"".join(islice(kept_segments, count + 1)) for count in n_spans],
        }

    return map_text_batches(
        df, remove_spans, f"{passthrough_df.schema.toDDL()}, {_RESULT_SCHEMA}"
    )
