"""Exact token counting using a two-tier lookup of pre-token lengths, without shuffling pre-tokens.

A pre-token is a run of spaces plus the characters up to the next space. In a supported
SentencePiece model no piece spans two pre-tokens, so a text's token count is the sum over its
pre-tokens. Frequent pre-tokens are looked up in a broadcast table. The rest go through a cache in
each Python worker, and only cache misses are encoded. Both tiers compare full keys, so they affect
performance but never the counts.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cardflow.llm.arrays import GOLDEN_RATIO_64, mix64
from cardflow.llm.tasks import (
    Columns,
    compute_text_columns,
    map_partitions,
    split_batches,
)
from cardflow.llm.texts import (
    SPACE,
    Words,
    extract_spans,
    read_uint64_prefixes,
    concat_text_bytes,
)

PRE_TOKEN_CACHE_SIZE = 500_000

_SPACE_MARK = "▁"
_KEY_BYTES = 15
_MAX_CACHED_LENGTH = 64
_SAMPLE_TASKS = 4


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split texts into pre-tokens, omitting the first space since the model prepends its own."""
    data, offsets = concat_text_bytes(
        pc.replace_substring(texts, _SPACE_MARK, " "), before=b" "
    )
    is_space = np.frombuffer(data, np.uint8, offsets[-1] + 1) == SPACE
    is_start = is_space.copy()
    is_start[1:] &= ~is_space[:-1]
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return Words(
        data, boundaries[:-1] + 1, boundaries[1:], np.searchsorted(boundaries, offsets)
    )


class _CachedEncoder:
    """Second lookup tier: a SentencePiece encoder with a bounded, per-process cache."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self._cache: dict[bytes, int] = {}

    def lengths(self, pre_tokens: list[bytes]) -> np.ndarray:
        lengths = np.array(
            [self._cache.get(pre_token, 0) for pre_token in pre_tokens], np.int64
        )
        miss_indices = np.flatnonzero(lengths == 0)
        uncached = [pre_tokens[index] for index in miss_indices]
        # An empty string represents a single space, which encodes to one piece.
        new_lengths = [
            len(ids) or 1 for ids in self.processor.encode(uncached, num_threads=1)
        ]
        lengths[miss_indices] = new_lengths
        if len(self._cache) + len(uncached) > PRE_TOKEN_CACHE_SIZE:
            self._cache.clear()
        self._cache.update(
            entry
            for entry in zip(uncached, new_lengths)
            if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
        return lengths


@lru_cache(maxsize=1)
def _get_encoder(model: bytes) -> _CachedEncoder:
    return _CachedEncoder(model)


def _check_splits_at_spaces(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    probe = " A  ﬁ\t \n "
    preserves_text = processor.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    spans_spaces = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
    if spans_spaces or not preserves_text or _SPACE_MARK not in pieces:
        raise ValueError(
            "the model must keep text as it is and begin a new piece at each space"
        )


@dataclass(frozen=True)
class LengthTable:
    """First lookup tier: a direct-mapped hash table of short pre-tokens, at 17 bytes per slot."""

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build the table, keeping the earliest pre-token on a slot collision."""
        size = 2 << len(pre_tokens).bit_length()
        table = cls(
            np.zeros(size, np.uint64),
            np.zeros(size, np.uint64),
            np.zeros(size, np.uint8),
        )
        data, offsets = concat_text_bytes(pre_tokens)
        slots, heads, tails = table._keys(data, offsets[:-1], offsets[1:])
        slots, first_indices = np.unique(slots, return_index=True)
        table.heads[slots], table.tails[slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        table.lengths[slots] = lengths[first_indices]
        return table

    def _keys(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each span's slot and key: its first 15 bytes and size, packed into two integers."""
        sizes = np.minimum(ends - starts, _KEY_BYTES + 1)
        heads = read_uint64_prefixes(data, starts, sizes)
        tails = (read_uint64_prefixes(data, starts + 8, sizes - 8) << 8) | sizes.astype(
            np.uint64
        )
        return (
            mix64(heads + tails * GOLDEN_RATIO_64).view(np.int64)
            & (len(self.lengths) - 1),
            heads,
            tails,
        )

    def look_up(self, pre_tokens: Words) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        slots, heads, tails = self._keys(
            pre_tokens.data, pre_tokens.starts, pre_tokens.ends
        )
        is_hit = (self.heads[slots] == heads) & (self.tails[slots] == tails)
        return (self.lengths[slots] * is_hit).astype(np.int64)


def _build_length_table(
    sample_df: DataFrame, model: bytes, max_entries: int
) -> LengthTable:
    """Build the table by merging the most frequent pre-tokens from a fixed number of partitions."""

    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        frequencies = Counter()
        for batch in split_batches(batches):
            pre_tokens = _pre_tokenize(batch["text"])
            is_short = pre_tokens.ends - pre_tokens.starts <= _KEY_BYTES
            batch_counts = pc.value_counts(
                extract_spans(
                    pre_tokens.data,
                    pre_tokens.starts[is_short],
                    pre_tokens.ends[is_short],
                )
            )
            frequencies.update(
                dict(zip(*(column.to_pylist() for column in batch_counts.flatten())))
            )
            if len(frequencies) > 4 * max_entries:
                frequencies = Counter(dict(frequencies.most_common(2 * max_entries)))
        top_entries = dict(frequencies.most_common(max_entries))
        lengths = _get_encoder(model).lengths(list(top_entries))
        yield {
            "pre_token": list(top_entries),
            "length": lengths,
            "uses": list(top_entries.values()),
        }

    schema = "pre_token binary, length int, uses long"
    partial_counts = map_partitions(
        sample_df.repartition(_SAMPLE_TASKS), find_frequent_pre_tokens, schema
    ).toArrow()
    merged_counts = partial_counts.group_by(
        ["pre_token", "length"], use_threads=False
    ).aggregate([("uses", "sum")])
    top_entries = merged_counts.sort_by([("uses_sum", "descending")]).slice(
        0, max_entries
    )
    return LengthTable.of(
        top_entries["pre_token"].combine_chunks(), top_entries["length"].to_numpy()
    )


def count_tokens(
    documents: DataFrame,
    model_path: str,
    table_entries: int = 130_000,
    table_documents: int = 10_000,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Count the SentencePiece tokens in each full `text`, excluding special tokens.

    A null or empty text has zero bytes and zero tokens. Duplicate rows are preserved, and empty
    input produces empty output. Columns not in `keep` are dropped, and a computed column replaces
    a `keep` column of the same name.

    Args:
        model_path: Path to a local `.model` file, needed only on the driver. The model must not
            normalize text, and its pieces must not cross a space boundary.
        table_entries: Maximum number of pre-tokens in the broadcast table.
        table_documents: Approximate number of documents sampled to build the table.

    Returns:
        The `keep` columns, `n_bytes` (UTF-8 length) and `n_tokens`.
    """
    model = Path(model_path).read_bytes()
    _check_splits_at_spaces(_get_encoder(model).processor)
    sample_fraction = min(1.0, table_documents / max(documents.count(), 1))
    length_table = _build_length_table(
        documents.select("text").sample(sample_fraction, 0), model, table_entries
    )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (length_table, model)
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        table, model_proto = broadcast_state.value
        pre_tokens = _pre_tokenize(texts)
        lengths = table.look_up(pre_tokens)
        miss_indices = np.flatnonzero(lengths == 0)
        misses = pc.dictionary_encode(
            extract_spans(
                pre_tokens.data,
                pre_tokens.starts[miss_indices],
                pre_tokens.ends[miss_indices],
            )
        )
        miss_lengths = _get_encoder(model_proto).lengths(misses.dictionary.to_pylist())
        lengths[miss_indices] = miss_lengths[misses.indices.to_numpy()]
        n_bytes = pc.binary_length(texts).fill_null(0).to_numpy()
        n_tokens = np.add.reduceat(lengths, pre_tokens.offsets[:-1]) * (n_bytes > 0)
        return {"n_bytes": n_bytes, "n_tokens": n_tokens}

    return compute_text_columns(
        documents, count_batch_tokens, "n_bytes long, n_tokens long", keep
    )
