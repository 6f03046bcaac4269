"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved, one bit per language, so two lookups and a bitwise AND return all
languages that contain an n-gram. The predicted language is the one with the most n-gram hits after
correcting for its filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
)

from cardflow.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, counts_to_group_ids
from cardflow.llm.corpus import text_sampling_hash
from cardflow.llm.tasks import (
    Columns,
    compute_text_columns,
    map_partitions,
    split_batches,
)
from cardflow.llm.texts import SPACE, to_code_points, lower_letters
from cardflow.sources.scratch import materialize, scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
NGRAM_ORDERS = (2, 3, 5)

_CHUNK_SIZE = 1 << 17
_SLOT_BITS = 20
# Each Bloom filter hash function reads the bit field at one of these shifts of the n-gram hash.
_HASH_SHIFTS = (44, 24)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, using 128 KB per language.

    Attributes:
        languages: Language labels, in descending order of training document count.
        planes: Bit `i % 8` of `planes[i // 8, slot]` is language `i`'s bit for the slot.
        false_positives: The false positive rate of each language's filter.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positives: np.ndarray

    def identify(self, texts: pa.Array) -> Columns:
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        ngram_counts = np.zeros(len(texts), np.int64)
        for hashes, rows in _iter_ngram_hashes(texts):
            ngram_counts += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
            slots = [
                (hashes >> shift).view(np.int64) & (2**_SLOT_BITS - 1)
                for shift in _HASH_SHIFTS
            ]
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                histogram = np.bincount(256 * rows + masks, minlength=256 * len(texts))
                hits[:, 8 * plane_index : 8 * plane_index + 8] += (
                    histogram.reshape(-1, 256) @ _BITS_OF_BYTE
                )
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(ngram_counts, 1)[:, None]
        )
        scores = (hit_rates - self.false_positives) / (1 - self.false_positives)
        best_index = scores.argmax(axis=1) if self.languages else -1
        return {
            "lang_pred": np.array([*self.languages, UNDETERMINED])[
                np.where(ngram_counts, best_index, -1)
            ],
            "score": scores.max(axis=1, initial=0),
            "n_grams": ngram_counts,
        }


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and row indices of all n-grams, one chunk and n-gram order at a time.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """
    code_points, offsets = to_code_points(texts)
    letters = lower_letters()[code_points]
    keep_mask = letters != SPACE
    keep_mask[1:] |= letters[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    letters = letters[keep_mask]
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    offsets = counts_to_offsets(lengths)
    for start in range(0, len(letters), _CHUNK_SIZE):
        chunk = letters[start : start + _CHUNK_SIZE + NGRAM_ORDERS[-1] - 1].astype(
            np.uint64
        )
        rows = counts_to_group_ids(np.diff(np.clip(offsets, start, start + len(chunk))))
        hashes = chunk * GOLDEN_RATIO_64
        for order in range(2, NGRAM_ORDERS[-1] + 1):
            hashes = (hashes[:-1] + chunk[order - 1 :]) * GOLDEN_RATIO_64
            if order in NGRAM_ORDERS:
                in_bounds = rows[: len(hashes)] == rows[order - 1 :]
                in_bounds[_CHUNK_SIZE:] = False
                yield hashes[in_bounds], rows[order - 1 :][in_bounds]


def train_language_filters(
    documents: DataFrame,
    documents_per_language: int = 5_000,
    min_share: float = 1e-5,
    max_contrast: float = 8.0,
) -> LanguageFilters:
    """Train one Bloom filter per `lang` value. Rows with a null `lang` or `text` are skipped.

    Args:
        documents_per_language: Larger languages are downsampled to about this many distinct texts.
        min_share: Minimum relative frequency within a language for an n-gram to be added to its
            filter. Each filter therefore holds at most `1 / min_share` n-grams.
        max_contrast: Exclude an n-gram from a filter if its relative frequency in another language
            is more than this many times higher, as happens with quotations and mislabeled texts.
    """
    spark = documents.sparkSession
    labeled = documents.select("lang", "text").where(col("lang").isNotNull())
    doc_counts = labeled.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = doc_counts.limit(MAX_LANGUAGES + 1).toArrow()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    planes = np.zeros((-(-len(doc_counts) // 8), 2**_SLOT_BITS), np.uint8)
    if len(doc_counts):
        language_lookup = doc_counts.append_column(
            "language", pa.array(range(len(doc_counts)), pa.int32())
        )
        sample = labeled.join(broadcast(spark.createDataFrame(language_lookup)), "lang")
        sample = sample.where(
            text_sampling_hash() * col("count") < documents_per_language
        )
        sample = sample.select("language", "text").distinct()
        with scope():
            ngram_counts = materialize(_count_ngrams(sample), "grams")
            masks = _build_filter_masks(
                _select_characteristic_ngrams(ngram_counts, min_share, max_contrast)
            ).toArrow()
        planes[masks["plane"].to_numpy(), masks["slot"].to_numpy()] = masks[
            "mask"
        ].to_numpy()
    fill_ratios = np.array(
        [np.mean(planes[i // 8] >> (i % 8) & 1) for i in range(len(doc_counts))]
    )
    return LanguageFilters(
        tuple(doc_counts["lang"].to_pylist()), planes, fill_ratios ** len(_HASH_SHIFTS)
    )


def _count_ngrams(sample: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batch.sort_by("language") for batch in batches):
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                for hashes, _ in _iter_ngram_hashes(
                    batch["text"].filter(languages == language)
                ):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    yield {
                        "language": np.full(len(ngrams), language),
                        "gram": ngrams,
                        "uses": counts,
                    }

    partial_counts = map_partitions(
        sample, count_partition, "language int, gram long, uses long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))


def _select_characteristic_ngrams(
    counts: DataFrame, min_share: float, max_contrast: float
) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    share = col("uses") / col("total")
    frequent = counts.join(broadcast(totals), "language").where(share >= min_share)
    with_max_share = frequent.withColumn(
        "highest", F.max(share).over(Window.partitionBy("gram"))
    )
    return with_max_share.where(share * max_contrast >= col("highest"))


def _build_filter_masks(ngrams: DataFrame) -> DataFrame:
    slots = (
        shiftright("gram", shift).bitwiseAND(2**_SLOT_BITS - 1)
        for shift in _HASH_SHIFTS
    )
    bits = ngrams.select(
        expr("language div 8").alias("plane"),
        explode(array(*slots)).alias("slot"),
        expr("shiftleft(1, language % 8)").alias("bit"),
    )
    return bits.groupBy("plane", "slot").agg(bit_or("bit").alias("mask"))


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language from its full `text`, without a shuffle.

    Texts that are null or contain no letters are labeled `und` with score 0, as are all texts if
    `filters` has no languages. Ties go to the language with more training documents. Duplicate rows
    are preserved, and empty input produces empty output. Columns not in `keep` are dropped, and
    result columns overwrite kept columns of the same name.

    Returns:
        A DataFrame with the `keep` columns, `lang_pred`, `score` (the estimated fraction of the
        text's n-grams that are characteristic of that language) and `n_grams`.
    """
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(filters)
    schema = "lang_pred string, score double, n_grams long"
    return compute_text_columns(
        documents, lambda texts: broadcast_filters.value.identify(texts), schema, keep
    )
