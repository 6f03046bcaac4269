"""Flat byte, word and code point arrays for batches of texts. Nulls are treated as empty."""

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardflow.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_offsets, concat_ranges

# The first pattern delimits words by ASCII whitespace, the second also by ASCII punctuation.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SPACE = ord(" ")
_PADDING = b" " * 16
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def concat_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each wrapped in `before` and `after`, and return the buffer and offsets.

    The buffer is padded with spaces so that 64-bit reads near the end stay in bounds.
    """
    parts = [
        before + (text or b"") + after
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join([*parts, _PADDING]), counts_to_offsets(
        [len(part) for part in parts]
    )


def read_uint64_prefixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each span as an integer, zero-padding shorter spans."""
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return sliding_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each span in a padded buffer."""
    lengths = ends - starts
    hashes = (
        mix64(read_uint64_prefixes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        chunk_counts = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        chunk_starts = np.repeat(starts[long_spans], chunk_counts) + chunk_offsets
        chunks = read_uint64_prefixes(
            data, chunk_starts, np.repeat(ends[long_spans], chunk_counts) - chunk_starts
        )
        chunk_hashes = mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(chunk_counts)[:-1]
        )
    return hashes


def extract_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract spans of a buffer into an Arrow binary array."""
    span_bytes = np.frombuffer(data, np.uint8)[concat_ranges(starts, ends - starts)]
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(ends - starts)),
        pa.py_buffer(span_bytes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


@cache
def _build_word_byte_table(pattern: str) -> bytes:
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Words stored as spans of `data`. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pattern: str, lower: bool = True) -> "Words":
        """Tokenize with `WHITESPACE_WORD_PATTERN` or `PLAIN_WORD_PATTERN`.

        ASCII letters are lowercased first if `lower` is true.
        """
        data, byte_offsets = concat_text_bytes(texts, before=b" ")
        data = data.lower() if lower else data
        is_word_byte = np.frombuffer(
            data.translate(_build_word_byte_table(pattern)), bool
        )
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, byte_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as dense, collision-free integer IDs."""
        encoded = pc.dictionary_encode(extract_spans(self.data, self.starts, self.ends))
        return encoded.indices.to_numpy().astype(np.int64)

    def passages(self, first_word: np.ndarray, last_word: np.ndarray) -> pa.Array:
        """Return the text from each `first_word` through its `last_word`, inclusive."""
        return extract_spans(self.data, self.starts[first_word], self.ends[last_word])


def hash_shingles(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the shingle of `width` consecutive words at each index in `starts`."""
    rolling_hashes = word_hashes
    for step in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[step:]
    return mix64(rolling_hashes[starts])


def to_code_points(texts: pa.Array, margin: str = " ") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, each wrapped in `margin`."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    parts = [
        margin + (text or b"").decode(errors="replace") + margin for text in raw_texts
    ]
    code_points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
    return code_points, counts_to_offsets([len(part) for part in parts])


@cache
def lower_letters() -> np.ndarray:
    """Build a code point lookup table mapping Unicode letters to lowercase, all else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else SPACE for c in characters), "<u4"
    )
