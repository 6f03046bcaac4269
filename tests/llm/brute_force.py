"""Brute-force reference implementations of the exact operators, in plain Python."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_normalized(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", _ascii_lower(text)))


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def scan_base_licenses(rows: list[tuple]) -> Counter:
    result = Counter()
    for doc_id, text in rows:
        words = tokenize_normalized(text)
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        ]
        positions = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        bounds = min(positions, default=None), max(positions, default=None)
        result[doc_id, len(words), len(matches), *bounds, labels] += 1
    return result


def contamination(rows: list[tuple], items: list[tuple]) -> Counter:
    item_ids_by_shingle = defaultdict(set)
    for item_id, text in items:
        words = tokenize_normalized(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_shingle[words[start : start + 10]].add(item_id)
    result = Counter()
    for doc_id, text in rows:
        words = tokenize_normalized(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_shingle)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_shingle:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_shingle[words[start : start + size]] - {
                        None
                    }
        digest = _sha256(",".join(sorted(map(str, matched_ids))).encode())
        result[
            doc_id,
            len(words),
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        ] += 1
    return result


def without_repeats(
    rows: list[tuple], min_length: int
) -> dict[tuple, tuple[bytes, int]]:
    """Map each distinct row to its deduplicated bytes and the number of spans removed."""
    seen, result = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[row] = retained_bytes, len(re.findall(b"\1+", removal_mask))
    return result


def repeated_passages(rows: list[tuple]) -> Counter:
    deduplicated = without_repeats(rows, 100)
    result = Counter()
    for doc_id, text in rows:
        n_bytes, (retained_bytes, n_spans) = (
            len((text or "").encode()),
            deduplicated[doc_id, text],
        )
        result[
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            _sha256(retained_bytes),
        ] += 1
    return result


def shingles(text: str | None) -> set[tuple]:
    words = tuple(tokenize_on_whitespace(_ascii_lower(text)))
    return {
        words[start : start + 5]
        for start in range(max(len(words) - 4, 1) if words else 0)
    }


def near_duplicates(rows: list[tuple]) -> Counter:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_shingles and doc_id is not None
    ]
    for (id_a, a), (id_b, b) in combinations(candidates, 2):
        n_shared = len(a & b)
        if (
            100 * n_shared >= 75 * (len(a) + len(b) - n_shared)
            and component[id_a] != component[id_b]
        ):
            low, high = sorted((component[id_a], component[id_b]))
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return Counter(
        (i, len(doc_shingles), component[i], component[i] == i)
        for i, doc_shingles in shingle_sets
    )


def top_inner_products(queries: list[tuple], vectors: list[tuple], k: int) -> Counter:
    result = Counter()
    for query_id, query in queries:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        scored = sorted(
            (-sum(map(math.prod, zip(query, v))), vec_id) for vec_id, v in candidates
        )
        result.update(
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        )
    return result


def nearest_vectors(rows: list[tuple]) -> Counter:
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return top_inner_products(
        [row for row in quantized if row[0] % 100 == 0], quantized, 10
    )
