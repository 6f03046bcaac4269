"""Finding license wordings in documents by diagonal voting, in built-in functions only.

Every word k-gram of the corpus is joined to its places in the templates. A copy of a template puts
its hits on one diagonal, the document position minus the template position, and each inserted or
dropped word moves the rest to a neighboring diagonal. Bands of diagonals with enough votes are
checked by edit distance. Hits carry the words around them, so no text is shuffled or read twice.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cardflow.functions.barriers import with_barrier_columns
from cardflow.llm.corpus import DOC_KEY, select_with_doc_key, split_normalized_words
from cardflow.llm.license_templates import TEMPLATES, Template
from cardflow.llm.texts import PLAIN_WORD_PATTERN

MAX_TEMPLATE_WORDS = 1_000_000
_FIRST_SYMBOL = 0x10000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram: int = 3,
    drift: int = 8,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find every place where a document has the words of a template, or nearly so.

    Case and ASCII punctuation don't count. Each input row gives one result row, also if it is
    repeated or its id is null. A null or empty text has no words, and a long one is read whole.
    Matches may overlap. Other columns are ignored, and an empty table gives an empty result.

    Args:
        documents: `doc_id` and `text`.
        templates: They are broadcast, so they may hold `MAX_TEMPLATE_WORDS` words in all.
        gram: Words in a k-gram. A shorter template is one k-gram.
        drift: How far inserted and dropped words may shift a copy. Templates of at most this many
            words are phrases, which must match exactly and are reported at every place.
        min_similarity: The least value of one minus word edits per template word.

    Returns:
        `doc_id`, `n_words` and `matches`, a list in text order of `first_word` (from 0),
        `template` (its index), `label`, `n_words` and `similarity`.
    """
    described = [
        _compile_template(number, each, gram) for number, each in enumerate(templates)
    ]
    if not 0 < sum(each["size"] for each in described) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must hold from 1 to {MAX_TEMPLATE_WORDS} words"
        )
    catalog = documents.sparkSession.createDataFrame(pa.Table.from_pylist(described))
    is_phrase = col("size") <= drift
    allowed_edits = floor(col("size") * (1 - min_similarity) + 1e-9)
    catalog = catalog.withColumn(
        "allowed_edits", when(is_phrase, 0).otherwise(allowed_edits)
    )

    hits = _find_ngram_hits(
        documents, catalog, sorted({each["width"] for each in described})
    )
    bands = _merge_diagonal_bands(_aggregate_diagonals(hits, drift), is_phrase, drift)
    bands = bands.join(broadcast(catalog.drop("size")), "template", "left")
    per_document = bands.groupBy(*DOC_KEY, "n_words").agg(
        sort_array(collect_list(_verify_match(drift))).alias("matches"),
        F.max("copies").cast("int").alias("copies"),
    )
    once_per_row = explode(array_repeat("n_words", col("copies")))
    return per_document.select("doc_id", once_per_row.alias("n_words"), "matches")


def _compile_template(number: int, template: Template, gram: int) -> dict:
    """A template's words, and its spelling with one symbol per word."""
    words = re.findall(PLAIN_WORD_PATTERN, template.text.encode().lower().decode())
    if not words:
        raise ValueError(f"a template of {template.label!r} has no words")
    return {
        "template": number,
        "label": template.label,
        "wording": words,
        "spelling": "".join(chr(_FIRST_SYMBOL + words.index(word)) for word in words),
        "size": len(words),
        "width": min(gram, len(words)),
    }


def _hash_ngram(words: str, at: str, width: int) -> Column:
    return xxhash64(lit(width), *(get(words, col(at) + step) for step in range(width)))


def _find_ngram_hits(
    documents: DataFrame, catalog: DataFrame, widths: list[int]
) -> DataFrame:
    """The k-grams that occur in a template, and for each input row one row without a template."""
    offsets = explode(sequence(lit(0), (col("size") - col("width")).cast("int")))
    own_hash = (
        when(col("width") == k, _hash_ngram("wording", "offset", k)) for k in widths
    )
    places = catalog.withColumn("offset", offsets).select(
        "template",
        "size",
        "offset",
        get("wording", col("offset") - 1).alias("word_before"),
        coalesce(*own_hash).alias("hash"),
    )
    hashes = array(*(_hash_ngram("words", "at", width) for width in widths))
    grams = (
        with_barrier_columns(
            select_with_doc_key(documents), {"words": split_normalized_words("text")}
        )
        .select(
            *DOC_KEY, "words", explode(sequence(lit(-1), size("words") - 1)).alias("at")
        )
        .select("*", posexplode(hashes).alias("nth_width", "hash"))
    )
    stands_for_row = (col("at") == -1) & (col("nth_width") == 0)
    joined = grams.join(broadcast(places), "hash", "left")
    return joined.where(col("template").isNotNull() | stands_for_row)


def _context_start(drift: int) -> Column:
    return greatest(col("diagonal") - drift, lit(0))


def _aggregate_diagonals(hits: DataFrame, drift: int) -> DataFrame:
    """The votes of each diagonal, with the words that a copy on or near it could span."""
    continues_run = get("words", col("at") - 1) == col("word_before")
    context = F.slice(
        "words", _context_start(drift) + 1, col("size").cast("int") + 2 * drift
    )
    placed = hits.withColumn("diagonal", col("at") - col("offset")).select(
        *DOC_KEY,
        size("words").cast("long").alias("n_words"),
        "template",
        "size",
        "diagonal",
        "offset",
        when(~continues_run.eqNullSafe(True), context).alias("context"),
    )
    return placed.groupBy(*DOC_KEY, "n_words", "template", "size", "diagonal").agg(
        size(collect_set("offset")).alias("votes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.first("context", ignorenulls=True).alias("context"),
        count_if(col("template").isNull()).alias("copies"),
    )


def _merge_diagonal_bands(
    diagonals: DataFrame, is_phrase: Column, drift: int
) -> DataFrame:
    """Merge into each diagonal that leads its neighborhood the others within `drift` of it."""
    spacing = when(is_phrase, drift + 1).otherwise(1).cast("long")
    near = Window.partitionBy(*DOC_KEY, "template").orderBy(col("diagonal") * spacing)
    near = near.rangeBetween(-drift, drift)
    standing = struct("votes", (-col("diagonal")).alias("earliness"))
    merged = diagonals.withColumns(
        {
            "band_votes": F.sum("votes").over(near),
            "opening": F.min(struct("first_offset", "diagonal")).over(near)["diagonal"],
            "closing": F.max(struct("last_offset", "diagonal")).over(near)["diagonal"],
            "leads": standing.eqNullSafe(F.max(standing).over(near)),
        }
    )
    return merged.where("leads")


def _verify_match(drift: int) -> Column:
    """The band's span if it is within the allowed word edits of its template, else null."""

    def symbol(word: Column) -> Column:
        place = array_position("wording", word)
        return when(place > 0, substring("spelling", place.cast("int"), 1)).otherwise(
            "?"
        )

    first = greatest("opening", lit(0))
    end = least(col("closing") + col("size"), "n_words")
    length = greatest(end - first, lit(0)).cast("int")
    span = F.slice("context", first - _context_start(drift) + 1, length)
    edits = levenshtein(array_join(transform(span, symbol), ""), "spelling")
    # One edit spoils at most `width` of the template's k-grams.
    needed_votes = col("size") + 1 - col("width") * (col("allowed_edits") + 1)
    match = struct(
        first.cast("long").alias("first_word"),
        "template",
        "label",
        length.alias("n_words"),
        (1 - edits / col("size")).alias("similarity"),
    )
    return when(
        (col("band_votes") >= needed_votes) & (edits <= col("allowed_edits")), match
    )
