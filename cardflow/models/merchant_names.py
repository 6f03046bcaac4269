"""Entity resolution for merchant names: map each terminal's spelling to a canonical merchant."""

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    left,
    lit,
    lower,
    max_by,
    min_by,
    regexp_replace,
    replace,
    struct,
    translate,
    trim,
    when,
)

from cardflow.functions.predicates import has, has_merchant
from cardflow.functions.text_forms import empty_as_null
from cardflow.operators.graphs import resolve_roots
from cardflow.operators.keyed import last_per_key, lookup_join
from cardflow.sources.scratch import materialize

# Names truncated to fewer characters than this are too ambiguous to match.
MIN_TRUNCATED_LENGTH = 8
# Without a shared location, a variant must be this many times rarer than the name it maps to.
_RARITY_FACTOR = 5

# Maps Latin letters with a diacritic or stroke to the plain letters that terminals use instead.
_UNACCENTED_LETTERS = {
    letter: found[1].lower()
    for letter in map(chr, range(0xC0, 0x1F00))
    if (
        found := re.match(
            r"LATIN SMALL LETTER (?:DOTLESS )?(\w)\b", unicodedata.name(letter, "")
        )
    )
}
# Ligatures and their two-letter expansions.
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}


def normalize_name(name: Column) -> Column:
    """Lowercase the name and strip accents, punctuation, and any explicitly marked store number."""
    key = translate(
        lower(name), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    for ligature, expansion in _LIGATURES.items():
        key = replace(key, lit(ligature), lit(expansion))
    key = regexp_replace(key, r"(?:#|\b(?:no\.|store))\s*[0-9]+\s*$", "")
    key = regexp_replace(key, r"['’\u0300-\u036f]", "")
    normalized = trim(regexp_replace(key, r"[^\p{L}\p{M}\p{N}]+", " "))
    return coalesce(empty_as_null(normalized), name)


def _strip_name_affixes(name: Column) -> Column:
    """Strip possible affixes: text outside quotes, text from an asterisk on, or a trailing number."""
    name = regexp_replace(name, r'(?s)^\s*"([^"]+)".*', "$1")
    return regexp_replace(name, r"(?s)\*.*|\s[0-9]+\s*$", "")


def resolve_names(transactions: DataFrame) -> DataFrame:
    """Map each `merchant_name` to a `merchant`, named by its most frequent complete spelling.

    `match` is the match type: `canonical`, `variant` (same `normalize_name` key, or an added
    affix), or `cut_off` (truncated). `row_count` is the number of rows with the name.
    """
    name = col("merchant_name")
    name_counts = transactions.where(has_merchant()).groupBy(name, "location").count()
    key_columns = {
        "key": normalize_name(name),
        "base": normalize_name(_strip_name_affixes(name)),
    }
    name_counts = materialize(
        name_counts.withColumns(key_columns).fillna({"location": ""}), "name-sightings"
    )
    affix_links = materialize(_link_affixed_names(name_counts), "name-extensions")
    truncation_links = _link_truncated_names(
        name_counts.join(affix_links, "key", "left_anti")
    )
    links = materialize(affix_links.unionByName(truncation_links), "name-links")
    roots = resolve_roots(links.withColumnRenamed("key", "node")).withColumnRenamed(
        "node", "key"
    )
    names = name_counts.groupBy("key", name).agg(F.sum("count").alias("row_count"))
    names = lookup_join(names, links.join(roots, "key"), "key")
    names = names.withColumn("key", coalesce("end", "key"))

    sort_key = struct(has("end"), -col("row_count"), F.length(name), name)
    merchants = names.groupBy("key").agg(min_by(name, sort_key).alias("merchant"))
    default_match = when(name == col("merchant"), "canonical").otherwise("variant")
    match = coalesce("match", default_match).alias("match")
    return lookup_join(names, merchants, "key").select(
        name, "merchant", match, "row_count"
    )


def _link_affixed_names(name_counts: DataFrame) -> DataFrame:
    """Link each affixed `key` to its base name, the `parent`, where the data supports the match.

    The base must occur as a standalone name, either at the same street address or far more often
    than all its affixed variants combined. A payment processor's prefix meets neither condition.
    """
    total_count = F.sum("count")
    standalone = name_counts.select(col("key").alias("base"), "location", "count")
    by_address = standalone.where(col("location").rlike(r"\p{N}")).groupBy(
        "base", "location"
    )
    affixed = name_counts.where(col("key") != col("base"))
    base_counts = standalone.groupBy("base").agg(total_count.alias("plain"))
    base_counts = base_counts.join(
        affixed.groupBy("base").agg(total_count.alias("extended")), "base"
    )
    candidates = lookup_join(
        affixed, by_address.agg(total_count.alias("here")), ["base", "location"]
    )
    is_match = has("here") | (col("plain") >= _RARITY_FACTOR * col("extended"))
    linked = lookup_join(candidates, base_counts, "base").where(is_match)
    linked = last_per_key(linked, ["key"], ["count", "base"])
    return linked.select(
        "key", col("base").alias("parent"), lit("variant").alias("match")
    )


def _link_truncated_names(name_counts: DataFrame) -> DataFrame:
    """Link each truncated `key` to the longer key that it is a prefix of, its `parent`.

    The parent is the most frequent longer key at the same location, if it is at least as frequent,
    or else the only longer key anywhere, if it is far more frequent. To avoid pairwise comparison,
    each key is truncated to the length of every shorter key with the same leading characters, and
    the resulting prefixes are grouped.
    """
    keys = (
        name_counts.groupBy("key", "location")
        .agg(F.sum("count").alias("rows"))
        .groupBy("key")
        .agg(
            F.sum("rows").alias("rows"),
            max_by("location", struct("rows", "location")).alias("location"),
        )
    )
    blocking_key = left("key", lit(MIN_TRUNCATED_LENGTH))
    length = F.length("key")
    key_lengths = keys.groupBy(blocking_key.alias("head")).agg(
        collect_set(length).alias("widths")
    )
    candidate = struct("rows", length.alias("length"), "key")
    prefixes = (
        lookup_join(keys.withColumn("head", blocking_key), key_lengths, "head")
        .withColumn("width", explode(F.filter("widths", lambda width: width < length)))
        .select(
            left("key", col("width")).alias("key"),
            "location",
            candidate.alias("longer"),
        )
    )
    local_matches = prefixes.groupBy("key", "location").agg(
        F.max("longer").alias("nearby")
    )
    unique_matches = prefixes.groupBy("key").agg(
        when(count("*") == 1, F.max("longer")).alias("only")
    )
    parent = when(col("nearby.rows") >= col("rows"), col("nearby.key"))
    parent = parent.when(
        col("only.rows") >= _RARITY_FACTOR * col("rows"), col("only.key")
    )
    joined = keys.join(unique_matches, "key").join(
        local_matches, ["key", "location"], "left"
    )
    links = joined.select("key", parent.alias("parent"), lit("cut_off").alias("match"))
    return links.where(has("parent"))
