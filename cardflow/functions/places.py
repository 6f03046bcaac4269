"""ZIP code, region and distance expressions for addresses and merchant locations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    substring,
    try_element_at,
    when,
)

UNKNOWN = "unknown"

# Match five Unicode decimal digits with no adjacent letter, digit or underscore. The literal
# character above U+FFFF, itself a letter, makes Java's lookbehind operate on whole code points.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00020000]"
_ZIP = rf"\p{{Nd}}(?<!{_WORD_CHARACTER}.)\p{{Nd}}{{4}}(?!{_WORD_CHARACTER})"


def zip_code(text: Column | str) -> Column:
    """Extract the first standalone five-digit sequence verbatim, or null if there is none.

    A five-digit house number is therefore matched instead of the actual ZIP code that follows it.
    """
    return regexp_substr(text, lit(_ZIP))


def extract_last_zip_code(text: Column | str) -> Column:
    """Extract the last standalone five-digit sequence, which is the ZIP code in a postal address."""
    return try_element_at(regexp_extract_all(text, lit(_ZIP), 0), lit(-1))


def region(zip_col: Column | str) -> Column:
    """Return the region of a ZIP code, defined as its first character."""
    return substring(zip_col, 1, 1)


def extract_region(text: Column | str) -> Column:
    """Extract the region from an address or location, or null if it contains no ZIP code."""
    return region(zip_code(text))


def is_same_region(left_zip: Column, right_zip: Column) -> Column:
    """Check whether two complete ZIP codes are in the same region; false if either is missing."""
    both_complete = (length(left_zip) >= 5) & (length(right_zip) >= 5)
    return coalesce(both_complete & (region(left_zip) == region(right_zip)), lit(False))


def classify_distance(left_zip: Column, right_zip: Column) -> Column:
    """Classify two ZIP codes by common prefix length: `close` (2+), `moderate` (1) or `far` (0)."""
    return (
        when(left_zip.isNull() | right_zip.isNull(), UNKNOWN)
        .when(region(left_zip) != region(right_zip), "far")
        .when(substring(left_zip, 2, 1) != substring(right_zip, 2, 1), "moderate")
        .otherwise("close")
    )


def or_unknown(label: Column) -> Column:
    """Cast the label to a string, replacing null with `unknown`."""
    return coalesce(label.cast("string"), lit(UNKNOWN))
