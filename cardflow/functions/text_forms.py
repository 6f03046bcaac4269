"""Parse CSV and JSON string fields into typed values.

Spark's casts accept some invalid input (`2025-1-2` as a date, tabs around a number) and reject
some input that producers do send (`7.0` as an id), so each value is validated with a regex before
casting. Leading and trailing spaces are ignored. Malformed or out-of-range values become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring_index, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+(?:\.0*)?"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
# Spark's decimal cast rejects `0e99` and throws on very large exponents, so both cases are handled
# before the cast. Such values are either zero or out of range.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"(?=[+-]?[0.]+[eE]|[^eE]*+[eE]-){_MANTISSA_PATTERN}[eE][+-]?[0-9]+"
)
_NUMBER_PATTERN = rf"(?![+-]?[0.]+[eE]){_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed or out of range.

    - Integer: an optional sign, ASCII digits, and an optional decimal point followed only by zeros.
    - Decimal: ASCII digits with optional sign, decimal point and exponent; ties round away from zero.
    - Date and timestamp: `yyyy-MM-dd` and `yyyy-MM-dd HH:mm:ss`, with a valid calendar date.
    """

    def matches_pattern(pattern: str) -> Column:
        return text.rlike(rf"^ *{pattern} *\z")

    match data_type:
        case StringType():
            return text
        case IntegralType():
            castable = when(
                matches_pattern(_INTEGER_PATTERN), substring_index(text, ".", 1)
            )
        case DecimalType():
            castable = when(matches_pattern(_NUMBER_PATTERN), text).when(
                matches_pattern(_ZERO_OR_UNDERFLOW_PATTERN), "0"
            )
        case DateType():
            castable = when(matches_pattern(_DATE_PATTERN), text)
        case TimestampNTZType():
            castable = when(matches_pattern(f"{_DATE_PATTERN} {_TIME_PATTERN}"), text)
        case _:
            raise TypeError(f"no text form is defined for {data_type.simpleString()}")
    return castable.try_cast(data_type)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings and "0" are preserved."""
    return nullif(text, lit(""))
