"""Strict parsing of JSON objects into string fields."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_MARKER = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FLOAT_HINT_PATTERN = r":\s*+-?[0-9]++[.eE]"
_NUMBER_PREFIX_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])"


def _quote_numbers(payload: Column) -> Column:
    """Quote numeric literals so that `from_json` doesn't lose precision by parsing them as doubles."""
    quoted = regexp_replace(payload, _NUMBER_PREFIX_PATTERN + _NUMBER_PATTERN, '$1"$2"')
    return when(payload.rlike(_FLOAT_HINT_PATTERN), quoted).otherwise(payload)


def parse_json_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings, or null unless the payload is one JSON object.

    `from_json` ignores trailing content and reads a malformed object as empty. To detect both, the
    payload is wrapped in an array and followed by a random sentinel. The sentinel is parsed as the
    second element only if the payload is exactly one well-formed object.
    """
    schema = StructType([StructField(name, StringType()) for name in field_names])
    sentinel_suffix = lit(f',{{"{field_names[0]}":"{_MARKER}"}}]')
    wrapped_payload = concat(lit("["), _quote_numbers(payload), sentinel_suffix)
    elements = from_json(wrapped_payload, ArrayType(schema), _STRICT_JSON_OPTIONS)
    validated = F.filter(
        array(elements), lambda parsed: get(parsed, 1)[field_names[0]] == _MARKER
    )
    return get(get(validated, 0), 0)
