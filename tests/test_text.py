"""Tests for parsing typed strings, CSV fields, JSON fields and ZIP codes. Malformed inputs are synthetic."""

import csv
import itertools
import json
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType
from cardflow.functions.json_members import parse_json_fields
from cardflow.functions.places import classify_distance, zip_code, is_same_region
from cardflow.functions.text_forms import try_parse
from cardflow.schemas import ID, MONEY, SCORE, TIME

TEXT_COLUMN = "text"


def evaluate_expression(spark, build_expr, inputs):
    df = spark.createDataFrame(
        pa.table({TEXT_COLUMN: pa.array(list(inputs), pa.string())})
    )
    return df.select(build_expr(F.col(TEXT_COLUMN))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    "kind, fitting, unfit",
    [
        (
            ID,
            {
                "007": 7,
                " 7 ": 7,
                "7.0": 7,
                "+7.000": 7,
                "-0": 0,
                "9223372036854775807": 2**63 - 1,
            },
            [
                "",
                " ",
                "7.5",
                "1e3",
                "７",
                "7\n",
                "\t7",
                "0x7",
                "7 7",
                "9223372036854775808",
                None,
            ],
        ),
        (SCORE, {"-2147483648": -(2**31), "0" * 40 + "5": 5}, ["2147483648"]),
        (
            MONEY,
            {
                "4.2900000000003": Decimal("4.29"),
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                " .5 ": Decimal("0.5"),
                "5.": 5,
                "1.5E2": 150,
                "0e99": 0,
                "1e-2147483647": 0,
                "9999999999999999.994": Decimal("9999999999999999.99"),
            },
            [
                "NaN",
                "Infinity",
                "$5",
                "1,250.00",
                ".",
                "1e",
                "1e16",
                "1e2147483647",
                "5d",
                "1_0",
            ],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), " 1582-10-10 ": date(1582, 10, 10)},
            ["2025-02-29", "2025-1-02", "2025-01", "0000-01-01", "2025-01-02 00:00:00"],
        ),
        (
            TIME,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:00.5",
            ],
        ),
    ],
)
def test_try_parse_casts_valid_strings_and_returns_null_otherwise(
    spark, kind, fitting, unfit
):
    expected = fitting | dict.fromkeys(unfit)
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, lambda col: try_parse(col, kind), expected),
            )
        )
        == expected
    )


def test_json_fields_preserve_exact_text(spark):
    expected = {
        '{"a": 1.50}': "1.50",
        '{"a":1234567890123456.785}': "1234567890123456.785",
        '{"z": [1, -2.5e3], "a" : -1E2 }': "-1E2",
        '{"z": 1, "a": "x\\": 5, \\u00e9"}': 'x": 5, é',
        ' {"a": "1", "a": "2"}\n': "2",
        '{"A": "1"}': None,
        '{"a": null}': None,
        "{}": None,
    }
    actual = evaluate_expression(
        spark, lambda payload: parse_json_fields(payload, ["a"]), expected
    )
    assert actual == [{"a": text} for text in expected.values()]


def test_json_payload_must_be_single_well_formed_object(spark):
    invalid = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        "{'a': 1}",
    ]
    invalid += ['{"a": 1}}', '{"a": 1}]', '{"a": 1},{"a": 1}', '{"a": 1,}']
    invalid += [
        '{"a": NaN}',
        '{"a": 07}',
        '{"a": 1},{"a": 1}]',
        '{"a": 1},null]',
        '{"a": 1},{}] x',
    ]
    assert not any(
        evaluate_expression(
            spark, lambda payload: parse_json_fields(payload, ["a"]), invalid
        )
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text('"\\:,} 1-é😀\n') | st.integers(), min_size=40, max_size=40))
def test_json_values_round_trip(spark, values):
    payloads = [
        json.dumps({"before": 1.5, "a": value, "after": [value, 2]}) for value in values
    ]
    actual = evaluate_expression(
        spark, lambda payload: parse_json_fields(payload, ["a"])["a"], payloads
    )
    assert actual == [str(value) for value in values]


def test_zip_code_extracts_first_standalone_five_digit_sequence(spark):
    tokens = [
        "",
        "12345",
        "0",
        "１２３４５",
        "𝟏𝟐𝟑𝟒𝟓",
        " ",
        "-",
        "_",
        "é",
        "𠀀",
        "😀",
        "²",
        "\u0301",
    ]
    inputs = ["".join(parts) for parts in itertools.product(tokens, repeat=3)]
    expected = [
        next(iter(re.findall(r"(?<!\w)\d{5}(?!\w)", text)), None) for text in inputs
    ]
    assert evaluate_expression(spark, zip_code, inputs) == expected


def test_distance_is_classified_by_zip_prefix(spark):
    other_zips = ["12999", "13000", "22180", "１2180", None]
    home_zip = lit("12180")
    distance_classes = evaluate_expression(
        spark, lambda col: classify_distance(home_zip, col), other_zips
    )
    assert distance_classes == ["close", "moderate", "far", "far", "unknown"]
    same_region = evaluate_expression(
        spark, lambda col: is_same_region(home_zip, col), [*other_zips, "1218"]
    )
    assert same_region == [True, True, False, False, False, False]
