"""Tests for parsing, arithmetic and date expressions, with ANSI mode on and off."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from fundsieve.functions.arithmetic import clip, exact_sum, safe_divide
from fundsieve.functions.dates import shift_month, utc_day, week_start
from fundsieve.functions.parsing import (
    listed_flag,
    parse_day,
    parse_number,
    parse_serial_number,
)
from fundsieve.sources.tables import create_literal_df


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(configure, request):
    configure({"ansi.enabled": request.param})


def assert_column_mapping(spark, column_fn, expected: dict, data_type: str = "string"):
    df = create_literal_df(spark, [(value,) for value in expected], f"x {data_type}")
    assert dict(df.select("x", column_fn(F.col("x"))).collect()) == expected


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {"-12.50": -12.5, " 7 ": 7.0, "+1.2E+03": 1200.0, ".5": 0.5, "5.": 5.0}
    invalid = [
        "1,5",
        "R$ 3",
        "7.00D",
        "NAN",
        "Infinity",
        "-",
        "",
        ".",
        "1-2",
        "1e999",
        "9" * 400,
    ]
    invalid += ["0x1p3", "7\n", "\t7", "1 2", "\N{ARABIC-INDIC DIGIT THREE}", None]
    assert_column_mapping(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2025-02-29",
        "31/01/2025",
        "2025-1-05",
        "2025-01-05 ",
        "0000-01-01",
        "2025",
        None,
    ]
    leap_day = {"2024-02-29": datetime.date(2024, 2, 29)}
    assert_column_mapping(spark, parse_day, leap_day | dict.fromkeys(invalid))


def test_parse_serial_number_accepts_at_most_eighteen_digits(spark):
    expected = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        "-1": None,
        " 1": None,
        "": None,
    }
    assert_column_mapping(spark, parse_serial_number, expected)


def test_listed_flag_requires_exact_match(spark):
    expected = {
        "Debêntures": 1,
        "Debentures": 0,
        "debêntures": 0,
        "Debêntures ": 0,
        None: 0,
    }
    assert_column_mapping(spark, lambda x: listed_flag(x, ["Debêntures"]), expected)


def test_safe_divide_by_zero_preserves_sign(spark):
    expected = {2.0: math.inf, -2.0: -math.inf, 0.0: None, None: None}
    assert_column_mapping(
        spark, lambda x: safe_divide(x, F.lit(0.0)), expected, "double"
    )


def test_clip_preserves_null(spark):
    assert_column_mapping(
        spark, clip, {-math.inf: 0.0, 0.25: 0.25, 1.5: 1.0, None: None}, "double"
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([None], 0.0),
        ([1e9, -1e9, 0.25], 0.25),
        ([1e15, 5.0, -1e15], 5.0),
        ([1e15, 0.001, -1e15], 0.001),
        ([1234567890123.45, -1234567890122.31, -1.14], 0.0),
        ([0.001, 0.002, -0.003], 0.0),
        ([math.inf, 1.5], math.inf),
    ],
)
def test_exact_sum_cancels_offsetting_amounts_without_rounding_error(
    spark, amounts, total
):
    df = create_literal_df(spark, [(amount,) for amount in amounts], "x double")
    assert df.agg(exact_sum("x")).first()[0] == total


def test_shift_month_returns_null_for_invalid_months(spark):
    invalid = dict.fromkeys(
        ["202513", "202500", "20251", "2025011", "2025-1", "", None]
    )
    assert_column_mapping(
        spark, lambda x: shift_month(x, 1), {"202512": "202601"} | invalid
    )


def test_utc_day_and_week_start_ignore_session_time_zone(spark):
    date = datetime.date
    assert_column_mapping(
        spark, utc_day, {0: date(1970, 1, 1), -1: date(1969, 12, 31)}, "bigint"
    )
    week_starts = {
        date(2025, 1, 5): date(2024, 12, 30),
        date(2025, 1, 6): date(2025, 1, 6),
    }
    assert_column_mapping(spark, week_start, week_starts, "date")
