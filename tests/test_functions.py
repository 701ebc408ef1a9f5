"""Tests for the SQL expression builders."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from effortbook.functions.dates import one_year_before, period_code, utc_day, utc_period
from effortbook.functions.numbers import ceil_div, rounded_ratio
from effortbook.functions.sql import literal
from effortbook.functions.text import column_name
from tests.odd_deliveries import parse_utc_timestamp


def evaluate(spark, expression: str, values: list) -> list:
    """Evaluate a SQL expression for each value, exposed as column `x`."""
    df = spark.createDataFrame(pa.table({"x": values})).selectExpr(
        f"{expression} AS result"
    )
    return df.toArrow()["result"].to_pylist()


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    seconds = [*range(-7218, 7219, 9), 10**12 + 18]
    expected = [
        float((Decimal(value) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in seconds
    ]
    assert evaluate(spark, rounded_ratio("x", "3600", 2), seconds) == expected
    assert evaluate(spark, rounded_ratio("1", "x", 2), [0, None]) == [None, None]


def test_ceil_div_rounds_up_positive_and_negative_values(spark):
    values = [*range(-7, 8), 2**60 + 1]
    assert evaluate(spark, ceil_div("x", "3"), values) == [
        -(-value // 3) for value in values
    ]


def test_days_and_periods_use_utc(spark):
    timestamps = [
        parse_utc_timestamp("2026-01-01"),
        parse_utc_timestamp("2025-12-31 23:59:59.999999"),
        parse_utc_timestamp("1969-12-31 23:00"),
    ]
    assert evaluate(spark, utc_day("x"), timestamps) == [ts.date() for ts in timestamps]
    assert evaluate(spark, utc_period("x"), timestamps) == [
        "2026-01",
        "2025-12",
        "1969-12",
    ]


def test_date_arithmetic_crosses_year_boundaries():
    assert period_code(date(2026, 1, 31), -2) == "2025-11"
    assert one_year_before(date(2028, 2, 29)) == date(2027, 2, 28)


def test_column_name_normalizes_headers(spark):
    headers = [" Budget (k€) ", "#", None, "a__B"]
    assert evaluate(spark, column_name("x"), headers) == [
        "budget_k",
        "col",
        "col",
        "a_b",
    ]


def test_literal_escapes_special_characters(spark):
    text = "it's \\' ${env:HOME} \n`\""
    assert evaluate(spark, literal(text), [0]) == [text]
