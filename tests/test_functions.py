"""Tests for rounding, formatting, text and date functions against exact Python arithmetic."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tickerloom.functions import dates, formats, numbers, text


@pytest.fixture
def evaluate(spark):
    def run(function, schema, inputs):
        rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
        df = spark.createDataFrame(rows, schema)
        return df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()

    return run


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            numbers.finite,
            "double",
            {1.5: 1.5, math.nan: None, -math.inf: None, None: None},
        ),
        (
            numbers.to_whole,
            "double",
            {-1.9: -1, 2.0**63: None, -(2.0**63): -(2**63), 1e30: None},
        ),
        (numbers.to_money, "double", {1.005: Decimal("1.01"), 1e13: None}),
        (formats.price_text, "double", {2.5: "2", 1234567.5: "1,234,568", -0.4: "0"}),
        (formats.volume_text, "double", {1234567.8: "1,234,567", -0.9: "0", None: "0"}),
        (
            formats.money_text,
            "decimal(38,2)",
            {Decimal("1234567.89"): "1.234.568", Decimal("-0.50"): "0", None: "0"},
        ),
        (
            formats.signed_money_text,
            "decimal(38,2)",
            {
                Decimal("0.50"): "0",
                Decimal("1.50"): "+2",
                Decimal("-2500.50"): "-2.500",
            },
        ),
        (text.strip, "string", {"\xa0\u3000a b\x85\n": "a b", "\x1fa": "\x1fa"}),
        (text.first_word, "string", {"\tDEP1\xa0x": "DEP1", " ": "", "a,b c": "a,b"}),
        (
            dates.strict_date,
            "string",
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-02-29\n": None},
        ),
        (
            dates.epoch_date,
            "string",
            {"1717718400": date(2024, 6, 7), "17177184": None, "x": None},
        ),
        (
            dates.local_time_text,
            "timestamp",
            {
                datetime(2023, 12, 31, 17, tzinfo=UTC): "01/01/2024 00:00",
                datetime(
                    2023, 12, 31, 16, 59, 59, 999999, tzinfo=UTC
                ): "31/12/2023 23:59",
            },
        ),
        (
            dates.local_midnight,
            "date",
            {date(2024, 1, 1): datetime(2023, 12, 31, 17, tzinfo=UTC)},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_known_values(evaluate, function, kind, cases):
    assert evaluate(function, f"value {kind}", list(cases)) == list(cases.values())


def test_unit_price_rounds_half_up_exactly_once(evaluate):
    rng = random.Random(1)
    cases = [(rng.randint(-9999, 9999), rng.randint(1, 12)) for _ in range(500)]
    just_under_half = (149_999_999, 100_000_000)
    bigint_overflow = (10**24 + 5 * 10**11, 10**12)
    cases += [just_under_half, bigint_overflow]

    def divide_half_up(cents, quantity):
        magnitude = math.floor(Fraction(abs(cents), quantity) + Fraction(1, 2))
        return Decimal(magnitude if cents > 0 else -magnitude) / 100

    inputs = [(Decimal(cents) / 100, quantity) for cents, quantity in cases]
    actual = evaluate(
        numbers.unit_price, "spent decimal(36,2), quantity bigint", inputs
    )
    assert actual == [divide_half_up(*case) for case in cases]


def test_percent_text_rounds_exact_ratio_half_even(evaluate):
    cases = [
        (part, total) for part in range(-40, 41) for total in (3, 800, 20_000, 160_000)
    ]
    inputs = [
        (Decimal(part), Decimal(total)) for part, total in [*cases, (5, 0), (5, -1)]
    ]
    expected = [
        f"{Decimal(round(Fraction(p * 10_000, t))) / 100:.2f}%" for p, t in cases
    ]
    actual = evaluate(
        formats.percent_text, "part decimal(38,2), whole decimal(38,2)", inputs
    )
    assert actual == [*expected, "0.00%", "0.00%"]
