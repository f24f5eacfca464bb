"""Tests for column expressions, checked against exact arithmetic in Python."""

from __future__ import annotations

import math
import random
import sys
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from fareloom.functions import numbers, text, times
from tests.support import make_df, rows_of


def evaluate(spark, schema, rows, expression):
    return [
        value for (value,) in rows_of(make_df(spark, schema, rows).select(expression))
    ]


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(-unscaled if value < 0 else unscaled).scaleb(-scale)


@pytest.mark.parametrize("scale", [0, 1, 2])
def test_ratio_rounds_exact_quotient(spark, scale):
    rng = random.Random(scale)
    pairs = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("0.57"), 2),
        (Decimal(1), -2),
        (Decimal(1), 4),
    ]
    pairs += [(Decimal("4999999999.99"), 10**12), (Decimal("999999999999.99"), 1)]
    pairs += [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.choice([1, 2, 3, 4, -8, 40, 997]))
        for _ in range(500)
    ]
    actual = evaluate(
        spark,
        "a decimal(28,2), b bigint",
        pairs,
        numbers.rounded_ratio(col("a"), col("b"), scale),
    )
    assert actual == [
        round_half_away_from_zero(Fraction(a) / b, scale) for a, b in pairs
    ]


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    ratio = numbers.rounded_ratio(col("a"), col("b"))
    assert (
        evaluate(spark, "a bigint, b bigint", [(1, 0), (1, None), (None, 1)], ratio)
        == [None] * 3
    )


def test_every_surge_value_round_trips_through_double(spark):
    surge = (col("id") / 100).cast("decimal(4,2)").cast("double")
    assert (
        spark.range(-9999, 10000)
        .filter(numbers.to_hundredths(surge) != col("id"))
        .isEmpty()
    )


def test_trim_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    )
    padded = [
        f"{left}a b{right}"
        for char in whitespace
        for left, right in [(char, ""), ("", char), (char, char)]
    ]
    unchanged = ["", "!", "~", "~~", "\u200bx", "x\x1c", "é ü", "x\U0001f695"]
    actual = evaluate(
        spark,
        "t string",
        [(value,) for value in [*padded, *unchanged, whitespace, None]],
        text.trim_whitespace("t"),
    )
    assert actual == [*["a b"] * len(padded), *unchanged, "", None]


def test_signup_strings_parse_to_utc_timestamp_or_null(spark):
    valid_cases = {
        "2025-03-04": datetime(2025, 3, 4),
        "\u00a02025-03-04 09:30:00.25\n": datetime(2025, 3, 4, 9, 30, 0, 250000),
        "2025-03-04t09:30:00z": datetime(2025, 3, 4, 9, 30),
        "2025-03-04T15:00:00+05:30": datetime(2025, 3, 4, 9, 30),
        "2025-03-04T23:45:00.000001-00:30": datetime(2025, 3, 5, 0, 15, 0, 1),
        "2025-01-01 00:00:00+14:00": datetime(2024, 12, 31, 10),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    # Synthetic, deliberately malformed inputs.
    invalid_cases = [
        None,
        "",
        "soon",
        "2025-3-4",
        "04/03/2025",
        "2025-02-29",
        "2025-03-04Z",
        "2025-03-04 09:30",
        "2025-03-04 24:00:00",
        "2025-03-04 09:30:60",
        "2025-03-04 09:30:00.",
        "2025-03-04 09:30:00.1234567",
        "2025-03-04T09:30:00+14:01",
        "2025-03-04T09:30:00+0530",
        "2025-03-04\nx",
        "0001-01-01T00:00:00+01:00",
    ]
    actual = evaluate(
        spark,
        "t string",
        [(value,) for value in [*valid_cases, *invalid_cases]],
        times.parse_timestamp("t"),
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_time_arithmetic_ignores_dst_transitions(spark):
    rng = random.Random(0)
    base_times = [
        datetime(2025, 3, 9),
        datetime(2025, 11, 2),
        datetime(1969, 12, 31, 22),
    ]
    start_times = [
        base_time + timedelta(minutes=30 * step)
        for base_time in base_times
        for step in range(8)
    ]
    pairs = [
        (start, start + timedelta(microseconds=rng.randint(-(10**10), 10**10)))
        for start in start_times
    ]
    start, end = col("a"), col("b")
    actual_df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", pairs).select(
        times.seconds_between(start, end),
        times.minutes_between(start, end),
        times.days_between(start, end),
        times.floor_hour(start),
        times.ceil_hour(start),
        times.from_micros(times.to_micros(end)),
    )
    assert rows_of(actual_df) == [
        (
            int((b - a) / timedelta(seconds=1)),
            int((b - a) / timedelta(minutes=1)),
            (b.date() - a.date()).days,
            a.replace(minute=0),
            a + timedelta(minutes=a.minute),
            b,
        )
        for a, b in pairs
    ]


def test_instants_are_in_utc(spark):
    inputs = [
        date(2025, 3, 9),
        datetime(2025, 3, 9, 4, 30, tzinfo=timezone(timedelta(hours=2))),
        None,
    ]
    actual_df = spark.range(1).select(*map(times.instant, inputs))
    assert rows_of(actual_df) == [
        (datetime(2025, 3, 9), datetime(2025, 3, 9, 2, 30), None)
    ]
