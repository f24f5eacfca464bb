"""Ratios, means and percentages with exact rounding.

Double division misrounds values such as 1.005, and high-precision decimal division rounds twice. These functions use
integer division, so monetary results are identical to the cent regardless of partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, rint, when

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
PAYMENT_AMOUNT_TYPE = "decimal(38,9)"


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", numerator, lit(denominator))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide two integers or decimals, rounding half away from zero. Return null if the denominator is 0.

    Truncating to one digit beyond the scale gives the same rounded result as the exact quotient.
    """
    digits = scale + 1
    truncated = integer_divide(
        numerator * lit(10**digits).cast("bigint"), when(denominator != 0, denominator)
    )
    return (truncated * lit(Decimal(1).scaleb(-digits))).cast(f"decimal(18,{scale})")


def rounded_mean(value: Column | str, scale: int = 2) -> Column:
    """Aggregate non-null integers or decimals to their rounded mean, or null if there are none."""
    return rounded_ratio(F.sum(value), count(value), scale)


def percentage(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole rounded to two decimal places, or null if `whole` is 0."""
    return rounded_ratio(part * 100, whole)


def sum_money(value: Column | str) -> Column:
    """Aggregate non-null amounts to their sum, or null if there are none."""
    return F.sum(value).cast(MONEY_TOTAL_TYPE)


def to_hundredths(value: Column) -> Column:
    """Convert a value with two decimal places and up to 15 digits to integer hundredths. Also works on doubles."""
    return rint(value.cast("double") * 100).cast("bigint")


def round_double(value: Column, decimals: int) -> Column:
    """Round a double for display or grouping. Spark's built-in `round` is many times slower on doubles."""
    return rint(value * 10**decimals) / 10**decimals


def is_true(condition: Column) -> Column:
    """Return the condition as a non-null boolean, treating null as false."""
    return coalesce(condition, lit(False))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
