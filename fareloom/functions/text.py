"""Normalisation of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, upper

# Code points with the Unicode White_Space property. Spark's built-in trim only removes the ASCII space.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace from a column.

    Trimming a character set is slow, so it is skipped for values that start and end with visible ASCII characters.
    """
    quoted_name = f"`{column}`"
    has_visible_ends = " and ".join(
        f"{expr} >= '!' and {expr} <= '~'"
        for expr in (quoted_name, f"substring({quoted_name}, -1)")
    )
    return F.expr(
        f"if({has_visible_ends}, {quoted_name}, btrim({quoted_name}, '{WHITE_SPACE}'))"
    )


def lower_trimmed(column: str) -> Column:
    """Normalise a category or name by trimming and lowercasing it."""
    return lower(trim_whitespace(column))


def upper_trimmed(column: str) -> Column:
    """Normalise a code, such as a currency code, by trimming and uppercasing it."""
    return upper(trim_whitespace(column))
