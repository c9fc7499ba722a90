"""Strict number parsing and ratios with deterministic rounding."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's cast also accepts Java literals such as '48000d' and '0x1p3', which are not valid pay amounts.
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\s*+\z"
)


def numeric_text_or_null(text: Column) -> Column:
    """Return ``text`` if it is a number in decimal or scientific notation, otherwise null."""
    return F.when(text.rlike(NUMBER_PATTERN), text)


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(F.abs(number) <= sys.float_info.max, number)


def mean(amount: Column | str) -> Column:
    """Aggregate to the mean as a double. Decimals are summed exactly, so row order cannot affect the result."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def percent(
    numerator: Column | str,
    denominator: Column | str,
    digits: int | None = None,
    half_up: bool = False,
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero.

    If ``digits`` is set, round half to even, or half away from zero with ``half_up``. The
    numerator is scaled before a single division so that exact ties stay exact in floating point.
    """
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    if digits is None:
        return F.try_divide(numerator * 100.0, denominator)
    scaled = F.try_divide(numerator * (100.0 * 10**digits), denominator)
    return (F.round(scaled) if half_up else F.rint(scaled)) / 10**digits


def round_amount(amount: Column | str, half_up: bool = False) -> Column:
    """Round to a whole number as a double. Ties round to even, or away from zero with ``half_up``."""
    return (F.round(amount) if half_up else F.bround(amount)).cast("double")


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.select(F.count("*")).scalar()
