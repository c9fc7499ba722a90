"""Column expressions for parsing, annualising and formatting pay."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def periods_per_year(text: Column, period_factors: Mapping[str, int]) -> Column:
    """Return the factor for the first key of ``period_factors`` found in ``text``, or 1 for no match or null."""
    return F.coalesce(
        *[
            F.when(text.contains(keyword), factor)
            for keyword, factor in period_factors.items()
        ],
        F.lit(1)
    )


def normalize_salary_text(salary_text: Column | str) -> Column:
    """Lowercase salary text and remove thousands separators, euro signs and 'eur'."""
    return F.replace(F.translate(F.lower(salary_text), ",€", ""), F.lit("eur"))


def extract_amounts(salary_text: Column | str) -> Column:
    """Parse each sequence of digits and dots as a double. Invalid matches, such as the dots in 'p.a.', become null."""
    return F.regexp_extract_all(salary_text, F.lit("[0-9.]+"), 0).try_cast(
        "array<double>"
    )


def midpoint(low: Column | str, high: Column | str) -> Column:
    """Return the mean of the non-null bounds."""
    low, high = (
        F.col(bound) if isinstance(bound, str) else bound for bound in (low, high)
    )
    return F.coalesce(low / 2 + high / 2, low, high)


def format_dollars(amount: Column | str) -> Column:
    """Format an amount like '$41,600', rounding half to even. Null stays null."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))
