"""Convert raw feed time values to dates, independently of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
# Limit dates to the full days within the nanosecond timestamp range, so BI and dataframe tools can load them.
FIRST_DAY = date(1677, 9, 22)
LAST_DAY = date(2262, 4, 10)


def epoch_millis_to_date(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date. Non-finite and out-of-range values become null."""
    first_day_ms, last_day_ms = (
        (day - date(1970, 1, 1)).days * MILLIS_PER_DAY for day in (FIRST_DAY, LAST_DAY)
    )
    in_range = (epoch_millis >= first_day_ms) & (
        epoch_millis < last_day_ms + MILLIS_PER_DAY
    )
    return F.when(
        in_range,
        F.date_from_unix_date(F.floor(epoch_millis / MILLIS_PER_DAY).try_cast("int")),
    )


def mid_year_date(year: Column) -> Column:
    """Return 15 June of ``year``, or null if it is not a four-digit year."""
    return F.make_date(F.when(year.between(1000, 9999), year), F.lit(6), F.lit(15))
