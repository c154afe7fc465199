"""Date and time arithmetic on timezone-naive values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    locate,
    month,
    octet_length,
    replace,
    rint,
    when,
    year,
)

from stationlab.functions import ColumnLike, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_LEAP_CYCLE = 1461
MAX_SEASON_GAP = 182

YearRange = tuple[int, int]


def in_years(date: ColumnLike, years: YearRange | None) -> Column:
    """Check that a date is in an inclusive year range, or is non-null if no range is given.

    Date bounds are pushed down to the Parquet scan, whereas a filter on ``year(date)`` is not.
    """
    if years is None:
        return as_column(date).isNotNull()
    start_year, end_year = years
    return as_column(date).between(dt.date(start_year, 1, 1), dt.date(end_year, 12, 31))


def year_and_month(date: ColumnLike = "obs_date") -> list[Column]:
    """Return the ``year`` and ``month`` grouping columns."""
    return [year(date).alias("year"), month(date).alias("month")]


def parse_hhmmss(time: ColumnLike) -> Column:
    """Parse ``HH:MM:SS`` into the integer HHMMSS; malformed input gives null or a negative value.

    This runs for every reading, and takes a third of the time of a regular expression.
    """
    has_colons = (instr(time, ":") == 3) & (locate(":", time, 4) == 6)
    # With a "1" prefix, a sign fails the cast and a missing digit gives a negative result.
    hhmmss = concat(lit("1"), replace(time, lit(":"))).try_cast("int") - 1_000_000
    return when((octet_length(time) == 8) & has_colons, hhmmss)


def second_of_day(hhmmss: ColumnLike) -> Column:
    """Convert ``parse_hhmmss`` output to seconds since midnight; null outside 00:00:00-23:59:59."""
    hhmmss = as_column(hhmmss)
    hour = (hhmmss / 10_000).cast("int")
    minute = (hhmmss / 100).cast("int") % 100
    second = hhmmss % 100
    is_valid_time = (hhmmss >= 0) & (hour < 24) & (minute < 60) & (second < 60)
    return when(is_valid_time, hour * SECONDS_PER_HOUR + minute * 60 + second)


def build_timestamp_ntz(date: ColumnLike, seconds: ColumnLike) -> Column:
    """Build a ``timestamp_ntz`` from ``date`` and ``seconds`` since midnight."""
    return as_column(date).cast("timestamp_ntz") + as_column(seconds).cast(
        "interval second"
    )


def season_gap(days_apart: ColumnLike) -> Column:
    """Return the circular distance between two dates in the annual cycle, from 0 to 182 days.

    Assumes a 365.25-day year and uses half-even rounding to whole days.
    """
    day_offset = rint(F.abs(days_apart).cast("long") * 4 % DAYS_PER_LEAP_CYCLE / 4)
    return (182.5 - F.abs(day_offset - 182.5)).cast("int")


def time_of_day_gap(second: ColumnLike, other_second: ColumnLike) -> Column:
    """Return the shortest circular distance between two times of day, in fractional hours."""
    diff_seconds = F.abs(as_column(second) - as_column(other_second))
    half_day = SECONDS_PER_DAY // 2
    return (half_day - F.abs(diff_seconds - half_day)) / SECONDS_PER_HOUR
