"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_element(c: str | Column) -> Column:
    """First item of a list; null for a null or empty list or a null first item."""
    return F.get(col(c), 0)


def outcome_flag(c: str | Column) -> Column:
    """Three-state outcome as stored: 1 for true, 0 for false, null when unknown."""
    return col(c).cast("int")


def date_prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` characters of a timestamp text (4 year, 7 month, 10 day).

    Dates stay text: no parsing or time-zone conversion, and null stays null.
    """
    return F.substring(col(c), 1, n)


def count_successes(c: str | Column = "success") -> Column:
    return F.count_if(col(c) == 1)


def pct_half_up(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator, rounded half away from zero to 2 places.

    Computed on integers, so the rounding is exact for every count (a double
    division followed by ``round`` can land just below a tie). Null when the
    denominator is null or zero.
    """
    num = col(numerator).cast("long")
    den = col(denominator).cast("long")
    scaled = F.abs(num) * 20000 + den
    # Integer floor division: (a - a % b) / b is exact for non-negative a, b.
    magnitude = ((scaled - scaled % (den * 2)) / (den * 2)).cast("long")
    return F.when(den > 0, F.signum(num) * magnitude / F.lit(100.0))


def round2(c: str | Column) -> Column:
    """Round a double to 2 places, ties away from zero."""
    return F.round(col(c), 2)


def utc_day(c: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / MICROS_PER_DAY).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed hours between two timestamps, as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_HOUR))
