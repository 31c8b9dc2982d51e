"""Small column expressions. All stay JVM-side inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: str | Column) -> Column:
    """NaN becomes null, so that comparisons treat it as absent (Spark orders NaN above all)."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def zero_if_missing(c: str | Column) -> Column:
    """Null or NaN becomes 0, the feed's convention for unusable numbers."""
    x = col_of(c)
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``: rounds halves up the same way on every engine."""
    scale = float(10 ** digits)
    return F.floor(col_of(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null for a zero or missing divisor (no ANSI error)."""
    return F.try_divide(num, den)


def safe_pct(num: Column, den: Column) -> Column:
    """``num / den * 100``, null when ``den`` is 0 or null."""
    return F.try_divide(num, den) * F.lit(100.0)


def month_end(ts: str | Column) -> Column:
    """Last day of the calendar month of a timestamp, as a date."""
    return F.last_day(F.to_date(col_of(ts)))


def month_text(ts: str | Column) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(col_of(ts), "yyyy-MM")
