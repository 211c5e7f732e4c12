"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
Dates and times are zoneless (``timestamp_ntz``); no expression depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open-ended "never expires" date used by effective-dated tables.
MAX_DATE = dt.date(9999, 12, 31)

DateLike = dt.date | str | Column


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_literal(value: dt.date | dt.datetime | str) -> Column:
    """A zoneless timestamp literal (midnight for a date)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value) if len(str(value)) > 10 else f"{value} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def day_start(col: Column | str) -> Column:
    """Midnight of the same day, kept as ``timestamp_ntz`` (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date").cast("timestamp_ntz")


def day_of(col: Column | str) -> Column:
    """The calendar day of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def days_before(day: DateLike | None, days: int) -> Column:
    """Midnight of ``day`` minus ``days`` days; ``None`` means the current date."""
    base = F.current_date() if day is None else (
        day if isinstance(day, Column) else F.lit(_as_date(day))
    )
    return F.date_sub(base, days).cast("timestamp_ntz")


def on_or_after_day(col: Column | str, day: DateLike) -> Column:
    """``cast(col as date) >= day``, written as a timestamp range so it reaches the Parquet scan.

    For a zoneless timestamp the two are equivalent: the day part is on or after ``day`` exactly
    when the timestamp is at or after midnight of ``day``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(day, Column):
        return c >= day.cast("date").cast("timestamp_ntz")
    return c >= ts_literal(_as_date(day))


def on_day(col: Column | str, day: dt.date | str) -> Column:
    """``cast(col as date) = day`` as a range predicate (null is never on a day)."""
    c = F.col(col) if isinstance(col, str) else col
    d = _as_date(day)
    lower = c >= ts_literal(d)
    if d == dt.date.max:
        return lower
    return lower & (c < ts_literal(d + dt.timedelta(days=1)))


def text_of(col: Column | str) -> Column:
    """The value as text (``CAST(x AS VARCHAR)``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def bounded_text(col: Column | str, length: int) -> Column:
    """Text silently cut to ``length`` characters, as a cast to ``varchar(length)`` stores it."""
    return F.substring(text_of(col), 1, length)


def first_non_null(*cols: Column | str) -> Column:
    """``COALESCE`` / two-argument ``ISNULL``."""
    return F.coalesce(*[F.col(c) if isinstance(c, str) else c for c in cols])


def null_safe_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """Conjunction of ``l <=> r`` over paired columns (null equals null)."""
    cond = None
    for a, b in zip(left, right, strict=True):
        term = a.eqNullSafe(b)
        cond = term if cond is None else cond & term
    return F.lit(True) if cond is None else cond


def order_desc(col: Column | str, nulls_first: bool = True) -> Column:
    """Descending order; nulls first by default, as row-store databases sort them."""
    c = F.col(col) if isinstance(col, str) else col
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def order_asc(col: Column | str, nulls_first: bool = False) -> Column:
    """Ascending order; nulls last by default, as row-store databases sort them."""
    c = F.col(col) if isinstance(col, str) else col
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
