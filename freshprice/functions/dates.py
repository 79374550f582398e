"""Date and time expressions.

All parsing is strict and null-safe: a value that is not a real calendar date
in the expected layout becomes null instead of raising under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshprice.config import DEFAULT_AS_OF, UTC


def as_timestamp(as_of) -> dt.datetime:
    """Normalise an ``as_of`` argument (datetime, date or ISO text) to an aware UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    elif isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=UTC)
    return as_of.astimezone(UTC)


def as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def ts_lit(as_of) -> Column:
    return F.lit(as_timestamp(as_of))


def date_lit(day) -> Column:
    return F.lit(as_date(day))


def today_of(as_of) -> dt.date:
    return as_timestamp(as_of).date()


def parse_compact_date(col) -> Column:
    """``yyyyMMdd`` text to a date; null unless exactly eight digits forming a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(col) -> Column:
    """``yyyy-MM-dd`` text to a date; null unless it is exactly that layout and a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def hours_to_day_end(start: Column, day: Column) -> Column:
    """Whole hours, truncated toward zero, from ``start`` to the midnight that ends ``day``."""
    return F.timestamp_diff("HOUR", start, F.date_add(day, 1).cast("timestamp"))


def rounded_hours_to_day_close(start: Column, day: Column) -> Column:
    """Hours from ``start`` to 23:59:59.999 on ``day``, rounded half up, never below 0.

    Works on elapsed milliseconds, so it stays exact across clock changes.
    """
    close_ms = F.unix_millis(F.date_add(day, 1).cast("timestamp")) - F.lit(1)
    elapsed = close_ms - F.unix_millis(start)
    hours = F.floor((elapsed.cast("decimal(20,0)") / F.lit(3600000) + F.lit(0.5).cast("decimal(2,1)")))
    return F.greatest(F.lit(0).cast("long"), hours.cast("long"))
