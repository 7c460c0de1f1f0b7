"""Date ranges and calendar keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def inclusive_dates(ts: Column, start=None, end=None) -> Column:
    """Date part of ``ts`` within ``[start, end]``; either bound may be omitted.

    Written on the raw timestamp (``start 00:00 <= ts < end+1 00:00``) so the
    filter reaches the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ts_lit(as_date(start)))
    if end is not None:
        cond = cond & (ts < ts_lit(as_date(end) + dt.timedelta(days=1)))
    return cond & ts.isNotNull()


def half_open(ts: Column, start, end) -> Column:
    """``start 00:00 <= ts < end 00:00``."""
    return (ts >= ts_lit(as_date(start))) & (ts < ts_lit(as_date(end)))


def iso_year_week(d: Column) -> Column:
    """ISO-8601 week-based year x 100 + ISO week (2024-12-30 gives 202501)."""
    # The ISO year is the calendar year of the Thursday of the same week.
    thursday = F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7))
    return (F.year(thursday) * 100 + F.weekofyear(d)).cast("bigint")


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")
