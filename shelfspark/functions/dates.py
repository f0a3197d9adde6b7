"""Run instants and UTC calendar arithmetic.

Every "now" of a report is an ``as_of`` argument; ``None`` means the current
time.  Derived dates are computed once on the driver and enter the plan as
literals, so Catalyst folds them and pushes the resulting timestamp bounds
down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def resolve_as_of(as_of=None) -> dt.datetime:
    """A timezone-aware UTC instant; ``None`` is the current time.

    Accepts a datetime (naive means UTC), a date (midnight UTC) or an ISO
    string such as ``'2026-01-14 12:00:00'``.
    """
    if as_of is None:
        return dt.datetime.now(UTC)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=UTC) if as_of.tzinfo is None else as_of.astimezone(UTC)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)
    raise TypeError(f"unsupported instant: {as_of!r}")


def resolve_date(value) -> dt.date:
    """A UTC calendar date from a date, datetime or ISO string."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    return resolve_as_of(value).date()


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def week_anchored_cutoff(as_of: dt.datetime, days_back: int = 10) -> dt.date:
    """The Sunday on or before as_of's date, minus ``days_back`` days.

    Day of week counts Sunday as 0, so the result is always a Thursday 10 to
    16 days back with the default.
    """
    day = as_of.date()
    sunday_based_dow = (day.weekday() + 1) % 7
    return day - dt.timedelta(days=sunday_based_dow + days_back)


def on_or_after_day(ts: Column, day: dt.date) -> Column:
    """UTC date of ``ts`` is on or after ``day`` (as a pushable timestamp bound)."""
    return ts >= F.lit(day_start(day))


def after_day(ts: Column, day: dt.date) -> Column:
    """UTC date of ``ts`` is strictly after ``day``."""
    return ts >= F.lit(day_start(day + dt.timedelta(days=1)))


def on_day(ts: Column, day: dt.date) -> Column:
    """UTC date of ``ts`` equals ``day``."""
    return (ts >= F.lit(day_start(day))) & (ts < F.lit(day_start(day + dt.timedelta(days=1))))


def in_days(ts: Column, first: dt.date, last: dt.date) -> Column:
    """UTC date of ``ts`` lies in ``[first, last]``."""
    return (ts >= F.lit(day_start(first))) & (ts < F.lit(day_start(last + dt.timedelta(days=1))))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS+00``: a UTC timestamp in whole seconds."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def long_date(ts: Column) -> Column:
    """``Mon DD, YYYY`` with an English month abbreviation, as 'Feb 13, 2026'."""
    return F.date_format(ts, "MMM dd, yyyy")
