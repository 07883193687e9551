"""Calendar expressions shared by the fact, the date dimension and the metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(c: Column | str) -> Column:
    """1 = Sunday through 7 = Saturday."""
    return F.dayofweek(_c(c))


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.to_date(F.date_trunc("week", _c(c)))


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the date's day, week (Monday), month, quarter or year."""
    if grain == "day":
        return F.to_date(_c(c))
    return F.to_date(F.date_trunc(grain, _c(c)))


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours elapsed from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", _c(start), _c(end))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start to end (negative if start is later)."""
    return F.datediff(_c(end), _c(start))


def midnight_utc(c: Column | str) -> Column:
    """A date as the timestamp of its 00:00 (session time zone, UTC)."""
    return _c(c).cast("timestamp")
