"""Date expressions used by the monthly and calendar reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a date (not a timestamp)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def whole_months_between(start_month: Column, end_month: Column) -> Column:
    """Calendar months from one month start to another, as an int."""
    return (
        (F.year(end_month) - F.year(start_month)) * 12 + F.month(end_month) - F.month(start_month)
    ).cast("int")


def iso_day_of_week(col: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    return ((F.dayofweek(c) + 5) % 7 + 1).cast("int")


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.lit(text).cast("date")
