"""Event times in whole seconds since 1970, and the days they fall on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400

#: Days start at 00:00 in UTC+8, where the stations are.
ZONE_SECONDS = 8 * 3600


def year_start(year: int) -> int:
    return (dt.datetime(year, 1, 1) - dt.datetime(1970, 1, 1)).days * DAY


def within_years(seconds: Column, first: int, last: int) -> Column:
    """Whether a time lies in the years ``first`` to ``last``, in UTC."""
    return seconds.between(year_start(first), year_start(last + 1) - 1)


def day_number(seconds: Column) -> Column:
    """Days from 1970-01-01 to the local day of a time."""
    return F.floor((seconds + ZONE_SECONDS) / DAY).cast("int")


def local_day(seconds: Column) -> Column:
    return F.date_from_unix_date(day_number(seconds))
