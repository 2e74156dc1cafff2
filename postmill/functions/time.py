"""Calendar arithmetic on Unix seconds, independent of the session time zone.

``from_unixtime`` and ``to_date(timestamp_seconds(...))`` follow the session
zone; these helpers use day numbers instead, so a UTC day is the same on every
cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_col: Column | str) -> Column:
    """UTC calendar date of Unix seconds (1646611199 -> 2022-03-06)."""
    days = F.floor(_col(epoch_col) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_start(date_col: Column | str) -> Column:
    """Sunday on or before a date: weeks run Sunday 00:00 to Saturday 23:59:59 UTC."""
    d = _col(date_col)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_start_of_epoch(epoch_col: Column | str) -> Column:
    return week_start(utc_date(epoch_col))


def epoch_of_date(date_col: Column | str) -> Column:
    """Unix seconds of midnight UTC starting a date."""
    return F.unix_date(_col(date_col)).cast("long") * F.lit(SECONDS_PER_DAY)


def iso_to_epoch(iso_col: Column | str) -> Column:
    """Unix seconds of an ISO-8601 time with offset ('2022-03-06T00:00:00+00:00')."""
    return F.unix_seconds(F.to_timestamp(_col(iso_col)))


def epoch_to_day_string(epoch_col: Column | str) -> Column:
    """UTC day of Unix seconds as 'yyyy-MM-dd'."""
    return F.date_format(utc_date(epoch_col), "yyyy-MM-dd")


def parse_day(day_col: Column | str) -> Column:
    """Date of a 'yyyy-MM-dd' string; null if it is none."""
    return F.try_to_date(_col(day_col), "yyyy-MM-dd")
