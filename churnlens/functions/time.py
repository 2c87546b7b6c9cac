"""UTC calendar arithmetic on timestamps, independent of the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these
helpers work on microseconds since the epoch, so a UTC day, month or
midnight is the same whatever the session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.text import _col

DAY_MICROS = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(DAY_MICROS)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(date: str | Column) -> Column:
    """The instant a UTC calendar date begins."""
    return F.timestamp_micros(F.unix_date(_col(date)).cast("bigint") * F.lit(DAY_MICROS))


def utc_day_start(ts: str | Column) -> Column:
    """The instant the UTC day of a timestamp begins."""
    return utc_midnight(utc_date(ts))
