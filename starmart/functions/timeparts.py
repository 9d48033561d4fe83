"""Calendar parts of event times.

Event times are epoch milliseconds.  They become zone-less timestamps by
adding the milliseconds to 1970-01-01 00:00:00, so the session time zone
never shifts an hour or a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_timestamp(ms) -> Column:
    """Zone-less timestamp of an epoch-millisecond value."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(EPOCH_NTZ))


def utc_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def week_start(d) -> Column:
    """Monday of the week holding a date or timestamp."""
    return F.to_date(F.date_trunc("week", _col(d)))


def month_start(d) -> Column:
    return F.to_date(F.date_trunc("month", _col(d)))


def hour(ts) -> Column:
    return F.hour(_col(ts))


def iso_week(ts) -> Column:
    """ISO-8601 week number, 1-53 (2018-12-31 is week 1 of 2019)."""
    return F.weekofyear(_col(ts))


def weekday_sunday0(ts) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(ts)) - 1


def calendar_parts(ts_col: str = "start_time") -> list[Column]:
    """hour, day, week, month, year, weekday of a timestamp column."""
    ts = F.col(ts_col)
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        iso_week(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday_sunday0(ts).alias("weekday"),
    ]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
