"""Timestamp arithmetic with microsecond precision, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing ``ts``, counting periods of ``duration`` from the Unix epoch."""
    epoch_micros = F.unix_micros(ts)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_indices_between(
    start: Column | str, end: Column | str, duration: timedelta
) -> Column:
    """Return the indices of all periods from ``start`` to ``end``, inclusive."""
    return F.sequence(period_index(start, duration), period_index(end, duration))


def epoch_day(ts: Column | str) -> Column:
    """Return the UTC date as the number of days since the Unix epoch."""
    return period_index(ts, timedelta(days=1)).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(ts))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(day: date) -> Column:
    return F.timestamp_micros(F.lit(to_micros(day - date(1970, 1, 1))))
