"""Calendar parts of UTC instants, independent of the session time zone.

Spark's ``year``/``month``/``date_format`` on a timestamp use the session zone.
These helpers go through the epoch day number instead, so a job gives the same
answer in a Chicago session as in a UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def floor_div(n: Column, d: int) -> Column:
    """Exact floor division of a 64-bit integer by a positive constant."""
    n = n.cast("bigint")
    return ((n - F.pmod(n, F.lit(d))) / F.lit(d)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (NULL stays NULL)."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts)).cast("bigint")


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts)).cast("bigint")


def utc_month_start(ts: Column) -> Column:
    """Instant at which the UTC month of ``ts`` begins."""
    first = F.unix_date(F.trunc(utc_date(ts), "month")).cast("bigint")
    return F.timestamp_micros(first * F.lit(MICROS_PER_DAY))


def date_to_instant(day: Column) -> Column:
    """Midnight UTC of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def yyyymmdd(ts: Column) -> Column:
    """``yyyyMMdd`` of the UTC date of an instant."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to an instant, keeping millisecond precision."""
    return F.timestamp_millis(ms.cast("bigint"))


def mark_time(mark_ms: Column) -> Column:
    """An edit mark (epoch ms, any numeric type) as an instant floored to the second."""
    seconds = F.floor(mark_ms.cast("decimal(38,9)") / F.lit(1000)).cast("bigint")
    return F.timestamp_seconds(seconds)


def mark_text(mark_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of :func:`mark_time` in UTC."""
    seconds = F.floor(mark_ms.cast("decimal(38,9)") / F.lit(1000)).cast("bigint")
    day = F.date_from_unix_date(floor_div(seconds, 86400).cast("int"))
    second_of_day = F.pmod(seconds, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d", F.date_format(day, "yyyy-MM-dd"),
        (second_of_day / 3600).cast("int"), ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"))


def epoch_seconds_to_yyyymmdd(seconds: Column) -> Column:
    """``yyyyMMdd`` of the UTC date of epoch seconds (any numeric type)."""
    day = F.floor(seconds.cast("decimal(38,9)") / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyyMMdd")
