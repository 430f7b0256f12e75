"""Resolution durations with exact, engine-independent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def int_div(numerator: Column, denominator: int) -> Column:
    """Integer division truncating toward zero, on 64-bit integers.

    ``n - n % d`` is an exact multiple of ``d`` with the sign of ``n`` (Spark's ``%``
    keeps the dividend's sign), so the quotient is exact.
    """
    n = numerator.cast("bigint")
    return ((n - n % F.lit(denominator)) / F.lit(denominator)).cast("bigint")


def duration_minutes(opened: Column, closed: Column) -> Column:
    """Whole minutes from ``opened`` to ``closed``, truncated toward zero.

    Computed on epoch microseconds, so daylight-saving shifts never count;
    NULL when either time is NULL.
    """
    return int_div(F.unix_micros(closed) - F.unix_micros(opened), MICROS_PER_MINUTE)


def rounded_ratio(minutes: Column, divisor: int) -> Column:
    """``minutes / divisor`` to two decimals, halves away from zero, never -0.0.

    Works on integers: hundredths = (|m| * 200 + d) div (2 * d); the sign is
    restored on the integer before the final division by 100.
    """
    magnitude = int_div(F.abs(minutes) * F.lit(200) + F.lit(divisor), 2 * divisor)
    return (magnitude * F.signum(minutes).cast("bigint")).cast("double") / F.lit(100.0)
