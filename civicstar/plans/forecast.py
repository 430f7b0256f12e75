"""Forecast monthly request volumes, and show how good the same method was for the past year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.functions.calendar import date_to_instant

# Years of history that shape the seasons.
YEARS = 5


def volume_forecast(report: DataFrame, last_load: str | None) -> DataFrame:
    """Expected requests per major category for the last twelve whole months and the next twelve.

    ``report`` is the monthly category report and ``last_load`` the newest load date (yyyymmdd).
    A category's volume of the last twelve known months is spread over the year like its last
    five years, and grows as all requests together grew in the last year. The held-out
    forecasts know only the months before the held-out ones. Months are numbered from year 0.
    """
    last = int(last_load[:4]) * 12 + int(last_load[4:6]) - 2 if last_load else 0
    month, volume, origin = F.col("month"), F.col("volume"), F.col("origin")
    volumes = report.select("subject_name", (F.col("OpenYear") * 12 + F.col("OpenMonth") - 1).alias("month"),
                            F.col("RecCount").alias("volume")).dropna(subset=["month"])
    years_ago = F.floor((origin - month) / 12) + 1

    def total(rows):
        return F.coalesce(F.sum(F.when(rows, volume)), F.lit(0))

    ahead = range(1, 13)
    # One row for each category and each of the two moments from which forecasts look ahead.
    known = volumes.select("*", F.explode(F.array(F.lit(last - 12), F.lit(last))).alias("origin")).groupBy(
        "subject_name", "origin").agg(
        F.array(*[total(years_ago.between(1, YEARS) & ((month - origin - h) % 12 == 0)) for h in ahead]).alias("season"),
        F.array(*[total(month == origin + h) for h in ahead]).alias("actual"),
        total(years_ago == 1).alias("year"), total(years_ago == 2).alias("year_before"),
        total(month <= last - 12).alias("before"), F.min("month").alias("first"))
    # Growth needs two whole years.
    growth = known.groupBy("origin").agg(F.when(F.min("first") <= origin - 23, F.try_divide(
        F.sum("year"), F.sum("year_before"))).alias("growth"))
    months = known.where("before > 0").join(growth, "origin").select("*", F.posexplode("season").alias("place", "share"))
    seasons = F.aggregate("season", F.lit(0).cast("bigint"), lambda a, b: a + b)
    target, held_out = origin + F.col("place") + 1, origin < last
    return months.select(
        "subject_name", date_to_instant(F.make_date(F.floor(target / 12).cast("int"), (target % 12 + 1).cast("int"), F.lit(1))
                                        ).alias("month_start"),
        held_out.alias("held_out"), F.when(held_out, F.get("actual", "place")).cast("bigint").alias("actual"),
        F.coalesce(F.col("year") * F.try_divide("share", seasons) * F.coalesce("growth", F.lit(1.0)), F.lit(0.0)
                   ).cast("double").alias("forecast"))
