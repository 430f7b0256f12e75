"""Volume forecasts: a hand-worked case, and their error on past months that they don't know."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicstar.jobs import reports
from civicstar.plans.forecast import volume_forecast

REPORT = "subject_name string, OpenYear bigint, OpenMonth bigint, RecCount bigint"


def test_seasons_and_growth(spark):
    # Twice as many requests each year, all of them in March and July.
    rows = [(name, year, month, size * share * 2 ** (year - 2018)) for name, size in (("Roads", 10), (None, 4))
            for year in range(2018, 2023) for month, share in ((3, 1), (7, 3))]
    rows += [("Parks", 2022, 5, 9), ("Roads", None, None, 5)]
    found = volume_forecast(spark.createDataFrame(rows, REPORT), "20230115").collect()
    # Parks has no volume before the held-out year.
    assert len(found) == 48 and {r.subject_name for r in found} == {"Roads", None}
    by_month = {(r.subject_name, r.month_start.replace(tzinfo=None)): r for r in found}
    past = by_month["Roads", dt.datetime(2022, 7, 1)]
    assert past.held_out and past.actual == 480 and past.forecast == pytest.approx(480)
    ahead = by_month["Roads", dt.datetime(2023, 3, 1)]
    grown = (56 * 16 + 9) / (56 * 8)
    assert not ahead.held_out and ahead.actual is None and ahead.forecast == pytest.approx(160 * grown)
    assert by_month[None, dt.datetime(2022, 1, 1)].forecast == 0
    assert volume_forecast(spark.createDataFrame([], REPORT), None).collect() == []


def test_better_than_repeating_last_year(spark, data_dir):
    found = reports.volume_forecast(spark, f"{data_dir}/sf0.01").where("held_out")
    before = reports.reports.incremental_report(
        reports.tables.read_request_rows(spark, f"{data_dir}/sf0.01"), reports.tables.read_seed_table(spark, f"{data_dir}/sf0.01")
    ).groupBy("subject_name", F.make_date(F.col("OpenYear").cast("int") + 1, F.col("OpenMonth").cast("int"), F.lit(1)).alias("day")
              ).agg(F.sum("RecCount").alias("last_year"))
    joined = found.withColumn("day", F.to_date("month_start")).join(before, ["subject_name", "day"], "left").fillna(0, ["last_year"])
    ours, theirs = joined.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("last_year") - F.col("actual")))).first()
    assert ours <= 0.95 * theirs
