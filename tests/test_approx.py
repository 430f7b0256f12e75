"""Approximate answers stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.jobs import reports as report_jobs
from civicstar.plans import reports
from civicstar.sources import tables


def test_distinct_locations_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r.source_year: r.approx_locations
              for r in report_jobs.approx_distinct_locations(spark, folder).collect()}
    rows = tables.read_request_rows(spark, folder)
    located = rows.where(" OR ".join(f"{c} IS NOT NULL" for c in schemas.LOCATION))
    exact = {r.source_year: r.n for r in located.select("source_year", *schemas.LOCATION)
             .distinct().groupBy("source_year").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n


def test_distinct_cases_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {(r.open_year, r.open_month): r.approx_cases
              for r in report_jobs.approx_distinct_cases_by_month(spark, folder).collect()}
    rows = tables.read_request_rows(spark, folder)
    from civicstar.functions.calendar import utc_month, utc_year
    exact = (rows.where("open_datetime is not null and case_id is not null")
             .groupBy(utc_year(F.col("open_datetime")).alias("y"),
                      utc_month(F.col("open_datetime")).alias("m"))
             .agg(F.count_distinct("case_id").alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.y, r.m)] - r.n) <= 0.05 * r.n


def test_quantile_ranks_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = tables.read_request_rows(spark, folder)
    seed = tables.read_seed_table(spark, folder)
    got = {(r.subject_name, r.type_name): r
           for r in reports.approx_resolution_quantiles(rows, seed).collect()}
    values = {}
    for r in reports.closed_durations(rows, seed).collect():
        values.setdefault((r.subject_name, r.type_name), []).append(r.duration_minutes)
    assert got.keys() == values.keys()
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, math.floor(0.01 * n))
        assert got[key].n == n
        for q, value in ((0.5, got[key].p50_minutes), (0.9, got[key].p90_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert any(abs(rank - target) <= slack for rank in ranks), (key, q)
