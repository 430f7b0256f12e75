"""Report jobs over the incremental warehouse's monthly report and current cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.functions.calendar import utc_month, utc_year
from civicstar.plans import cases, forecast, reports
from civicstar.jobs.models import CATEGORY_MONTH_REPORT_INCREMENTAL_SQL as _REPORT
from civicstar.jobs.models import CURRENT_CASES_SQL as _CURRENT
from civicstar.jobs.models import VERSION_ORDER_SQL as _ORDER
from civicstar.session import use_utc
from civicstar.sources import tables


def _report(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reports.incremental_report(tables.read_request_rows(spark, root),
                                      tables.read_seed_table(spark, root))


def category_catalog(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_catalog(_report(spark, root))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_breakdown(_report(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_categories(_report(spark, root))


def category_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_seasonality(_report(spark, root))


def yearly_subject_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_subject_volume(_report(spark, root))


def resolution_time_by_category(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reports.resolution_time_by_category(tables.read_request_rows(spark, root),
                                               tables.read_seed_table(spark, root))


def approx_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reports.approx_resolution_quantiles(tables.read_request_rows(spark, root),
                                               tables.read_seed_table(spark, root))


def open_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reports.open_backlog_by_month(tables.read_request_rows(spark, root))


def channel_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of current cases per subject by intake channel."""
    use_utc(spark)
    return reports.channel_mix_by_month(tables.read_request_rows(spark, root),
                                        tables.read_seed_table(spark, root))


def suggest_label_mappings(spark: SparkSession, root: str) -> DataFrame:
    return reports.suggest_label_mappings(tables.read_request_rows(spark, root),
                                          tables.read_seed_table(spark, root))


def stale_open_cases(spark: SparkSession, root: str) -> DataFrame:
    """Open cases that nobody has touched for 90 days, to chase or to close."""
    use_utc(spark)
    return reports.stale_open_cases(tables.read_request_rows(spark, root), tables.read_seed_table(spark, root))


def resolution_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Whether each year's requests were resolved as fast as nine in ten of the year before."""
    use_utc(spark)
    return reports.resolution_benchmarks(tables.read_request_rows(spark, root), tables.read_seed_table(spark, root))


def case_history(spark: SparkSession, root: str) -> DataFrame:
    """How each case changed from load to load."""
    return cases.case_history(tables.read_request_rows(spark, root))


def nearby_repeat_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that repeat one of the last 30 days within 100 metres, to handle them together."""
    return cases.nearby_repeats(tables.read_request_rows(spark, root), tables.read_seed_table(spark, root))


def volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next year's monthly requests per major category, and how well last year's would have been forecast."""
    use_utc(spark)
    rows = tables.read_request_rows(spark, root)
    return forecast.volume_forecast(reports.incremental_report(rows, tables.read_seed_table(spark, root)),
                                    rows.agg(F.max("load_date")).first()[0])


# Relative standard deviation of the distinct-count sketches (well inside 5%).
APPROX_RSD = 0.01


def approx_distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct locations per dataset year, the all-NULL tuple excluded."""
    rows = tables.read_request_rows(spark, root)
    located = rows.where(F.coalesce(*schemas.LOCATION).isNotNull())
    # Normalise -0.0 so equal coordinates hash alike.
    parts = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in schemas.LOCATION]
    return (located.groupBy("source_year")
            .agg(F.approx_count_distinct(F.struct(*parts), APPROX_RSD).cast("double")
                 .alias("approx_locations")))


def approx_distinct_cases_by_month(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.read_request_rows(spark, root)
    opened = rows.where(F.col("open_datetime").isNotNull() & F.col("case_id").isNotNull())
    return (opened.groupBy(utc_year(F.col("open_datetime")).alias("open_year"),
                           utc_month(F.col("open_datetime")).alias("open_month"))
            .agg(F.approx_count_distinct("case_id", APPROX_RSD).cast("double")
                 .alias("approx_cases")))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names).


CATEGORY_CATALOG_SQL = f"""
SELECT subject_name, count(DISTINCT type_name) AS type_count,
       CAST(sum(RecCount) AS BIGINT) AS requests
FROM ({_REPORT}) GROUP BY subject_name
"""

CATEGORY_BREAKDOWN_SQL = f"""
WITH r AS ({_REPORT}), t AS (SELECT sum(RecCount) AS a FROM r)
SELECT 'minor' AS level, subject_name, type_name, CAST(sum(RecCount) AS BIGINT) AS total,
       sum(RecCount) / any_value(t.a) AS share
FROM r, t GROUP BY subject_name, type_name
UNION ALL
SELECT 'major', subject_name, NULL, CAST(sum(RecCount) AS BIGINT),
       sum(RecCount) / any_value(t.a)
FROM r, t GROUP BY subject_name
"""

TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, subject_name ASC NULLS FIRST,
            reason_name ASC NULLS FIRST, type_name ASC NULLS FIRST) AS BIGINT) AS rank,
       subject_name, reason_name, type_name, total
FROM (SELECT subject_name, reason_name, type_name, CAST(sum(RecCount) AS BIGINT) AS total
      FROM ({_REPORT}) GROUP BY ALL)
ORDER BY rank LIMIT 10
"""

CATEGORY_SEASONALITY_SQL = f"""
WITH r AS (SELECT * FROM ({_REPORT}) WHERE OpenMonth IS NOT NULL),
     m AS (SELECT subject_name, OpenMonth, sum(RecCount) AS total FROM r GROUP BY ALL
           UNION ALL
           SELECT '(all)', OpenMonth, sum(RecCount) FROM r GROUP BY ALL)
SELECT subject_name, OpenMonth, CAST(total AS BIGINT) AS total,
       total / sum(total) OVER (PARTITION BY subject_name) AS share_of_year
FROM m
"""

YEARLY_SUBJECT_VOLUME_SQL = f"""
WITH y AS (SELECT OpenYear, subject_name, CAST(sum(RecCount) AS BIGINT) AS total
           FROM ({_REPORT}) WHERE OpenYear IS NOT NULL GROUP BY ALL)
SELECT a.OpenYear, a.subject_name, a.total, b.total AS prior_total, a.total - b.total AS change
FROM y a LEFT JOIN y b
  ON b.OpenYear = a.OpenYear - 1 AND b.subject_name IS NOT DISTINCT FROM a.subject_name
"""

_CLOSED = f"""
SELECT c.subject_name,
       CASE WHEN s.subject_name IS NOT NULL THEN s.std_type_name ELSE c.type_name END AS type_name,
       (epoch_us(c.closed_datetime) - epoch_us(c.open_datetime)) // 60000000 AS m,
       CAST(year(c.open_datetime AT TIME ZONE 'UTC') AS BIGINT) AS open_year
FROM ({_CURRENT}) c LEFT JOIN category_seed s
  ON c.subject_name = s.subject_name AND c.reason_name = s.reason_name
 AND c.type_name = s.type_name AND c.title = s.title
WHERE c.case_status = 0
"""

RESOLUTION_TIME_BY_CATEGORY_SQL = f"""
SELECT subject_name, type_name, count(*) AS closed_cases, avg(m / 60.0) AS mean_hours,
       max(m) AS max_minutes
FROM ({_CLOSED}) WHERE m >= 0 GROUP BY ALL
"""

RESOLUTION_BENCHMARKS_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY subject_name, type_name, open_year ORDER BY m) AS place,
                  count(*) OVER (PARTITION BY subject_name, type_name, open_year) AS n
           FROM ({_CLOSED}) WHERE m >= 0),
     b AS (SELECT * FROM c WHERE place = (9 * n + 9) // 10)
SELECT c.subject_name, c.type_name, c.open_year, b.m AS benchmark_minutes, count(*) AS closed_cases,
       count(*) FILTER (c.m <= b.m) AS within_benchmark,
       count(*) FILTER (c.m <= b.m) / count(*) AS within_share
FROM c JOIN b ON c.subject_name IS NOT DISTINCT FROM b.subject_name
             AND c.type_name IS NOT DISTINCT FROM b.type_name AND c.open_year = b.open_year + 1
GROUP BY ALL
"""

_STATE = "row(case_status, open_datetime, closed_datetime, subject_name, reason_name, type_name, title)"
CASE_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM request_rows WHERE case_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY case_id, load_date ORDER BY {_ORDER}) = 1),
     p AS (SELECT * FROM v QUALIFY {_STATE} IS DISTINCT FROM
                                   lag({_STATE}) OVER (PARTITION BY case_id ORDER BY load_date))
SELECT case_id, row_number() OVER w AS period, load_date AS valid_from, lead(load_date) OVER w AS valid_to,
       case_status, open_datetime, closed_datetime, subject_name, reason_name, type_name, title
FROM p WINDOW w AS (PARTITION BY case_id ORDER BY load_date)
"""

NEARBY_REPEAT_REQUESTS_SQL = f"""
WITH c AS (SELECT c.case_id, c.subject_name, coalesce(s.std_type_name, c.type_name) AS type_name,
                  epoch_us(c.open_datetime) AS t, c.coord_x AS x, c.coord_y AS y
           FROM ({_CURRENT}) c LEFT JOIN category_seed s
             ON c.subject_name = s.subject_name AND c.reason_name = s.reason_name
            AND c.type_name = s.type_name AND c.title = s.title
           WHERE isfinite(c.coord_x) AND isfinite(c.coord_y))
SELECT a.case_id, a.subject_name, a.type_name, count(*) AS earlier_reports,
       arg_max(b.case_id, (b.t, b.case_id)) AS previous_case_id
FROM c a JOIN c b ON a.subject_name = b.subject_name AND a.type_name = b.type_name
 AND (b.t < a.t OR (b.t = a.t AND b.case_id < a.case_id)) AND a.t - b.t <= 30 * 86400000000
 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 10000
GROUP BY ALL
"""

STALE_OPEN_CASES_SQL = f"""
WITH t AS (SELECT epoch_us(strptime(max(load_date), '%Y%m%d')) AS now FROM request_rows),
     c AS (SELECT *, epoch_us(coalesce(last_update_datetime, open_datetime)) AS active
           FROM ({_CURRENT}) WHERE case_status = 1)
SELECT c.subject_name, coalesce(s.std_type_name, c.type_name) AS type_name,
       (now - epoch_us(c.open_datetime)) // (365 * 86400000000) AS age_years,
       count(*) AS stale_cases, (max(now) - min(active)) // 86400000000 AS longest_idle_days
FROM c CROSS JOIN t LEFT JOIN category_seed s
  ON c.subject_name = s.subject_name AND c.reason_name = s.reason_name
 AND c.type_name = s.type_name AND c.title = s.title
WHERE now - active > 90 * 86400000000
GROUP BY 1, 2, 3
"""

OPEN_BACKLOG_BY_MONTH_SQL = f"""
WITH c AS (SELECT open_datetime AT TIME ZONE 'UTC' AS o, closed_datetime AT TIME ZONE 'UTC' AS cl
           FROM ({_CURRENT}) WHERE open_datetime IS NOT NULL),
     months AS (SELECT unnest(range(date_trunc('month', min(o)), date_trunc('month', max(o))
                                    + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m FROM c)
SELECT timezone('UTC', months.m) AS month_start,
       (SELECT count(*) FROM c WHERE c.o < months.m + INTERVAL 1 MONTH
          AND (c.cl IS NULL OR c.cl >= months.m + INTERVAL 1 MONTH)) AS open_cases,
       (SELECT count(*) FROM c WHERE date_trunc('month', c.o) = months.m) AS opened,
       (SELECT count(*) FROM c WHERE date_trunc('month', c.cl) = months.m) AS closed
FROM months
"""

CHANNEL_MIX_BY_MONTH_SQL = f"""
WITH c AS ({_CURRENT}),
     l AS (SELECT CAST(year(c.open_datetime AT TIME ZONE 'UTC') AS BIGINT) AS OpenYear,
                  CAST(month(c.open_datetime AT TIME ZONE 'UTC') AS BIGINT) AS OpenMonth,
                  c.subject_name,
                  CASE WHEN s.subject_name IS NULL THEN 'NEW'
                       ELSE coalesce(s.source, 'none') END AS channel
           FROM c LEFT JOIN category_seed s
             ON c.subject_name = s.subject_name AND c.reason_name = s.reason_name
            AND c.type_name = s.type_name AND c.title = s.title),
     g AS (SELECT OpenYear, OpenMonth, subject_name, channel, count(*) AS requests
           FROM l GROUP BY ALL)
SELECT OpenYear, OpenMonth, subject_name, channel, requests,
       requests / sum(requests) OVER (PARTITION BY OpenYear, OpenMonth, subject_name) AS share
FROM g
"""
