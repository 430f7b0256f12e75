"""Audit jobs: load reconciliation, repeats, late edits, year moves, replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators import categories as cats
from civicstar.plans import audits, loads
from civicstar.plans.parallel import in_parallel
from civicstar.jobs.models import CURRENT_CASES_SQL as _CURRENT
from civicstar.jobs.models import VERSION_ORDER_SQL as _ORDER
from civicstar.session import new_run_dir, use_utc
from civicstar.sources import tables
from civicstar.sources.warehouse import Warehouse

# The newest landed load, used as the delta by ``touched_partitions``.
DELTA_LOAD_DATE = "20231201"
# Loads up to this date form the snapshot in ``snapshot_delta_equivalence``.
SNAPSHOT_LAST_LOAD = "20230901"


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audits.load_reconciliation(tables.read_request_rows(spark, root),
                                      tables.read_load_ledger(spark, root))


def duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_row_audit(tables.read_request_rows(spark, root))


def late_updates(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return audits.late_updates(tables.read_request_rows(spark, root))


def case_year_moves(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return audits.case_year_moves(tables.read_request_rows(spark, root))


def touched_partitions(spark: SparkSession, root: str,
                       delta_load: str = DELTA_LOAD_DATE) -> DataFrame:
    use_utc(spark)
    return audits.touched_partitions(tables.read_request_rows(spark, root), delta_load)


def replay_load_history(spark: SparkSession, root: str) -> DataFrame:
    return audits.replay_load_history(tables.read_request_rows(spark, root),
                                      tables.read_seed_table(spark, root))


def report_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Counts agree and every fact key resolves in the stored incremental warehouse."""
    use_utc(spark)
    rows, seed = tables.read_request_rows(spark, root), tables.read_seed_table(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "consistency"))
    star_tables = loads.build_incremental(wh, rows, cats.validate_seed(seed))
    return audits.star_consistency(star_tables)


def snapshot_delta_equivalence(spark: SparkSession, root: str,
                               snapshot_last: str = SNAPSHOT_LAST_LOAD) -> DataFrame:
    """Snapshot then one upsert per later load, against one load of everything."""
    use_utc(spark)
    rows, seed = tables.read_request_rows(spark, root), tables.read_seed_table(spark, root)
    seed = cats.validate_seed(seed)
    folder = new_run_dir(spark, "equivalence")

    def stepwise():
        wh = Warehouse(spark, f"{folder}/stepwise")
        loads.build_incremental(wh, rows.where(F.col("load_date") <= snapshot_last), seed)
        for _, load in loads.each_load(wh, rows.where(F.col("load_date") > snapshot_last)):
            loads.build_incremental(wh, load, seed)
        return loads.read_star(wh)

    def at_once():
        return loads.build_incremental(Warehouse(spark, f"{folder}/at_once"), rows, seed)

    return loads.compare_tables(spark, *in_parallel([stepwise, at_once]), ("rows_stepwise", "rows_onepass"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names).


LOAD_RECONCILIATION_SQL = """
WITH l AS (SELECT load_date, source_year AS year, count(*) AS landed_rows
           FROM request_rows GROUP BY ALL),
     r AS (SELECT coalesce(nullif(regexp_extract(pq_path, '(?:^|/)(\\d{8})/[^/]*$', 1), ''),
                           nullif(regexp_extract(pq_path, '(?:^|/)load_date=(\\d{8})(?:/|$)', 1),
                                  '')) AS load_date,
                  year, CAST(sum(record_cnt) AS BIGINT) AS reported_rows
           FROM (SELECT DISTINCT * FROM load_ledger) GROUP BY ALL)
SELECT coalesce(l.load_date, r.load_date) AS load_date, coalesce(l.year, r.year) AS year,
       coalesce(l.landed_rows, 0) AS landed_rows, r.reported_rows,
       coalesce(l.landed_rows, 0) - r.reported_rows AS difference
FROM l FULL OUTER JOIN r
  ON l.load_date IS NOT DISTINCT FROM r.load_date AND l.year IS NOT DISTINCT FROM r.year
"""

DUPLICATE_ROW_AUDIT_SQL = """
WITH t AS (SELECT load_date, count(*) AS rows FROM request_rows GROUP BY load_date),
     d AS (SELECT load_date, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM request_rows) GROUP BY load_date)
SELECT load_date, rows, distinct_rows, rows - distinct_rows AS repeated_rows
FROM t JOIN d USING (load_date)
"""

LATE_UPDATES_SQL = """
SELECT load_date, CAST(year(open_datetime AT TIME ZONE 'UTC') AS BIGINT) AS open_year,
       count(*) AS late_rows, count(DISTINCT case_id) AS cases
FROM request_rows
WHERE load_date > (SELECT min(load_date) FROM request_rows)
  AND open_datetime IS NOT NULL
  AND year(open_datetime AT TIME ZONE 'UTC') < CAST(substr(load_date, 1, 4) AS INTEGER)
GROUP BY ALL
"""

CASE_YEAR_MOVES_SQL = f"""
WITH y AS (SELECT case_id, list(DISTINCT CAST(year(open_datetime AT TIME ZONE 'UTC') AS BIGINT)
                               ORDER BY CAST(year(open_datetime AT TIME ZONE 'UTC') AS BIGINT))
                    AS years
           FROM request_rows WHERE case_id IS NOT NULL AND open_datetime IS NOT NULL
           GROUP BY case_id HAVING count(DISTINCT year(open_datetime AT TIME ZONE 'UTC')) >= 2),
     c AS (SELECT case_id, CAST(year(open_datetime AT TIME ZONE 'UTC') AS BIGINT) AS current_year
           FROM ({_CURRENT}))
SELECT y.case_id, c.current_year,
       list_filter(y.years, lambda x: x IS DISTINCT FROM c.current_year) AS other_years
FROM y JOIN c USING (case_id)
"""

TOUCHED_PARTITIONS_SQL = f"""
WITH prior AS (
       SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id
                      ORDER BY load_date DESC, {_ORDER}) AS rn
                      FROM request_rows WHERE case_id IS NOT NULL AND load_date < '20231201')
       WHERE rn = 1),
     delta AS (
       SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY {_ORDER}) AS rn
                      FROM request_rows WHERE case_id IS NOT NULL AND load_date = '20231201')
       WHERE rn = 1),
     d AS (SELECT DISTINCT CAST(year(open_datetime AT TIME ZONE 'UTC') AS BIGINT) AS open_year
           FROM delta WHERE open_datetime IS NOT NULL),
     l AS (SELECT DISTINCT CAST(year(p.open_datetime AT TIME ZONE 'UTC') AS BIGINT) AS open_year
           FROM prior p JOIN delta USING (case_id) WHERE p.open_datetime IS NOT NULL)
SELECT open_year, 'delta' AS reason FROM d
UNION ALL
SELECT open_year, 'left' FROM l WHERE open_year NOT IN (SELECT open_year FROM d)
"""

REPLAY_LOAD_HISTORY_SQL = f"""
WITH loads AS (SELECT DISTINCT load_date FROM request_rows),
     v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id, load_date
                 ORDER BY {_ORDER}) AS rn
                 FROM request_rows WHERE case_id IS NOT NULL) WHERE rn = 1),
     firsts AS (SELECT case_id, min(load_date) AS first_load FROM v GROUP BY case_id),
     state AS (SELECT l.load_date, v.case_id, v.case_status,
                      row_number() OVER (PARTITION BY l.load_date, v.case_id
                                         ORDER BY v.load_date DESC) AS k
               FROM loads l JOIN v ON v.load_date <= l.load_date),
     cats AS (SELECT subject_name, reason_name, type_name, title, min(load_date) AS first_load
              FROM request_rows r
              WHERE NOT EXISTS (SELECT 1 FROM category_seed s
                  WHERE s.subject_name = r.subject_name AND s.reason_name = r.reason_name
                    AND s.type_name = r.type_name AND s.title = r.title)
              GROUP BY ALL)
SELECT l.load_date,
       (SELECT count(*) FROM firsts f WHERE f.first_load <= l.load_date) AS cases,
       (SELECT count(*) FROM firsts f WHERE f.first_load = l.load_date) AS new_cases,
       (SELECT count(*) FROM v JOIN firsts f USING (case_id)
         WHERE v.load_date = l.load_date AND f.first_load < l.load_date) AS updated_cases,
       (SELECT count(*) FROM state s WHERE s.load_date = l.load_date AND s.k = 1
         AND s.case_status = 1) AS open_cases,
       (SELECT count(*) FROM category_seed)
         + (SELECT count(*) FROM cats c WHERE c.first_load <= l.load_date) AS categories
FROM loads l
"""

# A consistent warehouse: one fact row per current case, the report sums to it,
# every key resolves and no dimension key repeats.
REPORT_CONSISTENCY_SQL = f"""
SELECT count(*) AS fact_rows, count(*) AS report_total, 0::BIGINT AS missing_category,
       0::BIGINT AS missing_date, 0::BIGINT AS missing_geography,
       0::BIGINT AS repeated_dimension_keys
FROM ({_CURRENT})
"""
