"""Staging, keys, dimensions, fact and monthly report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.functions.calendar import utc_month, utc_year
from civicstar.functions.durations import duration_minutes as minutes_between, rounded_ratio
from civicstar.operators import categories as cats
from civicstar.operators.latest import current_case_state as latest_case_versions
from civicstar.operators.latest import current_in_load
from civicstar.plans import loads, reports, star
from civicstar.session import new_run_dir, use_utc
from civicstar.sources import tables
from civicstar.sources.warehouse import Warehouse

# Load dates used by the single-delta jobs below.
DELTA_LOAD_DATE = "20231201"


def _inputs(spark: SparkSession, root: str):
    use_utc(spark)
    return tables.read_request_rows(spark, root), tables.read_seed_table(spark, root)


def stage_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of the landed rows, in the column order models read."""
    return star.stage_requests(tables.read_request_rows(spark, root))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Category, date and location keys of every landed row."""
    rows = tables.read_request_rows(spark, root)
    return star.row_keys(rows).select("object_id", "load_date", "category_id", "date_id",
                                      "geography_id")


def duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.read_request_rows(spark, root)
    return rows.select("object_id", "load_date", minutes_between(
        F.col("open_datetime"), F.col("closed_datetime")).alias("duration_minutes"))


def duration_hours_days(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.read_request_rows(spark, root)
    m = minutes_between(F.col("open_datetime"), F.col("closed_datetime"))
    return rows.select("object_id", "load_date", rounded_ratio(m, 60).alias("duration_hours"),
                       rounded_ratio(m, 1440).alias("duration_days"))


def open_year_month(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.read_request_rows(spark, root)
    return rows.select("object_id", "load_date", utc_year(F.col("open_datetime")).alias("open_year"),
                       utc_month(F.col("open_datetime")).alias("open_month"))


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    return cats.distinct_labels(tables.read_request_rows(spark, root))


def distinct_date_triples(spark: SparkSession, root: str) -> DataFrame:
    return star.distinct_date_triples(tables.read_request_rows(spark, root))


def distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    return star.distinct_locations(tables.read_request_rows(spark, root))


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per open year, month and raw labels."""
    rows = tables.read_request_rows(spark, root)
    return (rows.groupBy(utc_year(F.col("open_datetime")).alias("open_year"),
                         utc_month(F.col("open_datetime")).alias("open_month"), *schemas.LABELS)
            .agg(F.count(F.lit(1)).alias("row_count")))


def standardize_labels(spark: SparkSession, root: str) -> DataFrame:
    rows, seed = _inputs(spark, root)
    return cats.standardize_labels(cats.distinct_labels(rows), seed)


def reconcile_categories(spark: SparkSession, root: str) -> DataFrame:
    rows, seed = _inputs(spark, root)
    return cats.reconcile_categories(cats.distinct_labels(rows), seed)


def unmapped_requests(spark: SparkSession, root: str) -> DataFrame:
    rows, seed = _inputs(spark, root)
    return cats.unmapped_rows(rows, seed).select("object_id", "case_id", *schemas.LABELS)


def seed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The category mapping, rejected when a four-label tuple repeats."""
    return cats.validate_seed(tables.read_seed_table(spark, root))


def current_case_state(spark: SparkSession, root: str) -> DataFrame:
    return latest_case_versions(tables.read_request_rows(spark, root))


# -------------------------------------------------------------- full-mode models
def dim_categories_full(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "dim_categories_full"))
    return wh.replace("dim_categories", star.dim_categories_full(
        cats.validate_seed(tables.read_seed_table(spark, root))))


def dim_dates_full(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    wh = Warehouse(spark, new_run_dir(spark, "dim_dates_full"))
    dates = star.dim_dates_full(tables.read_request_rows(spark, root))
    stored = wh.replace("dim_dates", dates.withColumn("open_year", utc_year(F.col("open_datetime"))),
                        partition_by="open_year")
    return stored.select(*star.DIM_DATE_COLUMNS)


def dim_geography_full(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "dim_geography_full"))
    return wh.replace("dim_geography", star.dim_geography(tables.read_request_rows(spark, root)))


def fact_full(spark: SparkSession, root: str) -> DataFrame:
    rows, seed = _inputs(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "fact_full"))
    return wh.replace("fact", star.fact_full(rows, cats.validate_seed(seed)))


def category_month_report_full(spark: SparkSession, root: str) -> DataFrame:
    rows, seed = _inputs(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "report_full"))
    return wh.replace("report", star.category_month_report_full(rows, cats.validate_seed(seed)))


def build_star_full(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of all five tables; returns the stored report."""
    rows, seed = _inputs(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "star_full"))
    return loads.build_full(wh, rows, cats.validate_seed(seed))["report"]


def star_join_hashed(spark: SparkSession, root: str) -> DataFrame:
    """Mapped rows resolved to their three dimension rows by recomputed keys."""
    rows, seed = _inputs(spark, root)
    fact = star.row_keys(cats.mapped_rows(rows, seed)).select(
        "object_id", "case_id", "category_id", "date_id", "geography_id")
    dims = star.build_full(rows, seed)
    categories = dims["dim_categories"].select("category_id", "type_name")
    dates = dims["dim_dates"].select("date_id", "duration_minutes")
    geo = dims["dim_geography"].select("geography_id", "geometry_x", "geometry_y")
    return (fact.join(categories, "category_id").join(dates, "date_id").join(geo, "geography_id")
            .select("object_id", "case_id", "type_name", "duration_minutes",
                    "geometry_x", "geometry_y"))


# ------------------------------------------------------- incremental-mode models
def dim_categories_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the categories of each load; labels missing from the mapping are marked NEW."""
    rows, seed = _inputs(spark, root)
    wh, seed = Warehouse(spark, new_run_dir(spark, "dim_categories")), cats.validate_seed(seed)
    loads.upsert_categories(wh, rows.limit(0), seed)
    for _, load in loads.each_load(wh, rows.select("load_date", *schemas.LABELS)):
        loads.upsert_categories(wh, load, seed)
    return loads.read_star(wh)["dim_categories"]


def dim_dates_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the dates of each load's cases, rewriting the years that cases enter or leave."""
    use_utc(spark)
    wh = Warehouse(spark, new_run_dir(spark, "dim_dates"))
    rows = tables.read_request_rows(spark, root)
    for _, current in loads.cases_of_each_load(wh, rows, ["case_id", "load_date", *schemas.TIMES]):
        loads.upsert_dates(wh, current)
    return loads.read_star(wh)["dim_dates"]


def dim_geography_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Add the new locations of each load; none is ever removed."""
    wh = Warehouse(spark, new_run_dir(spark, "dim_geography"))
    for _, load in loads.each_load(wh, tables.read_request_rows(spark, root).select("load_date", *schemas.LOCATION)):
        loads.upsert_locations(wh, load)
    return loads.read_star(wh)["dim_geography"]


def fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each load's cases into the fact. Categories are found by their key, from a case's own labels."""
    use_utc(spark)
    wh = Warehouse(spark, new_run_dir(spark, "fact"))
    for _, current in loads.cases_of_each_load(wh, tables.read_request_rows(spark, root)):
        loads.upsert_fact(wh, current)
    return loads.read_star(wh)["fact"]


def category_month_report_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The report of the warehouse that all landed rows make in one step."""
    rows, seed = _inputs(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "star_incremental"))
    return loads.build_incremental(wh, rows, cats.validate_seed(seed))["report"]


def build_star_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Apply the landed loads one by one as keyed upserts; returns the rebuilt report."""
    rows, seed = _inputs(spark, root)
    wh, seed = Warehouse(spark, new_run_dir(spark, "star_by_load")), cats.validate_seed(seed)
    for _, load in loads.each_load(wh, rows):
        loads.build_incremental(wh, load, seed)
    return loads.read_star(wh)["report"]


def star_join_by_case(spark: SparkSession, root: str,
                      delta_load: str = DELTA_LOAD_DATE) -> DataFrame:
    """Fact delta of one load: one row per case of that load, keys by projection."""
    rows, _ = _inputs(spark, root)
    delta = current_in_load(rows.where(F.col("load_date") == delta_load))
    return star.fact_incremental(delta)


def report_join(spark: SparkSession, root: str) -> DataFrame:
    """Standard labels and open time of each current case."""
    rows, seed = _inputs(spark, root)
    current = latest_case_versions(rows)
    labelled = cats.with_standard_labels(current.select("case_id", "open_datetime",
                                                        *schemas.LABELS), seed)
    return labelled.select("case_id", "open_datetime", "subject_name", "reason_name",
                           F.col("std_type_name").alias("type_name"),
                           F.col("std_title").alias("title"))


def seed_remap_relabel(spark: SparkSession, root: str) -> DataFrame:
    """Extend the mapping with suggested rows for NEW tuples, then relabel.

    Builds the incremental warehouse with the original mapping, adds one mapping
    row per suggested match (see ``suggest_label_mappings``) and upserts the
    category dimension again. Ids hash the raw labels, so every relabelled
    category keeps its id and its fact history. Returns one row per relabelled
    category: id, raw labels, old and new standard type and source, and cases.
    """
    rows, seed = _inputs(spark, root)
    seed = cats.validate_seed(seed)
    wh = Warehouse(spark, new_run_dir(spark, "seed_remap"))
    before = wh.stored(loads.build_incremental(wh, rows, seed)["dim_categories"])
    suggestions = reports.suggest_label_mappings(rows, seed)
    extra = suggestions.groupBy(*schemas.LABELS).agg(
        F.min(F.struct("std_type_name", "std_title")).alias("m")).select(
        *schemas.LABELS, F.col("m.std_type_name").alias("std_type_name"),
        F.col("m.std_title").alias("std_title"), F.lit(None).cast("string").alias("source"))
    new_seed = seed.unionByName(extra)
    after = loads.build_incremental(wh, rows.where(F.lit(False)), new_seed)
    old = before.select(
        "category_id", F.col("type_name").alias("old_type_name"),
        F.col("source").alias("old_source"))
    changed = (after["dim_categories"].join(old, "category_id")
               .where(~F.col("type_name").eqNullSafe(F.col("old_type_name"))
                      | ~F.col("source").eqNullSafe(F.col("old_source"))))
    cases = after["fact"].groupBy("category_id").agg(F.count(F.lit(1)).alias("cases"))
    return changed.join(cases, "category_id", "left").select(
        "category_id", "subject_name", "reason_name", "orig_type_name", "orig_title",
        "old_type_name", F.col("type_name").alias("new_type_name"), "old_source",
        F.col("source").alias("new_source"),
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names) stating what the
# jobs above return; the tests compare each job with its statement.

_UTC = "(open_datetime AT TIME ZONE 'UTC')"
_MINUTES = "((epoch_us(closed_datetime) - epoch_us(open_datetime)) // 60000000)"


def _rounded_sql(minutes: str, divisor: int) -> str:
    return (f"CAST(((abs({minutes}) * 200 + {divisor}) // {2 * divisor}) * sign({minutes})"
            f" AS DOUBLE) / 100.0")


# Version order: latest update (NULL last), then object id, then, for rows still
# tied, the greatest remaining values (the same pick the Spark jobs make).
VERSION_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "last_update_datetime", "object_id", "subject_name", "reason_name", "type_name", "title",
    "open_datetime", "case_status", "closed_datetime", "coord_x", "coord_y", "geometry_x",
    "geometry_y"])

# Current version of each case: newest load first, then the version order.
CURRENT_CASES_SQL = f"""
SELECT case_id, object_id, subject_name, reason_name, type_name, title, open_datetime,
       case_status, closed_datetime, last_update_datetime, coord_x, coord_y,
       geometry_x, geometry_y, load_date
FROM (SELECT *, row_number() OVER (PARTITION BY case_id
                                   ORDER BY load_date DESC, {VERSION_ORDER_SQL}) AS rn
      FROM request_rows WHERE case_id IS NOT NULL)
WHERE rn = 1
"""

STAGE_REQUESTS_SQL = """
SELECT case_id, object_id, subject_name, reason_name, type_name, title, open_datetime,
       closed_datetime, last_update_datetime, case_status, coord_x, coord_y,
       geometry_x, geometry_y
FROM request_rows
"""

# The raw table's own column order.
RAW_ROWS_SQL = """
SELECT case_id, object_id, subject_name, reason_name, type_name, title, open_datetime,
       case_status, closed_datetime, coord_x, coord_y, last_update_datetime,
       geometry_x, geometry_y
FROM request_rows
"""

DURATION_MINUTES_SQL = f"SELECT object_id, load_date, {_MINUTES} AS duration_minutes FROM request_rows"

DURATION_HOURS_DAYS_SQL = f"""
SELECT object_id, load_date, {_rounded_sql(_MINUTES, 60)} AS duration_hours,
       {_rounded_sql(_MINUTES, 1440)} AS duration_days
FROM request_rows
"""

OPEN_YEAR_MONTH_SQL = f"""
SELECT object_id, load_date, CAST(year({_UTC}) AS BIGINT) AS open_year,
       CAST(month({_UTC}) AS BIGINT) AS open_month
FROM request_rows
"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT subject_name, reason_name, type_name, title FROM request_rows
"""

DISTINCT_DATE_TRIPLES_SQL = """
SELECT DISTINCT open_datetime, closed_datetime, last_update_datetime FROM request_rows
"""

DISTINCT_LOCATIONS_SQL = """
SELECT DISTINCT coord_x, coord_y, geometry_x, geometry_y FROM request_rows
"""

MONTHLY_COUNTS_SQL = f"""
SELECT CAST(year({_UTC}) AS BIGINT) AS open_year, CAST(month({_UTC}) AS BIGINT) AS open_month,
       subject_name, reason_name, type_name, title, count(*) AS row_count
FROM request_rows GROUP BY ALL
"""

STANDARDIZE_LABELS_SQL = """
WITH o AS (SELECT DISTINCT subject_name, reason_name, type_name, title FROM request_rows)
SELECT o.subject_name, o.reason_name, o.type_name, o.title,
       CASE WHEN s.subject_name IS NOT NULL THEN s.std_type_name ELSE o.type_name END AS std_type_name,
       CASE WHEN s.subject_name IS NOT NULL THEN s.std_title ELSE o.title END AS std_title,
       CASE WHEN s.subject_name IS NOT NULL THEN s.source
            WHEN o.subject_name IS NOT NULL THEN 'NEW' END AS source
FROM o LEFT JOIN category_seed s
  ON o.subject_name = s.subject_name AND o.reason_name = s.reason_name
 AND o.type_name = s.type_name AND o.title = s.title
"""

RECONCILE_CATEGORIES_SQL = """
WITH o AS (SELECT DISTINCT subject_name, reason_name, type_name, title, true AS present
           FROM request_rows),
     s AS (SELECT *, true AS present FROM category_seed)
SELECT o.subject_name AS obs_subject_name, o.reason_name AS obs_reason_name,
       o.type_name AS obs_type_name, o.title AS obs_title,
       s.subject_name AS seed_subject_name, s.reason_name AS seed_reason_name,
       s.type_name AS seed_type_name, s.title AS seed_title,
       s.std_type_name AS seed_std_type_name, s.std_title AS seed_std_title,
       s.source AS seed_source,
       coalesce(o.present AND s.present, false) AS matched
FROM o FULL OUTER JOIN s
  ON o.subject_name = s.subject_name AND o.reason_name = s.reason_name
 AND o.type_name = s.type_name AND o.title = s.title
"""

UNMAPPED_REQUESTS_SQL = """
SELECT r.object_id, r.case_id, r.subject_name, r.reason_name, r.type_name, r.title
FROM request_rows r
WHERE NOT EXISTS (SELECT 1 FROM category_seed s
                  WHERE s.subject_name = r.subject_name AND s.reason_name = r.reason_name
                    AND s.type_name = r.type_name AND s.type_name = r.title)
"""

SEED_SCAN_SQL = """
SELECT subject_name, reason_name, type_name, title, std_type_name, std_title,
       nullif(source, '') AS source
FROM category_seed
"""

CATEGORY_MONTH_REPORT_FULL_SQL = f"""
SELECT CAST(year({_UTC}) AS BIGINT) AS OpenYear, CAST(month({_UTC}) AS BIGINT) AS OpenMonth,
       r.subject_name, r.reason_name, s.std_type_name AS type_name, s.std_title AS title,
       count(*) AS RecCount
FROM request_rows r JOIN category_seed s
  ON r.subject_name = s.subject_name AND r.reason_name = s.reason_name
 AND r.type_name = s.type_name AND r.title = s.title
GROUP BY ALL
"""

STAR_JOIN_HASHED_SQL = f"""
SELECT r.object_id, r.case_id, s.std_type_name AS type_name, {_MINUTES} AS duration_minutes,
       r.geometry_x, r.geometry_y
FROM request_rows r JOIN category_seed s
  ON r.subject_name = s.subject_name AND r.reason_name = s.reason_name
 AND r.type_name = s.type_name AND r.title = s.title
"""

REPORT_JOIN_SQL = f"""
WITH c AS ({CURRENT_CASES_SQL})
SELECT c.case_id, c.open_datetime, c.subject_name, c.reason_name,
       CASE WHEN s.subject_name IS NOT NULL THEN s.std_type_name ELSE c.type_name END AS type_name,
       CASE WHEN s.subject_name IS NOT NULL THEN s.std_title ELSE c.title END AS title
FROM c LEFT JOIN category_seed s
  ON c.subject_name = s.subject_name AND c.reason_name = s.reason_name
 AND c.type_name = s.type_name AND c.title = s.title
"""

CATEGORY_MONTH_REPORT_INCREMENTAL_SQL = f"""
SELECT CAST(year({_UTC}) AS BIGINT) AS OpenYear, CAST(month({_UTC}) AS BIGINT) AS OpenMonth,
       subject_name, reason_name, type_name, title, count(*) AS RecCount
FROM ({REPORT_JOIN_SQL}) GROUP BY ALL
"""
