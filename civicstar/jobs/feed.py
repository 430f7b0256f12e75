"""Feed jobs: catalog, paging, page parsing, change detection and ledger stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.functions.calendar import epoch_seconds_to_yyyymmdd, mark_text, mark_time
from civicstar.plans import changes
from civicstar.session import new_run_dir, use_utc
from civicstar.sources import feed, lake, tables


def feed_catalog(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_catalog(tables.read_feed_meta(spark, root))


def page_ranges(spark: SparkSession, root: str) -> DataFrame:
    return changes.page_ranges(tables.read_load_ledger(spark, root))


def paged_scan(spark: SparkSession, root: str) -> DataFrame:
    return feed.page_inventory(tables.read_feed_pages(spark, root))


def feed_field_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fields that each year's feed sends, so that a renamed one isn't silently loaded as NULL."""
    return feed.field_audit(tables.read_feed_pages(spark, root))


def flatten_features(spark: SparkSession, root: str) -> DataFrame:
    return feed.flatten_features(tables.read_feed_pages(spark, root)).select(*feed.FLAT_COLUMNS)


def rename_fields(spark: SparkSession, root: str) -> DataFrame:
    flat = feed.flatten_features(tables.read_feed_pages(spark, root)).select(*feed.FLAT_COLUMNS)
    return feed.rename_fields(flat)


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    flat = feed.flatten_features(tables.read_feed_pages(spark, root)).select(*feed.FLAT_COLUMNS)
    return feed.coerce_types(feed.rename_fields(flat))


def ingest_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every valid page, landed in the lake; invalid pages are
    written to a quarantine folder with their page id."""
    use_utc(spark)
    pages = tables.read_feed_pages(spark, root)
    folder = new_run_dir(spark, "ingest")
    feed.quarantined_pages(pages).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    run_id = folder.rsplit("-", 1)[-1]
    lake.lake_write(feed.ingest_pages(pages), f"{folder}/lake", run_id)
    return lake.read_lake(spark, f"{folder}/lake").select(*schemas.LANDED_COLUMNS)


def _ingested(spark, root):
    use_utc(spark)
    return feed.ingest_pages(tables.read_feed_pages(spark, root))


def _changed(spark, root):
    catalog = feed.feed_catalog(tables.read_feed_meta(spark, root))
    return changes.changed_years(catalog, tables.read_load_ledger(spark, root))


def changed_years(spark: SparkSession, root: str) -> DataFrame:
    return _changed(spark, root).select("year", "data_last_edit_date", "mark")


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    return changes.changed_rows(_ingested(spark, root), _changed(spark, root))


def change_counts(spark: SparkSession, root: str) -> DataFrame:
    ingested = _ingested(spark, root)
    return changes.change_counts(ingested, changes.changed_rows(ingested, _changed(spark, root)))


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    return changes.high_water_marks(tables.read_load_ledger(spark, root),
                                    tables.read_feed_meta(spark, root))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    return changes.union_batches(tables.read_request_rows(spark, root), _ingested(spark, root))


def mark_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    ledger = tables.read_load_ledger(spark, root)
    marks = (ledger.where(F.col("data_last_edit_date").isNotNull())
             .select("year", "data_last_edit_date").distinct())
    return marks.select("year", "data_last_edit_date",
                        mark_time(F.col("data_last_edit_date")).alias("mark_time"),
                        mark_text(F.col("data_last_edit_date")).alias("mark_text"))


def load_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Run date and runtime of each recorded load, checked against the stored one."""
    ledger = tables.read_load_ledger(spark, root).distinct()
    timed = ledger.where(F.col("job_start").isNotNull() & F.col("job_end").isNotNull())
    # decimal(37,9) operands keep the difference exact at scale 9.
    runtime = (F.col("job_end").cast("decimal(37,9)") - F.col("job_start").cast("decimal(37,9)"))
    return timed.select(
        "pq_path", "year", epoch_seconds_to_yyyymmdd(F.col("job_start")).alias("run_date"),
        runtime.cast(schemas.DEC).alias("runtime"),
        (runtime.cast(schemas.DEC) == F.col("job_runtime")).alias("runtime_ok"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names).

FEED_CATALOG_SQL = """
SELECT dataset_year, maxRecordCount AS max_record_count,
       editingInfo.dataLastEditDate AS data_last_edit_date, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY dataset_year ORDER BY fetched_at DESC) AS rn
      FROM feed_meta
      WHERE maxRecordCount IS NOT NULL AND editingInfo.dataLastEditDate IS NOT NULL)
WHERE rn = 1
"""

PAGE_RANGES_SQL = """
SELECT DISTINCT pq_path, year, CAST(o AS BIGINT) AS result_offset
FROM (SELECT DISTINCT * FROM load_ledger) l,
     unnest(range(0, l.record_cnt, l.max_record_cnt)) AS t(o)
WHERE l.year IS NOT NULL AND l.pq_path IS NOT NULL AND l.record_cnt > 0
  AND l.max_record_cnt > 0
"""

HIGH_WATER_MARKS_SQL = """
SELECT y.year, CAST(coalesce(m.mark, 0) AS DECIMAL(38, 9)) AS mark
FROM (SELECT DISTINCT dataset_year AS year FROM feed_meta WHERE dataset_year IS NOT NULL) y
LEFT JOIN (SELECT year, max(data_last_edit_date) AS mark FROM load_ledger GROUP BY year) m
  USING (year)
"""

CHANGED_YEARS_SQL = f"""
WITH c AS ({FEED_CATALOG_SQL}),
     m AS (SELECT year, max(data_last_edit_date) AS mark FROM load_ledger GROUP BY year)
SELECT c.dataset_year AS year, c.data_last_edit_date,
       CAST(coalesce(m.mark, 0) AS DECIMAL(38, 9)) AS mark
FROM c LEFT JOIN m ON c.dataset_year = m.year
WHERE c.data_last_edit_date > coalesce(m.mark, 0)
"""

MARK_TO_TIMESTAMP_SQL = """
SELECT year, data_last_edit_date,
       to_timestamp(CAST(floor(data_last_edit_date / 1000) AS BIGINT)) AS mark_time,
       strftime(to_timestamp(CAST(floor(data_last_edit_date / 1000) AS BIGINT))
                AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS mark_text
FROM (SELECT DISTINCT year, data_last_edit_date FROM load_ledger
      WHERE data_last_edit_date IS NOT NULL)
"""

LOAD_STAMPS_SQL = """
SELECT pq_path, year,
       strftime(to_timestamp(CAST(floor(job_start) AS BIGINT)) AT TIME ZONE 'UTC', '%Y%m%d')
         AS run_date,
       CAST(job_end - job_start AS DECIMAL(38, 9)) AS runtime,
       CAST(job_end - job_start AS DECIMAL(38, 9)) = job_runtime AS runtime_ok
FROM (SELECT DISTINCT * FROM load_ledger)
WHERE job_start IS NOT NULL AND job_end IS NOT NULL
"""

PAGED_SCAN_SQL = """
WITH p AS (SELECT page_id, dataset_year, result_offset, fetched_at,
                  CASE WHEN json_valid(body) AND json_type(body, '$.features') = 'ARRAY'
                       THEN CAST(json_array_length(body, '$.features') AS BIGINT) END
                    AS feature_count
           FROM feed_pages)
SELECT p.page_id, p.dataset_year, p.result_offset, p.fetched_at,
       p.feature_count IS NOT NULL AS valid, p.feature_count,
       EXISTS (SELECT 1 FROM p q WHERE q.dataset_year = p.dataset_year
               AND q.result_offset = p.result_offset AND q.feature_count IS NOT NULL
               AND q.fetched_at > p.fetched_at) AS superseded
FROM p
"""

_ATTRIBUTES = [("CASEID", "BIGINT"), ("OBJECTID", "BIGINT"), ("SUBJECTNAME", None),
               ("REASONNAME", None), ("TYPENAME", None), ("TITLE", None),
               ("OPENEDDATETIME", "BIGINT"), ("CASESTATUS", "BIGINT"), ("CLOSEDDATETIME", "BIGINT"),
               ("XCOORD", "DOUBLE"), ("YCOORD", "DOUBLE"), ("LastUpdateDate", "BIGINT")]


def _attr(name: str, dtype: str | None) -> str:
    if dtype is None:
        return f"json_extract_string(feat, '$.attributes.{name}') AS {name}"
    return f"CAST(json_extract(feat, '$.attributes.{name}') AS {dtype}) AS {name}"


FLATTEN_FEATURES_SQL = f"""
WITH p AS (SELECT page_id, dataset_year, fetched_at, body FROM feed_pages
           WHERE json_valid(body) AND json_type(body, '$.features') = 'ARRAY'),
     i AS (SELECT page_id, dataset_year, fetched_at, body,
                  unnest(range(CAST(json_array_length(body, '$.features') AS BIGINT))) AS idx FROM p),
     f AS (SELECT page_id, dataset_year, fetched_at, idx,
                  json_extract(body, '$.features[' || idx || ']') AS feat FROM i)
SELECT page_id, CAST(idx AS BIGINT) AS feature_index,
       {", ".join(_attr(n, t) for n, t in _ATTRIBUTES)},
       CAST(json_extract(feat, '$.geometry.x') AS DOUBLE) AS geometry_x,
       CAST(json_extract(feat, '$.geometry.y') AS DOUBLE) AS geometry_y
FROM f
"""

RENAME_FIELDS_SQL = f"""
SELECT page_id, feature_index, CASEID AS case_id, OBJECTID AS object_id,
       SUBJECTNAME AS subject_name, REASONNAME AS reason_name, TYPENAME AS type_name,
       TITLE AS title, OPENEDDATETIME AS open_datetime, CASESTATUS AS case_status,
       CLOSEDDATETIME AS closed_datetime, XCOORD AS coord_x, YCOORD AS coord_y,
       LastUpdateDate AS last_update_datetime, geometry_x, geometry_y
FROM ({FLATTEN_FEATURES_SQL})
"""


def _ms(col: str) -> str:
    return f"make_timestamp({col} * 1000) AS {col}"


COERCE_TYPES_SQL = f"""
SELECT page_id, feature_index, case_id, object_id, subject_name, reason_name, type_name, title,
       {_ms("open_datetime")}, case_status, {_ms("closed_datetime")}, coord_x, coord_y,
       {_ms("last_update_datetime")}, geometry_x, geometry_y
FROM ({RENAME_FIELDS_SQL})
"""

INGEST_FEED_PAGES_SQL = f"""
SELECT c.case_id, c.object_id, c.subject_name, c.reason_name, c.type_name, c.title,
       c.open_datetime, c.case_status, c.closed_datetime, c.coord_x, c.coord_y,
       c.last_update_datetime, c.geometry_x, c.geometry_y, p.dataset_year AS source_year,
       strftime(p.fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS load_date
FROM ({COERCE_TYPES_SQL}) c JOIN feed_pages p USING (page_id)
"""

CHANGED_ROWS_SQL = f"""
SELECT i.* FROM ({INGEST_FEED_PAGES_SQL}) i
JOIN ({CHANGED_YEARS_SQL}) y ON i.source_year = y.year
WHERE i.open_datetime > make_timestamp(CAST(floor(y.mark / 1000) AS BIGINT) * 1000000)
   OR i.last_update_datetime > make_timestamp(CAST(floor(y.mark / 1000) AS BIGINT) * 1000000)
"""

CHANGE_COUNTS_SQL = f"""
SELECT r.source_year, r.received_rows, coalesce(c.changed_rows, 0) AS changed_rows
FROM (SELECT source_year, count(*) AS received_rows FROM ({INGEST_FEED_PAGES_SQL}) GROUP BY ALL) r
LEFT JOIN (SELECT source_year, count(*) AS changed_rows FROM ({CHANGED_ROWS_SQL}) GROUP BY ALL) c
USING (source_year)
"""

UNION_BATCHES_SQL = f"""
SELECT * FROM request_rows UNION ALL SELECT * FROM ({INGEST_FEED_PAGES_SQL})
"""

STAGE_RAW_REQUESTS_SQL = f"""
SELECT case_id, object_id, subject_name, reason_name, type_name, title, open_datetime,
       case_status, closed_datetime, coord_x, coord_y, last_update_datetime, geometry_x,
       geometry_y, CAST(year(open_datetime) AS BIGINT) AS open_year
FROM ({INGEST_FEED_PAGES_SQL})
"""
