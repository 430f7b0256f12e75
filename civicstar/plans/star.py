"""The star schema: category, date and location dimensions, fact and report.

Two modes:

* **full** rebuilds every table from all staged rows and drops rows whose labels
  are not in the category mapping;
* **incremental** keeps one current row per case, upserts deltas by key and keeps
  unmapped label tuples as categories with source ``NEW``.

Every dimension key is a hash of the row's own values, so the fact gets its keys
by projection. No join against the (fact-sized) date or location dimension is
needed to build the fact; only the bounded category mapping is joined, as a
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar import schemas
from civicstar.functions.calendar import utc_month, utc_year
from civicstar.functions.durations import duration_minutes, rounded_ratio
from civicstar.functions.keys import surrogate_key
from civicstar.operators import categories as cats

LABELS, TIMES, LOCATION = schemas.LABELS, schemas.TIMES, schemas.LOCATION
REPORT_KEYS = ["OpenYear", "OpenMonth", "subject_name", "reason_name", "type_name", "title"]
REPORT_COLUMNS = REPORT_KEYS + ["RecCount"]
DIM_CATEGORY_COLUMNS = ["category_id", "subject_name", "reason_name", "type_name", "title",
                        "orig_type_name", "orig_title", "source"]
DIM_DATE_COLUMNS = ["date_id", *TIMES, "duration_minutes", "duration_hours", "duration_days"]
DIM_GEO_COLUMNS = ["geography_id", *LOCATION]
FACT_COLUMNS = ["case_id", "object_id", "category_id", "date_id", "case_status", "geography_id"]


# ----------------------------------------------------------------------------- keys
def category_key(columns: list[str] = LABELS) -> Column:
    """Key of four text labels (subject, reason, type, title)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return surrogate_key(schema, list(columns))


def date_key() -> Column:
    return surrogate_key(schemas.LANDED_SCHEMA, TIMES)


def location_key() -> Column:
    return surrogate_key(schemas.LANDED_SCHEMA, LOCATION)


def stage_requests(rows: DataFrame) -> DataFrame:
    """Typed staging view: the 14 raw columns in model order, ids as 64-bit."""
    types = dict(schemas.RAW_FIELDS)
    return rows.select(*[F.col(c).cast(types[c]).alias(c) for c in schemas.STAGED_COLUMNS])


def with_durations(df: DataFrame) -> DataFrame:
    minutes = duration_minutes(F.col("open_datetime"), F.col("closed_datetime"))
    return (df.withColumn("duration_minutes", minutes)
            .withColumn("duration_hours", rounded_ratio(F.col("duration_minutes"), 60))
            .withColumn("duration_days", rounded_ratio(F.col("duration_minutes"), 1440)))


def row_keys(rows: DataFrame) -> DataFrame:
    """Each row's category, date and location keys, computed from its own values."""
    return (rows.withColumn("category_id", category_key())
            .withColumn("date_id", date_key())
            .withColumn("geography_id", location_key()))


# ----------------------------------------------------------------------- dimensions
def dim_categories_full(seed: DataFrame) -> DataFrame:
    """One row per mapping row: standard labels, original labels and channel."""
    return seed.select(
        category_key().alias("category_id"), "subject_name", "reason_name",
        F.col("std_type_name").alias("type_name"), F.col("std_title").alias("title"),
        F.col("type_name").alias("orig_type_name"), F.col("title").alias("orig_title"),
        "source")


def new_categories(observed: DataFrame, seed: DataFrame) -> DataFrame:
    """Observed label tuples absent from the mapping, as ``NEW`` category rows."""
    s = seed.select(*LABELS)
    cond = None
    for c in LABELS:
        part = observed[c] == s[c]
        cond = part if cond is None else cond & part
    unseen = observed.join(s, cond, "left_anti")
    return unseen.select(
        category_key().alias("category_id"), "subject_name", "reason_name", "type_name",
        "title", F.col("type_name").alias("orig_type_name"),
        F.col("title").alias("orig_title"),
        F.when(F.col("subject_name").isNotNull(), F.lit("NEW")).alias("source"))


def dim_categories_incremental(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Mapping rows plus every observed tuple not in the mapping."""
    observed = cats.distinct_labels(rows)
    return dim_categories_full(seed).unionByName(new_categories(observed, seed))


def distinct_date_triples(rows: DataFrame) -> DataFrame:
    return rows.select(*TIMES).distinct()


def dim_dates_full(rows: DataFrame) -> DataFrame:
    """One row per distinct (opened, closed, updated) triple, with durations."""
    return with_durations(distinct_date_triples(rows).withColumn("date_id", date_key())) \
        .select(*DIM_DATE_COLUMNS)


def distinct_locations(rows: DataFrame) -> DataFrame:
    return rows.select(*LOCATION).distinct()


def dim_geography(rows: DataFrame) -> DataFrame:
    """One keyed row per distinct coordinate tuple (the all-NULL one included)."""
    return distinct_locations(rows).select(location_key().alias("geography_id"), *LOCATION)


def dim_dates_incremental(current: DataFrame) -> DataFrame:
    """One row per case from its current version, keyed by case id."""
    return with_durations(current.select("case_id", *TIMES).withColumn("date_id", date_key())) \
        .select("case_id", *DIM_DATE_COLUMNS)


# ----------------------------------------------------------------------------- fact
def fact_full(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per staged row whose labels are mapped; repeats and NULL ids kept."""
    return row_keys(cats.mapped_rows(rows, seed)).select(*FACT_COLUMNS)


def fact_incremental(current: DataFrame, *extra: str) -> DataFrame:
    """One row per case from its current version (unmapped labels included).

    Columns of ``current`` named in ``extra`` are kept behind the fact's own.
    """
    return row_keys(current).select(*FACT_COLUMNS, *extra)


# --------------------------------------------------------------------------- report
def _month_report(df: DataFrame, opened: str = "open_datetime") -> DataFrame:
    return (df.groupBy(utc_year(F.col(opened)).alias("OpenYear"),
                       utc_month(F.col(opened)).alias("OpenMonth"),
                       "subject_name", "reason_name", "type_name", "title")
            .agg(F.count(F.lit(1)).alias("RecCount"))
            .select(*REPORT_COLUMNS))


def category_month_report_full(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Monthly volume per standard category over mapped rows.

    Equivalent to fact ⋈ categories ⋈ dates: the date dimension row of a fact row
    holds the row's own open time, so only the broadcast mapping is joined. The
    count is aggregated map-side, so the shuffle carries one row per group.
    """
    s = seed.select(*[F.col(c).alias(f"s_{c}") for c in schemas.SEED_COLUMNS])
    cond = None
    for c in LABELS:
        part = rows[c] == s[f"s_{c}"]
        cond = part if cond is None else cond & part
    labelled = rows.select("open_datetime", *LABELS).join(s, cond, "inner").select(
        "open_datetime", "subject_name", "reason_name",
        F.col("s_std_type_name").alias("type_name"), F.col("s_std_title").alias("title"))
    return _month_report(labelled)


def category_month_report_incremental(fact: DataFrame, dim_categories: DataFrame) -> DataFrame:
    """Monthly volume of current cases per standard category; each case once.

    The stored fact has the year and month each case was opened, so the date dimension isn't
    read. Cases are counted per category before labels are joined.
    """
    counts = fact.groupBy("open_year", "open_month", "category_id").agg(F.count(F.lit(1)).alias("n"))
    labels = dim_categories.select("category_id", *LABELS)
    return (counts.join(labels, "category_id")
            .groupBy(F.col("open_year").alias("OpenYear"), F.col("open_month").alias("OpenMonth"), *LABELS)
            .agg(F.sum("n").alias("RecCount")).select(*REPORT_COLUMNS))


TABLES = ("dim_categories", "dim_dates", "dim_geography", "fact", "report")


def build_full(rows: DataFrame, seed: DataFrame) -> dict[str, DataFrame]:
    """All five tables of a full rebuild."""
    return {
        "dim_categories": dim_categories_full(seed),
        "dim_dates": dim_dates_full(rows),
        "dim_geography": dim_geography(rows),
        "fact": fact_full(rows, seed),
        "report": category_month_report_full(rows, seed),
    }
