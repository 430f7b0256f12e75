"""Declared schemas of every table the loads read or write.

Reading with a declared schema (never inference) keeps types stable when a batch
happens to hold only NULLs in a column, and lets the Parquet reader prune columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, STR, DBL, TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()
DEC = T.DecimalType(38, 9)


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 14 raw request columns, in the order the raw table stores them.
RAW_FIELDS = [
    ("case_id", LONG), ("object_id", LONG), ("subject_name", STR), ("reason_name", STR),
    ("type_name", STR), ("title", STR), ("open_datetime", TS), ("case_status", LONG),
    ("closed_datetime", TS), ("coord_x", DBL), ("coord_y", DBL),
    ("last_update_datetime", TS), ("geometry_x", DBL), ("geometry_y", DBL),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = _struct(RAW_FIELDS)

# Landed lake rows: raw columns plus the lake folder partition.
LANDED_FIELDS = RAW_FIELDS + [("source_year", LONG), ("load_date", STR)]
LANDED_COLUMNS = [name for name, _ in LANDED_FIELDS]
LANDED_SCHEMA = _struct(LANDED_FIELDS)

# Column order of the staging view the models read.
STAGED_COLUMNS = [
    "case_id", "object_id", "subject_name", "reason_name", "type_name", "title",
    "open_datetime", "closed_datetime", "last_update_datetime", "case_status",
    "coord_x", "coord_y", "geometry_x", "geometry_y",
]

# Column order of one case's current version.
CURRENT_COLUMNS = [
    "case_id", "object_id", "subject_name", "reason_name", "type_name", "title",
    "open_datetime", "case_status", "closed_datetime", "last_update_datetime",
    "coord_x", "coord_y", "geometry_x", "geometry_y", "load_date",
]

LABELS = ["subject_name", "reason_name", "type_name", "title"]
TIMES = ["open_datetime", "closed_datetime", "last_update_datetime"]
LOCATION = ["coord_x", "coord_y", "geometry_x", "geometry_y"]

SEED_COLUMNS = ["subject_name", "reason_name", "type_name", "title",
                "std_type_name", "std_title", "source"]
SEED_SCHEMA = _struct([(name, STR) for name in SEED_COLUMNS])

# The stored star schema. Fact and dates are partitioned by the UTC year a case was opened.
DIM_CATEGORY_SCHEMA = _struct([(name, STR) for name in (
    "category_id", "subject_name", "reason_name", "type_name", "title", "orig_type_name", "orig_title", "source")])
DIM_DATES_SCHEMA = _struct([
    ("case_id", LONG), ("date_id", STR), *((name, TS) for name in TIMES), ("duration_minutes", LONG),
    ("duration_hours", DBL), ("duration_days", DBL), ("open_year", LONG)])
DIM_GEOGRAPHY_SCHEMA = _struct([("geography_id", STR), *((name, DBL) for name in LOCATION)])
FACT_SCHEMA = _struct([
    ("case_id", LONG), ("object_id", LONG), ("category_id", STR), ("date_id", STR), ("case_status", LONG),
    ("geography_id", STR), ("open_month", LONG), ("open_year", LONG)])
REPORT_SCHEMA = _struct([
    ("OpenYear", LONG), ("OpenMonth", LONG), *((name, STR) for name in LABELS), ("RecCount", LONG)])

LEDGER_FIELDS = [
    ("job_start", DEC), ("job_end", DEC), ("job_runtime", DEC), ("year", LONG),
    ("max_record_cnt", LONG), ("record_cnt", LONG), ("data_last_edit_date", DEC),
    ("pq_path", STR),
]
LEDGER_COLUMNS = [name for name, _ in LEDGER_FIELDS]
LEDGER_SCHEMA = _struct(LEDGER_FIELDS)

FEED_META_SCHEMA = T.StructType([
    T.StructField("dataset_year", LONG), T.StructField("fetched_at", TS),
    T.StructField("maxRecordCount", LONG),
    T.StructField("editingInfo", _struct([("dataLastEditDate", LONG)])),
])

FEED_PAGES_SCHEMA = _struct([
    ("page_id", LONG), ("dataset_year", LONG), ("result_offset", LONG),
    ("fetched_at", TS), ("body", STR),
])

# Feed attribute names (case-sensitive) with their JSON types; times are epoch ms.
FEED_ATTRIBUTES = [
    ("CASEID", LONG), ("OBJECTID", LONG), ("SUBJECTNAME", STR), ("REASONNAME", STR),
    ("TYPENAME", STR), ("TITLE", STR), ("OPENEDDATETIME", LONG), ("CASESTATUS", LONG),
    ("CLOSEDDATETIME", LONG), ("XCOORD", DBL), ("YCOORD", DBL), ("LastUpdateDate", LONG),
]

# One feed response: a features array of attribute and geometry objects.
FEATURE_SCHEMA = T.StructType([
    T.StructField("attributes", _struct(FEED_ATTRIBUTES)),
    T.StructField("geometry", _struct([("x", DBL), ("y", DBL)])),
])
PAGE_BODY_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(FEATURE_SCHEMA)),
])

# Feed field -> warehouse column (geometry.x/y become geometry_x/geometry_y).
FEED_RENAMES = [
    ("CASEID", "case_id"), ("OBJECTID", "object_id"), ("SUBJECTNAME", "subject_name"),
    ("REASONNAME", "reason_name"), ("TYPENAME", "type_name"), ("TITLE", "title"),
    ("OPENEDDATETIME", "open_datetime"), ("CASESTATUS", "case_status"),
    ("CLOSEDDATETIME", "closed_datetime"), ("XCOORD", "coord_x"), ("YCOORD", "coord_y"),
    ("LastUpdateDate", "last_update_datetime"), ("geometry_x", "geometry_x"),
    ("geometry_y", "geometry_y"),
]
FEED_TIME_FIELDS = ["open_datetime", "closed_datetime", "last_update_datetime"]
