"""Jobs whose output carries opaque ids: values against SQL, ids against their law."""

import pytest
from pyspark.sql import functions as F

from civicstar.jobs import models
from tests.compare import compare, duck_connection

SEED_DIM_SQL = """
SELECT subject_name, reason_name, std_type_name AS type_name, std_title AS title,
       type_name AS orig_type_name, title AS orig_title, nullif(source, '') AS source
FROM category_seed
"""

NEW_DIM_SQL = """
SELECT DISTINCT r.subject_name, r.reason_name, r.type_name, r.title,
       r.type_name AS orig_type_name, r.title AS orig_title,
       CASE WHEN r.subject_name IS NOT NULL THEN 'NEW' END AS source
FROM request_rows r
WHERE NOT EXISTS (SELECT 1 FROM category_seed s
                  WHERE s.subject_name = r.subject_name AND s.reason_name = r.reason_name
                    AND s.type_name = r.type_name AND s.title = r.title)
"""

DATES_SQL = f"""
SELECT DISTINCT open_datetime, closed_datetime, last_update_datetime,
       {models._MINUTES} AS duration_minutes,
       {models._rounded_sql(models._MINUTES, 60)} AS duration_hours,
       {models._rounded_sql(models._MINUTES, 1440)} AS duration_days
FROM request_rows
"""

CASE_DATES_SQL = f"""
SELECT case_id, open_datetime, closed_datetime, last_update_datetime,
       {models._MINUTES} AS duration_minutes,
       {models._rounded_sql(models._MINUTES, 60)} AS duration_hours,
       {models._rounded_sql(models._MINUTES, 1440)} AS duration_days
FROM ({models.CURRENT_CASES_SQL})
"""

FACT_FULL_SQL = """
SELECT r.case_id, r.object_id, r.case_status FROM request_rows r JOIN category_seed s
  ON r.subject_name = s.subject_name AND r.reason_name = s.reason_name
 AND r.type_name = s.type_name AND r.title = s.title
"""

FACT_CURRENT_SQL = f"SELECT case_id, object_id, case_status FROM ({models.CURRENT_CASES_SQL})"

DELTA_SQL = f"""
SELECT case_id, object_id, case_status FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY {models.VERSION_ORDER_SQL}) AS rn
  FROM request_rows WHERE case_id IS NOT NULL AND load_date = '20231201') WHERE rn = 1
"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


def assert_key_law(df, key, values):
    """Ids are unique per distinct value tuple and never NULL."""
    assert df.where(F.col(key).isNull()).count() == 0
    pairs = df.select(key, *values).distinct()
    assert pairs.count() == pairs.select(key).distinct().count() == \
        pairs.select(*values).distinct().count()


def test_category_dimensions(spark, folder, duck):
    full = models.dim_categories_full(spark, folder)
    assert compare(full.drop("category_id"), duck, SEED_DIM_SQL) is None
    assert_key_law(full, "category_id", ["subject_name", "reason_name", "orig_type_name",
                                         "orig_title"])
    inc = models.dim_categories_incremental(spark, folder)
    assert compare(inc.drop("category_id"), duck, f"{SEED_DIM_SQL} UNION ALL {NEW_DIM_SQL}") is None
    assert_key_law(inc, "category_id", ["subject_name", "reason_name", "orig_type_name",
                                        "orig_title"])
    same = full.join(inc, "category_id").where(full["orig_title"].eqNullSafe(inc["orig_title"]))
    assert same.count() == full.count()


def test_date_dimensions(spark, folder, duck):
    full = models.dim_dates_full(spark, folder)
    assert compare(full.drop("date_id"), duck, DATES_SQL) is None
    assert_key_law(full, "date_id", ["open_datetime", "closed_datetime", "last_update_datetime"])
    inc = models.dim_dates_incremental(spark, folder)
    assert compare(inc.drop("date_id"), duck, CASE_DATES_SQL) is None
    assert inc.join(full, "date_id", "left_anti").count() == 0


def test_location_dimensions(spark, folder, duck):
    for job in (models.dim_geography_full, models.dim_geography_incremental):
        dim = job(spark, folder)
        assert compare(dim.drop("geography_id"), duck, models.DISTINCT_LOCATIONS_SQL) is None
        assert_key_law(dim, "geography_id", ["coord_x", "coord_y", "geometry_x", "geometry_y"])


def test_facts_resolve(spark, folder, duck):
    full = models.fact_full(spark, folder)
    assert compare(full.select("case_id", "object_id", "case_status"), duck, FACT_FULL_SQL) is None
    for key, dim in (("category_id", models.dim_categories_full(spark, folder)),
                     ("date_id", models.dim_dates_full(spark, folder)),
                     ("geography_id", models.dim_geography_full(spark, folder))):
        assert full.join(dim, key, "left_anti").count() == 0
    inc = models.fact_incremental(spark, folder)
    assert compare(inc.select("case_id", "object_id", "case_status"), duck,
                   FACT_CURRENT_SQL) is None
    assert inc.join(models.dim_categories_incremental(spark, folder), "category_id",
                    "left_anti").count() == 0
    delta = models.star_join_by_case(spark, folder)
    assert compare(delta.select("case_id", "object_id", "case_status"), duck, DELTA_SQL) is None


def test_row_keys_follow_values(spark, folder):
    from civicstar.plans import star
    from tests.compare import spark_rows
    keys = models.surrogate_key(spark, folder)
    rows = spark.read.parquet(f"{folder}/request_rows.parquet")
    with_values = star.row_keys(rows)
    expected = with_values.select("object_id", "load_date", "category_id", "date_id",
                                  "geography_id")
    assert spark_rows(keys)[1] == spark_rows(expected)[1]
    assert_key_law(with_values, "category_id", star.LABELS)
    assert_key_law(with_values, "date_id", star.TIMES)
    assert_key_law(with_values, "geography_id", star.LOCATION)
