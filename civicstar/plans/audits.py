"""Audits of landed loads: reconciliation, repeats, late edits, year moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.functions.calendar import utc_year
from civicstar.operators import categories as cats
from civicstar.plans.parallel import in_parallel
from civicstar.operators.latest import (
    current_case_state, current_in_load, latest_per_key, version_order)


def load_reconciliation(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows landed per (load date, year) against the counts the ledger recorded."""
    landed = (rows.groupBy("load_date", F.col("source_year").alias("year"))
              .agg(F.count(F.lit(1)).alias("landed_rows")))
    # The load date is the yyyyMMdd folder holding the file, or the lake's
    # load_date=yyyyMMdd partition folder.
    folder = F.coalesce(
        F.nullif(F.regexp_extract(F.col("pq_path"), r"(?:^|/)(\d{8})/[^/]*$", 1), F.lit("")),
        F.regexp_extract(F.col("pq_path"), r"(?:^|/)load_date=(\d{8})(?:/|$)", 1))
    reported = (ledger.distinct()
                .select(F.when(folder != "", folder).alias("load_date"), "year", "record_cnt")
                .groupBy("load_date", "year")
                .agg(F.sum("record_cnt").cast("bigint").alias("reported_rows")))
    cond = (landed["load_date"].eqNullSafe(reported["load_date"])
            & landed["year"].eqNullSafe(reported["year"]))
    joined = landed.join(reported, cond, "full")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(landed["load_date"], reported["load_date"]).alias("load_date"),
        F.coalesce(landed["year"], reported["year"]).alias("year"),
        landed_rows.alias("landed_rows"), F.col("reported_rows"),
        (landed_rows - F.col("reported_rows")).alias("difference"))


def duplicate_row_audit(rows: DataFrame) -> DataFrame:
    """Per load: rows, distinct rows over all 16 columns, and exact repeats.

    One grouping by all columns (its partial aggregate removes repeats before
    the shuffle), then a small roll-up per load date.
    """
    per_row = rows.groupBy(*schemas.LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("load_date")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def late_updates(rows: DataFrame) -> DataFrame:
    """Rows of later loads for requests opened in a year before the load's year."""
    first = rows.agg(F.min("load_date")).first()[0]
    if first is None:
        return rows.sparkSession.createDataFrame(
            [], "load_date string, open_year bigint, late_rows bigint, cases bigint")
    later = rows.where(F.col("load_date") > F.lit(first))
    year = utc_year(F.col("open_datetime"))
    load_year = F.substring("load_date", 1, 4).cast("bigint")
    late = later.where(F.col("open_datetime").isNotNull() & (year < load_year))
    return (late.groupBy("load_date", year.alias("open_year"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.count_distinct("case_id").alias("cases")))


def case_year_moves(rows: DataFrame) -> DataFrame:
    """Cases whose open year differs between versions.

    The per-case year list is bounded by the number of calendar years, so
    gathering it per case is safe however many versions a case has.
    """
    years = (rows.where(F.col("case_id").isNotNull() & F.col("open_datetime").isNotNull())
             .select("case_id", utc_year(F.col("open_datetime")).alias("y")).distinct())
    moved = (years.groupBy("case_id").agg(F.sort_array(F.collect_set("y")).alias("years"))
             .where(F.size("years") >= 2))
    current = current_case_state(rows).select(
        "case_id", utc_year(F.col("open_datetime")).alias("current_year"))
    joined = moved.join(current, "case_id")
    return joined.select(
        "case_id", "current_year",
        F.filter("years", lambda y: ~y.eqNullSafe(F.col("current_year"))).alias("other_years"))


def touched_partitions(rows: DataFrame, delta_load: str) -> DataFrame:
    """Open-year partitions a delta load rewrites, including years cases left."""
    prior = current_case_state(rows.where(F.col("load_date") < delta_load))
    delta = current_in_load(rows.where(F.col("load_date") == delta_load))
    delta_years = (delta.select(utc_year(F.col("open_datetime")).alias("open_year"))
                   .where(F.col("open_year").isNotNull()).distinct()
                   .withColumn("_delta", F.lit(True)))
    left_years = (prior.join(delta.select("case_id"), "case_id", "left_semi")
                  .select(utc_year(F.col("open_datetime")).alias("open_year"))
                  .where(F.col("open_year").isNotNull()).distinct())
    both = left_years.join(delta_years, "open_year", "full")
    return both.select("open_year", F.when(F.col("_delta"), F.lit("delta"))
                       .otherwise(F.lit("left")).alias("reason"))


def replay_load_history(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Warehouse state after each load, applying loads in ascending order.

    Rather than re-running the upsert once per load, each case is reduced to
    one version per load it appears in, and the per-load changes are summed
    with running totals over the (few) load dates.
    """
    per_load = current_in_load_by_date(rows)
    by_case = Window.partitionBy("case_id").orderBy("load_date")
    is_open = F.coalesce(F.col("case_status") == 1, F.lit(False)).cast("int")
    # A case has at most one row per load here, so each window holds few rows.
    steps = per_load.select(
        "case_id", "load_date",
        (F.row_number().over(by_case) == 1).alias("is_new"),
        is_open.alias("open_now"),
        F.coalesce(F.lag(is_open).over(by_case), F.lit(0)).alias("open_before"))
    per_date = steps.groupBy("load_date").agg(
        F.count_if("is_new").alias("new_cases"),
        F.count_if(~F.col("is_new")).alias("updated_cases"),
        F.sum(F.col("open_now") - F.col("open_before")).alias("open_change"))
    loads = rows.select("load_date").distinct()
    first_seen = (cats.distinct_labels_by_first_load(rows, seed)
                  .groupBy("load_date").agg(F.count(F.lit(1)).alias("new_categories")))
    # The mapping is a small, validated table: its size is one number.
    seed_rows = seed.count()
    table = (loads.join(per_date, "load_date", "left").join(first_seen, "load_date", "left")
             .fillna(0, ["new_cases", "updated_cases", "open_change", "new_categories"])
             .withColumn("_seed_rows", F.lit(seed_rows)))
    # One row per load date reaches these running sums.
    upto = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.select(
        "load_date",
        F.sum("new_cases").over(upto).cast("bigint").alias("cases"),
        F.col("new_cases").cast("bigint").alias("new_cases"),
        F.col("updated_cases").cast("bigint").alias("updated_cases"),
        F.sum("open_change").over(upto).cast("bigint").alias("open_cases"),
        (F.col("_seed_rows") + F.sum("new_categories").over(upto)).cast("bigint")
        .alias("categories"))


def current_in_load_by_date(rows: DataFrame) -> DataFrame:
    """The winning version of each case within each load it appears in."""
    return latest_per_key(rows.where(F.col("case_id").isNotNull()), ["case_id", "load_date"],
                          version_order(with_load_date=False), schemas.CURRENT_COLUMNS)


def star_consistency(star_tables: dict) -> DataFrame:
    """One row: fact rows, report total, unresolved fact keys, repeated dimension keys.

    Each figure is a one-row aggregate over the stored tables. They run as
    concurrent jobs and come back as six numbers, so no join combines them.
    """
    fact = star_tables["fact"]
    names = ["fact_rows", "report_total", "missing_category", "missing_date",
             "missing_geography", "repeated_dimension_keys"]

    def metric(df: DataFrame, name: str, value=None) -> DataFrame:
        value = F.count(F.lit(1)) if value is None else value
        return df.agg(value.cast("bigint").alias("value")).select(
            F.lit(name).alias("metric"), "value")

    def missing(dim: DataFrame, key: str) -> DataFrame:
        return fact.select(key).join(dim.select(key), key, "left_anti")

    def repeated(dim: DataFrame, key: str) -> DataFrame:
        return dim.groupBy(key).count().where("count > 1").select(
            F.col(key).cast("string").alias("_key"))

    parts = [
        metric(fact, "fact_rows"),
        metric(star_tables["report"], "report_total",
               F.coalesce(F.sum("RecCount"), F.lit(0))),
        metric(missing(star_tables["dim_categories"], "category_id"), "missing_category"),
        metric(missing(star_tables["dim_dates"], "case_id"), "missing_date"),
        metric(missing(star_tables["dim_geography"], "geography_id"), "missing_geography"),
        metric(repeated(star_tables["dim_categories"], "category_id")
               .unionByName(repeated(star_tables["dim_dates"], "case_id"))
               .unionByName(repeated(star_tables["dim_geography"], "geography_id")),
               "repeated_dimension_keys"),
    ]
    values = in_parallel([lambda p=p: p.first()["value"] for p in parts])
    schema = ", ".join(f"{n} bigint" for n in names)
    return fact.sparkSession.createDataFrame([tuple(int(v or 0) for v in values)], schema)
