"""Questions answered from the monthly category report and the current cases.

The report is small (one row per month and category), but nothing here
depends on that: every aggregate runs partially before its shuffle, and the
only single-partition steps work on one row per calendar month.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicstar.functions.calendar import date_to_instant, utc_date, utc_month, utc_year
from civicstar.operators import categories as cats
from civicstar.operators.latest import current_case_state
from civicstar.plans import star

ALL_SUBJECTS = "(all)"


def report_from_current(current: DataFrame, seed: DataFrame) -> DataFrame:
    """Incremental-mode monthly report straight from current case rows.

    Same result as fact ⋈ categories ⋈ dates, since all three come from the same
    current rows; only the bounded mapping is joined.
    """
    labelled = cats.with_standard_labels(
        current.select("case_id", "open_datetime", *star.LABELS), seed)
    return star._month_report(labelled.select(
        "open_datetime", "subject_name", "reason_name",
        F.col("std_type_name").alias("type_name"), F.col("std_title").alias("title")))


def incremental_report(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Monthly report of the incremental warehouse built from ``rows``."""
    return report_from_current(current_case_state(rows), seed)


def category_catalog(report: DataFrame) -> DataFrame:
    return (report.groupBy("subject_name")
            .agg(F.count_distinct("type_name").alias("type_count"),
                 F.sum("RecCount").cast("bigint").alias("requests")))


def category_breakdown(report: DataFrame) -> DataFrame:
    """Totals per (subject, type) and per subject, with their share of all requests."""
    rolled = (report.rollup("subject_name", "type_name")
              .agg(F.sum("RecCount").cast("bigint").alias("total"),
                   F.grouping_id().alias("_g")))
    # The grand total is one number.
    grand = report.agg(F.sum("RecCount")).first()[0] or 0
    parts = rolled.where("_g < 3").withColumn("_all", F.lit(grand))
    return parts.select(
        F.when(F.col("_g") == 0, F.lit("minor")).otherwise(F.lit("major")).alias("level"),
        "subject_name", F.when(F.col("_g") == 0, F.col("type_name")).alias("type_name"),
        "total", (F.col("total") / F.col("_all")).alias("share"))


def top_categories(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest (subject, reason, type) groups, ranked 1..k."""
    keys = ["subject_name", "reason_name", "type_name"]
    order = [F.col("total").desc()] + [F.col(c).asc_nulls_first() for c in keys]
    totals = report.groupBy(*keys).agg(F.sum("RecCount").cast("bigint").alias("total"))
    top = totals.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", *keys, "total")


def category_seasonality(report: DataFrame) -> DataFrame:
    """Volume by month of year per subject and overall, with the month's share."""
    monthly = report.where(F.col("OpenMonth").isNotNull())
    per_subject = monthly.groupBy("subject_name", "OpenMonth").agg(
        F.sum("RecCount").cast("bigint").alias("total"))
    overall = monthly.groupBy("OpenMonth").agg(F.sum("RecCount").cast("bigint").alias("total")) \
        .select(F.lit(ALL_SUBJECTS).alias("subject_name"), "OpenMonth", "total")
    both = per_subject.unionByName(overall)
    year_totals = both.groupBy(F.col("subject_name").alias("_subject")).agg(
        F.sum("total").alias("_year"))
    joined = both.join(year_totals, both["subject_name"].eqNullSafe(year_totals["_subject"]))
    return joined.select("subject_name", "OpenMonth", "total",
                         (F.col("total") / F.col("_year")).alias("share_of_year"))


def yearly_subject_volume(report: DataFrame) -> DataFrame:
    """Yearly total per subject with the prior year's total and the change."""
    yearly = (report.where(F.col("OpenYear").isNotNull())
              .groupBy("OpenYear", "subject_name")
              .agg(F.sum("RecCount").cast("bigint").alias("total")))
    prior = yearly.select((F.col("OpenYear") + 1).alias("_year"),
                          F.col("subject_name").alias("_subject"),
                          F.col("total").alias("prior_total"))
    joined = yearly.join(prior, (yearly["OpenYear"] == prior["_year"])
                         & yearly["subject_name"].eqNullSafe(prior["_subject"]), "left")
    return joined.select("OpenYear", "subject_name", "total", "prior_total",
                         (F.col("total") - F.col("prior_total")).alias("change"))


def closed_durations(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Current closed cases with a non-negative duration, under standard labels."""
    current = current_case_state(rows).where(F.col("case_status") == 0)
    timed = current.withColumn(
        "duration_minutes",
        star.duration_minutes(F.col("open_datetime"), F.col("closed_datetime")))
    timed = timed.where(F.col("duration_minutes") >= 0)
    return cats.with_standard_labels(timed, seed).select(
        "subject_name", F.col("std_type_name").alias("type_name"), "duration_minutes",
        utc_year(F.col("open_datetime")).alias("open_year"))


def resolution_time_by_category(rows: DataFrame, seed: DataFrame) -> DataFrame:
    return (closed_durations(rows, seed).groupBy("subject_name", "type_name")
            .agg(F.count(F.lit(1)).alias("closed_cases"),
                 F.avg(F.col("duration_minutes") / 60.0).alias("mean_hours"),
                 F.max("duration_minutes").alias("max_minutes")))


def resolution_benchmarks(rows: DataFrame, seed: DataFrame, percent: int = 90) -> DataFrame:
    """How many of a year's cases were closed as fast as ``percent`` of the year before's.

    Cases are counted per category, year and minute first, so a window holds distinct
    durations and not cases. Categories without a case in the year before are left out.
    """
    group = ["subject_name", "type_name", "open_year"]
    minutes = closed_durations(rows, seed).groupBy(*group, "duration_minutes").agg(F.count(F.lit(1)).alias("n"))
    all_of = Window.partitionBy(*group)
    reached = minutes.select("*", F.sum("n").over(all_of.orderBy("duration_minutes")).alias("so_far"),
                             F.sum("n").over(all_of).alias("total")).where(F.col("so_far") * 100 >= F.col("total") * percent)
    benchmarks = reached.groupBy(*group).agg(F.min("duration_minutes").alias("benchmark_minutes")).select(
        F.col("subject_name").alias("_s"), F.col("type_name").alias("_t"), (F.col("open_year") + 1).alias("_y"),
        "benchmark_minutes")
    judged = minutes.join(benchmarks, F.col("subject_name").eqNullSafe(F.col("_s"))
                          & F.col("type_name").eqNullSafe(F.col("_t")) & (F.col("open_year") == F.col("_y")))
    within = F.when(F.col("duration_minutes") <= F.col("benchmark_minutes"), F.col("n")).otherwise(0)
    return judged.groupBy(*group, "benchmark_minutes").agg(
        F.sum("n").alias("closed_cases"), F.sum(within).alias("within_benchmark")).select(
        *group, "benchmark_minutes", "closed_cases", "within_benchmark",
        (F.col("within_benchmark") / F.col("closed_cases")).alias("within_share"))


def approx_resolution_quantiles(rows: DataFrame, seed: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile minutes per category (rank error <= n/accuracy)."""
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    out = (closed_durations(rows, seed).groupBy("subject_name", "type_name")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select("subject_name", "type_name", "n",
                      F.col("_q")[0].cast("bigint").alias("p50_minutes"),
                      F.col("_q")[1].cast("bigint").alias("p90_minutes"))


def open_backlog_by_month(rows: DataFrame) -> DataFrame:
    """Cases still open at the end of each month, with opened and closed counts.

    Each case adds +1 from its open month and -1 from the month of the later of
    its open and close times, so a running sum over months gives the backlog.
    Only one row per month is ever gathered, however many cases there are.
    """
    cur = current_case_state(rows).where(F.col("open_datetime").isNotNull())
    opened_month = F.trunc(utc_date(F.col("open_datetime")), "month")
    leave = F.greatest(F.col("open_datetime"), F.col("closed_datetime"))
    events = cur.select(
        opened_month.alias("open_m"),
        F.trunc(utc_date(F.col("closed_datetime")), "month").alias("close_m"),
        F.trunc(utc_date(leave), "month").alias("leave_m"))
    opened = events.groupBy(F.col("open_m").alias("m")).agg(F.count(F.lit(1)).alias("opened"))
    closed = (events.where(F.col("close_m").isNotNull())
              .groupBy(F.col("close_m").alias("m")).agg(F.count(F.lit(1)).alias("closed")))
    left = (events.where(F.col("close_m").isNotNull())
            .groupBy(F.col("leave_m").alias("m")).agg(F.count(F.lit(1)).alias("left")))
    bounds = events.agg(F.min("open_m").alias("lo"), F.max("open_m").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m"))
    per_month = (months.join(opened, "m", "left").join(closed, "m", "left")
                 .join(left, "m", "left").fillna(0, ["opened", "closed", "left"]))
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Leaving events dated before the first month cannot occur (leave >= open).
    return per_month.select(
        date_to_instant(F.col("m")).alias("month_start"),
        F.sum(F.col("opened") - F.col("left")).over(running).cast("bigint").alias("open_cases"),
        F.col("opened").cast("bigint").alias("opened"),
        F.col("closed").cast("bigint").alias("closed"))


@F.pandas_udf(StringType())
def case_fold(labels: pd.Series) -> pd.Series:
    """Unicode case folding, which Spark's own functions lack (STRASSE and Straße agree)."""
    return labels.str.casefold()


def stale_open_cases(rows: DataFrame, seed: DataFrame, idle_days: int = 90) -> DataFrame:
    """Open cases without an update for more than ``idle_days``, per category and age in years.

    Time is counted up to 00:00 UTC on the newest load date. A case that was never updated
    counts from when it was opened.
    """
    newest = rows.agg(F.max("load_date")).first()[0]
    day = 86_400_000_000
    now = F.unix_micros(F.to_timestamp(F.concat(F.lit(newest), F.lit(" +0000")), "yyyyMMdd Z"))
    cases = current_case_state(rows).where("case_status = 1").select(
        "open_datetime", *star.LABELS, F.unix_micros(F.coalesce("last_update_datetime", "open_datetime")).alias("active"))
    stale = cats.with_standard_labels(cases.where(now - F.col("active") > idle_days * day), seed)
    return (stale.groupBy("subject_name", F.col("std_type_name").alias("type_name"),
                          F.floor((now - F.unix_micros("open_datetime")) / (365 * day)).alias("age_years"))
            .agg(F.count(F.lit(1)).alias("stale_cases"),
                 F.floor((now - F.min("active")) / day).alias("longest_idle_days")))


def normal_form(label):
    """Label with Unicode white-space runs collapsed to one space, trimmed, case-folded.

    Meant for distinct labels: folding runs in Python, a batch at a time.
    """
    return case_fold(F.trim(F.regexp_replace(label, r"[\p{IsWhite_Space}]+", " ")))


def suggest_label_mappings(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Mapping rows proposed for unmapped tuples that match a mapped tuple up to
    case and white space, with the number of rows carrying each tuple."""
    labels = star.LABELS
    counts = (rows.where(F.greatest(*[F.col(c).isNull() for c in labels]) == F.lit(False))
              .groupBy(*labels).agg(F.count(F.lit(1)).alias("rows")))
    unmapped = cats.unmapped_rows(counts, seed)
    keyed = unmapped.select("*", *[normal_form(F.col(c)).alias(f"_n{i}")
                                   for i, c in enumerate(labels)])
    s = (seed.select(
        F.col("type_name").alias("matched_type_name"), "std_type_name", "std_title",
        *[normal_form(F.col(c)).alias(f"_n{i}") for i, c in enumerate(labels)]))
    joined = keyed.join(s, [f"_n{i}" for i in range(len(labels))])
    return joined.select(*labels, "matched_type_name", "std_type_name", "std_title",
                         F.col("rows").cast("bigint").alias("rows"))


def channel_mix_by_month(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Share of each month's current cases per subject by intake channel.

    The channel is the mapping's source of the case's label tuple ('App', 'Web',
    ...), 'none' for mapped tuples without one, and 'NEW' for unmapped tuples.
    """
    current = current_case_state(rows).select("case_id", "open_datetime", *star.LABELS)
    labelled = cats.with_standard_labels(current, seed)
    keys = [utc_year(F.col("open_datetime")).alias("OpenYear"),
            utc_month(F.col("open_datetime")).alias("OpenMonth"), F.col("subject_name")]
    # A tuple with a missing label matches no mapping.
    unmapped = F.greatest(*[F.col(c).isNull() for c in star.LABELS])
    channel = F.when(unmapped, F.lit("NEW")).otherwise(F.coalesce("source", F.lit("none")))
    counts = (labelled.groupBy(*keys, channel.alias("channel"))
              .agg(F.count(F.lit(1)).alias("requests")))
    totals = counts.groupBy(F.col("OpenYear").alias("_y"), F.col("OpenMonth").alias("_m"),
                            F.col("subject_name").alias("_s")).agg(F.sum("requests").alias("_t"))
    joined = counts.join(totals, counts["OpenYear"].eqNullSafe(totals["_y"])
                         & counts["OpenMonth"].eqNullSafe(totals["_m"])
                         & counts["subject_name"].eqNullSafe(totals["_s"]))
    return joined.select("OpenYear", "OpenMonth", "subject_name", "channel", "requests",
                         (F.col("requests") / F.col("_t")).alias("share"))
