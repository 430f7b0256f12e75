"""The six data-quality checks, their summary and the per-load quality gate.

Each check returns its offending rows (or values), so they can be kept for
inspection. The summary counts them in one pass where possible: row-level checks
are conditional counts over a single scan; the distinct-valued checks aggregate
map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.operators import categories as cats

ACCEPTED_STATUS = (0, 1)

# Check names with their severity, in reporting order.
CHECKS = [
    ("unique_case_id", "warn"),
    ("not_null_case_id", "warn"),
    ("accepted_values_case_status", "error"),
    ("case_status_closed_date_mismatch", "warn"),
    ("open_date_after_closed_date", "warn"),
    ("category_new", "warn"),
]
SEVERITY = dict(CHECKS)


def status_mismatch() -> Column:
    """Closed without a close time, or open with one; other statuses never fail."""
    status, closed = F.col("case_status"), F.col("closed_datetime")
    return F.coalesce(((status == 0) & closed.isNull()) | ((status == 1) & closed.isNotNull()),
                      F.lit(False))


def opened_after_closed() -> Column:
    return F.coalesce(F.col("open_datetime") > F.col("closed_datetime"), F.lit(False))


def not_accepted(values=ACCEPTED_STATUS) -> Column:
    return F.coalesce(~F.col("case_status").isin(*values), F.lit(False))


def check_unique(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Non-NULL case ids occurring in more than one row, with their row count."""
    keys = keys or []
    return (rows.where(F.col("case_id").isNotNull())
            .groupBy(*keys, "case_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .where("n_rows > 1"))


def check_not_null(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("case_id").isNull()).select("object_id", "load_date", "open_datetime")


def check_accepted_values(rows: DataFrame, keys: list[str] | None = None,
                          values=ACCEPTED_STATUS) -> DataFrame:
    """Distinct non-NULL status values outside ``values``, with their row count."""
    keys = keys or []
    return (rows.where(not_accepted(values))
            .groupBy(*keys, "case_status").agg(F.count(F.lit(1)).alias("n_rows")))


def check_status_closed(rows: DataFrame) -> DataFrame:
    return rows.where(status_mismatch()).select("case_id", "case_status", "closed_datetime")


def check_open_after_close(rows: DataFrame) -> DataFrame:
    return rows.where(opened_after_closed()).select("case_id", "open_datetime", "closed_datetime")


def check_new_categories(rows: DataFrame, seed: DataFrame,
                         keys: list[str] | None = None) -> DataFrame:
    """Distinct label tuples missing from the mapping (title compared with the
    mapping's type name; a NULL label never matches)."""
    keys = keys or []
    observed = rows.select(*keys, *schemas.LABELS).distinct()
    return cats.unmapped_rows(observed, seed)


def summary_rows(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Turn one wide row of failure counts (per key) into one row per check."""
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in CHECKS)
    long = counts.select(*keys, F.expr(f"stack({len(CHECKS)}, {stack}) as (check_name, failures)"))
    severity = F.create_map(*[x for name, sev in CHECKS for x in (F.lit(name), F.lit(sev))])
    return long.select(
        *keys, "check_name", severity[F.col("check_name")].alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass"))
        .otherwise(severity[F.col("check_name")]).alias("status"))


def check_counts(rows: DataFrame, seed: DataFrame, keys: list[str]) -> DataFrame:
    """Failure count of every check per ``keys``, as one wide row per key.

    Row-level checks are conditional counts over one scan; the distinct-valued
    checks are aggregated per key and joined back (their results are small: one
    row per key).
    """
    row_level = rows.groupBy(*keys).agg(
        F.count_if(F.col("case_id").isNull()).alias("not_null_case_id"),
        F.count_if(status_mismatch()).alias("case_status_closed_date_mismatch"),
        F.count_if(opened_after_closed()).alias("open_date_after_closed_date"))
    unique = check_unique(rows, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("unique_case_id"))
    accepted = check_accepted_values(rows, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accepted_values_case_status"))
    new = check_new_categories(rows, seed, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("category_new"))
    out = row_level
    for part in (unique, accepted, new):
        out = out.join(part, keys, "left")
    return out.fillna(0)


def summary_from_counts(parts: list[DataFrame], severities: dict[str, str] | None = None) -> DataFrame:
    """One row per check from one-row count frames ``(check_name, failures)``.

    The parts are stacked with a union (no join), then severity and status added.
    ``severities`` overrides the usual severity ('warn' or 'error') of the checks it names.
    """
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    severity = F.create_map(*[x for name, sev in (SEVERITY | (severities or {})).items() for x in (F.lit(name), F.lit(sev))])
    return long.select(
        "check_name", severity[F.col("check_name")].alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass"))
        .otherwise(severity[F.col("check_name")]).alias("status"))


def counted(df: DataFrame, name: str) -> DataFrame:
    """``(check_name, failures)`` for the rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), "failures")


def check_summary(rows: DataFrame, seed: DataFrame, severities: dict[str, str] | None = None) -> DataFrame:
    """One row per check with failures, severity and status (pass/warn/error)."""
    row_level = rows.agg(
        F.count_if(F.col("case_id").isNull()).alias("not_null_case_id"),
        F.count_if(status_mismatch()).alias("case_status_closed_date_mismatch"),
        F.count_if(opened_after_closed()).alias("open_date_after_closed_date"))
    names = ["not_null_case_id", "case_status_closed_date_mismatch",
             "open_date_after_closed_date"]
    stacked = row_level.select(F.expr(
        f"stack(3, {', '.join(f'{chr(39)}{n}{chr(39)}, {n}' for n in names)})"
        " as (check_name, failures)"))
    parts = {
        "unique_case_id": counted(check_unique(rows), "unique_case_id"),
        "accepted_values_case_status": counted(check_accepted_values(rows),
                                               "accepted_values_case_status"),
        "category_new": counted(check_new_categories(rows, seed), "category_new"),
    }
    ordered = [parts.get(name) for name, _ in CHECKS if name in parts]
    return summary_from_counts([*ordered, stacked], severities)


def blocking() -> Column:
    """True when any error-severity check has failures."""
    errors = [F.col(name) > 0 for name, sev in CHECKS if sev == "error"]
    out = errors[0]
    for e in errors[1:]:
        out = out | e
    return out


def gate_from_failures(loads: DataFrame, failures: dict[str, DataFrame]) -> DataFrame:
    """The gate for each ``load_date`` of ``loads``, from the offending rows of each check."""
    counts = loads
    for name, rows in failures.items():
        counts = counts.join(rows.groupBy("load_date").agg(F.count(F.lit(1)).alias(name)), "load_date", "left")
    counts = counts.fillna(0, list(failures)).withColumn("blocked", blocking())
    return summary_rows(counts, ["load_date", "blocked"]).select(
        "load_date", "check_name", "severity", "failures", "status", "blocked")


def quality_gate(rows: DataFrame, seed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The checks per load date; ``blocked`` marks every row of a load with an error."""
    keys = keys or ["load_date"]
    counts = check_counts(rows, seed, keys).withColumn("blocked", blocking())
    return summary_rows(counts, keys + ["blocked"]).select(
        *keys, "check_name", "severity", "failures", "status", "blocked")


def assert_gate_passes(rows: DataFrame, seed: DataFrame, severities: dict[str, str] | None = None) -> DataFrame:
    """Run the checks on a staged batch; raise if an error-severity check fails.

    Returns the summary (one row per check) for logging.
    """
    summary = check_summary(rows, seed, severities)
    failed = [r for r in summary.collect() if r["status"] == "error"]
    if failed:
        raise GateError(f"data checks failed with severity error: {[r.asDict() for r in failed]}")
    return summary


class GateError(RuntimeError):
    """An error-severity data check failed; the model build must not run."""
