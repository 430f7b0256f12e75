"""Data-check jobs over all landed rows, their summary and the per-load gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicstar.plans import checks
from civicstar.plans.parallel import in_parallel
from civicstar.session import new_run_dir, use_utc
from civicstar.sources import tables


def _rows(spark, root):
    use_utc(spark)
    return tables.read_request_rows(spark, root)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique(_rows(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(_rows(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted_values(_rows(spark, root))


def check_status_closed(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_status_closed(_rows(spark, root))


def check_open_after_close(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_open_after_close(_rows(spark, root))


def check_new_categories(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_new_categories(_rows(spark, root), tables.read_seed_table(spark, root))


def check_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failure count, severity and status of each check; offending rows are kept
    under the shared folder for inspection."""
    rows, seed = _rows(spark, root), tables.read_seed_table(spark, root)
    failures = keep_offending_rows(rows, seed, new_run_dir(spark, "check_failures"))
    return checks.summary_from_counts([checks.counted(df, name) for name, df in failures.items()])


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The six checks per load date; a load with an error-severity failure is blocked."""
    rows, seed = _rows(spark, root), tables.read_seed_table(spark, root)
    failures = keep_offending_rows(rows, seed, new_run_dir(spark, "gate_failures"), by_load=True)
    return checks.gate_from_failures(rows.select("load_date").distinct(), failures)


def keep_offending_rows(rows: DataFrame, seed: DataFrame, folder: str,
                        by_load: bool = False) -> dict[str, DataFrame]:
    """Write each check's offending rows to ``folder/<check name>``; returns them read back."""
    keys = ["load_date"] if by_load else []
    outputs = {
        "unique_case_id": checks.check_unique(rows, keys),
        "not_null_case_id": checks.check_not_null(rows),
        "accepted_values_case_status": checks.check_accepted_values(rows, keys),
        "case_status_closed_date_mismatch": rows.where(checks.status_mismatch()),
        "open_date_after_closed_date": rows.where(checks.opened_after_closed()),
        "category_new": checks.check_new_categories(rows, seed, keys),
    }
    in_parallel([lambda n=n, df=df: df.write.mode("errorifexists").parquet(f"{folder}/{n}")
                 for n, df in outputs.items()])
    return {n: rows.sparkSession.read.schema(df.schema).parquet(f"{folder}/{n}") for n, df in outputs.items()}


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names).

CHECK_UNIQUE_SQL = """
SELECT case_id, count(*) AS n_rows FROM request_rows
WHERE case_id IS NOT NULL GROUP BY case_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT object_id, load_date, open_datetime FROM request_rows WHERE case_id IS NULL
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT case_status, count(*) AS n_rows FROM request_rows
WHERE case_status IS NOT NULL AND case_status NOT IN (0, 1) GROUP BY case_status
"""

CHECK_STATUS_CLOSED_SQL = """
SELECT case_id, case_status, closed_datetime FROM request_rows
WHERE (case_status = 0 AND closed_datetime IS NULL)
   OR (case_status = 1 AND closed_datetime IS NOT NULL)
"""

CHECK_OPEN_AFTER_CLOSE_SQL = """
SELECT case_id, open_datetime, closed_datetime FROM request_rows
WHERE open_datetime > closed_datetime
"""

CHECK_NEW_CATEGORIES_SQL = """
SELECT DISTINCT r.subject_name, r.reason_name, r.type_name, r.title
FROM request_rows r
WHERE NOT EXISTS (SELECT 1 FROM category_seed s
                  WHERE s.subject_name = r.subject_name AND s.reason_name = r.reason_name
                    AND s.type_name = r.type_name AND s.type_name = r.title)
"""


def _counts_sql(keys: str) -> str:
    """Failure counts of the six checks per ``keys`` (empty for overall)."""
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    join = f"USING ({keys})" if keys else "ON true"
    return f"""
    WITH rl AS (SELECT {sel}
                  count(*) FILTER (WHERE case_id IS NULL) AS not_null_case_id,
                  count(*) FILTER (WHERE (case_status = 0 AND closed_datetime IS NULL)
                         OR (case_status = 1 AND closed_datetime IS NOT NULL))
                    AS case_status_closed_date_mismatch,
                  count(*) FILTER (WHERE open_datetime > closed_datetime)
                    AS open_date_after_closed_date
                FROM request_rows {group}),
         u AS (SELECT {sel} count(*) AS unique_case_id FROM (
                 SELECT {sel} case_id FROM request_rows WHERE case_id IS NOT NULL
                 GROUP BY {sel} case_id HAVING count(*) > 1) {group}),
         a AS (SELECT {sel} count(DISTINCT case_status) AS accepted_values_case_status
               FROM request_rows WHERE case_status NOT IN (0, 1) {group}),
         n AS (SELECT {sel} count(*) AS category_new FROM (
                 SELECT DISTINCT {sel} r.subject_name, r.reason_name, r.type_name, r.title
                 FROM request_rows r
                 WHERE NOT EXISTS (SELECT 1 FROM category_seed s
                    WHERE s.subject_name = r.subject_name AND s.reason_name = r.reason_name
                      AND s.type_name = r.type_name AND s.type_name = r.title)) {group})
    SELECT {sel} rl.not_null_case_id, rl.case_status_closed_date_mismatch,
           rl.open_date_after_closed_date, coalesce(u.unique_case_id, 0) AS unique_case_id,
           coalesce(a.accepted_values_case_status, 0) AS accepted_values_case_status,
           coalesce(n.category_new, 0) AS category_new
    FROM rl LEFT JOIN u {join} LEFT JOIN a {join} LEFT JOIN n {join}
    """


def _summary_sql(keys: str) -> str:
    sel = f"{keys}, " if keys else ""
    checks_ = [("unique_case_id", "warn"), ("not_null_case_id", "warn"),
               ("accepted_values_case_status", "error"),
               ("case_status_closed_date_mismatch", "warn"),
               ("open_date_after_closed_date", "warn"), ("category_new", "warn")]
    parts = " UNION ALL ".join(
        f"SELECT {sel} '{name}' AS check_name, '{sev}' AS severity, "
        f"CAST({name} AS BIGINT) AS failures, "
        f"CASE WHEN {name} = 0 THEN 'pass' ELSE '{sev}' END AS status FROM c"
        for name, sev in checks_)
    return f"WITH c AS ({_counts_sql(keys)}) {parts}"


CHECK_SUMMARY_SQL = _summary_sql("")

QUALITY_GATE_SQL = f"""
WITH s AS ({_summary_sql("load_date")})
SELECT load_date, check_name, severity, failures, status,
       bool_or(status = 'error') OVER (PARTITION BY load_date) AS blocked
FROM s
"""
