"""Streaming jobs over the landed tables, each run until all input is processed.

Each job keeps its checkpoint and state under a fresh folder in the shared
checkpoint folder; rerunning a job with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicstar.session import new_run_dir, use_utc
from civicstar.sources import tables
from civicstar.streaming import pages, state


def stream_ingest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Feed pages as a stream into typed lake rows (invalid pages quarantined)."""
    use_utc(spark)
    folder = new_run_dir(spark, "stream_pages")
    pages.run_page_ingest(spark, tables.table_path(root, "feed_pages"), f"{folder}/lake",
                          f"{folder}/quarantine", f"{folder}/checkpoints")
    return pages.read_landed(spark, f"{folder}/lake")


def _result(spark: SparkSession, root: str, label: str, kept) -> DataFrame:
    """Stream all landed rows through ``kept`` (a folder's keeper of a result) and return the result."""
    use_utc(spark)
    folder = new_run_dir(spark, label)
    keeper = kept(f"{folder}/state")
    keeper.run(state.row_stream(spark, tables.table_path(root, "request_rows")), f"{folder}/checkpoint")
    return keeper.result()


def stream_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every case, kept while rows arrive."""
    return _result(spark, root, "stream_current", lambda path: state.CurrentCases(spark, path))


def stream_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """The monthly category report, kept while rows arrive."""
    seed = tables.read_seed_table(spark, root)
    return _result(spark, root, "stream_report", lambda path: state.MonthlyCounts(spark, path, seed))


def stream_check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts of the data checks, kept while rows arrive."""
    seed = tables.read_seed_table(spark, root)
    return _result(spark, root, "stream_checks", lambda path: state.CheckCounts(spark, path, seed))
