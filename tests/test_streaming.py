"""Streams give the batch result whatever the batching, order and restarts."""

import os
import random
import shutil

import pytest

from pyspark.sql import functions as F

from civicstar.operators.latest import current_case_state
from civicstar.plans import checks, loads, reports
from civicstar.sources import feed, tables
from civicstar.sources.warehouse import Warehouse
from civicstar.streaming import pages, state
from tests.builders import request, rows_df, seed_df


def split_by_load(rows, folder, order):
    """Write one file per load date, in the given order (arrival order of the stream)."""
    dates = [r[0] for r in rows.select("load_date").distinct().collect()]
    order(dates)
    for i, d in enumerate(dates):
        rows.where(F.col("load_date") == d).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(len(dates))]


def stream_folders(spark, parts, keeper, checkpoint, landing):
    """Copy the split files into one landing folder in two stages, streaming after each."""
    for stage in (parts[: len(parts) // 2], parts[len(parts) // 2:]):
        for p in stage:
            for f in spark.read.parquet(p).inputFiles():
                shutil.copy(f.replace("file://", ""), f"{landing}/{p.rsplit('/', 1)[-1]}.parquet")
        keeper.run(state.row_stream(spark, landing, max_files_per_trigger=2), checkpoint)


def test_kept_results_in_any_order(spark, data_dir, scratch):
    rows = tables.read_request_rows(spark, f"{data_dir}/odd")
    seed = tables.read_seed_table(spark, f"{data_dir}/odd")
    parts = split_by_load(rows, f"{scratch}/split", random.Random(7).shuffle)
    for keeper, expected in (
            (state.CurrentCases(spark, f"{scratch}/cur"), current_case_state(rows)),
            (state.MonthlyCounts(spark, f"{scratch}/rep", seed), reports.incremental_report(rows, seed)),
            (state.CheckCounts(spark, f"{scratch}/chk", seed), checks.check_summary(rows, seed))):
        landing = f"{keeper.wh.root}-landing"
        os.makedirs(landing)
        stream_folders(spark, parts, keeper, f"{keeper.wh.root}-checkpoint", landing)
        assert loads.same_rows(keeper.result(), expected), type(keeper).__name__


def test_repeated_batch_of_findings(spark, data_dir, scratch):
    rows = tables.read_request_rows(spark, f"{data_dir}/sf0.001")
    seed = tables.read_seed_table(spark, f"{data_dir}/sf0.001")
    keeper = state.CheckCounts(spark, f"{scratch}/s", seed)
    for _ in range(2):
        keeper.save(keeper.findings(rows), 0)
    assert loads.same_rows(keeper.result(), checks.check_summary(rows, seed))


def test_failed_batch_leaves_no_old_counts(spark, scratch, monkeypatch):
    seed = seed_df(spark, [("Roads", "Upkeep", "Crack", "Crack", None)])
    keeper = state.MonthlyCounts(spark, scratch, seed)

    def save(year, load_date, number):
        keeper.save(current_case_state(rows_df(spark, [
            request(1, 1, "Crack", f"{year}-01-05", 1, None, load_date=load_date)])), number)

    save(2022, "20230601", 0)
    with monkeypatch.context() as patch:
        patch.setattr(keeper.wh, "rewrite", lambda table, *rest: (_ for _ in ()).throw(RuntimeError("made up"))
                      if table == "report" else Warehouse.rewrite(keeper.wh, table, *rest))
        with pytest.raises(RuntimeError, match="made up"):
            save(2023, "20230701", 1)
    save(2023, "20230701", 1)
    assert [(r.OpenYear, r.RecCount) for r in keeper.result().collect()] == [(2023, 1)]


def test_page_ingest_restart(spark, data_dir, scratch):
    source = tables.table_path(f"{data_dir}/sf0.01", "feed_pages")
    args = (f"{scratch}/lake", f"{scratch}/quarantine", f"{scratch}/ck")
    pages.run_page_ingest(spark, source, *args)
    pages.run_page_ingest(spark, source, *args)
    landed = pages.read_landed(spark, f"{scratch}/lake")
    expected = feed.ingest_pages(tables.read_feed_pages(spark, f"{data_dir}/sf0.01"))
    assert loads.same_rows(landed, expected)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() == feed.quarantined_pages(
        tables.read_feed_pages(spark, f"{data_dir}/sf0.01")).count()
