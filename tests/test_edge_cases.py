"""Hand-worked cases: a three-row mapping and eight requests with known results."""

import pytest
from pyspark.sql import functions as F

from civicstar.operators.latest import current_case_state
from civicstar.plans import checks, loads, star
from civicstar.sources.warehouse import Warehouse
from tests.builders import request, rows_df, seed_df

SEED = [
    ("Roads", "Upkeep", "Crack", "Crack", None),
    ("Roads", "Upkeep", "Crack - App", "Crack", "App"),
    ("Parks", "Trees", "Limb", "Limb", None),
]

REQUESTS = [
    request(1, 1, "Crack", "2023-01-01 00:00:00", 0, "2023-01-01 00:36:00"),
    request(2, 2, "Crack - App", "2023-01-05 00:00:50", 0, "2023-01-05 00:01:10"),
    request(3, 3, "Crack", "2023-02-01 10:00:00", 1, None),
    request(4, 4, "Crack", "2023-02-01 10:00:00", 1, None),
    request(5, 5, "Sinkhole", "2023-02-02 00:00:00", 0, None),
    request(6, 6, "Crack", "2023-03-01 00:01:30", 1, "2023-03-01 00:00:00"),
    request(1, 7, "Crack", "2022-12-31 23:00:00", 0, "2022-12-31 23:30:00"),
    request(None, 8, "Crack", "2023-03-02 00:00:00", 1, None),
]


@pytest.fixture(scope="module")
def rows(spark):
    return rows_df(spark, REQUESTS)


@pytest.fixture(scope="module")
def seed(spark):
    return seed_df(spark, SEED)


def report_of(df):
    return sorted((r.type_name, r.OpenYear, r.OpenMonth, r.RecCount) for r in df.collect())


def test_full_mode(rows, seed):
    tables = star.build_full(rows, seed)
    assert [tables[t].count() for t in ("dim_categories", "dim_dates", "dim_geography")] == [3, 7, 1]
    assert sorted(r.object_id for r in tables["fact"].collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert report_of(tables["report"]) == [
        ("Crack", 2022, 12, 1), ("Crack", 2023, 1, 2), ("Crack", 2023, 2, 2), ("Crack", 2023, 3, 2)]


def test_incremental_mode(spark, rows, seed, scratch):
    tables = loads.build_incremental(Warehouse(spark, scratch), rows, seed)
    assert [tables[t].count() for t in ("dim_categories", "dim_dates", "dim_geography")] == [4, 6, 1]
    assert sorted(r.object_id for r in tables["fact"].collect()) == [1, 2, 3, 4, 5, 6]
    assert report_of(tables["report"]) == [
        ("Crack", 2023, 1, 2), ("Crack", 2023, 2, 2), ("Crack", 2023, 3, 1),
        ("Sinkhole", 2023, 2, 1)]
    new = tables["dim_categories"].where("source = 'NEW'").collect()
    assert [(r.type_name, r.orig_type_name) for r in new] == [("Sinkhole", "Sinkhole")]


def test_durations(rows):
    dates = {r.open_datetime.isoformat()[:19]: r for r in star.dim_dates_full(rows).collect()}
    first = dates["2023-01-01T00:00:00"]
    assert (first.duration_minutes, first.duration_hours, first.duration_days) == (36, 0.6, 0.03)
    short = dates["2023-01-05T00:00:50"]
    assert (short.duration_minutes, short.duration_hours, short.duration_days) == (0, 0.0, 0.0)
    inverted = dates["2023-03-01T00:01:30"]
    assert (inverted.duration_minutes, inverted.duration_hours) == (-1, -0.02)
    assert str(inverted.duration_days) == "0.0"
    late = dates["2022-12-31T23:00:00"]
    assert (late.duration_minutes, late.duration_hours, late.duration_days) == (30, 0.5, 0.02)
    assert dates["2023-02-01T10:00:00"].duration_minutes is None


def test_check_failures(rows, seed):
    summary = {r.check_name: r for r in checks.check_summary(rows, seed).collect()}
    assert [summary[name].failures for name, _ in checks.CHECKS] == [1, 1, 0, 2, 1, 1]
    assert summary["accepted_values_case_status"].status == "pass"
    assert summary["unique_case_id"].status == "warn"


def test_status_two_blocks_and_null_status_passes(spark, seed):
    batch = rows_df(spark, [
        request(10, 10, "Crack", "2023-01-01 00:00:00", 2, None),
        request(11, 11, "Crack", "2023-01-01 00:00:00", None, None),
        request(12, 12, "Crack", "2023-01-01 00:00:00", None, "2023-01-02 00:00:00"),
    ])
    summary = {r.check_name: r for r in checks.check_summary(batch, seed).collect()}
    assert summary["accepted_values_case_status"].failures == 1
    assert summary["accepted_values_case_status"].status == "error"
    assert summary["case_status_closed_date_mismatch"].failures == 0
    gate = checks.quality_gate(batch, seed).collect()
    assert all(r.blocked for r in gate)
    with pytest.raises(checks.GateError):
        checks.assert_gate_passes(batch, seed)
    eased = checks.assert_gate_passes(batch, seed, {"accepted_values_case_status": "warn"})
    assert {r.check_name: r.status for r in eased.collect()}["accepted_values_case_status"] == "warn"


def test_null_subject_gets_null_source(spark, seed):
    batch = rows_df(spark, [request(20, 20, "Crack", "2023-01-01 00:00:00", 1, None,
                                    subject=None)])
    dim = star.dim_categories_incremental(batch, seed).where(F.col("subject_name").isNull())
    assert [(r.type_name, r.source) for r in dim.collect()] == [("Crack", None)]


def test_seed_mapping_sinkhole_later_keeps_id(spark, rows, seed, scratch):
    wh = Warehouse(spark, scratch)
    before = loads.build_incremental(wh, rows, seed)
    old_id = before["dim_categories"].where("orig_type_name = 'Sinkhole'").first().category_id
    wider = seed.unionByName(seed_df(spark, [("Roads", "Upkeep", "Sinkhole", "Pothole", None)]))
    after = loads.build_incremental(wh, rows.where(F.lit(False)), wider)
    row = after["dim_categories"].where("orig_type_name = 'Sinkhole'").first()
    assert (row.category_id, row.type_name, row.source) == (old_id, "Pothole", None)
    assert report_of(after["report"])[-1] == ("Pothole", 2023, 2, 1)


def test_case_moving_year_leaves_old_partition(spark, seed, scratch):
    wh = Warehouse(spark, scratch)
    first = rows_df(spark, [REQUESTS[6]])
    second = rows_df(spark, [REQUESTS[0][:-1] + ("20230703",)])
    loads.build_incremental(wh, first, seed)
    tables = loads.build_incremental(wh, second, seed)
    by_year = wh.read("dim_dates", loads.STORED["dim_dates"]).select("case_id", "open_year").collect()
    assert [(r.case_id, r.open_year) for r in by_year] == [(1, 2023)]
    assert tables["fact"].first().object_id == 1


def test_repeat_versions_pick_latest_update(spark):
    batch = rows_df(spark, [
        request(30, 31, "Crack", "2023-01-01 00:00:00", 1, None, updated="2023-01-01 00:00:00"),
        request(30, 30, "Crack", "2023-01-01 00:00:00", 0, "2023-01-02 00:00:00",
                updated="2023-01-03 00:00:00"),
        request(30, 32, "Crack", "2023-01-01 00:00:00", 1, None, updated=None),
    ])
    assert current_case_state(batch).first().object_id == 30
