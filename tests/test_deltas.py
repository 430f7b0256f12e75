"""Deltas that open new months, hold nothing, or follow an incomplete fetch."""

import json

import pytest

from civicstar import schemas
from civicstar.operators.latest import current_case_state
from civicstar.plans import loads, reports
from civicstar.sources import feed
from civicstar.sources.warehouse import Warehouse
from civicstar.streaming.state import MonthlyCounts
from tests.builders import request, rows_df, seed_df, ts

SEED = [("Roads", "Upkeep", "Pothole", "Pothole", None)]
JANUARY = request(1, 1, "Pothole", "2023-01-05T10:00", 0, "2023-01-06T10:00")
FEBRUARY = request(2, 2, "Pothole", "2023-02-05T10:00", 1, None, load_date="20230701")
NO_CASE = request(None, 3, "Pothole", "2023-03-05T10:00", 1, None)


def months(tables):
    return sorted((r.OpenYear, r.OpenMonth, r.RecCount) for r in tables["report"].collect())


@pytest.mark.parametrize("batches, expected", [
    ([[JANUARY], [FEBRUARY]], [(2023, 1, 1), (2023, 2, 1)]),
    ([[JANUARY], []], [(2023, 1, 1)]),
    ([[], [JANUARY]], [(2023, 1, 1)]),
    ([[]], []),
    ([[NO_CASE], [JANUARY]], [(2023, 1, 1)]),
])
def test_loads_one_by_one(spark, scratch, batches, expected):
    seed = seed_df(spark, SEED)
    wh = Warehouse(spark, f"{scratch}/batch")
    counts = MonthlyCounts(spark, f"{scratch}/months", seed)
    for number, batch in enumerate(batches):
        rows = rows_df(spark, batch)
        tables = loads.build_incremental(wh, rows.where("case_id IS NOT NULL"), seed)
        for _ in range(2):  # A batch that is run again changes nothing.
            counts.save(current_case_state(rows), number)
    assert months(tables) == expected
    assert months({"report": counts.result()}) == expected
    assert super(MonthlyCounts, counts).result().count() == len(expected)


def test_full_build_of_nothing(spark, scratch):
    tables = loads.build_full(Warehouse(spark, scratch), rows_df(spark, []), seed_df(spark, SEED))
    assert tables["dim_dates"].count() == 0 and tables["dim_categories"].count() == 1


@pytest.mark.parametrize("body, count", [
    ('{"features": []}', 0),
    ('{"features": [{"attributes": {}}, {}]}', 2),
    ('{"features": []} trailing', None),
    ('{"features": []}, {"features": []}', None),
    ('{"features": "[1,2]"}', None),
    ('{"features": [{"attributes": {', None),
    ('{"error": {"code": 500}}', None),
    ("", None), (None, None),
])
def test_page_bodies(spark, body, count):
    pages = spark.createDataFrame([(body,)], "body string")
    assert pages.select(feed.feature_count(pages["body"])).first()[0] == count


def _sources(spark, bodies):
    """One dataset edited since its last load, with one page per body at its own offset."""
    meta = spark.createDataFrame([(2023, ts("2023-09-01T00:00"), 200, (1693526400000,))],
                                 schemas.FEED_META_SCHEMA)
    pages = spark.createDataFrame([(k, 2023, offset, ts("2023-09-01T00:01"), body)
                                   for k, (offset, body) in enumerate(bodies)], schemas.FEED_PAGES_SCHEMA)
    return loads.Sources(rows_df(spark, [JANUARY]), pages, meta,
                         spark.createDataFrame([], schemas.LEDGER_SCHEMA), seed_df(spark, SEED))


def test_failed_page_keeps_the_mark(spark, scratch):
    good = json.dumps({"features": [{"attributes": {
        "CASEID": 9, "OBJECTID": 9, "SUBJECTNAME": "Roads", "REASONNAME": "Upkeep", "TYPENAME": "Pothole",
        "TITLE": "Pothole", "OPENEDDATETIME": 1693500000000, "CASESTATUS": 1, "LastUpdateDate": 1693500000000}}]})
    failed = '{"error": {"code": 500}}'
    runner = loads.LoadRunner(spark, scratch)
    stopped = runner.refresh(_sources(spark, [(0, good), (200, failed)]))
    assert (stopped.changed_years, stopped.incomplete_years, stopped.delta_rows) == ([], [2023], 0)
    assert runner.ledger().count() == 0
    assert runner.refresh(_sources(spark, [(0, good)]), years=[2022]).changed_years == []
    done = runner.refresh(_sources(spark, [(0, good), (200, failed), (200, good)]))
    assert done.changed_years == [2023] and done.incomplete_years == []
    assert runner.ledger().count() == 1


@pytest.fixture
def blocked(spark, monkeypatch):
    """A feed with a made-up case status that no check accepts."""
    record = {"attributes": {"CASEID": 9, "OBJECTID": 9, "OPENEDDATETIME": 1693500000000, "CASESTATUS": 2}}
    src = _sources(spark, [(0, json.dumps({"features": [record]}))])
    monkeypatch.setattr(loads.Sources, "from_folder", lambda spark, root: src)
    return src


def test_missing_follow_up_page_keeps_the_mark(spark, scratch):
    runner = loads.LoadRunner(spark, scratch)
    truncated = '{"features": [], "exceededTransferLimit": true}'.replace("[]", '[{"attributes": {"OBJECTID": 1}}]')
    stopped = runner.refresh(_sources(spark, [(0, truncated)]))
    assert [(y.missing_pages, y.loaded_rows, y.mark) for y in stopped.years] == [(1, 0, 0)]
    assert runner.ledger().count() == 0
    done = runner.refresh(_sources(spark, [(0, truncated), (1, '{"features": []}')]))
    # Nothing changed, so no folder was written.
    assert [(r.year, r.record_cnt, r.pq_path) for r in done.ledger_rows.collect()] == [(2023, 0, None)]


def test_fewer_records_than_announced_keep_the_mark(spark, scratch):
    runner = loads.LoadRunner(spark, scratch)
    record = {"attributes": {"CASEID": 9, "OBJECTID": 9, "OPENEDDATETIME": 1693500000000, "CASESTATUS": 1}}
    twice = json.dumps({"features": [record, record]})
    announced = spark.createDataFrame([(2023, 2)], "year bigint, expected_rows bigint")
    short = runner.refresh(_sources(spark, [(0, twice)]), expected=announced)
    assert [(y.missing_rows, y.loaded_rows, y.complete) for y in short.years] == [(1, 2, False)]
    assert runner.ledger().count() == 0 and short.tables["fact"].count() == 2
    other = json.dumps({"features": [record, {"attributes": {"CASEID": 10, "OBJECTID": 10}}]})
    assert runner.refresh(_sources(spark, [(0, other)]), expected=announced).changed_years == [2023]


def test_labels_match_up_to_case_folding(spark):
    seed = seed_df(spark, [("Straße", "ΟΔΟΣ", "Pothole", "Pothole", None)])
    rows = rows_df(spark, [request(1, 1, "POTHOLE", "2023-01-05T10:00", 1, None, subject="STRASSE", reason="οδος"),
                           request(2, 2, "Potholeı", "2023-01-05T10:00", 1, None, subject="STRASSE", reason="οδος")])
    assert [r.type_name for r in reports.suggest_label_mappings(rows, seed).collect()] == ["POTHOLE"]


def test_channel_of_unmapped_rows(spark):
    rows = rows_df(spark, [request(1, 1, "Pothole", "2023-01-05T10:00", 1, None),
                           request(2, 2, "Pothole", "2023-01-05T10:00", 1, None, subject=None),
                           request(3, 3, "Other", "2023-01-05T10:00", 1, None)])
    found = {(r.subject_name, r.channel): r.requests
             for r in reports.channel_mix_by_month(rows, seed_df(spark, SEED)).collect()}
    assert found == {("Roads", "none"): 1, (None, "NEW"): 1, ("Roads", "NEW"): 1}
