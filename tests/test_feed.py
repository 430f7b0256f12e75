"""Feed page parsing, paging plans and change detection on hand-built pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.sources import feed
from civicstar.sources.live import live_pages

FETCHED = dt.datetime(2024, 1, 2, 6, 0, 0, tzinfo=dt.timezone.utc)


def feature(case_id, object_id, geometry=True, **extra):
    attrs = {"CASEID": case_id, "OBJECTID": object_id, "SUBJECTNAME": "Roads",
             "REASONNAME": "Upkeep", "TYPENAME": "Crack", "TITLE": "Crack",
             "OPENEDDATETIME": 1672531200123, "CASESTATUS": 1, "CLOSEDDATETIME": None,
             "XCOORD": -10390000.5, "YCOORD": 5610000.25, "LastUpdateDate": 1672531300000}
    attrs.update(extra)
    out = {"attributes": attrs}
    if geometry:
        out["geometry"] = {"x": -93.25, "y": 44.9}
    return out


def page(page_id, year, offset, body, fetched=FETCHED):
    text = body if isinstance(body, str) else json.dumps(body)
    return (page_id, year, offset, fetched, text)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        page(1, 2023, 0, {"features": [feature(1, 10), feature(2, 11, geometry=False)]}),
        # Made-up error response, later retried at the same offset.
        page(2, 2023, 2, {"error": {"code": 500, "message": "Unable to complete operation."}}),
        page(3, 2023, 2, {"features": [feature(3, 12, PUBLICNOTE="extra"), feature(1, 10)]},
             FETCHED + dt.timedelta(seconds=5)),
        page(4, 2022, 0, {"features": []}),
        page(5, 2022, 0, "not json at all"),
        page(6, 2022, 5, {"features": [{"attributes": {"caseid": 99, "OBJECTID": 13}}]}),
    ]
    return spark.createDataFrame(rows, schemas.FEED_PAGES_SCHEMA)


def test_inventory(pages):
    inv = {r.page_id: r for r in feed.page_inventory(pages).collect()}
    assert [(inv[i].valid, inv[i].feature_count) for i in range(1, 7)] == [
        (True, 2), (False, None), (True, 2), (True, 0), (False, None), (True, 1)]
    # The error page is superseded by the later valid retry at its offset.
    assert [inv[i].superseded for i in range(1, 7)] == [False, True, False, False, False, False]
    later = pages.where("page_id = 4").withColumn("page_id", F.lit(7).cast("bigint")) \
        .withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 minute"))
    inv2 = {r.page_id: r for r in feed.page_inventory(pages.unionByName(later)).collect()}
    assert inv2[4].superseded and not inv2[7].superseded


def test_flatten_and_ingest(pages):
    flat = feed.flatten_features(pages).collect()
    assert len(flat) == 5
    by_key = {(r.page_id, r.feature_index): r for r in flat}
    assert by_key[(1, 1)].geometry_x is None
    assert by_key[(6, 0)].CASEID is None and by_key[(6, 0)].OBJECTID == 13
    rows = feed.ingest_pages(pages).collect()
    assert len(rows) == 5
    r = [x for x in rows if x.object_id == 12][0]
    assert r.open_datetime == dt.datetime(2023, 1, 1, 0, 0, 0, 123000)
    assert (r.source_year, r.load_date, r.title) == (2023, "20240102", "Crack")
    assert [x.page_id for x in feed.quarantined_pages(pages).collect()] == [2, 5]


def test_bad_value_fails_the_job(spark):
    bad = spark.createDataFrame(
        [page(1, 2023, 0, {"features": [feature("not-a-number", 10)]})], schemas.FEED_PAGES_SCHEMA)
    with pytest.raises(Exception):
        feed.ingest_pages(bad).collect()


def test_page_offsets(spark):
    plan = spark.createDataFrame([(2020, 2000, 1000), (2021, 2001, 1000), (2022, 0, 1000),
                                  (2023, None, 1000), (2024, 5, 0)],
                                 "year bigint, cnt bigint, size bigint")
    got = sorted((r.year, r.result_offset) for r in feed.page_offsets(plan, "year", "cnt", "size").collect())
    assert got == [(2020, 0), (2020, 1000), (2021, 0), (2021, 1000), (2021, 2000)]


def body_of(first, count, more=False):
    return json.dumps({"features": [feature(i, i) for i in range(first, first + count)], "exceededTransferLimit": more})


@pytest.mark.parametrize("bodies, received, missing", [
    ({0: body_of(0, 2, True), 2: body_of(2, 1)}, 3, 0),
    ({0: body_of(0, 2, True)}, 2, 1),                               # the next page was never fetched
    ({0: body_of(0, 2, True), 2: "{}", 5: "{}"}, 2, 2),             # failed pages, one of them the next one
    ({0: body_of(0, 2, True), 3: body_of(3, 1)}, 3, 1),             # the next page starts too late
    ({0: body_of(0, 2)}, 2, 0), ({0: "{}"}, 0, 1),
])
def test_missing_pages(spark, bodies, received, missing):
    fetched = spark.createDataFrame([page(k, 2023, k, body) for k, body in bodies.items()], schemas.FEED_PAGES_SCHEMA)
    assert [tuple(r) for r in feed.fetch_summary(fetched).collect()] == [(2023, received, missing)]


def test_last_valid_page_says_where_the_next_starts(spark):
    later = FETCHED + dt.timedelta(seconds=9)
    fetched = spark.createDataFrame([
        page(1, 2023, 0, body_of(0, 2, True)), page(2, 2023, 0, body_of(0, 1, True), later),
        page(3, 2023, 1, body_of(1, 1))], schemas.FEED_PAGES_SCHEMA)
    assert feed.fetch_summary(fetched).first().missing_pages == 0
    assert sorted(r.page_id for r in feed.latest_pages(fetched).collect()) == [2, 3]
    # Two records with one id, and two without.
    extra = json.dumps({"features": [feature(1, 1), feature(2, None), feature(3, None)]})
    records = feed.received_records(fetched.unionByName(spark.createDataFrame(
        [page(4, 2023, 2, extra)], schemas.FEED_PAGES_SCHEMA)))
    assert [tuple(r) for r in records.collect()] == [(2023, 4)]


def test_live_pages_follow_short_responses(spark):
    def fetch(year, offset, size, mark):
        """A made-up feed of 7 records that sends 2 at most, and always fails at offset 5."""
        if offset == 5:
            return json.dumps({"error": {"code": 500}})
        return body_of(offset, min(size, 2, 7 - offset))

    years = spark.createDataFrame([(2022, 5, 3, ""), (2023, 7, 5, ""), (2024, 0, 5, "")],
                                  "year bigint, records bigint, page_size bigint, mark string")
    found = live_pages(spark, fetch, years)
    assert found.rdd.getNumPartitions() == 4 and found.schema == schemas.FEED_PAGES_SCHEMA
    assert sorted((r.dataset_year, r.result_offset) for r in found.collect()) == [
        (2022, 0), (2022, 2), (2022, 3), (2023, 0), (2023, 2), (2023, 4), (2023, 5)]
    assert {r.dataset_year: (r.received_rows, r.missing_pages) for r in feed.fetch_summary(found).collect()} == {
        2022: (5, 0), 2023: (5, 1)}


def test_field_audit(spark):
    renamed = feature(2, 2, geometry=False, TITLE=7)
    renamed["attributes"]["Status"] = renamed["attributes"].pop("CASESTATUS")
    bodies = [{"features": [feature(1, 1), renamed]}, {"features": [None, {"attributes": None}]}, {"error": 1}, "broken"]
    pages = spark.createDataFrame([page(n, 2020, n, body) for n, body in enumerate(bodies)] + [page(9, 2021, 0, {"features": []})],
                                  schemas.FEED_PAGES_SCHEMA)
    found = {r.field: tuple(r)[2:] for r in feed.field_audit(pages).collect()}
    assert len(found) == 15
    assert found["attributes.CASEID"] == (4, 2, 0, ["number"], "ok")
    assert found["attributes.TITLE"] == (4, 2, 0, ["number", "string"], "ok")
    assert found["attributes.CLOSEDDATETIME"] == (4, 2, 2, [], "ok")
    assert found["attributes.Status"] == (4, 1, 0, ["number"], "new")
    assert found["geometry.x"] == (4, 1, 0, ["number"], "ok")
    lost = feed.field_audit(pages.where("page_id = 1"))
    assert {(r.present, r.status) for r in lost.collect()} == {(0, "missing")}
