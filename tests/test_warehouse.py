"""Publishing, upserts, and whole load runs: rerun, recovery, equivalence."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from civicstar import schemas
from civicstar.operators import upsert as keyed
from civicstar.operators.latest import current_case_state
from civicstar.operators.upsert import keyed_upsert
from civicstar.plans import loads, star
from civicstar.sources.warehouse import TIMES, Warehouse
from tests.builders import request, rows_df


NUMBERS = StructType().add("k", LongType()).add("v", StringType()).add("y", LongType())


def failing(spark):
    """Rows whose last one can't be computed."""
    return spark.range(4, numPartitions=4).selectExpr("id AS k", "'x' AS v", "if(id = 3, raise_error('made up'), id) AS y")


@pytest.mark.parametrize("partition", [None, "y"])
def test_replace(spark, scratch, partition):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, "a", 2020), (2, "b", None), (3, "c", 2021)], NUMBERS)
    assert wh.read("t", NUMBERS).collect() == []
    assert sorted(wh.replace("t", rows, partition).collect()) == sorted(rows.collect())
    with pytest.raises(Exception, match="made up"):
        wh.replace("t", failing(spark), partition)
    assert sorted(wh.read("t", NUMBERS).collect()) == sorted(rows.collect())
    assert [r.k for r in wh.replace("t", rows.where("k = 3"), partition).collect()] == [3]
    assert wh.replace("t", rows.limit(0), partition).collect() == []


def test_upsert_rewrites_only_years_that_rows_enter_or_leave(spark, scratch):
    wh = Warehouse(spark, scratch)

    def upsert(*rows):
        return set(wh.upsert("t", spark.createDataFrame(rows, NUMBERS), "k", "y"))

    def files():
        return dict(wh.read("t", NUMBERS).groupBy("y").agg(F.min("_metadata.file_path")).collect())

    assert upsert((1, "a", 2020), (2, "b", 2021), (3, "c", None), (4, "d", 2019)) == {2019, 2020, 2021, None}
    before = files()
    for _ in range(2):  # The second time changes nothing.
        assert upsert((1, "A", 2021), (3, "C", 2022), (5, "e", None)) >= {2021, 2022, None}
        assert sorted(map(tuple, wh.read("t", NUMBERS).collect())) == [
            (1, "A", 2021), (2, "b", 2021), (3, "C", 2022), (4, "d", 2019), (5, "e", None)]
    assert files()[2019] == before[2019] and files()[2021] != before[2021]
    assert upsert() == set()


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    delta = spark.createDataFrame([(2, "B"), (3, "C")], "k bigint, v string")
    once = keyed_upsert(target, delta, ["k"])
    twice = keyed_upsert(once, delta, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "C")]


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return loads.Sources.from_folder(spark, f"{data_dir}/sf0.001")


def test_stepwise_equals_one_pass(spark, src, scratch):
    rows, seed = src.request_rows, src.category_seed
    step = Warehouse(spark, f"{scratch}/step")
    dates = [r[0] for r in rows.select("load_date").distinct().orderBy("load_date").collect()]
    for d in dates:
        state = loads.build_incremental(step, rows.where(F.col("load_date") == d), seed)  # read when all are in
    once = loads.build_incremental(Warehouse(spark, f"{scratch}/once"), rows, seed)
    for name in star.TABLES:
        assert loads.same_rows(state[name], once[name]), name
    fact_rows = once["fact"].count()
    assert once["report"].agg(F.sum("RecCount")).first()[0] == fact_rows


def test_refresh_rerun_and_resume(spark, src, scratch):
    clock = iter(range(1_700_000_000, 1_700_001_000, 7))
    run = loads.LoadRunner(spark, f"{scratch}/a", clock=lambda: next(clock))
    with pytest.raises(loads.RunStopped):
        run.refresh(src, stop_after_stage=True)
    ledger_before = run.ledger().count()
    assert ledger_before == src.load_ledger.count()
    first = run.refresh(src)
    assert first.changed_years and run.ledger().count() == ledger_before + len(first.changed_years)
    second = run.refresh(src)
    assert second.changed_years == [] and second.ledger_rows.count() == 0
    assert run.ledger().count() == ledger_before + len(first.changed_years)
    for name in star.TABLES:
        assert loads.same_rows(first.tables[name], second.tables[name]), name
    fresh = loads.LoadRunner(spark, f"{scratch}/b").refresh(src)
    assert loads.same_rows(first.current_cases(), fresh.current_cases())
    ledger = {r.year: r for r in first.ledger_rows.collect()}
    for r in ledger.values():
        assert r.job_runtime == r.job_end - r.job_start and first.run_id in r.pq_path
        assert spark.read.parquet(r.pq_path).count() == r.record_cnt


def test_run_stopped_between_tables_is_repeated(spark, src, scratch, monkeypatch):
    run = loads.LoadRunner(spark, scratch)
    run.bootstrap(src)

    def fail(wh):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(loads, "rebuild_report", fail)
    with pytest.raises(RuntimeError, match="made-up"):
        run.refresh(src)
    monkeypatch.undo()
    again = run.refresh(src)
    fresh = loads.LoadRunner(spark, f"{scratch}/fresh").refresh(src)
    assert again.changed_years == fresh.changed_years != []
    for name in star.TABLES:
        assert loads.same_rows(again.tables[name], fresh.tables[name]), name


def test_partitioned_writes_move_no_rows(spark, scratch):
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "CAST(2023 AS BIGINT) AS open_year")
    wh = Warehouse(spark, scratch)
    wh.rewrite("t", rows, "open_year", [])
    # One file from each task that had rows.
    assert [tuple(r) for r in wh.partition_sizes("t", rows.schema, "open_year", [2023]).collect()] == [(2023, 400, 4)]


def moves_rows(df):
    return "Exchange hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()


def test_upsert_moves_no_stored_rows_for_few_keys(spark, scratch, monkeypatch):
    wh, moved = Warehouse(spark, scratch), []
    rewrite = wh.rewrite
    monkeypatch.setattr(wh, "rewrite", lambda table, df, *rest: moved.append(moves_rows(df)) or rewrite(table, df, *rest))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        wh.upsert("t", spark.createDataFrame([(1, "a", 2020), (2, "b", 2020)], NUMBERS), "k", "y")
        wh.upsert("t", spark.createDataFrame([(2, "B", 2020)], NUMBERS), "k", "y")
        monkeypatch.setattr(keyed, "FEW_KEYS", 0)
        wh.upsert("t", spark.createDataFrame([(1, "A", 2020)], NUMBERS), "k", "y")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert moved[1:] == [False, True]
    assert sorted(map(tuple, wh.read("t", NUMBERS).collect())) == [(1, "A", 2020), (2, "B", 2020)]


@pytest.mark.parametrize("few", [0, 100])
def test_newest_versions(spark, scratch, monkeypatch, few):
    monkeypatch.setattr(loads, "FEW_KEYS", few)
    rows = rows_df(spark, [
        request(1, 1, "Pothole", "2023-05-01", 1, None), request(1, 1, "Pothole", "2023-05-01", 0, "2023-05-03"),
        request(2, 2, "Pothole", "2022-05-01", 1, None), request(2, 2, "Pothole", "2022-05-02", 1, None, load_date="20230701"),
        request(3, 3, "Light", "2023-05-01", 1, None), request(None, 4, "Light", "2023-05-01", 1, None)])
    wh = Warehouse(spark, scratch)
    current = loads.current_cases(wh, rows)
    assert sorted(current.select(*schemas.CURRENT_COLUMNS).collect()) == sorted(current_case_state(rows).collect())
    by_load = {date: sorted(map(tuple, cases.select("case_id", "case_status", "open_year").collect()))
               for date, cases in loads.cases_of_each_load(wh, rows)}
    assert by_load == {"20230601": [(1, 0, 2023), (2, 1, 2022), (3, 1, 2023)], "20230701": [(2, 1, 2022)]}


def test_equal_tables_are_compared_by_digest(spark, monkeypatch):
    def table(*rows):
        return spark.createDataFrame(rows, "a bigint, b bigint")

    one = table((1, None), (2, 2), (2, 2))
    assert loads.table_difference(one, table((None, 1), (2, 2), (2, 2))) == (3, 3, 2)
    assert loads.table_difference(one, table((1, None), (1, None), (2, 2))) == (3, 3, 2)
    assert loads.table_difference(table(), table()) == (0, 0, 0)
    # Equal tables are never brought together.
    monkeypatch.setattr(type(one), "unionByName", None)
    assert loads.table_difference(one, table((2, 2), (1, None), (2, 2))) == (3, 3, 0)


def test_known_locations_add_no_file(spark, scratch):
    wh = Warehouse(spark, scratch)
    first, second = (request(k, k, "Pothole", "2023-05-01", 1, None, coords=(k, k, k, k)) for k in (1.0, 2.0))
    files = []
    for rows in ([first], [first], [first, second]):
        loads.upsert_locations(wh, rows_df(spark, [(int(r[0]), int(r[1]), *r[2:]) for r in rows]))
        stored = wh.read("dim_geography", schemas.DIM_GEOGRAPHY_SCHEMA)
        files.append((stored.count(), len(stored.inputFiles())))
    assert files == [(1, 1), (1, 1), (2, 2)]


def test_rewrite_costs(spark, scratch):
    def case(case_id, opened, load_date):
        return request(case_id, case_id, "Pothole", opened, 1, None, load_date=load_date)

    rows = rows_df(spark, [
        case(1, "2022-05-01", "20230601"), case(2, "2023-05-01", "20230601"), case(3, "2023-05-02", "20230601"),
        case(1, "2023-05-01", "20230701"), case(4, "2021-05-01", "20230701"), case(None, "2020-05-01", "20230701"),
        case(None, "2020-05-01", "20230801")])
    costs = loads.rewrite_costs(Warehouse(spark, scratch), rows).collect()
    for table in ("fact", "dim_dates"):
        assert sorted(tuple(r)[:1] + tuple(r)[2:5] for r in costs if r.table_name == table) == [
            ("20230601", 2022, 1, 1), ("20230601", 2023, 2, 2),
            ("20230701", 2021, 1, 1), ("20230701", 2022, 0, 0), ("20230701", 2023, 1, 3)]
    assert all((r.files_rewritten > 0) == (r.rows_rewritten > 0) for r in costs)
