"""Warehouse runs: full rebuild, incremental build, and the scheduled refresh.

A refresh run:

1. reads each year's recorded mark from the ledger and the feed's current
   catalog, and keeps the years edited since (unchanged years get no ledger row);
2. leaves out years with missing pages: their marks stay, so the next run fetches them;
3. turns the fetched pages of the others into typed rows and keeps rows opened
   or updated after the mark;
4. lands them in the lake under a fresh run id, resets the raw staging table
   and appends them;
5. runs the data checks on the staged rows; an error-severity failure stops;
6. upserts dimensions and fact by key and rebuilds the report;
7. appends the ledger rows last, so a run that stops anywhere before is simply
   repeated: the same changes are found again, and upserting them twice changes nothing.
"""

from __future__ import annotations

import time
import uuid
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar import schemas
from civicstar.functions.calendar import utc_month, utc_year
from civicstar.operators.latest import latest_per_key, version_order
from civicstar.operators.upsert import FEW_KEYS, for_lookup, keyed_upsert
from civicstar.plans import changes, checks, star
from civicstar.plans.parallel import in_parallel
from civicstar.session import use_utc
from civicstar.sources import feed, lake, tables
from civicstar.sources.warehouse import FORMAT, Warehouse, short_times

# Stored schema of each incremental table; those with an ``open_year`` are partitioned by it.
STORED = {
    "dim_categories": schemas.DIM_CATEGORY_SCHEMA,
    "dim_dates": schemas.DIM_DATES_SCHEMA,
    "dim_geography": schemas.DIM_GEOGRAPHY_SCHEMA,
    "fact": schemas.FACT_SCHEMA,
    "report": schemas.REPORT_SCHEMA,
}
YEAR = "open_year"


@dataclass
class Sources:
    """The input tables of a run."""

    request_rows: DataFrame
    feed_pages: DataFrame
    feed_meta: DataFrame
    load_ledger: DataFrame
    category_seed: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(tables.read_request_rows(spark, root), tables.read_feed_pages(spark, root),
                   tables.read_feed_meta(spark, root), tables.read_load_ledger(spark, root),
                   tables.read_seed_table(spark, root))


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after staging (used to test recovery)."""


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


# ------------------------------------------------------------------ star storage
def read_star(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored incremental tables, without their partition columns."""
    partition = ("open_year", "open_month")
    return {name: wh.read(name, schema).select(*[c for c in schema.names if c not in partition])
            for name, schema in STORED.items()}


def build_full(wh: Warehouse, rows: DataFrame, seed: DataFrame) -> dict[str, DataFrame]:
    """Full rebuild of all five tables; each replaces its earlier version."""
    built = star.build_full(rows, seed)
    built["dim_dates"] = built["dim_dates"].withColumn(YEAR, utc_year(F.col("open_datetime")))
    stored = in_parallel([lambda n=n, df=df: wh.replace(n, df, YEAR if n == "dim_dates" else None)
                          for n, df in built.items()])
    return {name: df.drop(YEAR) for name, df in zip(built, stored)}


def newest_versions(wh: Warehouse, rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest version of each case in ``rows`` (for each of ``keys``), with the year and month it was opened.

    Most cases have a single row, which is newest as it is. Only the rows of the others are
    gathered by case and compared, unless these are very many.
    """
    cases = rows.where(F.col("case_id").isNotNull())
    several = wh.stored(cases.groupBy("case_id").count().where("count > 1").select("case_id"))
    if several.count() <= FEW_KEYS:
        several = F.broadcast(several)
        compared = latest_per_key(cases.join(several, "case_id", "left_semi"), keys, version_order(), columns)
        newest = cases.join(several, "case_id", "left_anti").select(*columns).unionByName(compared)
    else:
        newest = latest_per_key(cases, keys, version_order(), columns)
    return newest.withColumns({"open_month": utc_month(F.col("open_datetime")), YEAR: utc_year(F.col("open_datetime"))})


def current_cases(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """The newest version of each case in ``rows``, stored once."""
    return wh.stored(newest_versions(wh, rows, ["case_id"], schemas.CURRENT_COLUMNS))


def cases_of_each_load(wh: Warehouse, rows: DataFrame, columns: list[str] = schemas.CURRENT_COLUMNS
                       ) -> Iterator[tuple[str, DataFrame]]:
    """The newest version of each case within each load, oldest load first. They are stored once."""
    return each_load(wh, newest_versions(wh, rows, ["case_id", "load_date"], columns))


def upsert_fact(wh: Warehouse, current: DataFrame) -> list:
    """Upsert the fact rows of current cases; returns the years rewritten."""
    return wh.upsert("fact", star.fact_incremental(current, "open_month", YEAR), "case_id", YEAR)


def upsert_dates(wh: Warehouse, current: DataFrame) -> list:
    """Upsert the dates of current cases; returns the years rewritten."""
    dates = star.dim_dates_incremental(current).withColumn(YEAR, utc_year(F.col("open_datetime")))
    return wh.upsert("dim_dates", dates, "case_id", YEAR)


def upsert_categories(wh: Warehouse, rows: DataFrame, seed: DataFrame) -> None:
    """Upsert the categories of the mapping and of ``rows``: a small table, replaced whole."""
    wh.replace("dim_categories", keyed_upsert(
        wh.read("dim_categories", schemas.DIM_CATEGORY_SCHEMA), star.dim_categories_incremental(rows, seed),
        ["category_id"]))


def upsert_locations(wh: Warehouse, rows: DataFrame) -> None:
    """Add the locations not stored yet. A location's key is a hash of its values, so none ever changes."""
    unseen = star.dim_geography(rows)
    if wh.exists("dim_geography"):
        found = wh.stored(unseen)
        # The stored locations, which may be many more, stay where they are.
        known = wh.read("dim_geography", schemas.DIM_GEOGRAPHY_SCHEMA).select("geography_id").join(
            for_lookup(found.select("geography_id")), "geography_id", "left_semi")
        unseen = found.join(known, "geography_id", "left_anti")
    wh.append("dim_geography", unseen)


def rebuild_report(wh: Warehouse) -> None:
    """Count the stored facts per month and standard category."""
    wh.replace("report", star.category_month_report_incremental(
        wh.read("fact", schemas.FACT_SCHEMA), wh.read("dim_categories", schemas.DIM_CATEGORY_SCHEMA)))


def build_incremental(wh: Warehouse, delta_rows: DataFrame, seed: DataFrame) -> dict[str, DataFrame]:
    """Upsert ``delta_rows`` (one or more loads, newest wins) into the warehouse.

    Fact and dates rewrite only the years that cases enter or leave. The report is rebuilt
    after all other tables are complete. Doing the same again changes nothing.
    """
    # Fact and dates are both built from the current cases, so these are stored once.
    current = current_cases(wh, delta_rows)
    in_parallel([lambda: upsert_fact(wh, current), lambda: upsert_dates(wh, current),
                 lambda: upsert_categories(wh, delta_rows, seed), lambda: upsert_locations(wh, delta_rows)])
    rebuild_report(wh)
    return read_star(wh)


def each_load(wh: Warehouse, rows: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """The rows of each load, oldest first. They are split by load once, not filtered for each."""
    split = f"{wh.root}/_work/{uuid.uuid4().hex}"
    with short_times(rows.sparkSession):
        rows.write.options(**FORMAT).partitionBy("load_date").parquet(split)
    stored = wh.spark.read.schema(rows.schema).parquet(split).select(*rows.columns)
    # One value per load.
    for (date,) in stored.select("load_date").distinct().orderBy("load_date").collect():
        yield date, stored.where(F.col("load_date") == date)


def rewrite_costs(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Rows and files that each load rewrites in every partition of fact and dates.

    Loads are upserted one by one, oldest first. Returns ``load_date``, ``table_name``,
    ``open_year``, ``delta_rows`` (cases of the load that lie in the partition afterwards),
    ``rows_rewritten`` and ``files_rewritten``. A partition that its last case left has no
    rows and no files.
    """
    costs = []
    for date, current in cases_of_each_load(wh, rows):
        moved = dict(current.groupBy(YEAR).count().collect())
        for name, upsert in (("dim_dates", upsert_dates), ("fact", upsert_fact)):
            if not (years := upsert(wh, current)):
                continue
            written = {r[YEAR]: (r["n"], r["files"]) for r in wh.partition_sizes(name, STORED[name], YEAR, years).collect()}
            costs += [(date, name, year, moved.get(year, 0), *written.get(year, (0, 0))) for year in years]
    # A row for each load, table and year.
    return wh.spark.createDataFrame(costs, "load_date string, table_name string, open_year bigint, delta_rows bigint, "
                                           "rows_rewritten bigint, files_rewritten bigint")


def current_cases_view(star_tables: dict) -> DataFrame:
    """Each case's current ids, status, times and standard type label."""
    fact = star_tables["fact"].select("case_id", "object_id", "case_status", "category_id")
    dates = star_tables["dim_dates"].select("case_id", *schemas.TIMES)
    cats_ = star_tables["dim_categories"].select("category_id", "type_name")
    return (fact.join(dates, "case_id").join(cats_, "category_id")
            .select("case_id", "object_id", "case_status", *schemas.TIMES, "type_name"))


# ---------------------------------------------------------------------- refresh
@dataclass
class YearLoad:
    """What a run found and loaded of one yearly dataset edited since its last load.

    ``mark`` is the edit mark recorded after the run: the dataset's own if it was complete,
    else the earlier one, so that the next run fetches it again.
    """

    year: int
    mark: Decimal
    missing_pages: int = 0
    expected_rows: int | None = None
    received_rows: int = 0
    loaded_rows: int = 0
    load_date: str | None = None

    @property
    def missing_rows(self) -> int:
        return 0 if self.expected_rows is None else self.expected_rows - self.received_rows

    @property
    def complete(self) -> bool:
        return not self.missing_pages and not self.missing_rows


@dataclass
class RunResult:
    run_id: str
    years: list[YearLoad]
    tables: dict[str, DataFrame]
    ledger_rows: DataFrame
    landed: DataFrame

    @property
    def changed_years(self) -> list[int]:
        """The years whose new edit mark was recorded."""
        return [y.year for y in self.years if y.complete]

    @property
    def incomplete_years(self) -> list[int]:
        return sorted(y.year for y in self.years if not y.complete)

    @property
    def delta_rows(self) -> int:
        return sum(y.loaded_rows for y in self.years)

    def current_cases(self) -> DataFrame:
        return current_cases_view(self.tables)

    def by_year(self) -> DataFrame:
        """One row for each edited dataset: what was missing, received and loaded, and its mark."""
        columns = ["year", "missing_pages", "complete", "expected_rows", "received_rows", "missing_rows", "loaded_rows", "mark"]
        return self.landed.sparkSession.createDataFrame(
            [tuple(getattr(y, c) for c in columns) for y in self.years],
            "year bigint, missing_pages bigint, complete boolean, expected_rows bigint, received_rows bigint, "
            "missing_rows bigint, loaded_rows bigint, mark decimal(38,9)")


class LoadRunner:
    """Scheduled refresh runs over one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, clock=time.time):
        self.spark = spark
        self.root = root.rstrip("/")
        self.wh = Warehouse(spark, f"{self.root}/warehouse")
        self.lake_root = f"{self.root}/lake"
        self.raw_path = f"{self.root}/raw"
        self.ledger_path = f"{self.root}/ledger"
        self.clock = clock

    def ledger(self) -> DataFrame:
        return lake.read_ledger(self.spark, self.ledger_path)

    def bootstrap(self, src: Sources) -> None:
        """Create the initial warehouse from landed rows, and then the ledger, once."""
        if not lake.has_ledger(self.spark, self.ledger_path):
            build_incremental(self.wh, src.request_rows, src.category_seed)
            lake.ledger_append(src.load_ledger, self.ledger_path)

    def refresh(self, src: Sources, stop_after_stage: bool = False, years: list[int] | None = None,
                severities: dict[str, str] | None = None, expected: DataFrame | None = None) -> RunResult:
        """Load what changed since the last run, of all datasets or of ``years`` alone.

        A year with a missing page is left out whole (see `feed.fetch_summary`). ``expected``
        has the number of records (``expected_rows``) that the feed announced for each
        ``year``. A year that sent fewer different records is loaded as far as it came. In both
        cases the year's mark stays, so the next run fetches it again. ``severities`` sets
        checks to 'warn' or 'error' for this run; an error stops it.
        """
        use_utc(self.spark)
        self.bootstrap(src)
        job_start = Decimal(repr(self.clock()))
        run_id = new_run_id()
        changed = changes.changed_years(feed.feed_catalog(src.feed_meta), self.ledger())
        # One row per yearly dataset: a small, bounded list.
        catalog = {r["year"]: r for r in changed.collect() if years is None or r["year"] in years}
        pages = src.feed_pages.where(F.col("dataset_year").isin([*catalog]))
        found = self._fetched(pages, catalog, expected)

        # Pages of other years are never parsed, so a bad value there can't stop the run.
        usable = pages.where(F.col("dataset_year").isin([y.year for y in found if not y.missing_pages]))
        delta = changes.changed_rows(feed.ingest_pages(usable), changed)
        counts = lake.lake_write(delta, self.lake_root, run_id, [*catalog])
        for year in found:
            year.loaded_rows, year.load_date = counts[year.year]
        landed = lake.read_run(self.spark, self.lake_root, run_id)
        lake.stage_reset(self.spark, self.raw_path)
        lake.stage_append(landed, self.raw_path)
        staged = lake.read_raw(self.spark, self.raw_path)
        checks.assert_gate_passes(staged.withColumn("load_date", F.lit(None).cast("string")),
                                  src.category_seed, severities)
        if stop_after_stage:
            raise RunStopped(f"run {run_id} stopped after staging")

        built = build_incremental(self.wh, landed, src.category_seed) if found else read_star(self.wh)
        for year in found:
            if year.complete:
                year.mark = Decimal(catalog[year.year]["data_last_edit_date"])
        ledger_rows = self._ledger_rows([y for y in found if y.complete], catalog, run_id, job_start)
        lake.ledger_append(ledger_rows, self.ledger_path)
        return RunResult(run_id, found, built, ledger_rows, landed)

    def attempt(self, src: Sources) -> RunResult:
        """Like `refresh`, but a failed data check is a warning, and the result that of the stopped run.

        Such a run changes no table and no mark: the result holds the tables as they were before,
        and no year. The next run finds the same changes again.
        """
        try:
            return self.refresh(src)
        except checks.GateError as error:
            warnings.warn(f"The run was stopped: {error}")
            return RunResult(new_run_id(), [], read_star(self.wh), self.spark.createDataFrame([], schemas.LEDGER_SCHEMA),
                             self.spark.createDataFrame([], schemas.LANDED_SCHEMA))

    def _fetched(self, pages: DataFrame, catalog: dict, expected: DataFrame | None) -> list[YearLoad]:
        """What the fetched pages hold of each edited year, against what they should hold."""
        found = [YearLoad(year, row["mark"]) for year, row in sorted(catalog.items())]
        # Each of these has a row for each year at most.
        sizes = {r["dataset_year"]: r for r in feed.fetch_summary(pages).collect()}
        announced = dict(expected.select("year", "expected_rows").collect()) if expected is not None else {}
        records = dict(feed.received_records(pages).collect()) if announced else {}
        for year in found:
            if size := sizes.get(year.year):
                year.missing_pages, year.received_rows = size["missing_pages"], size["received_rows"]
            if year.year in announced:
                year.expected_rows, year.received_rows = announced[year.year], records.get(year.year, 0)
        return found

    def _ledger_rows(self, loaded: list[YearLoad], catalog: dict, run_id: str, job_start: Decimal) -> DataFrame:
        job_end = Decimal(repr(self.clock()))
        return self.spark.createDataFrame(
            [(job_start, job_end, job_end - job_start, y.year, catalog[y.year]["max_record_count"],
              y.loaded_rows if y.expected_rows is None else y.expected_rows, y.mark,
              f"{self.lake_root}/run_id={run_id}/load_date={y.load_date}/source_year={y.year}" if y.load_date else None)
             for y in loaded], schemas.LEDGER_SCHEMA)


def loaded_by_year(result: RunResult, years: list[int], known: DataFrame, ledger: DataFrame) -> DataFrame:
    """What a run loaded for each of ``years``: rows, cases new to ``known`` and updated ones, mark."""
    spark = known.sparkSession
    changed = {y.year for y in result.years}
    requested = spark.createDataFrame([(y, y in changed) for y in years], "year bigint, changed boolean")
    landed = result.landed.select(F.col("source_year").alias("year"), "case_id")
    rows = landed.groupBy("year").agg(F.count(F.lit(1)).alias("loaded_rows"))
    held = known.select("case_id").distinct().withColumn("held", F.lit(True))
    cases = landed.dropna().distinct().join(held, "case_id", "left").groupBy("year").agg(
        F.count_if(F.col("held").isNull()).alias("new_cases"), F.count("held").alias("updated_cases"))
    marks = changes.ledger_marks(ledger)
    return (requested.join(rows, "year", "left").join(cases, "year", "left").join(marks, "year", "left")
            .fillna(0, ["loaded_rows", "new_cases", "updated_cases"])
            .withColumn("mark", F.coalesce("mark", F.lit(0)).cast(schemas.DEC)))


def table_digest(df: DataFrame) -> list:
    """The number of rows, and two sums of 64-bit hashes over them, whatever their order."""
    # A hash passes over NULLs, so it also takes which values are NULL.
    values = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    return [*df.agg(F.count(F.lit(1)), *(F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2))).first()]


def table_difference(a: DataFrame, b: DataFrame) -> tuple[int, int, int]:
    """(rows of a, rows of b, distinct rows whose counts differ).

    Tables whose row counts and digests agree are equal, and none of their rows is moved.
    Otherwise rows are tagged +1 / -1 and summed per distinct row; rows that occur equally
    often in both leave their sum at zero.
    """
    size, *digests = table_digest(a)
    if [size, *digests] == table_digest(b.select(*a.columns)):
        return size, size, 0
    tagged = a.withColumn("_t", F.lit(1)).unionByName(b.select(*a.columns).withColumn("_t", F.lit(-1)))
    per_row = tagged.groupBy(*a.columns).agg(F.sum("_t").alias("_d"),
                                              F.count_if(F.col("_t") == 1).alias("_a"),
                                              F.count_if(F.col("_t") == -1).alias("_b"))
    out = per_row.agg(F.sum("_a"), F.sum("_b"), F.count_if(F.col("_d") != 0)).first()
    return int(out[0] or 0), int(out[1] or 0), int(out[2] or 0)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same multiset of rows."""
    return table_difference(a, b)[2] == 0


def compare_tables(spark: SparkSession, first: dict, second: dict,
                   labels=("rows_after_first", "rows_after_second")) -> DataFrame:
    """Row counts of each warehouse table in two states, and whether they agree."""
    names = list(star.TABLES)
    diffs = in_parallel([lambda n=n: table_difference(first[n], second[n]) for n in names])
    out = [(n, a, b, d == 0) for n, (a, b, d) in zip(names, diffs)]
    schema = f"table_name string, {labels[0]} bigint, {labels[1]} bigint, same boolean"
    return spark.createDataFrame(out, schema)
