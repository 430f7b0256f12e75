"""The live feed as a Spark data source: tasks request the pages and return them as rows.

The pages have the columns of ``feed_pages``, so a run reads them like pages fetched earlier.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from civicstar import schemas

# Takes a dataset year, an offset, a number of records and a change mark; returns the response's text.
Fetch = Callable[[int, int, int, str], str]

# Pages are numbered by year and offset; no dataset has so many records.
PAGES_OF_YEAR = 10 ** 12


@dataclass
class Page(InputPartition):
    """A planned request: ``size`` records of a year from ``offset`` on."""

    year: int
    offset: int
    size: int
    mark: str


def _features(body: str) -> int | None:
    """The number of features in a response, None if it isn't a valid one."""
    try:
        found = json.loads(body)["features"]
    except (ValueError, TypeError, KeyError):
        return None
    return len(found) if isinstance(found, list) else None


class FeedReader(DataSourceReader):
    def __init__(self, fetch: Fetch, years: list[dict], attempts: int):
        self.fetch, self.years, self.attempts = fetch, years, attempts

    def partitions(self) -> list[Page]:
        return [Page(y["year"], offset, min(y["page_size"], y["records"] - offset), y["mark"])
                for y in self.years for offset in range(0, y["records"], y["page_size"])]

    def read(self, page: Page) -> Iterator[tuple]:
        """The planned records, with as many requests as it takes.

        A server may send fewer records than it is asked for, so the next request starts where
        the response ended. A response that stays invalid is returned as it is, for the run to
        find that a page is missing.
        """
        at, end = page.offset, page.offset + page.size
        while at < end:
            for _ in range(self.attempts):
                body = self.fetch(page.year, at, end - at, page.mark)
                if (count := _features(body)) is not None:
                    break
            yield page.year * PAGES_OF_YEAR + at, page.year, at, dt.datetime.now(dt.timezone.utc), body
            if not count:
                return
            at += count


def live_pages(spark: SparkSession, fetch: Fetch, years: DataFrame, attempts: int = 3) -> DataFrame:
    """Fetch the pages of ``years``: rows of ``year``, ``records``, ``page_size`` and ``mark`` (text).

    Each planned page is a task of its own. ``fetch`` runs inside the tasks and is sent there,
    so it must not hold open connections. Reading the result again fetches again; store it first.
    """
    # One row per yearly dataset.
    plan = [r.asDict() for r in years.select("year", "records", "page_size", "mark").collect()]

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "service_requests"

        def schema(self):
            return schemas.FEED_PAGES_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return FeedReader(fetch, plan, attempts)

    spark.dataSource.register(FeedSource)
    return spark.read.format("service_requests").load()
