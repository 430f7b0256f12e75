"""Continuous ingest of fetched feed pages into the lake.

Two file-sink streams share the page source: typed rows of valid pages go to the
lake (partitioned by load date and dataset year), pages without a features array
go to quarantine with their page id. Each stream keeps its own checkpoint, and
the file sink commits files through its metadata log, so a restart after any
failure neither repeats nor skips a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicstar import schemas
from civicstar.sources import feed
from civicstar.streaming import file_stream


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, schemas.FEED_PAGES_SCHEMA, max_files_per_trigger)


def start_page_ingest(spark: SparkSession, source: str, lake_root: str, quarantine_root: str,
                      checkpoint_root: str, available_now: bool = True):
    """Start both streams; returns the two streaming queries."""
    pages = page_stream(spark, source)
    # Malformed values fail the stream rather than landing as NULL.
    rows = feed.ingest_pages(pages)
    bad = feed.quarantined_pages(pages)
    out = []
    for df, path, name, parts in ((rows, lake_root, "lake", ["load_date", "source_year"]),
                                  (bad, quarantine_root, "quarantine", [])):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint_root}/{name}")
                  .outputMode("append"))
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        out.append(writer.start())
    return out


def run_page_ingest(spark: SparkSession, source: str, lake_root: str, quarantine_root: str,
                    checkpoint_root: str) -> None:
    """Process every page available now, then stop."""
    for query in start_page_ingest(spark, source, lake_root, quarantine_root, checkpoint_root):
        query.awaitTermination()


def read_landed(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows committed by the lake stream (only files in its metadata log).

    The declared schema keeps ``load_date`` text (folder names look numeric).
    """
    return spark.read.schema(schemas.LANDED_SCHEMA).parquet(lake_root) \
        .select(*schemas.LANDED_COLUMNS)
