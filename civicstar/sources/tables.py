"""Readers for the landed input tables, always with a declared schema.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_request_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed request versions: 14 raw columns plus ``source_year`` and ``load_date``."""
    return spark.read.schema(schemas.LANDED_SCHEMA).parquet(table_path(root, "request_rows"))


def read_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_PAGES_SCHEMA).parquet(table_path(root, "feed_pages"))


def read_feed_meta(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_META_SCHEMA).parquet(table_path(root, "feed_meta"))


def read_load_ledger(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.LEDGER_SCHEMA).parquet(table_path(root, "load_ledger"))


def read_seed_table(spark: SparkSession, root: str) -> DataFrame:
    """The category mapping as stored, with an empty ``source`` read as NULL."""
    seed = spark.read.schema(schemas.SEED_SCHEMA).parquet(table_path(root, "category_seed"))
    return seed.withColumn("source", F.when(F.col("source") != "", F.col("source")))


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The category mapping from a CSV file with a header row.

    Empty fields become NULL; text is otherwise kept exactly (no trimming).
    """
    return (spark.read.schema(schemas.SEED_SCHEMA)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))
