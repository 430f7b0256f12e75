"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from civicstar.session import new_run_dir


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder that every executor reaches, and read it back.

    Cuts the lineage: the loss of an executor later on costs no recomputation, and
    several readers share one computation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_bucketed(df: DataFrame, label: str, column: str, buckets: int) -> DataFrame:
    """Like `store`, with rows bucketed by a column, so that joining on it doesn't move them."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    name = f"bucketed_{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, column).saveAsTable(name)
    stored = spark.table(name)
    stored.schema  # The table is resolved here; its files outlast its name.
    spark.sql(f"DROP TABLE {name}")
    return stored
