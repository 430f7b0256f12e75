"""Warehouse tables: ordinary Parquet folders, changed one partition at a time.

A table lies in ``<root>/<table>``, partitioned by one column, and any Spark job can read it.
Changes use Spark's dynamic partition overwrite: new files are written beside the table and
take the place of the old ones only when all of them are complete, so a change that fails
leaves the table as it was. Tables without a partition column have one constant partition.

Upserts are by key. A run that stops between two tables is simply repeated: doing the same
upsert again changes nothing.
"""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar.operators.upsert import for_lookup

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The constant partition of a table that has no partition column of its own.
WHOLE = "part"
# Numbers and times are stored as differences, which takes less room.
FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}

TIMES = "spark.sql.parquet.outputTimestampType"
_lock, _writers, _own = threading.Lock(), Counter(), {}


@contextmanager
def short_times(spark: SparkSession) -> Iterator[None]:
    """Within, times are stored in 8 bytes instead of 12, as differences.

    This is a setting of the session. The last of several writers puts back what it was.
    """
    with _lock:
        if not _writers[spark]:
            _own[spark] = spark.conf.get(TIMES)
            spark.conf.set(TIMES, "TIMESTAMP_MICROS")
        _writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _writers[spark] -= 1
            if not _writers[spark]:
                spark.conf.set(TIMES, _own.pop(spark))
                del _writers[spark]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (listing works on any Hadoop file system)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def in_partitions(column: str, values: list) -> Column:
    """Rows whose partition value is one of ``values`` (NULL included)."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


class Warehouse:
    """Partitioned tables under one root folder, with one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{table}")

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The table's rows; none before its first write."""
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}").select(*schema.names)

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` written to a fresh work folder and read back, for several readers."""
        path = f"{self.root}/_work/{uuid.uuid4().hex}"
        with short_times(df.sparkSession):
            df.write.options(**FORMAT).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, table: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Put the rows of ``df`` in place of all earlier ones; returns the table read back."""
        column = partition_by or WHOLE
        held = []
        if self.exists(table):
            # One value for each partition.
            held = [r[0] for r in self.read(table, T.StructType().add(column, "string")).distinct().collect()]
        self.rewrite(table, df, partition_by, held)
        return self.read(table, df.schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table without a partition column. Without rows, no file is added."""
        df.withColumn(WHOLE, F.lit(0)).write.mode("append").options(**FORMAT).partitionBy(WHOLE).parquet(f"{self.root}/{table}")

    def touched(self, table: str, delta: DataFrame, key: str, partition_by: str) -> list:
        """The partitions that an upsert rewrites: those of the delta and those that its keys leave."""
        stored = self.read(table, delta.schema).select(key, partition_by)
        left = stored.join(for_lookup(delta.select(key)), key, "left_semi").select(partition_by)
        # A short list, as there is one value for each partition.
        return [r[0] for r in delta.select(partition_by).union(left).distinct().collect()]

    def upsert(self, table: str, delta: DataFrame, key: str, partition_by: str) -> list:
        """Replace rows by ``key``, insert new ones and delete nothing; returns the partitions rewritten.

        ``delta`` has one row per key and is read several times. Stored rows are only moved if it
        has very many keys.
        """
        if touched := self.touched(table, delta, key, partition_by):
            stored = self.read(table, delta.schema).where(in_partitions(partition_by, touched))
            kept = stored.join(for_lookup(delta.select(key)), key, "left_anti")
            self.rewrite(table, kept.unionByName(delta), partition_by, touched)
        return touched

    def partition_sizes(self, table: str, schema: T.StructType, column: str, values: list) -> DataFrame:
        """(column, n, files): rows and data files of each of these partitions that has rows."""
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table}").where(in_partitions(column, values))
        return rows.groupBy(column).agg(F.count("*").alias("n"), F.count_distinct("_metadata.file_path").alias("files"))

    def rewrite(self, table: str, df: DataFrame, column: str | None, touched: list) -> None:
        """Overwrite the partitions that ``df`` has rows of, and empty the other ones of ``touched``.

        Each task writes its own rows of a partition, so that rows needn't move to those of their year.
        """
        spread = df if column else df.hint("rebalance").withColumn(WHOLE, F.lit(0))
        column, written = column or WHOLE, Observation()
        folder = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
        with short_times(df.sparkSession):
            (spread.observe(written, F.collect_set(folder).alias("folders"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**FORMAT)
             .partitionBy(column).parquet(f"{self.root}/{table}"))
        nothing = self.spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != column]))
        for value in {NULL_PARTITION if v is None else str(v) for v in touched} - set(written.get["folders"]):
            nothing.write.mode("overwrite").parquet(f"{self.root}/{table}/{column}={value}")
