"""Results kept current from a stream of landed request rows.

Spark's streaming aggregation holds the state of each key in its RocksDB state store and
reports only the keys that a batch changed. Each batch's changes are then written to ordinary
tables in a way that can be repeated: by key, or under the batch's own number. A batch that is
run again after a failure therefore changes nothing, and results never depend on the order of
arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar import schemas
from civicstar.functions.calendar import utc_year
from civicstar.operators import categories as cats
from civicstar.operators.latest import current_case_state
from civicstar.plans import checks, reports
from civicstar.sources.warehouse import Warehouse, in_partitions
from civicstar.streaming import file_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

YEAR = "open_year"
CURRENT_SCHEMA = T.StructType([
    *(next(f for f in schemas.LANDED_SCHEMA.fields if f.name == c) for c in schemas.CURRENT_COLUMNS),
    T.StructField(YEAR, schemas.LONG)])


def row_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, schemas.LANDED_SCHEMA, max_files_per_trigger)


def run_until_caught_up(changes: DataFrame, save, checkpoint: str) -> None:
    """Hand the changes of each batch to ``save`` until all rows available now are processed."""
    changes.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    (changes.writeStream.outputMode("update").foreachBatch(save)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


class CurrentCases:
    """The current row of every case, stored by the year it was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.wh = Warehouse(spark, root)

    def run(self, rows: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(current_case_state(rows), self.save, checkpoint)

    def save(self, changed: DataFrame, batch_id: int) -> None:
        self.wh.upsert("current", self._changed(changed), "case_id", YEAR)

    def _changed(self, changed: DataFrame) -> DataFrame:
        return self.wh.stored(changed.withColumn(YEAR, utc_year(F.col("open_datetime"))))

    def result(self) -> DataFrame:
        return self.wh.read("current", CURRENT_SCHEMA).drop(YEAR)


class MonthlyCounts(CurrentCases):
    """The monthly category report over current cases.

    A batch counts only the years again that its cases enter or leave. These are noted before
    the cases change, so that a failure in between leaves no year with old counts.
    """

    DUE = T.StructType([T.StructField("year", schemas.LONG)])

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        super().__init__(spark, root)
        self.seed = seed

    def save(self, changed: DataFrame, batch_id: int) -> None:
        changed = self._changed(changed)
        touched = self.wh.touched("current", changed, "case_id", YEAR)
        due = sorted({*touched, *(r["year"] for r in self.wh.read("due", self.DUE).collect())}, key=str)
        self.wh.replace("due", self.wh.spark.createDataFrame([(y,) for y in due], self.DUE))
        self.wh.upsert("current", changed, "case_id", YEAR)
        current = self.wh.read("current", CURRENT_SCHEMA).where(in_partitions(YEAR, due))
        self.wh.rewrite("report", reports.report_from_current(current, self.seed), "OpenYear", due)
        self.wh.replace("due", self.wh.spark.createDataFrame([], self.DUE))

    def result(self) -> DataFrame:
        return self.wh.read("report", schemas.REPORT_SCHEMA)


class CheckCounts:
    """Failure counts of the data checks.

    Every row is turned into findings, which are counted per check and value: a case id for the
    repeated ones, an unaccepted status, or a tuple of labels. A batch writes the new counts of
    the findings it changed, and the highest count of each is the current one.
    """

    FOUND = ["check_name", "case_id", "case_status", *schemas.LABELS]
    SCHEMA = T.StructType([
        T.StructField("check_name", schemas.STR), T.StructField("case_id", schemas.LONG),
        T.StructField("case_status", schemas.LONG), *(T.StructField(c, schemas.STR) for c in schemas.LABELS),
        T.StructField("n", schemas.LONG)])

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        self.wh = Warehouse(spark, root)
        self.seed = seed

    def run(self, rows: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(self.findings(rows), self.save, checkpoint)

    def findings(self, rows: DataFrame) -> DataFrame:
        """How often each check found each value. All case ids and label tuples are counted."""
        def finding(name: str, *values: str):
            return F.struct(F.lit(name).alias("check_name"), *(
                (F.col(f.name) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in self.SCHEMA.fields[1:-1]))

        found = F.array(
            F.when(F.col("case_id").isNotNull(), finding("unique_case_id", "case_id")),
            F.when(F.col("case_id").isNull(), finding("not_null_case_id")),
            F.when(checks.not_accepted(), finding("accepted_values_case_status", "case_status")),
            F.when(checks.status_mismatch(), finding("case_status_closed_date_mismatch")),
            F.when(checks.opened_after_closed(), finding("open_date_after_closed_date")),
            finding("category_new", *schemas.LABELS))
        return rows.select(F.explode(F.filter(found, lambda f: f.isNotNull())).alias("f")).select("f.*").groupBy(
            *self.FOUND).agg(F.count(F.lit(1)).alias("n"))

    def save(self, changed: DataFrame, batch_id: int) -> None:
        """Keep what may be a failure, under the number of the batch."""
        failing = changed.where((F.col("check_name") != "unique_case_id") | (F.col("n") > 1))
        self.wh.rewrite("findings", failing.withColumn("batch", F.lit(batch_id)), "batch", [batch_id])

    def result(self) -> DataFrame:
        """One row per check, as for a batch of all rows."""
        latest = self.wh.read("findings", self.SCHEMA).groupBy(*self.FOUND).agg(F.max("n").alias("n"))
        new = F.col("check_name") == "category_new"
        values = latest.where(~new & F.col("check_name").isin("unique_case_id", "accepted_values_case_status"))
        rows = latest.where(~new & ~F.col("check_name").isin("unique_case_id", "accepted_values_case_status"))
        parts = [values.select("check_name", F.lit(1).alias("n")),
                 cats.unmapped_rows(latest.where(new), self.seed).select("check_name", F.lit(1).alias("n")),
                 rows.select("check_name", "n")]
        return checks.summary_from_counts([self._counted(parts)])

    def _counted(self, parts: list[DataFrame]) -> DataFrame:
        names = self.wh.spark.createDataFrame([(name,) for name, _ in checks.CHECKS], "check_name string")
        found = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("check_name").agg(F.sum("n").alias("n"))
        return names.join(found, "check_name", "left").select(
            "check_name", F.coalesce("n", F.lit(0)).alias("failures"))
