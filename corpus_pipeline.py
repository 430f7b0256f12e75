"""Prepare a corpus for training: filter, deduplicate, decontaminate, clean and encode it.

Each stage takes the session, the documents that the stage before it kept, and the folder
with the tables of labels and benchmark items. All but the last return the columns of
``documents``. Every stage's result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm import bpe, decontaminate, jobs, near_copies, quality, secrets
from civicstar.llm.stored import store


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; all of them if there are no labels to learn from.

    NULL and empty texts are scored too. Repeated rows have one score, and stay or go together.
    """
    labels = jobs.table(spark, sf_dir, "labels").filter(~jobs.held_out())
    model = quality.fit_quality(jobs.table(spark, sf_dir, "documents"), labels)
    if not model.rows:
        return docs
    # No column of the documents has this name.
    score = "quality_" + "_".join(docs.columns)
    return quality.score_quality(docs, model, score_column=score).filter(F.col(score) >= jobs.GOOD).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four in five of its five-word shingles.

    It is the one with the smallest id. Texts without words all stay.
    """
    return near_copies.without_near_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item; NULL and empty texts have none."""
    return decontaminate.without_benchmark(docs, jobs.table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind; ``n_chars`` follows the text (NULL stays NULL)."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids; NULL and empty texts have none."""
    return bpe.encode(docs, bpe.read_ranks(bpe.default_ranks()))


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret redaction", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
