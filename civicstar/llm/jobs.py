"""Jobs over stored tables: each takes a session and the folder that holds them.

They apply this package's operators to whole tables and return one row per document, page
or query, with checksums where the full output would be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm import (bpe, decontaminate, main_text, near_copies, perspectives, private_data, quality,
                           resampling, secrets, token_files, top_vectors, warc, whitening)
from civicstar.llm.spans import of_kinds, spans_text
from civicstar.llm.stored import store

# Score from which a document counts as good.
GOOD = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all ids, whose labels no model sees. A NULL id isn't in it."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Copies of benchmark passages in documents, also edited ones: who, where and how close."""
    return decontaminate.benchmark_copies(table(spark, root, "documents"), table(spark, root, "benchmark"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives and read back: size, digest and kind of each record."""
    records = warc.read_archives(warc.write_archives(table(spark, root, "pages")), payloads=False)

    def number(urn: str) -> Column:
        return F.nullif(F.regexp_replace(urn, "^urn:page:", ""), F.lit("")).cast("bigint")

    return records.filter("problem IS NULL").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def token_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Documents encoded into token files and read back: place, size and checksum of each."""
    docs = table(spark, root, "documents")
    files = token_files.write_token_files(docs, token_files.default_vocabulary())
    return token_files.read_token_files(files, docs.schema["doc_id"].dataType.simpleString())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that a document is of good quality, learned from three quarters of the labels."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels").filter(~held_out()))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def _digested(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    spans = F.col("spans")
    return found.select(
        "doc_id", *(F.size(of_kinds(spans, kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans_text(of_kinds(spans, *kinds)), 256).alias("base_sha256"), spans_text(spans).alias("spans"))


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts per kind and all spans."""
    return _digested(private_data.find_private_data(table(spark, root, "documents")), ("email", "ip", "card", "phone"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector, over all vectors."""
    vectors = table(spark, root, "embeddings")
    return top_vectors.top_products(vectors, vectors.filter("vec_id % 50 = 0")).withColumn(
        "score", F.expr("try_cast(score AS bigint)"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_copies.near_copy_groups(table(spark, root, "documents"), words=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts per kind and all spans."""
    return _digested(secrets.find_secrets(table(spark, root, "documents")), ("assign", "access", "hex"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents encoded by byte-level BPE and decoded again: size and checksums of each."""
    ranks = bpe.read_ranks(bpe.default_ranks())
    return bpe.decode(bpe.encode(table(spark, root, "documents"), ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view, with its mask."""
    return perspectives.rotate_perspectives(table(spark, root, "conversations"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and the like."""
    pages = table(spark, root, "pages")
    return main_text.extract_main_text(pages, main_text.learn_scores(pages)).select("page_id", "url", "text", "n_chars")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every vector, with checks of the whitening."""
    rows = store(whitening.whole_rows(table(spark, root, "embeddings")), "whole-vectors")
    model = whitening.fit_whitening(rows, components=4)
    return whitening.whiten(rows, model).select(
        "vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows if model else None).cast("bigint").alias("n"),
        "deviation", "whitened", F.get(F.lit(model.explained if model else []).cast("array<double>"), "place").alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark, with all documents' weights."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
