"""Draw documents that resemble a target collection, by importance resampling of n-grams.

Runs of one and two words are counted in buckets, once over all documents and once over the
target texts. A bucket's *gain* is the log ratio of its share in the target to its share in
the documents, and a document's weight is the mean gain of its runs. Random noise from a hash
of the id turns the largest sums of weight and noise into a draw without replacement, whose
chances follow the weights; the same ids and seed always give the same draw.

Texts are handled as Arrow columns: lower-cased, split at separators, flattened, and encoded
as places in a dictionary. Shifting the places by one pairs neighbouring words. Each distinct
word is hashed once, and the checksum of each distinct pair follows from its two words'.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstar.llm.stored import store
from civicstar.llm.words import text_slices

BUCKETS = 10_000

# Between words: all of ASCII but digits and letters. Text is lower-cased before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Words are shorter than 2 ** 32 bytes.
LENGTH_BITS = 32


def _moves() -> list[np.ndarray]:
    """For 1, 2, 4, ... more bytes: what each of a checksum's four bytes turns into."""
    none = zlib.crc32(b"\0", 0)
    tables = [np.array([[zlib.crc32(b"\0", byte << 8 * place) ^ none for byte in range(256)] for place in range(4)],
                       np.uint32)]
    for _ in range(LENGTH_BITS - 1):
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


def _moved(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return (table[0][sums & 255] ^ table[1][(sums >> 8) & 255] ^ table[2][(sums >> 16) & 255] ^ table[3][sums >> 24])


MOVES = _moves()


def joined_checksums(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each joined text from the checksums of its parts and the right part's length."""
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        left = np.where(lengths >> bit & 1, _moved(MOVES[bit], left), left)
    return left ^ right


def run_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all single words and of all pairs, each with the number of the row it is in."""
    # Lower-cased before the cast: Arrow misreads a slice that was cast first.
    texts = pc.fill_null(pc.ascii_lower(texts).cast(pa.large_string()), "")
    lists = pc.split_pattern_regex(texts, pattern=SEPARATORS)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    words = pc.list_flatten(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    words, rows = words.filter(filled).dictionary_encode(), rows[filled.to_numpy(zero_copy_only=False)]
    places, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary
    sums = np.array([zlib.crc32(word) for word in distinct.cast(pa.large_binary()).to_pylist()], np.uint32)
    lengths = pc.binary_length(distinct).to_numpy().astype(np.int64)

    inside = rows[1:] == rows[:-1]
    pairs = pa.array((places[:-1] * len(distinct) + places[1:])[inside]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(distinct), 1))
    spaced = joined_checksums(sums, np.full(len(sums), zlib.crc32(b" "), np.uint32), np.ones(len(sums), np.int64))
    pair_sums = joined_checksums(spaced[first], sums[second], lengths[second])
    return ((sums % buckets).take(places), rows,
            (pair_sums % buckets).take(pairs.indices.to_numpy()), rows[1:][inside])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, _, _ in text_slices(batch["text"]):
            yield batch.slice(first, end - first)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of one and two words of all rows' ``text`` fall into each bucket."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in _slices(batches):
            words, _, pairs, _ = run_buckets(batch["text"], buckets)
            total += np.bincount(words, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets)
    for row in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():  # at most one row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents."""
    size = len(documents)
    return np.floor(1000 * np.log((target + 1) * (documents.sum() + size) / (
        (documents + 1) * (target.sum() + size)))).astype(np.int64)


def _weigh(gains: np.ndarray):
    def run(batches):
        for batch in _slices(batches):
            words, word_rows, pairs, pair_rows = run_buckets(batch["text"], len(gains))
            n_words = np.bincount(word_rows, minlength=len(batch))
            n_features = n_words + np.bincount(pair_rows, minlength=len(batch))
            # Sums of whole numbers, exact in double precision.
            total = (np.bincount(word_rows, gains[words], len(batch)) + np.bincount(
                pair_rows, gains[pairs], len(batch))).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])
    return run


def noise(id_column: str, seed: int) -> Column:
    """Thousandths of a draw from the Gumbel distribution, fixed by the id and the seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(2 ** 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def _ranked(rows: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the best ``percent`` of all rows. Ranges of the order are numbered side by side."""
    order = [F.desc("score"), F.asc("doc_id")]
    ranges = store(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.groupBy("range").agg(F.count("*").alias("n")).withColumns(  # one row for each task
        {"start": F.coalesce(before, F.lit(0)), "total": F.sum("n").over(Window.partitionBy())}).drop("n")
    place = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "range").withColumn("place", place).withColumn(
        "rank", F.when(F.col("place") <= F.floor(F.col("total") * percent / 100), F.col("place")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by likeness to ``target``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features`` (runs of one and two
    words), ``weight``, ``score`` (weight and noise) and ``rank``: the place in the draw from 1, or
    NULL. Ties go to the smaller id, NULL first; rows that repeat an id have the same noise and
    each may be drawn. NULL and empty texts have no features and a weight of 0. Without target
    texts, documents of rare words weigh more. ``target`` has its texts in the same column; other columns
    are not read.
    """
    texts = target.select(F.col(text_column).cast("string").alias("text"))
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(source, buckets), bucket_counts(texts, buckets))
    weighed = store(source.mapInArrow(
        _weigh(gains), f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_features bigint, "
                       "weight bigint").withColumn("score", F.col("weight") + noise("doc_id", seed)), "weights")
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    enough = F.col("n_words") >= least_words
    return _ranked(weighed.filter(enough), percent).select(*columns, "rank").union(
        weighed.filter(~enough).select(*columns, F.lit(None).cast("bigint").alias("rank")))
