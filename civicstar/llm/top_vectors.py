"""Exact search for the vectors with the largest integer inner products.

Candidates lie in vertical layout, one row per dimension, and each query adds up its
products a block of dimensions at a time. After each block, the lengths of what is left of
the query and of a candidate bound what the candidate can still gain or lose. Candidates
whose best case is below the k-th best worst case are dropped, and the rest move together
for the next block. Nothing that could be among the k best is ever dropped.

Queries lie in the shared folder in blocks of bounded size. Candidates are read once: each task
holds a stretch of them and searches it for all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.llm.blocks import read_block, stretches, write_blocks

QUERY_ROWS = 4096
CANDIDATE_ROWS = 8192
DIMENSIONS = 16

# Whole numbers up to this are exact in double precision.
EXACT = 2.0 ** 52

# Components are smaller than this after scaling, so that products fit 38 digits.
LARGEST = 2.0 ** 52


def whole_vectors(column: pa.Array, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, floor(scale * x) by row) of the usable vectors of each length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.array(column.value_lengths().fill_null(0))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        vectors = np.floor(scale * values[starts[rows][:, None] + np.arange(length)])
        usable = (np.abs(vectors) < LARGEST).all(axis=1)
        yield int(length), rows[usable], vectors[usable]


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """Length of what each vector holds from every block of dimensions on, rounded up a little."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], DIMENSIONS), axis=1)
    return np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1]) * (1 + 1e-9)


def best_products(query: np.ndarray, left: np.ndarray, columns: np.ndarray, masses: np.ndarray,
                  count: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of all candidates that may be among the ``count`` best.

    ``left`` and ``masses`` hold the remaining lengths of the query and the candidates;
    ``least`` is a product that the result must reach, from candidates seen before.
    """
    alive, total = None, np.zeros(columns.shape[1])
    for block, start in enumerate(range(0, len(query), DIMENSIONS)):
        part = columns[start:start + DIMENSIONS]
        total = total + query[start:start + DIMENSIONS] @ (part if alive is None else part[:, alive])
        if start + DIMENSIONS >= len(query):
            break
        rest = left[block + 1] * (masses[block + 1] if alive is None else masses[block + 1][alive])
        if len(total) > count:
            least = max(least, np.partition(total - rest, -count)[-count])
        keep = np.flatnonzero(total + rest >= least)
        alive, total = keep if alive is None else alive[keep], total[keep]
    return np.arange(columns.shape[1]) if alive is None else alive, total


def vectors_by_length(rows: pa.Table, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and whole vectors of the usable rows, for each length."""
    ids = rows["vec_id"].to_numpy()
    return {length: (ids[places], vectors) for length, places, vectors in whole_vectors(rows["vector"], scale)}


def _best_of(query_ids: np.ndarray, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
             count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, products) of the ``count`` best candidates of every query."""
    exact = np.abs(vectors).max(initial=0) * np.abs(wanted).max(initial=0) * wanted.shape[1] < EXACT
    best = [(ids[:0], np.zeros(0, np.float64 if exact else object))] * len(wanted)
    remaining = _remaining(wanted)
    for first in range(0, len(ids), CANDIDATE_ROWS):
        part, own = vectors[first:first + CANDIDATE_ROWS], ids[first:first + CANDIDATE_ROWS]
        masses, columns = np.ascontiguousarray(_remaining(part).T), np.ascontiguousarray(part.T)
        for k, query in enumerate(wanted):
            known_ids, known = best[k]
            # Rows with the query's own id are left out first, so that they can't displace others.
            other = own != query_ids[k]
            others = slice(None) if other.all() else np.flatnonzero(other)
            if exact:
                places, products = best_products(query, remaining[k], columns[:, others], masses[:, others], count,
                                                 known[-1] if len(known) == count else -np.inf)
            else:
                products = np.array([sum(int(a) * int(b) for a, b in zip(query, row)) for row in part[others]], object)
                places = np.arange(len(products))
            all_ids, all_products = np.concatenate([known_ids, own[others][places]]), np.concatenate([known, products])
            order = np.lexsort((all_ids, -all_products))[:count]
            best[k] = all_ids[order], all_products[order]
    for query_id, (found, products) in zip(query_ids, best):
        yield query_id, found, products


def top_products(vectors: DataFrame, queries: DataFrame, count: int = 5, scale: int = 256,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query the ``count`` largest inner products of ``floor(scale * x)`` vectors.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    id. Rows with the query's own id are no candidates for it. Vectors that are NULL or empty,
    hold a component that is NULL, not finite or 2^52 or more after scaling, or have a NULL id take
    no part; vectors of different lengths don't meet. ``score`` has up to 38 digits. Of query
    rows that repeat an id, the smallest vector counts. Other columns are not read.
    """
    def named(df):
        return df.select(F.col(id_column).cast("bigint").alias("vec_id"),
                         F.col(vector_column).cast("array<double>").alias("vector")).dropna()

    wanted = named(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = write_blocks(wanted, F.lit(1), QUERY_ROWS, lambda block: vectors_by_length(block, scale))

    def run(batches):
        for rows in stretches(batches):
            candidates = vectors_by_length(rows, scale)
            for path in blocks:
                for length, (query_ids, block) in read_block(path).items():
                    if length not in candidates or not len(query_ids):
                        continue
                    owners, ids, products = zip(*_best_of(query_ids, block, *candidates[length], count))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(owners, [len(i) for i in ids])), pa.array(np.concatenate(ids)),
                         pa.array([Decimal(int(p)) for p in np.concatenate(products)], pa.decimal128(38, 0))],
                        names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = named(vectors).mapInArrow(run, "query_id bigint, vec_id bigint, score decimal(38,0)")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
