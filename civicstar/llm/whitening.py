"""Whiten embedding vectors: uncorrelated components of unit variance, strongest first.

The covariance matrix is never formed. Tasks reduce their centred vectors block by block to a
triangular factor (QR), and factors are reduced in the same way until one is left, which holds
all that the covariance depends on. Householder reflections turn it into a bidiagonal matrix,
whose squared singular values come from the differential qd algorithm with shifts, accurate
also where they are tiny. Twisted factorisations then give the directions of the largest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.stored import store
from civicstar.llm.top_vectors import whole_vectors

EPS = float(np.finfo(float).eps)
BLOCK_ROWS = 4096

# Triangular factors that one task reduces to one.
FACTORS = 16


@dataclass
class Whitening:
    """What is needed to whiten vectors of one length."""

    rows: int
    sums: list[int]
    explained: list[float]
    directions: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """One row of components per vector; NaN for a component without variance."""
        return (vectors - self.mean()) @ self.directions

    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact squared distances from the mean, times the square of the number of rows."""
        largest = self.rows * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if len(self.sums) * largest ** 2 < 2 ** 63 else object
        offsets = vectors.astype(np.int64).astype(kind) * self.rows - np.array(self.sums, kind)
        return (offsets * offsets).sum(axis=1).tolist()


def _reflection(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    size = np.linalg.norm(x)
    if not size:
        return np.zeros(len(x))
    v = x.copy()
    v[0] += np.copysign(size, x[0])
    return v / np.linalg.norm(v)


def bidiagonalise(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper neighbours of the bidiagonal form, and the reflections applied from the right."""
    a, rights = square.copy(), []
    for k in range(len(a)):
        v = _reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < len(a) - 2:
            v = _reflection(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            rights.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), rights


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transformation; the last list has the values it divides by."""
    new_q, new_e, rests = [], [], [q[0] - shift]
    for k in range(len(e)):
        rest = rests[-1]
        total = rest + e[k]
        ratio = q[k + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(e[k] * ratio)
        rests.append(rest * ratio - shift if total else q[k + 1] - shift)
    return [*new_q, rests[-1]], new_e, rests


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds.

    The reciprocals of a step's rests add up to the sum of all reciprocal values, so a shift by
    one over that sum never passes the smallest value.
    """
    found, parts = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while len(q) > 1:
            small = [k for k in range(len(e)) if e[k] <= EPS * EPS * (shifted + min(q[k], q[k + 1])) or e[k] < 1e-290]
            if small:
                cut = small[-1] + 1
                parts.append((q[:cut], e[:cut - 1], shifted))
                q, e = q[cut:], e[cut:]
                continue
            q, e, rests = _qd_step(q, e, 0.0)
            if min(rests) > 0:
                shift = (1 - 8 * len(q) * EPS) / sum(1 / rest for rest in rests)
                next_q, next_e, rests = _qd_step(q, e, shift)
                if min(rests) >= 0:
                    q, e, shifted = next_q, next_e, shifted + shift
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def _twisted_solver(diagonal: np.ndarray, upper: np.ndarray, value: float):
    """Solve ``(B'B - value) y = x``, factored from both ends up to where it is most nearly singular."""
    # Pivots that are zero up to rounding count alike, so that vectors of equal values stay apart.
    n, floor = len(diagonal), 8 * EPS * value
    a2, b2, both = diagonal ** 2, upper ** 2, diagonal[:-1] * upper

    def safe(x: float) -> float:
        return x if abs(x) > floor else floor

    top, down, start = np.zeros(n), np.zeros(n - 1), np.full(n, -value)
    for k in range(n):
        top[k] = safe(start[k] + a2[k])
        if k < n - 1:
            down[k] = both[k] / top[k]
            start[k + 1] = b2[k] * start[k] / top[k] - value
    bottom, up, end = np.zeros(n), np.zeros(n - 1), np.full(n, a2[-1] - value)
    for k in range(n - 1, 0, -1):
        end[k] = safe(end[k])
        bottom[k] = safe(b2[k - 1] + end[k])
        up[k - 1] = both[k - 1] / bottom[k]
        end[k - 1] = end[k] * a2[k - 1] / bottom[k] - value
    meets = start + end + value
    twist = int(np.abs(meets).argmin())
    pivots = np.concatenate([top[:twist], [safe(meets[twist])], bottom[twist + 1:]])

    def solve(x: np.ndarray) -> np.ndarray:
        y = x.copy()
        for k in range(twist):
            y[k + 1] -= down[k] * y[k]
        for k in range(n - 1, twist, -1):
            y[k - 1] -= up[k - 1] * y[k]
        y /= pivots
        for k in range(twist - 1, -1, -1):
            y[k] -= down[k] * y[k + 1]
        for k in range(twist, n - 1):
            y[k + 1] -= up[k] * y[k]
        return y / np.linalg.norm(y)
    return twist, solve


def leading_directions(square: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a matrix and its right singular vectors, as columns.

    Each vector's largest entry is positive. Vectors of values that are equal up to rounding
    are kept at right angles. Where a value is zero up to rounding, its vector is NaN.
    """
    scale = np.abs(square).max(initial=0) or 1.0
    diagonal, upper, rights = bidiagonalise(square / scale)
    values = squared_singular_values(diagonal, upper)[:count]
    varies = (values > 0) & (values > (8 * len(square) * EPS) ** 2 * values[0])
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values[varies]):
        twist, solve = _twisted_solver(diagonal, upper, value)
        close = [v for v, other in zip(vectors, values) if other - value <= 1e-3 * value]
        y = np.cos(np.arange(len(square)) * (k + 1.0)) if close else np.eye(len(square))[twist]
        for _ in range(3):
            y = solve(y)
            for v in close * 2:
                y -= (v @ y) * v
            y /= np.linalg.norm(y)
        vectors.append(y)
    columns = []
    for y in vectors:
        y = y.copy()
        for start in range(len(rights), 0, -1):
            v = rights[start - 1]
            y[start:] -= 2 * v * (v @ y[start:])
        columns.append(y * np.copysign(1, y[np.abs(y).argmax()]))
    return np.where(varies, values, 0) * scale ** 2, np.array(
        columns + [np.full(len(square), np.nan)] * int((~varies).sum())).T


def _whole(scale: int):
    def run(batches):
        for batch in batches:
            for _, rows, vectors in whole_vectors(batch["vector"], scale):
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(rows)),
                     pa.array(list(vectors.astype(np.int64)), pa.list_(pa.int64()))], names=["vec_id", "x"])
    return run


def whole_rows(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id",
               vector_column: str = "embedding") -> DataFrame:
    """(vec_id, x): the usable vectors, each component turned into ``floor(scale * component)``.

    Vectors that are NULL or empty, or hold a component that is NULL, not finite or 2^52 or more
    after scaling, are left out.
    """
    source = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return source.mapInArrow(_whole(scale), f"vec_id {source.schema['vec_id'].dataType.simpleString()}, x array<bigint>")


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield part, part["x"].flatten().to_numpy().reshape(-1, length)


def _column_sums(length: int):
    def run(batches):
        rows, high, low = 0, np.zeros(length, object), np.zeros(length, object)
        for _, x in _matrices(batches, length):
            # In two halves, no block's sum can exceed 64 bits.
            rows, high, low = rows + len(x), high + (x >> 26).sum(axis=0), low + (x & (2 ** 26 - 1)).sum(axis=0)
        sums = [rows, *(int(h) * 2 ** 26 + int(l) for h, l in zip(high, low))]
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1)), pa.array(
            [Decimal(s) for s in sums], pa.decimal128(38, 0))], names=["place", "total"])
    return run


def _factor(above: np.ndarray, below: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.concatenate([above, below]), mode="r")


def _factored(length: int, mean: np.ndarray | None = None):
    """A task's rows as one triangular factor: centred vectors, or factors of them if ``mean`` is None."""
    def run(batches):
        total = np.zeros((length, length))
        if mean is None:
            for batch in batches:
                for factor in batch["factor"]:
                    total = _factor(total, np.frombuffer(factor.as_py()).reshape(length, length))
        else:
            for _, x in _matrices(batches, length):
                total = _factor(total, x - mean)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["factor"])
    return run


def _moments(model: Whitening):
    def run(batches):
        total = 0
        for _, x in _matrices(batches, len(model.sums)):
            found = model.apply(x)
            total = total + found.T @ found
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["place", "total"])
    return run


def fit_whitening(rows: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the strongest ``components`` from the distinct vectors ``x`` of ``rows``.

    The most frequent length counts, and of equally frequent ones the greatest; other vectors
    have no part in it. None without any vector. A component without variance has an undefined
    direction.
    """
    size = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if size is None:
        return None
    length = size["length"]
    distinct = store(rows.filter(F.size("x") == length).select("x").distinct(), "distinct-vectors")
    totals = {r["place"]: int(r["total"]) for r in distinct.mapInArrow(
        _column_sums(length), "place bigint, total decimal(38,0)").groupBy("place").agg(
        F.sum("total").cast("decimal(38,0)").alias("total")).collect()}  # one row for each dimension
    n, sums = totals[0], [totals[k + 1] for k in range(length)]

    model = Whitening(n, sums, [], np.zeros((length, 0)))
    factors = store(distinct.mapInArrow(_factored(length, model.mean()), "factor binary"), "factors")
    while (count := factors.count()) > 1:
        factors = store(factors.repartition(-(-count // FACTORS)).mapInArrow(_factored(length), "factor binary"), "factors")
    factor = np.frombuffer(factors.first()["factor"]).reshape(length, length)

    values, vectors = leading_directions(factor, components)
    model.explained = (values / ((factor ** 2).sum() or 1)).tolist()
    model.directions = vectors / np.sqrt(np.where(values > 0, values / n, 1))

    moments = np.zeros(len(values) ** 2)
    for row in distinct.mapInArrow(_moments(model), "place bigint, total double").groupBy("place").agg(
            F.sum("total").alias("total")).collect():  # one row for each two components
        moments[row["place"]] = row["total"]
    off = np.abs(moments.reshape(len(values), -1) / n - np.eye(len(values)))
    model.identity_error = float(np.nan_to_num(off).max(initial=0))
    return model


def whiten(rows: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, deviation, whitened) for the vectors ``x`` of the model's length, repeated ones too.

    ``whitened`` has one number per component, NULL for one without variance. ``deviation`` is
    the exact sum of ``(n * x - sum)²`` over all dimensions, for the model's n rows and their
    sums. Without a model there are no rows.
    """
    kind = rows.schema["vec_id"].dataType.simpleString()

    def run(batches):
        for part, x in _matrices(batches, len(model.sums)):
            whitened = pa.array(model.apply(x).ravel(), from_pandas=True)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * model.directions.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], pa.array([Decimal(d) for d in model.deviations(x)], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(offsets, whitened)], names=["vec_id", "deviation", "whitened"])

    usable = rows.filter(F.size("x") == len(model.sums)) if model else rows.filter("false")
    return usable.mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
