"""Text quality by a generalised additive model with pairwise interactions.

Ten measures of a text are cut into bins. Boosting goes round the measures in turn; each
step fits a shallow tree to the current errors and adds it to that measure's lookup table.
The pairs of measures that explain most of what is left get tables of their own in the
same way. A score is the sum of the looked-up bins, so every part of it can be read off.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.words import BASE, SPACE, mix, text_slices, word_hashes

MEASURES = ("size", "capitals", "digits", "stops", "symbols", "lines", "word_bytes",
            "repeated_neighbours", "distinct_words", "repeated_triples")

# Labelled rows that a model is fitted on at most; those with the smallest id hash are taken.
FIT_ROWS = 20_000

CLASSES = np.full(256, 5, np.uint8)
CLASSES[SPACE] = 6
CLASSES[10] = 4
CLASSES[65:91] = 0
CLASSES[48:58] = 1
CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = 2
CLASSES[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 3


def _share(part, whole):
    return part / np.maximum(whole, 1)


def _distinct(hashes: np.ndarray, owners: np.ndarray, rows: int) -> np.ndarray:
    """Number of distinct hashes of each row."""
    _, first = np.unique(mix(hashes + owners.astype(np.uint64) * BASE), return_index=True)
    return np.bincount(owners[first], minlength=rows)


def measures(column: pa.Array) -> np.ndarray:
    """One row of the ten measures per text; NULL and empty texts have zeros."""
    parts = [np.zeros((0, len(MEASURES)))]
    for first, end, values, offsets in text_slices(column):
        rows, sizes = end - first, np.diff(offsets)
        kinds = CLASSES[values]
        counts = [np.diff(np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int32)])[offsets]) for k in range(5)]
        hashes, starts = word_hashes(values, offsets)
        words = np.diff(starts)
        owners = np.repeat(np.arange(rows), words)
        spaces = np.diff(np.concatenate([[0], np.cumsum(kinds == 6, dtype=np.int32)])[offsets]) + counts[4]
        same = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
        inside = owners[2:] == owners[:-2]
        triples = mix(mix(hashes[:-2] * BASE + hashes[1:-1]) + hashes[2:])[inside]
        runs = np.bincount(owners[2:][inside], minlength=rows)
        parts.append(np.column_stack([
            np.log1p(sizes), *(_share(c, sizes) for c in counts), _share(sizes - spaces, words),
            _share(np.bincount(owners[1:][same], minlength=rows), words),
            _share(_distinct(hashes, owners, rows), words),
            _share(runs - _distinct(triples, owners[2:][inside], rows), runs)]))
    return np.concatenate(parts)


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins: the step each bin gets."""
    total, mass = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left, left_mass = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left ** 2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > total ** 2 / (mass + 1) + 1e-9:
            return np.concatenate([_leaves(gradient[:cut], weight[:cut], depth - 1),
                                   _leaves(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total / (mass + 1))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two measures: one cut on each; its gain and the step each cell gets."""
    def split(table):
        sums = table.cumsum(0).cumsum(1)
        a = sums[:-1, :-1]
        b, c = sums[:-1, -1:] - a, sums[-1:, :-1] - a
        return np.stack([a, b, c, sums[-1, -1] - a - b - c])

    steps, masses = split(gradient), split(weight) + 1
    gain = (steps ** 2 / masses).sum(0)
    x, y = np.unravel_index(gain.argmax(), gain.shape)
    values = (steps / masses)[:, x, y]
    table = np.empty_like(gradient)
    table[:x + 1, :y + 1], table[:x + 1, y + 1:], table[x + 1:, :y + 1], table[x + 1:, y + 1:] = values
    return float(gain[x, y]), table


class AdditiveModel:
    """Lookup tables per measure and per chosen pair of measures, fitted by boosting."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, bins: int = 32, coarse: int = 8,
                 rounds: int = 150, pairs: int = 6, rate: float = 0.15):
        columns = range(inputs.shape[1])
        self.rows = len(labels)
        self.edges = [np.unique(np.quantile(inputs[:, k], np.linspace(0, 1, bins + 1)[1:-1]))
                      if len(inputs) else np.zeros(0) for k in columns]
        self.coarse = [e[np.unique(np.linspace(0, len(e) - 1, coarse - 1).astype(int))] if len(e) else e
                       for e in self.edges]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int, np.ndarray]] = []
        rate_of_ones = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
        if not len(inputs):
            return
        fine = [np.searchsorted(e, inputs[:, k], "right") for k, e in enumerate(self.edges)]
        total = np.full(len(labels), self.base)

        def errors():
            chance = 1 / (1 + np.exp(-total))
            return labels - chance, chance * (1 - chance)

        for _ in range(rounds):
            for k in columns:
                gradient, weight = errors()
                size = len(self.tables[k])
                step = rate * _leaves(np.bincount(fine[k], gradient, size), np.bincount(fine[k], weight, size), 2)
                self.tables[k] += step
                total += step[fine[k]]

        rough = [np.searchsorted(e, inputs[:, k], "right") for k, e in enumerate(self.coarse)]
        wide = [k for k in columns if len(self.coarse[k])]

        def cells(a, b):
            shape = (len(self.coarse[a]) + 1, len(self.coarse[b]) + 1)
            place = rough[a] * shape[1] + rough[b]
            gradient, weight = errors()
            size = shape[0] * shape[1]
            return place, *_quadrants(np.bincount(place, gradient, size).reshape(shape),
                                      np.bincount(place, weight, size).reshape(shape))

        chosen = sorted(combinations(wide, 2), key=lambda p: -cells(*p)[1])[:pairs]
        self.pairs = [(a, b, np.zeros((len(self.coarse[a]) + 1, len(self.coarse[b]) + 1))) for a, b in chosen]
        for _ in range(rounds // 3):
            for a, b, table in self.pairs:
                place, _, step = cells(a, b)
                table += rate * step
                total += rate * step.ravel()[place]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of measures."""
        total = np.full(len(inputs), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, inputs[:, k], "right")]
        rough = [np.searchsorted(e, inputs[:, k], "right") for k, e in enumerate(self.coarse)]
        for a, b, table in self.pairs:
            total += table[rough[a], rough[b]]
        return 1 / (1 + np.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit a model on at most ``rows`` labelled documents.

    Labels are 0 or 1; NULL labels and ids are left out, and of an id's labels the smallest
    counts. One document is used for an id that repeats. Without any labels the model's ``rows``
    are 0, and it scores each text 0.5.
    """
    chosen = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")
                           ).dropna().groupBy("doc_id").agg(F.min("label").alias("label")
                                                            ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(list(measures(batch["text"])), pa.list_(pa.float64()))],
                names=["doc_id", "label", "inputs"])

    # At most `rows` small rows are broadcast, and as many reach the driver.
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").mapInArrow(
        run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, label int, inputs array<double>"
    ).groupBy("doc_id").agg(F.min(F.struct("label", "inputs")).alias("x")).select("doc_id", "x.*").toArrow().sort_by("doc_id")
    inputs = np.array(found["inputs"].to_pylist(), float).reshape(-1, len(MEASURES))
    return AdditiveModel(inputs, found["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_column: str = "text",
                  score_column: str = "score") -> DataFrame:
    """``docs`` with a last column: the chance, from 0 to 1, that a text is of label 1.

    NULL and empty texts are scored as a text without words. A column of ``docs`` that
    already has the score's name is replaced.
    """
    docs = docs.drop(score_column)

    def run(batches):
        for batch in batches:
            yield batch.append_column(score_column, pa.array(model.score(measures(batch[text_column]))))

    return docs.mapInArrow(run, docs.withColumn(score_column, F.lit(0.0)).schema)
