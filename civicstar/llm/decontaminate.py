"""Find benchmark passages in documents, also where they were edited.

Benchmark items are cut into pieces of at most 200 characters, and also into overlapping pieces
of 100, so that every excerpt of 150 characters holds a whole piece. A piece of ``m`` characters
may differ from its copy by ``e = m * edits`` edits. By the q-gram lemma, such a copy still
shares ``m - q + 1 - q * e`` q-grams with the piece, on diagonals (position in the text less
position in the piece) at most ``e`` apart. So shared q-grams are counted in overlapping
bands of diagonals, and only bands that reach the bound are verified by a banded alignment.

Case and the kind of white space don't count. Benchmark text is indexed in blocks of bounded
size, which lie in the shared folder. Documents are read once, whatever the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.blocks import read_block, stretches, write_blocks
from civicstar.llm.bpe import gather
from civicstar.llm.stored import store
from civicstar.llm.words import BASE, mix, text_slices

GRAM = 8
PIECE = 200

# Overlapping pieces have this length and start at most so far apart.
EXCERPT, STEP = 100, 50

TABLE_BITS = 22

# Characters of benchmark text per block (about 300 bytes of index each).
BLOCK_CHARACTERS = 300_000
SLICE_BYTES = 4_000_000

# Characters hashed at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 16


def characters(text: str) -> np.ndarray:
    """Code points with ASCII letters in lower case and ASCII white space as a space."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).copy()
    points[(points >= 65) & (points <= 90)] += 32
    points[(points >= 9) & (points <= 13)] = 32
    return points


def slots(points: np.ndarray) -> np.ndarray:
    """A 22-bit hash of the eight characters from every position."""
    total, size, factor = points, 1, np.array([0x9E3779B1], np.uint32)
    while size < GRAM:
        total = total[:-size] * factor + total[size:]
        factor, size = factor * factor, 2 * size
    return (total * np.uint32(0x85EBCA6B)) >> np.uint32(32 - TABLE_BITS)


def grams(points: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the eight characters from each of the given positions."""
    total = np.zeros(len(places), np.uint64)
    for k in range(GRAM):
        total = total * BASE + points[places + k]
    return mix(total)


def cuts(length: int) -> list[tuple[int, int]]:
    """(start, end) of the pieces of an item: first side by side, then overlapping."""
    count, steps = -(-length // PIECE), -(-(length - EXCERPT) // STEP)
    pieces = [(length * k // count, length * (k + 1) // count) for k in range(count)]
    if steps > 0:
        starts = [(length - EXCERPT) * k // steps for k in range(steps + 1)]
        pieces += [(start, start + EXCERPT) for start in starts]
    return list(dict.fromkeys(pieces))


class Passages:
    """The pieces of one block of benchmark items, and an index of their q-grams."""

    def __init__(self, items: list[tuple[object, str]], edits: float):
        self.items, self.pieces = [], []
        for item, text in items:
            points = characters(text)
            for start, end in cuts(len(points)):
                piece = points[start:end]
                if len(piece) >= GRAM:
                    self.items.append(item)
                    self.pieces.append(piece)
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)
        self.budgets = (self.lengths * edits).astype(np.int64)
        self.bounds = np.maximum(1, self.lengths - GRAM + 1 - GRAM * self.budgets)
        found = [grams(p, np.arange(len(p) - GRAM + 1)) for p in self.pieces]
        # For every slot, one bit for each group of pieces that has a q-gram there.
        self.known = np.zeros(1 << TABLE_BITS, np.uint8)
        hashes = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        owners = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        places = np.concatenate([*(np.arange(len(g)) for g in found), np.zeros(0, np.int64)])[order]
        self.groups = []
        # Pieces of similar length share a window and a bound for the first look at a text.
        for low, high in ((GRAM, 24), (24, 48), (48, 80), (80, 140), (140, PIECE + 1)):
            own = (self.lengths[owners] >= low) & (self.lengths[owners] < high)
            if own.any():
                keys, starts = np.unique(hashes[order][own], return_index=True)
                used = np.unique(owners[own])
                for piece in used:
                    self.known[slots(self.pieces[piece])] |= 1 << len(self.groups)
                self.groups.append((keys, np.append(starts, own.sum()), owners[own], places[own],
                                    int((self.lengths + self.budgets)[used].max()), int(self.bounds[used].min()),
                                    int(self.budgets[used].max()) + 1))


def _regions(points: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int]]:
    """(piece, first diagonal, width) of bands that share enough q-grams with a piece."""
    if len(points) < GRAM:
        return
    marked = np.concatenate([passages.known[slots(points[k:k + CHUNK + GRAM - 1])]
                             for k in range(0, len(points) - GRAM + 1, CHUNK)])
    likely = np.flatnonzero(marked)
    for group, (keys, starts, owners, places, window, bound, step) in enumerate(passages.groups):
        hits = likely[marked[likely] & (1 << group) > 0]
        # A copy's q-grams lie within one window, so a hit stays if enough hits lie on a stretch around it.
        reach = np.searchsorted(hits, hits + window) - np.arange(len(hits)) >= bound
        marks = np.zeros(len(hits) + 1, np.int64)
        first = np.flatnonzero(reach)
        np.add.at(marks, first, 1)
        np.add.at(marks, np.searchsorted(hits, hits[first] + window), -1)
        hits = hits[np.cumsum(marks[:-1]) > 0]
        hashes = grams(points, hits)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        real = keys[at] == hashes
        hits, at = hits[real], at[real]
        for k in range(0, len(hits), 200_000):
            # Parts overlap by a window, so that none cuts a copy in two.
            end = np.searchsorted(hits, hits[min(k + 200_000, len(hits)) - 1] + window)
            own, bounds = gather(starts, owners, at[k:end])
            place, _ = gather(starts, places, at[k:end])
            diagonal = np.repeat(hits[k:end], np.diff(bounds)) - place + PIECE
            band = diagonal // step
            span = len(points) // step + 2 * PIECE + 3
            both = np.concatenate([own * span + band, own * span + band - 1])
            found, counts = np.unique(both, return_counts=True)
            piece = found // span
            enough = counts >= passages.bounds[piece]
            for p, b in zip(piece[enough], (found % span)[enough]):
                yield int(p), int(b) * step - PIECE, 2 * step


def align(pieces: list[np.ndarray], texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each piece into a stretch of its text, and where that ends.

    Row ``i`` of ``texts`` starts at the first diagonal of the band; its width is what the
    row has beyond the longest piece.
    """
    lengths = np.array([len(p) for p in pieces])
    longest, width = int(lengths.max()), texts.shape[1] - int(lengths.max())
    padded = np.zeros((len(pieces), longest), np.uint32)
    for row, piece in enumerate(pieces):
        padded[row, :len(piece)] = piece
    cost, shift = np.zeros((len(pieces), width), np.int32), np.arange(width, dtype=np.int32)
    edits, ends = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    for k in range(longest):
        replaced = cost + (texts[:, k:k + width] != padded[:, k:k + 1])
        replaced[:, :-1] = np.minimum(replaced[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(replaced - shift, axis=1) + shift
        done = lengths == k + 1
        if done.any():
            edits[done] = cost[done].min(axis=1)
            ends[done] = cost[done].argmin(axis=1) + k + 1
    return edits, ends


def find_passages(column: pa.Array, passages: Passages) -> Iterator[tuple[int, object, int, int, int]]:
    """(row, item, start, end, edits) of every copy of a piece in the texts of a column.

    An overlapping piece counts only where no longer piece of its item covers its middle.
    """
    if not passages.pieces:
        return
    for first, _, values, offsets in text_slices(column, SLICE_BYTES):
        heads = np.concatenate([[0], np.cumsum((values & 0xC0) != 0x80, dtype=np.int64)])[offsets]
        points = characters(values.tobytes().decode("utf-8"))
        found = sorted(set(_regions(points, passages)))
        copies = {}
        for k in range(0, len(found), 256):
            part = found[k:k + 256]
            size = max(len(passages.pieces[p]) for p, _, _ in part)
            pad = max(int(passages.budgets[p]) for p, _, _ in part)
            width = max(w for _, _, w in part) + 2 * pad + 1
            starts = np.array([d - pad for _, d, _ in part])
            index = starts[:, None] + np.arange(size + width)
            # A copy lies in one text: the text that holds the middle of the band.
            middle = np.array([d + w // 2 + len(passages.pieces[p]) // 2 for p, d, w in part])
            rows = np.clip(np.searchsorted(heads, middle, "right") - 1, 0, len(heads) - 2)
            inside = (index >= heads[rows][:, None]) & (index < heads[rows + 1][:, None])
            texts = np.where(inside, points[np.clip(index, 0, len(points) - 1)], np.uint32(0xFFFFFFFF))
            edits, ends = align([passages.pieces[p] for p, _, _ in part], texts)
            close = [n for n, (p, _, _) in enumerate(part) if edits[n] <= passages.budgets[p]]
            if not close:
                continue
            # Aligning backwards from the end finds where the copy starts.
            back = np.full((len(close), size + 2 * pad + 2), 0xFFFFFFFF, np.uint32)
            for row, n in enumerate(close):
                text = texts[n, max(0, ends[n] - back.shape[1]):ends[n]][::-1]
                back[row, :len(text)] = text
            _, sizes = align([passages.pieces[part[n][0]][::-1] for n in close], back)
            for n, length in zip(close, sizes):
                row, end = int(rows[n]), int(starts[n] + ends[n] - heads[rows[n]])
                copy = (first + row, passages.items[part[n][0]], end - int(length), end, int(edits[n]))
                copies[copy] = max(copies.get(copy, 0), len(passages.pieces[part[n][0]]))
        longer = {}
        for (row, item, start, end, _), size in copies.items():
            if size > EXCERPT:
                longer.setdefault((row, item), []).append((start, end))
        for copy, size in copies.items():
            row, item, start, end, _ = copy
            if size > EXCERPT or not any(a <= (start + end) // 2 < b for a, b in longer.get((row, item), ())):
                yield copy


def index_benchmark(benchmark: DataFrame, edits: float, item_column: str = "item_id",
                    item_text: str = "text") -> list[str]:
    """Files with the `Passages` of blocks of at most ``BLOCK_CHARACTERS`` characters, or of one item."""
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text).cast("string").alias("text"))

    def build(block: pa.Table) -> Passages:
        return Passages(list(zip(block["item_id"].to_pylist(), block["text"].to_pylist())), edits)

    return write_blocks(items.filter("text != ''").distinct(), F.length("text"), BLOCK_CHARACTERS, build)


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", item_text: str = "text", edits: float = 0.08) -> DataFrame:
    """One row per benchmark piece found in a document.

    Returns ``doc_id``, ``item_id``, the copy's ``start`` and ``end`` (code points, end
    exclusive) and its number of ``edits``. Every verbatim excerpt of 150 characters is found.
    Documents without a copy have no row. NULL and
    empty texts on either side match nothing, nor do items of fewer than eight characters.
    Repeated documents each report their copies; repeated items count once. Other columns
    are not read.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    types = [source.schema["doc_id"].dataType.simpleString(),
             benchmark.schema[item_column].dataType.simpleString()]
    item_type = benchmark.select(item_column).limit(0).toArrow().schema.field(0).type

    blocks = index_benchmark(benchmark, edits, item_column, item_text)

    def run(batches):
        for docs in stretches(batches):
            for path in blocks:
                found = list(find_passages(docs["text"], read_block(path)))
                if found:
                    rows, items, *numbers = zip(*found)
                    yield from pa.table([docs["doc_id"].take(pa.array(rows)), pa.array(items, item_type), *map(pa.array, numbers)],
                                        names=["doc_id", "item_id", "start", "end", "edits"]).combine_chunks().to_batches()

    return source.mapInArrow(run, f"doc_id {types[0]}, item_id {types[1]}, start bigint, end bigint, edits bigint")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_column: str = "item_id", item_text: str = "text", edits: float = 0.08) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark piece, with all their columns."""
    # No column of the documents has this name.
    key = "text_" + "_".join(docs.columns)
    keyed = docs.withColumn(key, F.xxhash64(F.col(text_column).cast("string")))
    # Stored, so that Spark knows their size and needn't move the documents.
    leaks = store(benchmark_copies(keyed, benchmark, key, text_column, item_column, item_text, edits).select(
        F.col("doc_id").alias(key)).distinct(), "benchmark-leaks")
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)
