"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct word shingles. Equal sets are one node. Every set
gets 256 MinHash values, and every tree of the forest sorts the sets by some of them in an
order of its own. Neighbours whose longest common prefix is long enough form a *region*. How
long is decided for each region: four values as a rule. Regions of more than ``REGION_ROWS``
sets are sorted again by up to twelve, in so many more trees that no pair is lost by it.

Within a region, signatures estimate each pair's similarity. Pairs that may reach the
threshold tie their sets to one *cluster*; a tie is reported only where it joins two groups,
so reports grow with the sets and not with their pairs. Large regions are first dealt over
pieces, which tie most of what is alike, and only sets of different clusters go deeper. Where
more than ``REGION_ROWS`` sets share even a long prefix, those outside the largest cluster
meet all others of the region, block by block. So every two sets of a region have met or are
tied, whatever its size. Each cluster's full sets then meet once, which confirms every link
exactly. Clusters with very many shingles are cut into blocks, and every two blocks meet.
Confirmed links are joined to components. There are so many trees that a pair at the threshold
shares a region in none of them once in 100,000 times.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.bpe import gather
from civicstar.llm.components import connected_components
from civicstar.llm.stored import store
from civicstar.llm.words import mix, shingle_set, text_slices, word_hashes

VALUES = 256
DEPTH = 4
MISSED = 1e-5
REGION_ROWS = 2000

# Values of the long prefixes, and the number of trees that may be needed for them.
LONG_DEPTH = 12
LONG_TREES = 400

# The filter on texts that may be needed has at most this many words of 64 bits.
FILTER_WORDS = 1 << 20

# Shingles of one block of a cluster; two blocks are held in memory together.
BLOCK_SHINGLES = 1_000_000

FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def document_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order."""
    for first, end, values, offsets in text_slices(column):
        hashes, starts = word_hashes(values, offsets)
        for row in range(end - first):
            yield shingle_set(hashes[starts[row]:starts[row + 1]], words)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit content hash of a set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little",
                          signed=True)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the 256 hash functions."""
    lowest = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start:start + 1024, None] * FACTORS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def orders_for(percent: int) -> tuple[int, int]:
    """How many orders of how many values let a pair at the threshold meet but for ``MISSED`` of the times."""
    for depth in range(DEPTH, 0, -1):
        orders = math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** depth))
        if orders * depth <= VALUES:
            return orders, depth
    raise ValueError(f"{VALUES} values are too few for a similarity of {percent}%")


def order_keys(lowest: np.ndarray, orders: int, depth: int) -> np.ndarray:
    """For each order, a 64-bit hash of its values."""
    values = mix(lowest)[:orders * depth].reshape(orders, depth)
    running = np.arange(1, orders + 1, dtype=np.uint64)
    for k in range(depth):
        running = mix(running * np.uint64(31) + values[:, k])
    return running


def long_prefixes(percent: int) -> np.ndarray | None:
    """For each deeper tree, the places in a signature that it sorts by.

    All trees read the same signature, so the chance that a pair at the threshold shares no long
    prefix is summed over the numbers of values in which their signatures may agree. None if even
    ``LONG_TREES`` trees would miss too many.
    """
    share, agree = min(percent, 99) / 100, np.arange(VALUES + 1)
    ways = np.array([math.lgamma(VALUES + 1) - math.lgamma(k + 1) - math.lgamma(VALUES - k + 1) for k in agree])
    chances = np.exp(ways + agree * math.log(share) + (VALUES - agree) * math.log(1 - share))
    for depth in range(LONG_DEPTH, DEPTH, -1):
        apart = 1 - (agree / VALUES) ** depth
        trees = next((n for n in range(1, LONG_TREES + 1) if chances @ apart ** n <= MISSED), None)
        if trees:
            random = np.random.default_rng(depth)
            return np.array([random.choice(VALUES, depth, replace=False) for _ in range(trees)])
    return None


def _describe(words: int, orders: int, depth: int):
    names = ("set_key", "n_shingles", "prefixes", "signature")
    types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())

    def run(batches):
        for batch in batches:
            rows = []
            for shingles in document_sets(batch["text"], words):
                if len(shingles):
                    lowest = minhashes(shingles)
                    rows.append((set_key(shingles), len(shingles),
                                 order_keys(lowest, orders, depth).astype(np.int64),
                                 (mix(lowest) >> np.uint64(56)).astype(np.uint8).tobytes()))
                else:
                    rows.append((None, 0, None, None))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], *columns],
                                             names=["doc_id", "row_key", *names])
    return run


def _regions(nodes: DataFrame) -> DataFrame:
    """(set_key, place, region, n, pivot): the regions of two or more sets, their size and smallest set."""
    rows = nodes.select("set_key", F.posexplode("prefixes").alias("place", "region"))
    sizes = rows.groupBy("region").agg(F.count("*").alias("n"), F.min("set_key").alias("pivot")).filter("n > 1")
    return rows.join(sizes, "region")


def _pieces(regions: DataFrame) -> DataFrame:
    """(set_key, place, region): large regions dealt over pieces that all hold the smallest set."""
    pieces = F.ceil(F.col("n") / REGION_ROWS).cast("int")
    piece = F.pmod(F.xxhash64("set_key", "region"), pieces).cast("int")
    homes = F.when(F.col("set_key") == F.col("pivot"), F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(piece))
    return regions.select("set_key", "place", F.explode(homes).alias("piece"), "region").select(
        "set_key", "place", F.when(F.col("piece") == 0, F.col("region")).otherwise(
            F.xxhash64("region", "piece")).alias("region"))


def _sorted_deeper(places: np.ndarray):
    """(set_key, root, region) of each set in every deeper tree."""
    def run(batches):
        for batch in batches:
            signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, VALUES)
            for tree, order in enumerate(places):
                prefix = np.full(len(signs), tree + 1, np.uint64)
                for place in order:
                    prefix = mix(prefix * np.uint64(257) + signs[:, place])
                yield pa.RecordBatch.from_arrays([batch["set_key"], batch["root"], pa.array(prefix.astype(np.int64))],
                                                 names=["set_key", "root", "region"])
    return run


def _deeper_regions(sets: DataFrame, places: np.ndarray) -> DataFrame:
    """(set_key, place, region, n, pivot): regions of long prefixes with sets of different clusters."""
    rows = store(sets.select("set_key", "root", "signature").mapInArrow(
        _sorted_deeper(places), "set_key bigint, root bigint, region bigint"), "long-prefixes")
    mixed = rows.groupBy("region").agg(
        F.count("*").alias("n"), F.min("set_key").alias("pivot"), F.min("root").alias("low"), F.max("root").alias("high")
    ).filter("low <> high").drop("low", "high")
    return rows.select("set_key", F.lit(0).alias("place"), "region").join(mixed, "region")


def _left_apart(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """(set_key, root, region): where sets of large regions meet that their pieces left apart.

    Every set outside a region's largest cluster meets every other set of the region. Those
    sets are cut into blocks, the whole region too, and each block meets each of the region's.
    """
    rows = crowded.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "region", F.coalesce("root", "set_key").alias("root"))
    sizes = rows.groupBy("region", "root").agg(F.count("*").alias("n")).groupBy("region").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("others")).filter("others > 0")

    def blocks(rows: str):
        return F.ceil(F.col(rows) / REGION_ROWS)

    def meetings(count, meeting):
        return F.transform(F.sequence(F.lit(0).cast("bigint"), count - 1), meeting)

    own, place = (F.pmod(F.xxhash64("set_key", "region"), blocks(rows)) for rows in ("others", "n"))
    visited = meetings(blocks("others"), lambda k: F.xxhash64("region", k, place))
    visits = meetings(blocks("n"), lambda k: F.xxhash64("region", own, k))
    return rows.join(sizes, "region").select("set_key", "root", F.explode(F.when(
        F.col("root") == F.col("largest"), visited).otherwise(F.array_union(visited, visits))).alias("region"))


def _join(labels: np.ndarray, row: int, others: np.ndarray) -> np.ndarray:
    """Give the groups of ``others`` the label of ``row``; one member of each group that was apart."""
    found, first = np.unique(labels[others], return_index=True)
    apart = found != labels[row]
    if apart.any():
        labels[np.isin(labels, found[apart])] = labels[row]
    return others[first[apart]]


def _by_group(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows sorted by a column, as tables that never cut a group of equal values in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            groups = batch[column].to_numpy()
            last = int(np.argmax(groups == groups[-1]))
            if last or (held and held[-1][column][0] != batch[column][0]):
                if held or last:
                    yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _groups(values: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each run of two or more equal values."""
    return [rows for rows in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values)) + 1) if len(rows) > 1]


def _pairs(left: list, right: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def _similar(percent: int, orders: int):
    """Ties between sets of one region whose signatures agree often enough.

    Sets with the same ``root`` are tied already.
    """
    share = percent / 100
    least = VALUES * (share - 5 * math.sqrt(share * (1 - share) / VALUES))

    def run(batches):
        for table in _by_group(batches, "region"):
            keys, roots, left, right = table["set_key"].to_numpy(), table["root"].to_numpy(), [], []
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, VALUES)
            earlier = table["known"].combine_chunks().flatten().to_numpy().reshape(-1, orders)
            earlier = np.where(np.arange(orders) < table["place"].to_numpy()[:, None], earlier, 0)
            for rows in _groups(table["region"].to_numpy()):
                labels, signs, before = roots[rows], signatures[rows], earlier[rows]
                for i in range(len(rows) - 1):
                    apart = np.flatnonzero(labels[i + 1:] != labels[i]) + i + 1
                    alike = apart[(signs[apart] == signs[i]).sum(axis=1) >= least]
                    if len(alike):
                        # Sets that met in an earlier order are tied already.
                        met = ((before[alike] == before[i]) & (before[i] != 0)).any(axis=1)
                        _join(labels, i, alike[met])
                        new = _join(labels, i, alike[~met])
                        left += [keys[rows[i]]] * len(new)
                        right += keys[rows[new]].tolist()
            yield _pairs(left, right)
    return run


def _sets(words: int):
    schema = pa.schema([("set_key", pa.int64()), ("shingles", pa.binary())])

    def run(batches):
        for batch in batches:
            found = [(key, s.tobytes()) for key, s in zip(batch["set_key"].to_pylist(),
                                                          document_sets(batch["text"], words))
                     if len(s) and set_key(s) == key]
            yield pa.RecordBatch.from_pydict({"set_key": [k for k, _ in found],
                                              "shingles": [s for _, s in found]}, schema=schema)
    return run


def links_within(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets of one component; every pair of sets is compared exactly."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders, starts = owners[order], np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(values)))])
    own, labels = np.split(codes, np.cumsum(sizes)[:-1]), np.arange(len(sets))
    for i in range(len(sets) - 1):
        if (labels == labels[i]).all():
            return
        common = np.bincount(gather(starts, holders, own[i])[0], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common))
        for j in _join(labels, i, linked):
            yield i, int(j)


def _confirm(percent: int):
    def run(batches):
        for table in _by_group(batches, "meeting"):
            keys, left, right = table["set_key"].to_numpy(), [], []
            for rows in _groups(table["meeting"].to_numpy()):
                sets = [np.frombuffer(table["shingles"][int(r)].as_py(), np.uint64) for r in rows]
                for i, j in links_within(sets, percent):
                    left.append(keys[rows[i]])
                    right.append(keys[rows[j]])
            yield _pairs(left, right)
    return run


def _meetings(clusters: DataFrame) -> DataFrame:
    """(set_key, meeting): where a cluster's sets meet, so that every two of them do."""
    sizes = clusters.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda k: F.xxhash64(
        "root", F.least(k, block), F.greatest(k, block)))
    return clusters.join(sizes, "root").select("set_key", F.explode(others).alias("meeting"))


def wanted_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``row_key`` is in ``wanted``, with its columns.

    Most texts belong to no cluster. A bit table of the wanted keys, of bounded size, leaves
    them out where they are, so that the join moves few texts. A key that merely shares its
    bit with a wanted one is left out by the join.
    """
    word, bit = F.pmod("row_key", F.lit(FILTER_WORDS)), F.shiftrightunsigned("row_key", 58).cast("int")
    bits = wanted.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    likely = rows.join(F.broadcast(bits), word == F.col("_word")).filter(F.getbit("_bits", bit) == 1)
    return likely.drop("_word", "_bits").join(wanted, "row_key")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``row_key`` (hash of id and text),
    ``group_key`` (NULL for texts without words), ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``
    (whether the row carries that id). Documents with fewer words than a shingle have
    their whole word sequence as one; documents without words or text have an empty set
    and are linked with nothing. Repeated rows share a group; a NULL id never names one
    unless all ids in it are NULL. Other columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")
                         ).withColumn("row_key", F.xxhash64("doc_id", "text"))
    orders, depth = orders_for(percent)
    described = store(source.select("doc_id", "row_key", "text").mapInArrow(
        _describe(words, orders, depth), f"doc_id {source.schema['doc_id'].dataType.simpleString()}, row_key bigint, "
                          "set_key bigint, n_shingles bigint, prefixes array<bigint>, signature binary"),
        "signatures")
    nodes = store(described.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.first("prefixes").alias("prefixes"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles"), F.min("row_key").alias("row_key")), "sets")

    regions = store(_regions(nodes), "regions")
    homes = _pieces(regions).groupBy("set_key").agg(F.collect_list(F.struct("place", "region")).alias("homes"))
    known = F.transform(F.sequence(F.lit(0), F.lit(orders - 1)), lambda k: F.coalesce(
        F.get(F.filter("homes", lambda h: h["place"] == k), F.lit(0))["region"], F.lit(0)))
    signatures = nodes.select("set_key", "signature")

    def ties(rows: DataFrame) -> DataFrame:
        return rows.repartition("region").sortWithinPartitions("region", "signature").mapInArrow(
            _similar(percent, orders), "a bigint, b bigint")

    pairs = store(ties(homes.join(signatures, "set_key").select(
        "set_key", F.col("set_key").alias("root"), "signature", known.alias("known"), F.inline("homes"))), "pairs")
    tied = connected_components(pairs)
    unplaced = {"place": F.lit(0), "known": F.array_repeat(F.lit(0).cast("bigint"), orders)}

    def with_more(rows: DataFrame) -> DataFrame:
        """The clusters after the sets of ``rows`` met in their regions too."""
        more = ties(rows.join(signatures, "set_key").withColumns(unplaced))
        return connected_components(tied.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    def rooted(rows: DataFrame) -> DataFrame:
        return rows.join(tied.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
            "root", F.coalesce("root", "set_key"))

    crowded, places = regions.filter(F.col("n") > REGION_ROWS), long_prefixes(percent)
    if places is not None and not crowded.isEmpty():
        deeper = store(_deeper_regions(rooted(crowded.select("set_key").distinct()).join(signatures, "set_key"), places),
                       "deeper-regions")
        tied = with_more(rooted(_pieces(deeper).select("set_key", "region")))
        crowded = deeper.filter(F.col("n") > REGION_ROWS)
    if not crowded.isEmpty():
        tied = with_more(_left_apart(crowded.select("set_key", "region"), tied))

    clusters = store(tied.select(F.col("node").alias("set_key"), "root").join(
        nodes.select("set_key", "row_key", "n_shingles"), "set_key"), "clusters")
    sets = wanted_rows(source.select("row_key", "text"), clusters.select("row_key", "set_key")).select(
        "set_key", "text").mapInArrow(_sets(words), "set_key bigint, shingles binary").dropDuplicates(["set_key"])
    links = sets.join(_meetings(clusters), "set_key").repartition("meeting").sortWithinPartitions(
        "meeting").mapInArrow(_confirm(percent), "a bigint, b bigint")
    roots = connected_components(links)

    grouped = described.select("doc_id", "row_key", "set_key", "n_shingles").join(
        roots.select(F.col("node").alias("set_key"), "root"), "set_key", "left").withColumn(
        "group_key", F.coalesce("root", "set_key"))
    lowest = grouped.filter("group_key IS NOT NULL").groupBy("group_key").agg(F.min("doc_id").alias("lowest"))
    return grouped.join(lowest, "group_key", "left").withColumn(
        "component_id", F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("lowest"))
    ).select("doc_id", "row_key", "group_key", "n_shingles", "component_id",
             F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one row of each near-copy group; texts without words stay.

    The row with the smallest id stays, the first of several that share it.
    """
    groups = near_copy_groups(docs, id_column, text_column, words, percent).filter("kept")
    grouped = groups.filter("group_key IS NOT NULL").groupBy("group_key").agg(
        F.min("row_key").alias("_kept_row")).select("_kept_row")
    alone = groups.filter("group_key IS NULL").select(F.col("row_key").alias("_kept_row"))
    keep = grouped.union(alone).distinct()
    row = F.xxhash64(F.col(id_column), F.col(text_column).cast("string"))
    # No column of the documents has this name.
    key = "kept_" + "_".join(docs.columns)
    return docs.withColumn(key, row).join(
        keep.withColumnRenamed("_kept_row", key), key, "left_semi").dropDuplicates([key]).drop(key)
