"""Byte-level BPE: every distinct word of the corpus is encoded once.

Texts are split into words (matches of the GPT-2 split pattern) in blocks. A block keeps
its distinct words and, for every position, the number of the word there. The words of
all blocks are shuffled by a hash of the word, encoded once each, sent back to their blocks
and put in place by position. The positions stay where they are: they are stored bucketed
by block, so only words and their ids move. Decoding looks every id up in the table of
token bytes.
"""

from __future__ import annotations

import base64
import os
import uuid
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.stored import store_bucketed
from civicstar.llm.words import BASE, mix, text_slices

# The split pattern that `word_starts` applies, as the vocabulary's authors state it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Bytes of text split at a time, and distinct words after which a new block starts. Only memory
# and the number of word lists depend on them.
SPLIT_BYTES = 2_500_000
BLOCK_WORDS = 300_000

# Words whose ids a task remembers while it encodes.
KNOWN_WORDS = 2_000_000

SPACE, LETTER, NUMBER, OTHER = range(4)


@lru_cache(1)
def character_classes() -> np.ndarray:
    """For every code point: white space, letter, number or anything else.

    The encoding library is asked, as it may know letters that Python doesn't.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        # Encoding keeps what the pattern matches and drops the rest.
        matches = tiktoken.Encoding("matches", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = matches.decode(matches.encode_ordinary(text))
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


def word_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the matches of the split pattern start, in texts laid end to end.

    ``texts`` holds the start of every text that isn't empty. All texts are covered by
    matches, so each match ends where the next one starts.
    """
    kinds = character_classes()[points]
    opens = np.zeros(len(points), bool)
    opens[texts] = True
    starts = opens.copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last white-space character before a word stands alone, or joins the word if it is a space.
    after_space = np.flatnonzero(starts[1:] & ~opens[1:] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
    starts[after_space - 1] = True
    starts[after_space[points[after_space - 1] == 32]] = False
    # An apostrophe that starts a match takes a contraction's letters from the word behind it.
    marks = np.flatnonzero(starts & (points == ord("'")))
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        size = len(ending)
        at = marks[marks + size < len(points)]
        for k, letter in enumerate(ending, 1):
            at = at[(points[at + k] == ord(letter)) & ~opens[at + k]]
        starts[at + 1] = False
        rest = at[at + size + 1 < len(points)] + size + 1
        starts[rest[kinds[rest] == LETTER]] = True
    return np.flatnonzero(starts)


def _pack(numbers: np.ndarray) -> bytes:
    """Four byte planes: high bytes are mostly zero, so the file's codec shrinks them."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def distinct_words(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Split texts into words: words per text, the number of each position's word, distinct words.

    Frequent words have small numbers. Words are told apart by a 64-bit hash.
    """
    text = values.tobytes().decode("utf-8")
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(len(offsets) - 1, np.int64), np.zeros(0, np.uint32), []
    # Code points before each byte offset: bytes that don't continue a character.
    heads = np.concatenate([[0], np.cumsum((values & 0xC0) != 0x80, dtype=np.int32)])
    bounds = heads[offsets]
    starts = word_starts(points, np.unique(bounds[:-1][bounds[:-1] < len(points)]))
    lengths = np.diff(np.append(starts, len(points)))
    powers = np.full(int(lengths.max()), BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)[
        np.arange(len(points), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)]
    powers *= mix(np.arange(1, int(points.max()) + 2, dtype=np.uint64) * BASE)[points]
    hashes = np.add.reduceat(powers, starts) + lengths.astype(np.uint64)
    codes, found = pd.factorize(hashes)
    order = np.argsort(-np.bincount(codes), kind="stable")
    rank = np.empty(len(found), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    where = np.empty(len(found), np.int64)
    where[codes] = np.arange(len(codes))
    where = where[order]
    words = [text[a:b] for a, b in zip(starts[where].tolist(), (starts[where] + lengths[where]).tolist())]
    return np.diff(np.searchsorted(starts, bounds)), rank[codes], words


def _split(groups: int):
    """Rows of positions (doc_ids, sizes, numbers), and rows of a block's words, one per word group."""
    def run(batches):
        block, known = uuid.uuid4().int >> 65, {}

        def word_lists():
            words = np.array(list(known), object)
            group = np.fromiter((zlib.crc32(w.encode()) % groups for w in known), np.int64, len(known))
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            for places in np.split(order, cuts) if len(order) else []:
                yield row(word_group=int(group[places[0]]), words=words[places].tolist(), places=_pack(places))

        def row(doc_ids=None, sizes=None, numbers=None, word_group=None, words=None, places=None):
            return pa.RecordBatch.from_arrays([
                pa.array([block]), pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids) if doc_ids is not None
                else pa.nulls(1, pa.list_(id_type)), pa.array([sizes], pa.list_(pa.int64())), pa.array([numbers], pa.binary()),
                pa.array([word_group], pa.int64()), pa.array([words], pa.list_(pa.string())), pa.array([places], pa.binary())],
                names=["block", "doc_ids", "sizes", "numbers", "word_group", "words", "places"])

        for batch in batches:
            id_type = batch["doc_id"].type
            for first, end, values, offsets in text_slices(batch["text"], SPLIT_BYTES):
                sizes, numbers, words = distinct_words(values, offsets)
                own = np.array([known.setdefault(w, len(known)) for w in words], np.uint32)
                yield row(batch["doc_id"].slice(first, end - first), sizes, _pack(own[numbers] if words else numbers))
                if len(known) > BLOCK_WORDS:
                    yield from word_lists()
                    block, known = uuid.uuid4().int >> 65, {}
        if known:
            yield from word_lists()
    return run


def gather(offsets: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[offsets[i]:offsets[i + 1]]`` for each i wanted, end to end, and their bounds."""
    lengths = np.diff(offsets)[wanted]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(bounds[-1]) + np.repeat(offsets[wanted] - bounds[:-1], lengths)], bounds


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file (base64 and a number on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _encode_words(ranks: dict[bytes, int]):
    def run(batches):
        import tiktoken

        # The pattern takes a whole word, which is then merged by rank as the library does.
        encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        known: dict[str, list[int]] = {}
        for batch in batches:
            coded = []
            for words in batch["words"].to_pylist():
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = [w for w in words if w not in known]
                known.update(zip(new, encoding.encode_ordinary_batch(new, num_threads=1)))
                ids = [known[w] for w in words]
                coded.append((_pack(np.fromiter(map(len, ids), np.uint32, len(ids))),
                              _pack(np.fromiter(chain.from_iterable(ids), np.uint32))))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["places"], *(
                pa.array([c[k] for c in coded], pa.binary()) for k in (0, 1))],
                names=["block", "places", "lengths", "ids"])
    return run


def _reassemble(positions: pa.Table, words: pa.Table) -> pa.Table:
    def joined(name):
        return np.concatenate([np.zeros(0, np.uint32), *(_unpack(x.as_py()) for x in words[name])])

    places, values = joined("places"), joined("ids")
    offsets = np.concatenate([[0], np.cumsum(joined("lengths"), dtype=np.int64)])
    index = np.empty(len(places), np.int64)
    index[places] = np.arange(len(places))
    parts, ids, sizes = [], [], []
    for row in range(positions.num_rows):
        found, bounds = gather(offsets, values, index[_unpack(positions["numbers"][row].as_py())])
        cuts = bounds[np.concatenate([[0], np.cumsum(positions["sizes"][row].values.to_numpy())])]
        parts += [found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        sizes.append(np.diff(cuts))
        ids.append(positions["doc_ids"][row].values)
    return pa.table({"doc_id": pa.concat_arrays(ids), "n_tokens": np.concatenate(sizes).astype(np.int64),
                     "token_ids": pa.array(parts, pa.binary())})


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Encode whole texts; one row (doc_id, n_tokens, token_ids) per input row.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers. NULL and empty
    texts have no tokens. Repeated rows and ids each keep their row. Special tokens'
    strings are ordinary text. Other columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = store_bucketed(source.mapInArrow(
        _split(groups), f"block bigint, doc_ids array<{id_type}>, sizes array<bigint>, numbers binary, "
                        "word_group bigint, words array<string>, places binary"), "word-blocks", "block", groups)
    encoded = blocks.filter("word_group IS NOT NULL").select("block", "word_group", "words", "places").repartition(
        groups, "word_group").mapInArrow(_encode_words(ranks), "block bigint, places binary, lengths binary, ids binary")
    positions = blocks.filter("word_group IS NULL").select("block", "doc_ids", "sizes", "numbers")
    return positions.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        _reassemble, f"doc_id {id_type}, n_tokens bigint, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for."""
    table = sorted((rank, token) for token, rank in ranks.items())
    offsets = np.zeros(table[-1][0] + 2, np.int64)
    for rank, token in table:
        offsets[rank + 1] = len(token)
    offsets = np.cumsum(offsets)
    values = np.frombuffer(b"".join(token for _, token in table), np.uint8)

    def run(batches):
        for batch in batches:
            texts = [gather(offsets, values, np.frombuffer(ids.as_py(), "<u4"))[0].tobytes()
                     for ids in batch["token_ids"]]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")
