"""Token files with direct access to any token.

An id is cut into bytes, one level per byte. Level 0 holds every id's lowest byte, and a
bitmap says which ids go on; level 1 holds the next byte of those alone, and so on. A rank
directory counts the bitmap's ones before every 512th bit, so the place of a token on the
next level follows from its place on this one, and reading a token decodes nothing else.

Layout: for each level its bytes, bitmap (64-bit words) and directory (64-bit counts), then
an Arrow table with each document's id, start and size, then a JSON footer with the places
of all parts, and the footer's length in eight bytes.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.llm.bpe import distinct_words, gather
from civicstar.llm.files import new_file, read_from, write_to
from civicstar.llm.stored import store
from civicstar.llm.words import text_slices
from civicstar.session import new_run_dir

# A file is closed once it holds this many tokens.
FILE_TOKENS = 16_000_000

# Words whose ids a worker remembers from task to task.
KNOWN_WORDS = 1_000_000

RANK_BITS = 512


def write_tokens(path: str, ids: np.ndarray, documents: pa.Table) -> None:
    """Write ids and the table of documents (doc_id, start, size) as one file."""
    parts, levels = [], []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(np.pad(more, (0, -len(more) % RANK_BITS)), bitorder="little").view("<u8")
        counts = np.cumsum(np.bitwise_count(bits).reshape(-1, RANK_BITS // 64).sum(axis=1, dtype=np.int64))
        parts += [(rest & 255).astype(np.uint8).tobytes(), bits.tobytes(),
                  np.concatenate([[0], counts]).astype("<i8").tobytes()]
        levels.append(len(rest))
        rest = rest[more] >> 8
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as writer:
        writer.write_table(documents)
    parts.append(sink.getvalue().to_pybytes())
    ends = np.cumsum([0, *map(len, parts)]).tolist()
    footer = json.dumps({"levels": levels, "parts": ends}).encode()
    with write_to(path) as out:
        for part in (*parts, footer, len(footer).to_bytes(8, "little")):
            out.write(part)


class TokenFile:
    """Reads tokens of one file by their number."""

    def __init__(self, path: str):
        self.file = read_from(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        footer = json.loads(self.file.read_at(length, size - 8 - length))
        self.levels, self.parts = footer["levels"], footer["parts"]

    def _part(self, part: int, kind: str, first: int, end: int) -> np.ndarray:
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at((end - first) * width, self.parts[part] + first * width), kind)

    def documents(self) -> pa.Table:
        """doc_id, start (within the file) and size of each document."""
        return pa.ipc.open_stream(self.file.read_at(self.parts[-1] - self.parts[-2], self.parts[-2])).read_all()

    def read(self, first: int, end: int) -> np.ndarray:
        """Tokens ``first`` to ``end`` (exclusive)."""
        result, shift, chosen = np.zeros(end - first, np.uint32), 0, slice(None)
        for level in range(len(self.levels)):
            if first == end:
                break
            result[chosen] |= self._part(3 * level, "u1", first, end).astype(np.uint32) << np.uint32(shift)
            block, last = first // RANK_BITS, -(-end // 64)
            words = self._part(3 * level + 1, "<u8", block * RANK_BITS // 64, last)
            bits = np.unpackbits(words.view(np.uint8), bitorder="little")
            start = first - block * RANK_BITS
            more = np.flatnonzero(bits[start:start + end - first])
            chosen = more if shift == 0 else chosen[more]
            first = int(self._part(3 * level + 2, "<i8", block, block + 1)[0]) + int(bits[:start].sum())
            end, shift = first + len(more), shift + 8
        return result

    def close(self) -> None:
        self.file.close()


class WordEncoder:
    """Encodes words with a ``tokenizers`` vocabulary and remembers their ids.

    The vocabulary must split texts by the pattern of `distinct_words` and encode every
    word by itself, as byte-level BPE does.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        # Words that start with a space stay apart when joined, which saves a call for each.
        joined = [w for w in words if w[0] == " " and not w[1:2].isspace() and len(w) > 1]
        for k in range(0, len(joined), 200):
            part = joined[k:k + 200]
            coded = self.tokenizer.encode("".join(part), add_special_tokens=False)
            ids, cuts = np.array(coded.ids, "<u4"), np.flatnonzero(np.diff(coded.word_ids)) + 1
            if len(cuts) + 1 == len(part):
                self.known.update(zip(part, (x.tobytes() for x in np.split(ids, cuts))))
        alone = [w for w in words if w not in self.known]
        coded = self.tokenizer.encode_batch(alone, add_special_tokens=False)
        self.known.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(alone, coded))

    def encode(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end, and where each text's ids start and end."""
        sizes, numbers, words = distinct_words(values, offsets)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn([w for w in words if w not in self.known])
        coded = [self.known[w] for w in words]
        starts = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded], dtype=np.int64)])
        ids, bounds = gather(starts, np.frombuffer(b"".join(coded), "<u4"), numbers)
        return ids, bounds[np.concatenate([[0], np.cumsum(sizes)])]


@lru_cache(1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary, with the words that it knows by now."""
    return WordEncoder(vocabulary)


def default_vocabulary() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names, as JSON."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as text:
        return text.read()


def write_token_files(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                      end_token: int = 0, folder: str | None = None) -> DataFrame:
    """Encode whole texts and write them in ascending order of their id.

    Every document ends with ``end_token``; NULL and empty texts hold that alone. Rows with
    equal ids are ordered by a hash of their text, and NULL ids come first. Returns one row
    per file: ``path``, ``first_token`` (tokens in all files before it) and ``n_tokens``.
    """
    folder = folder or new_run_dir(docs.sparkSession, "tokens")
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]

    def run(batches):
        encoder, task = word_encoder(vocabulary), TaskContext.get().partitionId()
        held, ids, sizes, total, number = [], [], [], 0, 0

        def flush():
            lengths = np.concatenate(sizes)
            table = pa.table({"doc_id": pa.chunked_array(ids), "start": np.cumsum(lengths) - lengths,
                              "size": lengths})
            path = new_file(folder, ".tokens")
            write_tokens(path, np.concatenate(held), table)
            return pa.RecordBatch.from_pydict({"task": [task], "number": [number], "path": [path],
                                               "n_tokens": [total]})

        for batch in batches:
            for first, end, values, offsets in text_slices(batch["text"], 6_000_000):
                found, bounds = encoder.encode(values, offsets)
                held.append(np.insert(found, bounds[1:], end_token).astype(np.uint32))
                sizes.append(np.diff(bounds) + 1)
                ids.append(batch["doc_id"].slice(first, end - first))
                total += len(held[-1])
                if total >= FILE_TOKENS:
                    yield flush()
                    held, ids, sizes, total, number = [], [], [], 0, number + 1
        if held:
            yield flush()

    files = store(source.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "task bigint, number bigint, path string, n_tokens bigint"), "token-files")
    # One row per file of millions of tokens, so this order fits one task.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"),
                        "n_tokens")


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """One row per document: doc_id, ``start`` over all files, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first_token"].to_pylist()):
                file = TokenFile(path)
                documents = file.documents().combine_chunks()
                starts, sizes = documents["start"].to_numpy(), documents["size"].to_numpy()
                sums = np.zeros(len(starts), np.int64)
                # Neighbouring documents are read together, about a million tokens at a time.
                row = 0
                while row < len(starts):
                    end = max(row + 1, int(np.searchsorted(starts, starts[row] + 1_000_000)))
                    ids = file.read(int(starts[row]), int(starts[end - 1] + sizes[end - 1])).astype("<u4")
                    for k in range(row, end):
                        at = starts[k] - starts[row]
                        sums[k] = zlib.crc32(ids[at:at + sizes[k]])
                    row = end
                file.close()
                for part in pa.table({"doc_id": documents["doc_id"], "start": starts + first, "n_tokens": sizes,
                                      "ids_crc32": sums}).to_batches(max_chunksize=50_000):
                    yield part

    return files.repartition("path").mapInArrow(
        run, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
