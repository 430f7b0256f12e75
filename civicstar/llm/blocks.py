"""Side inputs that every row has to meet, in blocks of bounded size.

Tasks turn the side input into blocks and write them to the shared folder. The other table is
read once: each task holds a stretch of its rows and goes through all blocks, one at a time.
Only the blocks' file names pass through the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.llm.files import new_file, read_from, write_to
from civicstar.llm.stored import store
from civicstar.session import new_run_dir

# Bytes of rows that a task holds while it goes through the blocks.
HELD_BYTES = 32_000_000


def write_blocks(rows: DataFrame, size: Column, limit: int, build: Callable[[pa.Table], object]) -> list[str]:
    """Store ``build(block)`` for blocks of rows whose sizes add up to at most ``limit``.

    A larger row has a block of its own. Returns the files, none for an empty table.
    """
    sized = store(rows.select(F.struct("*").alias("row"), size.cast("bigint").alias("size")), "block-rows")
    total = sized.agg(F.sum("size")).first()[0] or 0
    folder = new_run_dir(rows.sparkSession, "blocks")

    def run(batches):
        held, room = [], limit

        def flush():
            path = new_file(folder, ".block")
            with write_to(path) as out:
                out.write(pickle.dumps(build(pa.Table.from_batches(held)), protocol=5))
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch["size"].to_numpy(zero_copy_only=False))])
            parts, row = pa.RecordBatch.from_struct_array(batch["row"]), 0
            while row < len(batch):
                end = int(np.searchsorted(ends, ends[row] + room, "right")) - 1
                end = max(end, row if held else row + 1)
                if end > row:
                    held.append(parts.slice(row, end - row))
                    room -= int(ends[end] - ends[row])
                if end < len(batch):
                    yield flush()
                    held, room = [], limit
                row = end
        if held:
            yield flush()

    written = store(sized.repartition(total // limit + 1).mapInArrow(run, "path string"), "block-files")
    return [path for path, in written.orderBy("path").collect()]


@lru_cache(1)
def read_block(path: str) -> object:
    """A stored block; a worker keeps the last one that it read."""
    with read_from(path) as file:
        return pickle.loads(file.read())


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Successive batches joined to tables of about ``HELD_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= HELD_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
