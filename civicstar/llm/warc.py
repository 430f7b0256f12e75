"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a salvage reader.

The reader checks every record: the member's CRC, the record's length and end mark, and the
digests of its block and payload. Where a check fails it searches for the next gzip member
or version line that holds a valid record, goes on from there and reports the bytes it had
to leave out. As it can start anywhere, large compressed archives are read in parts.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.files import new_file, read_from, write_to
from civicstar.llm.stored import store
from civicstar.session import new_run_dir

# Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000

# An archive is closed, and a part of one ends, at about this many bytes.
ARCHIVE_BYTES = 64_000_000

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = ("path string, start bigint, end bigint, problem string, record_type string, record_id string, "
         "refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload binary")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record with its headers; a revisit keeps the HTTP headers and leaves the payload out."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
             % len(payload)) + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c.group()):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: {_digest(payload)}", f"WARC-Block-Digest: {_digest(block)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", date: str = "2024-01-01T00:00:00Z",
                   folder: str | None = None) -> DataFrame:
    """Write one record per page, each a gzip member; returns the archives' ``path`` and ``size``.

    Among pages with equal payloads of at least ``REVISIT_BYTES`` bytes, those with the
    largest id are responses and the others revisit them; smaller ones are all responses.
    A NULL payload is empty. A page with a NULL id revisits a page with an id; if all ids
    are NULL, all are responses. Repeated rows each have a record. Record ids are
    ``urn:page:<id>``. Other columns are not read.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    source = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"),
                          F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"))
    large = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1(F.col("html").cast("binary")))
    copies = source.select("page_id", large.alias("digest")).filter("digest IS NOT NULL").groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    marked = source.withColumn("digest", large).join(copies, "digest", "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(),
                              F.concat(F.lit("urn:page:"), F.col("first_id").cast("string"))).alias("refers_to"))

    def run(batches):
        out, path, size = None, None, 0
        for batch in batches:
            for record_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, size = new_file(folder, ".warc.gz"), 0
                    out = write_to(path)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(build_record(record_id, url, html.encode(), refers_to, date)) + packer.flush()
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return store(marked.mapInArrow(run, "path string, size bigint"), "archives")


class _Source:
    """Reads a file through a window that moves ahead."""

    WINDOW = 4_000_000

    def __init__(self, file):
        self.file, self.size, self.start, self.held = file, file.size(), 0, b""

    def get(self, at: int, count: int) -> bytes:
        if at < self.start or at + count > self.start + len(self.held):
            self.start, self.held = at, self.file.read_at(min(max(count, self.WINDOW), max(0, self.size - at)), at)
        return self.held[at - self.start:at - self.start + count]

    def inflate(self, at: int, most: int | None = None) -> tuple[bytes, int] | None:
        """Content of the gzip member at a place, and where it ends; None if it is damaged."""
        unpacker, parts, total = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            data = self.get(at, 65_536)
            if not data:
                return None
            try:
                parts.append(unpacker.decompress(data, most or 0))
            except zlib.error:
                return None
            at, total = at + len(data), total + len(parts[-1])
            if most and total >= most:
                return b"".join(parts), at
        return b"".join(parts), at - len(unpacker.unused_data)

    def next_start(self, at: int) -> int:
        """The next place that looks like the start of a record, or the file's end."""
        while at < self.size:
            data = self.get(at, 1_000_000)
            for found in re.finditer(rb"\x1f\x8b\x08|(?:(?<=\n)|^)WARC/1\.", data):
                place = at + found.start()
                if found.group() == MEMBER:
                    head = self.inflate(place, len(VERSION))
                    if head and head[0].startswith(VERSION):
                        return place
                elif place == 0 or self.get(place - 1, 1) == b"\n":
                    return place
            at += max(1, len(data) - 8)
            if len(data) <= 8:
                break
        return self.size


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int] | str:
    """The record at a place in uncompressed bytes and where it ends, or what is wrong with it."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head < 0:
        return "no record header"
    fields = {}
    for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        return "no length"
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong length"
    block = data[head + 4:end]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest")
    if fields.get("warc-block-digest", "sha1:").startswith("sha1:") and "warc-block-digest" in fields \
            and fields["warc-block-digest"] != _digest(block):
        return "wrong block digest"
    size = len(payload)
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        size = int(stated[1]) if stated else None
    elif digest and digest.startswith("sha1:") and digest != _digest(payload):
        return "wrong payload digest"
    return {"record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": base64.b32decode(digest[5:]).hex() if digest and digest.startswith("sha1:") else None,
            "payload_bytes": size, "payload": payload}, end + 4


def salvage(file, first: int = 0, end: int | None = None) -> Iterator[dict]:
    """All valid records that start in a stretch of an archive, and the gaps between them.

    Every entry has ``start`` and ``end`` in the file; a gap has a ``problem`` and no record.
    """
    source = _Source(file)
    end = source.size if end is None else min(end, source.size)
    at = source.next_start(first) if first else 0
    gap = None
    while at < source.size and (at < end or gap):
        records, problem = [], "unknown start"
        if source.get(at, 3) == MEMBER:
            content, stop = source.inflate(at) or (None, at)
            problem, place = ("damaged member" if content is None else ""), 0
            while content is not None and place < len(content):
                found = parse_record(content, place)
                if isinstance(found, str):
                    problem = found
                    break
                records.append(found[0])
                place = found[1]
            if not records and not problem:
                problem = "empty member"
        elif source.get(at, len(VERSION)) == VERSION:
            # The header says how long an uncompressed record is.
            head = source.get(at, 65_536)
            length = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]+)\r\n", head[:head.find(b"\r\n\r\n") + 2])
            found = parse_record(source.get(at, head.find(b"\r\n\r\n") + 8 + int(length[1])) if length else head)
            problem = found if isinstance(found, str) else ""
            if not problem:
                records, stop = [found[0]], at + found[1]
        if problem and not records:
            gap = gap or (at, problem)
            at = source.next_start(at + 1)
            continue
        if gap:
            yield {"start": gap[0], "end": at, "problem": gap[1]}
            gap = None
            if at >= end:
                return
        for record in records:
            yield {"start": at, "end": stop, **record}
        if problem:
            yield {"start": at, "end": stop, "problem": problem}
        at = stop
    if gap:
        yield {"start": gap[0], "end": at, "problem": gap[1]}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read archives given by ``path`` and ``size`` (as `write_archives` returns them).

    One row per valid record and one per gap. ``problem`` says why a gap's first bytes failed
    and is NULL for records. Digests are bare lower-case hex SHA-1. A revisit's
    ``payload_bytes`` is the size its HTTP headers state. With ``payloads`` false the payloads
    are checked but not returned. An empty archive has no rows.
    """
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ENTRY.split(", "))])
    parts = archives.select("path", F.explode(F.when(F.col("path").endswith(".gz"), F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(ARCHIVE_BYTES).cast("bigint"))
    ).otherwise(F.array(F.lit(0).cast("bigint")))).alias("first"))

    def run(batches):
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                held, size = [], 0
                with read_from(path) as file:
                    for entry in salvage(file, first, first + ARCHIVE_BYTES if path.endswith(".gz") else None):
                        if not payloads:
                            entry["payload"] = None
                        held.append({"path": path, **entry})
                        size += len(entry.get("payload") or b"") + 300
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return parts.repartition("path", "first").mapInArrow(run, ENTRY)
