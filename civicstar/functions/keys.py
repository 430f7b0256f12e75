"""Deterministic, NULL-safe surrogate keys.

Each part is written as ``<length>:<text>`` (or ``N`` for NULL), the parts are
joined with ``-`` and hashed with MD5. The encoding is prefix-free, so two part
lists give the same text only when they are equal part by part: ('a', NULL) and
(NULL, 'a') differ, and so do ('ab', 'c') and ('a', 'bc').

Part text is exact for every type: strings as they are, timestamps as epoch
microseconds, doubles via Java's shortest round-trip form with -0.0 folded into
0.0 (Spark's grouping treats them as one value too).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _part_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col).cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
    return col.cast("string")


def encode_part(col: Column, dtype: T.DataType) -> Column:
    """Prefix-free text of one key part; ``N`` stands for NULL."""
    text = _part_text(col, dtype)
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def surrogate_key(schema: T.StructType, columns: list[str]) -> Column:
    """MD5 hex key over ``columns`` (types taken from ``schema``); never NULL."""
    types = {f.name: f.dataType for f in schema.fields}
    parts = [encode_part(F.col(c), types[c]) for c in columns]
    return F.md5(F.concat_ws("-", *parts))
