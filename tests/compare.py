"""Compare a Spark DataFrame with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["request_rows", "feed_pages", "feed_meta", "load_ledger", "category_seed"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def _coarse(row):
    return tuple(("f", round(v, 4)) if isinstance(v, float) else ("v", repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _same(s_rows: Counter, d_rows: Counter) -> bool:
    if s_rows == d_rows:
        return True
    left = sorted(s_rows.elements(), key=_coarse)
    right = sorted(d_rows.elements(), key=_coarse)
    return len(left) == len(right) and all(
        len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
        for x, y in zip(left, right))


def compare(df, con, sql: str) -> str | None:
    """None when equal (floats to a relative 1e-9), else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    if _same(s_rows, d_rows):
        return None
    only_s = list((s_rows - d_rows).elements())[:3]
    only_d = list((d_rows - s_rows).elements())[:3]
    return (f"rows differ: spark {sum(s_rows.values())}, sql {sum(d_rows.values())}; "
            f"only spark {only_s}; only sql {only_d}")
