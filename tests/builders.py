"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt

from civicstar import schemas

UTC = dt.timezone.utc


def ts(text: str | None):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def request(case_id, object_id, type_name, opened, status, closed, *, title="same",
            subject="Roads", reason="Upkeep", updated="later", coords=(None, None, None, None),
            source_year=None, load_date="20230601"):
    """One landed request row; ``updated='later'`` means the later of opened and closed."""
    o, c = ts(opened), ts(closed)
    if updated == "later":
        u = max(t for t in (o, c) if t is not None) if (o or c) else None
    else:
        u = ts(updated)
    return (case_id, object_id, subject, reason, type_name,
            type_name if title == "same" else title, o, status, c, coords[0], coords[1], u,
            coords[2], coords[3], source_year or (o.year if o else None), load_date)


def rows_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_SCHEMA)


def seed_df(spark, rows):
    """Rows of (subject, reason, type, std_type, source); title = type, std_title = std_type."""
    full = [(s, r, t, t, st, st, src) for s, r, t, st, src in rows]
    return spark.createDataFrame(full, schemas.SEED_SCHEMA)
