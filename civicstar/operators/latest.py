"""Pick one version per key by an ordering, as an aggregation.

``max(struct(order..., payload...))`` per key gives the winning row. Unlike a
``row_number`` window, the aggregate runs partially on the map side, so a key
holding a third of all rows is reduced to one row per input partition before
the shuffle and no task ever holds a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar import schemas


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column],
                   columns: list[str]) -> DataFrame:
    """One row per ``keys`` holding ``columns`` of the row greatest by ``order``.

    Remaining ties are broken by the payload values, so the pick is deterministic
    and exact repeats collapse into one.
    """
    order_fields = [expr.alias(f"_order{i}") for i, expr in enumerate(order)]
    payload = [c for c in columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order_fields, *payload)).alias("_best"))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*columns)


def version_order(with_load_date: bool = True) -> list[Column]:
    """Newest version first: latest load, then latest update (NULL last), then object id."""
    lud = F.col("last_update_datetime")
    order = [lud.isNotNull(), lud, F.col("object_id")]
    return ([F.col("load_date")] if with_load_date else []) + order


def current_case_state(rows: DataFrame, columns: list[str] = schemas.CURRENT_COLUMNS) -> DataFrame:
    """Current version of every non-NULL case across all loads.

    Naming fewer ``columns`` (``case_id`` among them) moves less data; of tied versions,
    the greatest by these columns is taken.
    """
    return latest_per_key(rows.where(F.col("case_id").isNotNull()), ["case_id"], version_order(), columns)


def current_in_load(rows: DataFrame) -> DataFrame:
    """One row per non-NULL case within a single load (no load ordering needed)."""
    return latest_per_key(rows.where(F.col("case_id").isNotNull()), ["case_id"],
                          version_order(with_load_date=False), schemas.CURRENT_COLUMNS)
