"""Keyed upsert of a delta into a target table, as a DataFrame expression.

Target rows whose key occurs in the delta are replaced by the delta's rows; the
rest are kept; nothing is deleted. The anti join shuffles only the key columns
of the delta next to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many keys are sent whole to every task: some hundred MB at most.
FEW_KEYS = 4_000_000


def for_lookup(keys: DataFrame) -> DataFrame:
    """Stored ``keys``, to be looked up by a semi or anti join.

    If they are few, the rows of the other side stay where they are. More keys are joined as
    Spark sees fit.
    """
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def keyed_upsert(target: DataFrame | None, delta: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` minus rows keyed in ``delta``, plus all of ``delta``."""
    if target is None:
        return delta
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))
