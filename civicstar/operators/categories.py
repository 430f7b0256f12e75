"""Matching observed category labels against the category mapping (the seed).

Matching is exact on the four raw labels; a NULL label never matches. The seed
is small and bounded (validated by :func:`validate_seed`), so it is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar import schemas

LABELS = schemas.LABELS


def validate_seed(seed: DataFrame) -> DataFrame:
    """Fail when two seed rows share their four raw labels (facts would multiply).

    Returns the seed unchanged. Runs one small aggregation on the driver's behalf.
    """
    repeated = (seed.groupBy(*LABELS).count().where("count > 1").limit(5).collect())
    if repeated:
        shown = [tuple(r[c] for c in LABELS) for r in repeated]
        raise ValueError(f"category mapping repeats label tuples: {shown}")
    return seed


def _label_match(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c] == right[c] for c in LABELS])


def mapped_rows(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Rows whose four labels equal a seed row's (semi join)."""
    s = seed.select(*LABELS)
    return rows.join(s, _label_match(rows, s), "left_semi")


def unmapped_rows(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Rows with no seed row having equal subject, reason, type and a type equal to
    the row's title; any NULL label leaves the row unmapped."""
    s = (seed.select("subject_name", "reason_name",
                                       F.col("type_name").alias("seed_type"),
                                       F.col("type_name")))
    conds = [rows["subject_name"] == s["subject_name"],
             rows["reason_name"] == s["reason_name"],
             rows["type_name"] == s["type_name"],
             rows["title"] == s["seed_type"]]
    return rows.join(s, reduce(lambda a, b: a & b, conds), "left_anti")


def distinct_labels(rows: DataFrame) -> DataFrame:
    """Distinct four-label tuples (NULLs equal for distinctness)."""
    return rows.select(*LABELS).distinct()


def standardize_labels(observed: DataFrame, seed: DataFrame) -> DataFrame:
    """Standard labels and channel for each observed tuple.

    Matched tuples take the seed's standard labels and source; others keep their
    own labels with source 'NEW' (or NULL when the subject is NULL).
    """
    s = seed.select(*[F.col(c).alias(f"s_{c}") for c in schemas.SEED_COLUMNS])
    conds = [observed[c] == s[f"s_{c}"] for c in LABELS]
    joined = observed.join(s, reduce(lambda a, b: a & b, conds), "left")
    matched = F.col("s_subject_name").isNotNull()
    return joined.select(
        *LABELS,
        F.when(matched, F.col("s_std_type_name")).otherwise(F.col("type_name"))
        .alias("std_type_name"),
        F.when(matched, F.col("s_std_title")).otherwise(F.col("title")).alias("std_title"),
        F.when(matched, F.col("s_source"))
        .when(F.col("subject_name").isNotNull(), F.lit("NEW")).alias("source"))


def reconcile_categories(observed: DataFrame, seed: DataFrame) -> DataFrame:
    """One row per matched pair, unmatched observed tuple and unmatched seed row."""
    o = observed.select(*[F.col(c).alias(f"obs_{c}") for c in LABELS],
                        F.lit(True).alias("_obs"))
    s = seed.select(*[F.col(c).alias(f"seed_{c}") for c in schemas.SEED_COLUMNS],
                    F.lit(True).alias("_seed"))
    conds = [o[f"obs_{c}"] == s[f"seed_{c}"] for c in LABELS]
    joined = o.join(s, reduce(lambda a, b: a & b, conds), "full")
    return joined.select(
        *[f"obs_{c}" for c in LABELS], *[f"seed_{c}" for c in schemas.SEED_COLUMNS],
        (F.col("_obs").isNotNull() & F.col("_seed").isNotNull()).alias("matched"))


def with_standard_labels(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Add ``std_type_name``, ``std_title`` and ``source`` to every row.

    Mapped rows take the mapping's standard labels; unmapped rows keep their own
    labels (source 'NEW', or NULL with a NULL subject). One broadcast join.
    """
    s = seed.select(*[F.col(c).alias(f"_s_{c}") for c in schemas.SEED_COLUMNS])
    conds = [rows[c] == s[f"_s_{c}"] for c in LABELS]
    joined = rows.join(s, reduce(lambda a, b: a & b, conds), "left")
    matched = F.col("_s_subject_name").isNotNull()
    return joined.select(
        *rows.columns,
        F.when(matched, F.col("_s_std_type_name")).otherwise(F.col("type_name"))
        .alias("std_type_name"),
        F.when(matched, F.col("_s_std_title")).otherwise(F.col("title")).alias("std_title"),
        F.when(matched, F.col("_s_source"))
        .when(F.col("subject_name").isNotNull(), F.lit("NEW")).alias("source"))


def distinct_labels_by_first_load(rows: DataFrame, seed: DataFrame) -> DataFrame:
    """Unmapped label tuples with the first load date they appear in."""
    first = rows.groupBy(*LABELS).agg(F.min("load_date").alias("load_date"))
    s = seed.select(*LABELS)
    return first.join(s, _label_match(first, s), "left_anti")
