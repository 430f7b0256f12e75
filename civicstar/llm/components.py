"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.stored import store


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """One row (node, root) per linked node; root is the smallest node of its component.

    Alternates two steps until the edges stay the same: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Depth shrinks
    by a constant factor each time, so even a long chain takes few steps. Minima are
    taken before rows move, and no neighbour list is gathered, so a node with very
    many links costs no more than its links.
    """
    edges = links.select(F.col(first).cast("bigint").alias("u"), F.col(second).cast("bigint").alias("v")
                         ).filter("u <> v")
    edges = store(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
                               ).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(
            F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if (state["n"], state["h"]) == before or not state["n"]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = (state["n"], state["h"])
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.filter("u <> v").distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(smaller.union(smallest.select("u", "m")).filter("u <> v").distinct(), "edges")
