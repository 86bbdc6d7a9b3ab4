"""Connected components of an edge table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.workspace import save_table


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the least neighbour of u, or u itself, as ``low``."""
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(least, "u").select("u", "v", F.least("u", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node that has an edge.

    ``edges`` has two long columns u and v.  Returns node, component.  Each
    round hangs the larger neighbours of a node, then the smaller ones, on its
    least neighbour, until every component is a star around its least node.  A
    node's neighbours are reduced to their minimum, never gathered, so a hub
    with a large share of all edges needs no large task.
    """
    low, high = F.least("u", "v"), F.greatest("u", "v")
    edges = save_table(edges.where("u <> v").select(high.alias("u"), low.alias("v")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _with_least(large)
        edges = save_table(
            small.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
            .unionByName(small.select("u", F.col("low").alias("v"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
