"""Join audits: orphan keys, lost rows, link degrees and catalogue coverage.

Every check is a single aggregation (or anti join plus aggregation) that Spark
runs distributed; global aggregates return exactly one row even on empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_keys(facts: DataFrame, fact_key: str, dims: DataFrame, dim_key: str) -> DataFrame:
    """Rows of ``facts`` whose key matches no ``dims`` row (NOT EXISTS; NULL keys stay)."""
    keys = dims.select(F.col(dim_key).alias("_dim_key"))
    return facts.join(keys, facts[fact_key] == keys["_dim_key"], "left_anti")


def count_distinct_keys(rows: DataFrame, key: str, name: str = "key_count") -> DataFrame:
    """One row: the number of distinct non-NULL values of ``key``."""
    return rows.agg(F.count_distinct(key).cast("long").alias(name))


def compare_joins(facts: DataFrame, fact_key: str, dims: DataFrame, dim_key: str) -> DataFrame:
    """Row and distinct-key counts of the left and the inner join.

    Both sides are reduced to one row per key before they meet.

    Two rows ``(join_type, record_count, unique_key_values)`` labelled
    ``left join`` and ``inner join``; both exist on empty input.
    """
    rows = facts.groupBy(fact_key).agg(F.count(F.lit(1)).alias("_rows"))
    matches = dims.groupBy(F.col(dim_key).alias("_dim_key")).agg(F.count(F.lit(1)).alias("_found"))
    found = F.coalesce("_found", F.lit(0))
    per_key = rows.join(matches, F.col(fact_key) == F.col("_dim_key"), "left").select(
        fact_key, (F.col("_rows") * F.greatest(found, F.lit(1))).alias("_rows"),
        (F.col("_rows") * found).alias("_matched_rows"))
    zero = F.lit(0).cast("long")
    stats = per_key.agg(
        F.coalesce(F.sum("_rows"), zero).alias("left_rows"),
        F.count(fact_key).alias("left_keys"),
        F.coalesce(F.sum("_matched_rows"), zero).alias("inner_rows"),
        F.count(F.when(F.col("_matched_rows") > 0, F.col(fact_key))).alias("inner_keys"),
    )
    return stats.select(F.explode(F.array(
        F.struct(F.lit("left join").alias("join_type"),
                 F.col("left_rows").cast("long").alias("record_count"),
                 F.col("left_keys").cast("long").alias("unique_key_values")),
        F.struct(F.lit("inner join").alias("join_type"),
                 F.col("inner_rows").cast("long").alias("record_count"),
                 F.col("inner_keys").cast("long").alias("unique_key_values")),
    )).alias("r")).select("r.*")


def degree_histogram(links: DataFrame, node: str, other: str, degree_name: str,
                     total_name: str) -> DataFrame:
    """How many ``node`` values have exactly n distinct ``other`` values, per n that occurs."""
    degrees = links.select(node, other).distinct().groupBy(node).agg(
        F.count(other).alias("_n"))
    return degrees.groupBy("_n").agg(F.count(F.lit(1)).cast("long").alias(total_name)).select(
        F.col("_n").cast("long").alias(degree_name), total_name)


def nodes_with_degree_at_least(links: DataFrame, node: str, other: str, minimum: int) -> DataFrame:
    """One row: the number of ``node`` values with at least ``minimum`` distinct ``other`` values."""
    degrees = links.select(node, other).distinct().groupBy(node).agg(F.count(other).alias("_n"))
    return degrees.agg(F.count(F.when(F.col("_n") >= minimum, 1)).cast("long").alias("n"))
