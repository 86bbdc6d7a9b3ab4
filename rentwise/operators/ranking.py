"""Ranking: top-k per group and peer standing.

Ranking keys always spell out NULL placement: descending keys put NULL first
and ascending keys put NULL last, and strings compare in binary (code point)
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.numeric import fraction_ahead

_RANKERS = {
    "dense_rank": F.dense_rank,
    "row_number": F.row_number,
    "rank": F.rank,
}


def desc(name: str) -> Column:
    """Descending with NULL first."""
    return F.col(name).desc_nulls_first()


def asc(name: str) -> Column:
    """Ascending with NULL last."""
    return F.col(name).asc_nulls_last()


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str, method: str = "dense_rank") -> DataFrame:
    """Rank rows within each partition and keep ranks ``<= k`` in a bigint column ``rank_col``.

    The filter on the rank lets Spark cut each partition to its top rows before
    the window is evaluated (window group limit), so only a few rows per group
    reach the final sort.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, _RANKERS[method]().over(window).cast("long"))
    return ranked.filter(F.col(rank_col) <= k)


def peer_standing(df: DataFrame, group_cols: Sequence[str], value: str,
                  weight: str | None = None) -> DataFrame:
    """Add ``ahead`` and ``peers`` to every row: the (weighted) number of rows of its
    group with a strictly larger ``value``, and the (weighted) size of the group.

    ``ahead / (peers - 1)`` is SQL ``percent_rank`` ordered by ``value`` descending,
    over a relation in which every row appears ``weight`` times.  Instead of a
    window over each group, which would send all members of a large group to one
    task, the members are first summed into a histogram per group and value.
    The running sum runs over that histogram, whose size is bounded by the
    number of distinct values, and is joined back on the group and value.
    NULL group keys form one group.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    hist = df.groupBy(*group_cols, value).agg(F.sum(w).alias("_w"))
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.select(
        *[F.col(c).alias(f"_h_{c}") for c in group_cols],
        F.col(value).alias("_h_value"),
        (F.sum("_w").over(running) - F.col("_w")).alias("ahead"),
        F.sum("_w").over(by_group).alias("peers"),
    )
    cond = F.col(value) == F.col("_h_value")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_h_{c}"))
    joined = df.join(hist, cond, "inner")
    return joined.drop("_h_value", *[f"_h_{c}" for c in group_cols])


def peer_fraction(df: DataFrame, group_cols: Sequence[str], value: str, name: str,
                  weight: str | None = None) -> DataFrame:
    """``percent_rank`` of ``value`` descending within the group, as a double column ``name``."""
    standing = peer_standing(df, group_cols, value, weight)
    return standing.withColumn(name, fraction_ahead("ahead", "peers")).drop("ahead", "peers")


def percent_rank_desc(df: DataFrame, partition_by: Sequence[str], value: str, name: str) -> DataFrame:
    """``percent_rank`` by ``value`` descending through a window.

    Meant for partitions with a bounded number of rows, such as the categories
    of one customer.
    """
    window = Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
    return df.withColumn(name, F.percent_rank().over(window))
