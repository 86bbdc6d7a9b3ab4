"""Approximate counting for very large inputs.

* :func:`distinct_estimate`: distinct counts per group from theta sketches, which
  are exact for small groups, where a relative error is most visible.
* :func:`standing_from_quantiles`: a group's "share of members strictly ahead"
  read from an approximate quantile summary instead of an exact histogram.
* :func:`heavy_hitters`: Misra-Gries summaries built per partition in bounded
  memory and merged, giving over-estimates within a known additive error.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.workspace import save_table


def distinct_estimate(rows: DataFrame, group: str, value: str, name: str,
                      log_entries: int = 13) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` from a theta sketch.

    The sketch holds up to ``2 ** log_entries`` values as they are, so smaller
    groups are counted exactly; larger ones have a relative standard error of
    about ``2 ** (-log_entries / 2)``.  One aggregation, combined before the shuffle.
    """
    sketch = F.theta_sketch_agg(value, log_entries)
    return rows.groupBy(group).agg(F.theta_sketch_estimate(sketch).alias(name))


def standing_from_quantiles(members: DataFrame, targets: DataFrame, group: str, value: str,
                            weight: str, name: str, levels: int = 1000,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate ``percent_rank`` by ``value`` descending for every row of ``targets``.

    ``members`` are the group's rows with an integer ``weight`` (each row counts
    that many times).  Per group, ``levels`` quantiles of the weighted values are
    taken with ``percentile_approx`` (rank error about ``1 / accuracy``), and the
    share of members at or below a target value is read off that summary.  The
    result is within about ``1 / levels + 1 / accuracy`` of the exact share, lies
    in [0, 1], and never increases as the target value grows.
    """
    grid = [i / levels for i in range(1, levels + 1)]
    weighted = members.select(group, value, F.explode(
        F.array_repeat(F.lit(1), F.col(weight).cast("int"))).alias("_one"))
    summary = weighted.groupBy(group).agg(
        F.percentile_approx(value, grid, accuracy).alias("_quantiles"),
        F.count(F.lit(1)).alias("_members"))
    joined = targets.join(summary, group)
    # Grid points whose quantile is at most the value: the share of members at
    # or below the value, rounded down to the grid.
    at_or_below = F.size(F.filter("_quantiles", lambda q: q <= F.col(value))) / F.lit(levels)
    members_n = F.col("_members").cast("double")
    ahead = members_n - at_or_below * members_n
    fraction = F.when(members_n > 1, ahead / (members_n - 1)).otherwise(F.lit(0.0))
    clamped = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return joined.withColumn(name, clamped).drop("_quantiles", "_members")


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("decrement", T.LongType()),
])


def _partition_summary(k: int):
    """The per-partition Misra-Gries fold, as a closure over ``k``.

    It refers to nothing but pandas, so it ships to the Python workers by value.
    """
    def summarise(batches):
        counters = pd.Series(dtype="int64")
        decrement = 0
        for batch in batches:
            sums = batch.groupby("item")["weight"].sum().astype("int64")
            counters = counters.add(sums, fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest count; keep what stays positive.
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters - cut
                counters = counters[counters > 0]
                decrement += cut
        out = pd.DataFrame({"item": pd.array(counters.index, dtype="Int64"),
                            "count": counters.values.astype("int64"),
                            "decrement": 0})
        # One extra row, with no item, carries the partition's total decrement.
        extra = pd.DataFrame({"item": pd.array([None], dtype="Int64"), "count": [0],
                              "decrement": [decrement]})
        yield pd.concat([out, extra], ignore_index=True)
    return summarise


def heavy_hitters(occurrences: DataFrame, item: str, weight: str, counters: int) -> DataFrame:
    """Weighted Misra-Gries heavy hitters: ``item, estimate`` with bounded error.

    Each partition folds its rows, one Arrow batch at a time, into at most
    ``counters`` counters; the partition summaries are then merged by summing and
    reducing again.  Every true count ``c`` satisfies ``c - D <= kept <= c``
    where ``D`` is the total decrement, at most ``N / (counters + 1)`` for ``N``
    total weight.  The returned ``estimate = kept + D`` therefore lies in
    ``[c, c + D]``, and any item with ``c > D`` is returned.
    """
    rows = occurrences.select(F.col(item).cast("long").alias("item"),
                              F.col(weight).cast("long").alias("weight"))
    summaries = rows.mapInPandas(_partition_summary(counters), _SUMMARY_SCHEMA)
    # At most (counters + 1) rows per partition; cut the lineage so the scalars
    # below and the result read the merged summary instead of rebuilding it.
    merged = save_table(summaries.groupBy("item").agg(
        F.sum("count").alias("count"), F.sum("decrement").alias("decrement")), "summaries")
    partition_decrement = merged.filter(F.col("item").isNull()).agg(
        F.coalesce(F.sum("decrement"), F.lit(0))).first()[0]
    kept = merged.filter(F.col("item").isNotNull()).select("item", "count")
    # Merge step: subtract the (counters+1)-th largest merged count, if there is one.
    top = kept.orderBy(F.col("count").desc()).limit(counters + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("count").alias("smallest")).first()
    cut = int(top["smallest"]) if top["n"] > counters else 0
    total = int(partition_decrement) + cut
    return (kept.withColumn("count", F.col("count") - F.lit(cut))
            .filter(F.col("count") > 0)
            .select(F.col("item").alias(item),
                    (F.col("count") + F.lit(total)).cast("long").alias("estimate")))
