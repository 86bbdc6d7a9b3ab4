"""Recommend the best items of a favourite group that a customer has not seen.

A direct formulation pairs every favourite (customer, group) with every item of
the group, removes the excluded ones and ranks what is left.  That pairing grows
with customers times items per group.  Here each group's items are ranked once;
then, for a customer with ``s`` excluded items in the group, the ``k`` best
remaining ranks lie among positions ``1 .. k + s`` of the group ranking, because
each excluded item can remove at most one position.  Only those positions are
generated and joined, so the work grows with the favourites and the exclusions,
not with their product, and the answer is exact for any ``s``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.metrics import deal
from rentwise.workspace import save_table

#: Tasks that one position of a group is spread over.
SALTS = 8
#: Repeats of one row that are made at once, and rows that one task makes by repeating.
REPEATS = 10_000
REPEATED_ROWS = 5_000_000


def rank_items(items: DataFrame, group: str, score: str = "rental_count",
               title: str = "title") -> DataFrame:
    """Dense position of every item within its group by ``score`` descending, then ``title``.

    Items with equal score and title share a position.
    """
    order = [F.col(score).desc_nulls_first(), F.col(title).asc_nulls_last()]
    # Each task numbers its range of the distinct keys; counts per range and group
    # shift the numbers, so no task holds a whole group.
    keys = save_table(
        items.select(group, score, title).distinct().repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order).withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_range", F.spark_partition_id()), "ranked-items")
    ranges = keys.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_keys"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_keys").over(before), F.lit(0))).drop("_keys")
    numbered = keys.join(ranges, [group, "_range"]).select(
        F.col(group).alias("_group"), F.col(score).alias("_score"), F.col(title).alias("_title"),
        (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("int").alias("_pos"))
    same = (items[group].eqNullSafe(F.col("_group")) & items[score].eqNullSafe(F.col("_score"))
            & items[title].eqNullSafe(F.col("_title")))
    return items.join(numbered, same).drop("_group", "_score", "_title")


def recommend_unseen(favourites: DataFrame, items: DataFrame, excluded: DataFrame,
                     group: str, rank_within: Sequence[str], k: int = 3,
                     item: str = "film_id", score: str = "rental_count",
                     title: str = "title", rank_col: str = "reco_rank",
                     skip_bound: str | None = None) -> DataFrame:
    """Top ``k`` dense ranks of unexcluded items per customer and favourite.

    ``favourites`` has ``customer_id`` and ``group`` (one row per favourite);
    ``items`` has ``group, item, title, score``, one row per group and item;
    ``excluded`` has ``customer_id, item``.  Candidates are ranked by ``score``
    descending then ``title`` ascending within ``rank_within`` (which must
    include ``customer_id``), equal score and title sharing a rank, and ranks
    ``<= k`` are kept.  Output: favourite columns, the item columns and
    ``rank_col``.

    ``skip_bound`` names a favourites column holding an upper bound on the
    number of the group's items the customer has excluded, when the caller
    already knows one (for example the number of the category's films the
    customer has rented).  Any upper bound gives the exact answer; without it
    the count is computed by joining the exclusions with the group's items.
    ``items`` may come with their positions, as :func:`rank_items` returns them.
    """
    ranked = items if "_pos" in items.columns else rank_items(items, group, score, title)

    if skip_bound is None:
        # How many items of their favourite groups every customer has excluded. An excluded
        # item moves to its customer's task once, whatever the number of its groups.
        groups = ranked.groupBy(item).agg(F.collect_set(group).alias("_groups"))
        wanted = favourites.groupBy("customer_id").agg(F.collect_set(group).alias("_wanted"))
        excluded_in_group = (
            excluded.select("customer_id", item).join(groups, item).join(wanted, "customer_id")
            .withColumn(group, F.explode(F.array_intersect("_groups", "_wanted")))
            .groupBy("customer_id", group)
            .agg(F.count_distinct(item).alias("_skip"))
        )
        favourites = favourites.join(excluded_in_group, ["customer_id", group], "left")
    else:
        favourites = favourites.withColumnRenamed(skip_bound, "_skip")
    reach = (
        favourites
        .withColumn("_pos", F.explode(F.sequence(
            F.lit(1), F.lit(k) + F.coalesce(F.col("_skip"), F.lit(0)).cast("int"))))
        .drop("_skip")
        .withColumn("_salt", F.pmod(F.xxhash64("customer_id"), F.lit(SALTS)).cast("int"))
    )
    # All customers of a group reach for its first positions; the salt spreads them.
    salted = ranked.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    candidates = reach.join(salted, [group, "_pos", "_salt"]).drop("_salt", "_pos")
    # Candidates and exclusions meet in their customer's task, where the rest is ranked too.
    # A null equals nothing, so it excludes nothing.
    known = excluded.select("customer_id", item, F.lit(True).alias("_known")).dropna()
    both = deal(candidates.unionByName(known, allowMissingColumns=True), known.count(), "customer_id")
    is_known = F.max("_known").over(Window.partitionBy("customer_id", item))
    candidates = both.withColumn("_known", is_known).where("_known is null").drop("_known")
    window = Window.partitionBy(*rank_within).orderBy(
        F.col(score).desc_nulls_first(), F.col(title).asc_nulls_last())
    return (
        candidates.withColumn(rank_col, F.dense_rank().over(window).cast("long"))
        .filter(F.col(rank_col) <= k)
    )


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Every row as often as its column ``times`` says, without that column.

    The few rows are dealt out by what they grow to, a row with many repeats
    in parts, so no task makes more than its share.
    """
    saved = save_table(rows, "rows-to-repeat")
    total = saved.agg(F.sum(times)).first()[0] or 0
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(times) - 1) / REPEATS)))
    parts = saved.where(F.col(times) > 0).withColumn("_part", part).repartition(int(total // REPEATED_ROWS) + 1)
    here = F.least(F.lit(REPEATS).cast("long"), F.col(times) - F.col("_part") * REPEATS).cast("int")
    return parts.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), here))).drop("_part", "_copy", times)
