"""Aggregations: affinity counts, totals and peer averages.

All of them are plain ``groupBy().agg()`` so Spark aggregates partially on the
map side before the shuffle; a customer holding a large share of the rentals
collapses to a handful of rows per task before anything is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rentals that one task gets where rows grow or are sorted several times, so that they fit in its memory.
RENTALS_A_TASK = 100_000


def affinity_counts(rows: DataFrame, keys: Sequence[str], weight: str | None = None,
                    date_col: str = "rental_date", part: str | None = None) -> DataFrame:
    """Rows per group and the latest non-NULL date: ``keys..., rental_count, latest_rental_date``.

    With ``weight`` the count is the sum of that column, so rows that were
    pre-aggregated elsewhere (for example per customer and film) count as the
    rows they stand for.

    ``part`` names a boolean column. Its name, followed by ``_count`` and
    ``_latest_date``, then gives the same figures over the rows where it is true,
    and NULL for a group without such rows.
    """
    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    of_part = [] if part is None else [
        F.sum(F.when(F.col(part), F.lit(1) if weight is None else F.col(weight))).cast("long").alias(f"{part}_count"),
        F.max(F.when(F.col(part), F.col(date_col))).alias(f"{part}_latest_date"),
    ]
    return rows.groupBy(*keys).agg(
        count.cast("long").alias("rental_count"),
        F.max(date_col).alias("latest_rental_date"),
        *of_part,
    )


def actor_counts(rented: DataFrame, names: DataFrame, rentals: int,
                 keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Rentals, latest date and films per actor and ``keys``, which start with ``customer_id``.

    ``rented`` has the keys, ``rental_count, latest_rental_date`` and the film's
    ``name_number, actor_ids`` (:func:`~rentwise.operators.enrich.cast_lists`).
    A film moves to its customer's task once, whatever the size of its cast; the
    lists are taken apart there, and names, few next to rentals, are
    added to the sums.  The lists grow several times when taken apart, so the
    number of tasks follows ``rentals``, about how many rows ``rented`` has, instead
    of their size before.  Columns: keys, ``actor_id, first_name, last_name,
    rental_count, latest_rental_date, _films`` (rows of ``rented`` counted).
    """
    moved = rented.select(*keys, "name_number", "actor_ids", "rental_count", "latest_rental_date")
    counts = (each_actor(moved, rentals)
              .groupBy(*keys, "actor_id", "name_number")
              .agg(F.sum("rental_count").cast("long").alias("rental_count"),
                   F.max("latest_rental_date").alias("latest_rental_date"),
                   F.count(F.lit(1)).alias("_films")))
    return counts.join(F.broadcast(names), ["actor_id", "name_number"]).select(
        *keys, "actor_id", "first_name", "last_name", "rental_count", "latest_rental_date", "_films")


def each_actor(rented: DataFrame, rentals: int) -> DataFrame:
    """One row per actor of the list ``actor_ids``, as ``actor_id``, with all of a customer's rows in one task."""
    return deal(rented, rentals, "customer_id").withColumn("actor_id", F.explode("actor_ids")).drop("actor_ids")


def deal(rows: DataFrame, rentals: int, *keys: str | Column) -> DataFrame:
    """``rows`` with equal ``keys`` in one task, where the number of tasks follows ``rentals``.

    Spark merges small shuffle partitions by their compressed size, which says
    little about the memory that their rows take when sorted; it keeps these.
    """
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rentals // RENTALS_A_TASK))
    return rows.repartition(tasks, *keys)


def group_totals(counts: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` per ``key`` as a bigint column ``name``."""
    return counts.groupBy(key).agg(F.sum(value).cast("long").alias(name))


def group_average(counts: DataFrame, key: str, value: str, name: str, floor: bool) -> DataFrame:
    """Mean of ``value`` per ``key`` (NULL key is its own group); floored to a bigint if asked."""
    mean = F.avg(value)
    return counts.groupBy(key).agg(
        (F.floor(mean).cast("long") if floor else mean.cast("double")).alias(name))


def floor_column(df: DataFrame, column: str) -> DataFrame:
    """Rewrite ``column`` to its floor on every row and return all rows (idempotent)."""
    return df.withColumn(column, F.floor(column).cast("long"))


def distinct_count(rows: DataFrame, key: str, value: str, name: str, part: str | None = None) -> DataFrame:
    """Exact number of distinct ``value`` per ``key``.

    Deduplicating the pairs first lets the exchange carry each pair once, with
    map-side deduplication, before counting per key.  ``part`` works as in
    :func:`affinity_counts` and adds its ``_count``.
    """
    if part is None:
        return rows.select(key, value).distinct().groupBy(key).agg(F.count(value).cast("long").alias(name))
    pairs = rows.groupBy(key, value).agg(F.bool_or(part).alias(part))
    known = F.col(value).isNotNull().cast("long")
    return pairs.groupBy(key).agg(F.count(value).cast("long").alias(name),
                                  F.sum(F.when(F.col(part), known)).alias(f"{part}_count"))
