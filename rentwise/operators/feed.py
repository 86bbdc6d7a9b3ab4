"""Rental feed hygiene: duplicates, current versions, quarantine and incremental merge.

The rental feed carries exact repeats and several versions of one rental (a
first version without a return date, a later one with it).  The campaign job
counts rows as given; these operators measure and clean the feed for jobs that
need one row per rental.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentwise.sources.tables import RENTAL_COLUMNS, RENTAL_SCHEMA
from rentwise.workspace import delete_folders


def latest_versions(rental: DataFrame, key: str = "rental_id", version: str = "last_update") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``; columns as given.

    A max over a struct led by the version column picks the latest row in a
    plain aggregation, with map-side reduction and no sort per key.  Rows equal
    in key and version are copies, so which one wins does not matter; the other
    fields break the tie deterministically anyway.
    """
    return latest_by_key(rental, [key], version)


def duplicate_report(rental: DataFrame, key: str = "rental_id") -> DataFrame:
    """One row: ``rows, distinct_rows, distinct_rental_ids, exact_repeat_rows, ids_with_versions``.

    The feed is shuffled once, by ``key``: that partitioning already clusters
    the per-row grouping (all columns) and the per-key grouping, so both run
    without another exchange.
    """
    columns = rental.columns
    per_row = rental.repartition(key).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"),
                                       F.sum("_n").alias("_rows"))
    zero = F.lit(0).cast("long")
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), zero).alias("rows"),
        F.coalesce(F.sum("_versions"), zero).alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_rental_ids"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("ids_with_versions"),
    )
    return totals.select(
        F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
        F.col("distinct_rental_ids").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeat_rows"),
        F.col("ids_with_versions").cast("long"))


QUARANTINE_CHECKS = ("null_inventory_id", "unknown_inventory_id", "null_rental_date")


def quarantine_flags(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rental rows with a ``reasons`` array naming every check the row fails."""
    known = inventory.select(F.col("inventory_id").alias("_known")).distinct()
    marked = rental.join(known, rental.inventory_id == known._known, "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("inventory_id").isNull(), F.lit("null_inventory_id")),
        F.when(F.col("inventory_id").isNotNull() & F.col("_known").isNull(),
               F.lit("unknown_inventory_id")),
        F.when(F.col("rental_date").isNull(), F.lit("null_rental_date")),
    ))
    return marked.select(*rental.columns, reasons.alias("reasons"))


def quarantined(flagged: DataFrame) -> DataFrame:
    """One row per rental row and failed check, with the check in ``reason``."""
    cols = [c for c in flagged.columns if c != "reasons"]
    return flagged.select(*cols, F.explode("reasons").alias("reason"))


def passing(flagged: DataFrame) -> DataFrame:
    """Rental rows that pass every check."""
    return flagged.filter(F.size("reasons") == 0).drop("reasons")


# ---- incremental merge into a keyed table -------------------------------------

def latest_by_key(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` (columns as given)."""
    rest = [c for c in rows.columns if c not in keys and c != version]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(version, *rest)).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c)
                           for c in rows.columns])


#: Folders of one level that are merged into one of the next.
LEVEL_FOLDERS = 8
#: Holds an empty file for each folder whose rows a compacted one has taken over.
_REPLACED = "_replaced"
#: Replaced folders that this process wrote, deleted when their table is compacted again.
_written: set[str] = set()
_replaced: dict[str, list[str]] = {}


def _batches(spark: SparkSession, target: str) -> list[str]:
    """Folders below ``target`` that were written to their end and that no other folder replaces."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed = lambda folder: store.listStatus(path(folder)) if store.exists(path(folder)) else []
    replaced = {x.getPath().getName() for x in listed(f"{target}/{_REPLACED}")}
    found = [x.getPath() for x in listed(target)]
    return sorted(x.toString() for x in found if x.getName() not in replaced and store.exists(path(x, "_SUCCESS")))


def _write_batch(rows: DataFrame, target: str, level: int) -> None:
    name = f"{target.rstrip('/')}/level-{level}-{uuid.uuid4().hex}"
    rows.write.parquet(name)
    _written.add(name)


def _compact_full_level(spark: SparkSession, target: str) -> None:
    """Merge the folders of the first level that has enough of them into one of the next level.

    Until the old folders are marked as replaced, readers see their rows twice,
    which changes nothing, so a stop at any point does no harm.
    """
    levels: dict[int, list[str]] = {}
    for name in _batches(spark, target):
        levels.setdefault(int(name.rsplit("/", 1)[1].split("-")[1]), []).append(name)
    for level, names in sorted(levels.items()):
        if len(names) >= LEVEL_FOLDERS:
            rows = latest_by_key(spark.read.parquet(*names), ["_key"], "_version")
            _write_batch(rows, target, level + 1)
            short = [x.rsplit("/", 1)[1] for x in names]
            path = spark._jvm.org.apache.hadoop.fs.Path
            store = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            for name in short:
                store.createNewFile(path(f"{target}/{_REPLACED}/{name}"))
            # What an earlier compaction replaced has no readers left.
            delete_folders(spark, _replaced.pop(target, []))
            _replaced[target] = [x for x in (f"{target.rstrip('/')}/{name}" for name in short) if x in _written]
            _written.difference_update(_replaced[target])
            return


def merge_by_key(spark: SparkSession, rows: DataFrame, target: str, keys: list[str],
                 version: str) -> None:
    """Merge ``rows`` into the table at ``target``: per ``keys`` the row with the greatest
    ``version`` wins, whether it was stored or arrives now.

    A merge adds one folder with the batch's own rows.  Every few merges, folders
    of like size are compacted into a larger one, so each row is rewritten only a
    few times and readers never meet many folders.  :func:`read_merged` takes
    the latest row per key.  A merge that stops half way leaves a folder that
    readers skip; running it again completes it.  Keeping the greatest version
    is commutative and idempotent: batch order, batch boundaries and merging a
    batch twice give the same table.
    """
    latest = latest_by_key(rows, keys, version)
    _write_batch(latest.withColumns({"_key": F.struct(*keys), "_version": F.col(version)}), target, 0)
    _compact_full_level(spark, target)


def read_merged(spark: SparkSession, target: str, schema: StructType | str, only: DataFrame | None = None) -> DataFrame:
    """The columns ``schema`` of a table written by :func:`merge_by_key`: the latest row of every key.

    Before the first merge the table is empty.  ``only`` restricts the read to
    rows that match it in its columns, which must be part of the key.  Use the
    result before the table is compacted twice more, as old files go then.
    """
    empty = spark.createDataFrame([], schema)
    table = _stored(spark, target, only)
    return empty if table is None else latest_by_key(table, ["_key"], "_version").select(*empty.columns)


def read_versions(spark: SparkSession, target: str, schema: StructType | str, only: DataFrame | None = None) -> DataFrame:
    """Like :func:`read_merged`, but with any older rows of a key that are still stored."""
    empty = spark.createDataFrame([], schema)
    table = _stored(spark, target, only)
    return empty if table is None else table.select(*empty.columns)


def _stored(spark: SparkSession, target: str, only: DataFrame | None) -> DataFrame | None:
    names = _batches(spark, target)
    if not names:
        return None
    table = spark.read.parquet(*names)
    return table if only is None else table.join(only, only.columns, "left_semi")


def merge_rental_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge a batch of rental rows into the current-version rental table at ``target``.

    The table is created if absent; per ``rental_id`` the row with the later
    ``last_update`` is kept, so rerunning a merged batch changes nothing.
    """
    merge_by_key(spark, batch.select(*RENTAL_COLUMNS), target, ["rental_id"], "last_update")


def read_current_rentals(spark: SparkSession, target: str) -> DataFrame:
    """The current-version rental table, in the rental column order."""
    return read_merged(spark, target, RENTAL_SCHEMA)
