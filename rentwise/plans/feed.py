"""Rental feed jobs: duplicate report, current versions and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.operators import feed
from rentwise.sources.tables import RentalTables, read_table


def rental_duplicate_report(t: RentalTables) -> DataFrame:
    return feed.duplicate_report(t.rental)


def rental_latest_versions(t: RentalTables) -> DataFrame:
    return feed.latest_versions(t.rental)


def rental_quarantine(t: RentalTables) -> DataFrame:
    return feed.quarantined(feed.quarantine_flags(t.rental, t.inventory))


def write_latest_versions(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Write the current-version rental table (one row per rental id) to ``output_path``."""
    latest = feed.latest_versions(read_table(spark, input_root, "rental"))
    latest.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def write_quarantine(spark: SparkSession, input_root: str, quarantine_path: str,
                     clean_path: str) -> DataFrame:
    """Split the rental feed: rows failing a check go to ``quarantine_path`` with a
    ``reason`` per failed check, rows passing all checks to ``clean_path``.

    Each output is one pass over the feed, which costs less than keeping a
    flagged copy of it.
    """
    rental = read_table(spark, input_root, "rental")
    inventory = read_table(spark, input_root, "inventory")
    flagged = feed.quarantine_flags(rental, inventory)
    feed.quarantined(flagged).write.mode("overwrite").parquet(quarantine_path)
    feed.passing(flagged).write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(quarantine_path)
