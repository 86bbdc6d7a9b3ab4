"""Exploratory category profile over all rentals, unknown category included.

This job keeps every rental through left joins, so a rental whose copy, film or
category is missing still counts in the customer's total under a NULL category.
It builds counts, totals, averages and percentiles side by side and keeps each
customer's two leading categories with their metrics.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.numeric import ceil_percent, whole_percent_half_up
from rentwise.operators import enrich, metrics
from rentwise.operators.ranking import asc, desc, peer_fraction, percent_rank_desc, top_k
from rentwise.sources.tables import RentalTables, load_tables
from rentwise.workspace import own_stages, save_table


class ExplorationPlan:
    """Stages of the exploratory category profile over one set of tables.

    ``base`` may supply stages by name in place of computing them.
    """

    def __init__(self, tables: RentalTables, base: dict[str, DataFrame] | None = None):
        self.t = tables
        for name, frame in (base or {}).items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown profile stage: {name}")
            self.__dict__[name] = frame

    def with_saved_counts(self) -> "ExplorationPlan":
        """The same plan over the per-customer-and-category counts, computed once and saved.

        The profile reads those counts for totals, averages and percentiles,
        each pruned to different columns, so without this every branch scans
        and shuffles the rental table again.
        """
        return ExplorationPlan(self.t, base={
            "category_counts_left": save_table(self.category_counts_left, "category-counts")})

    @cached_property
    def rentals_enriched_left(self) -> DataFrame:
        return enrich.rentals_enriched(self.t, "left")

    @cached_property
    def category_counts_left(self) -> DataFrame:
        return metrics.affinity_counts(self.rentals_enriched_left, ["customer_id", "category_name"])

    @cached_property
    def customer_totals_left(self) -> DataFrame:
        return metrics.group_totals(self.category_counts_left, "customer_id", "rental_count",
                                    "total_rental_count")

    @cached_property
    def category_average_raw(self) -> DataFrame:
        return metrics.group_average(self.category_counts_left, "category_name", "rental_count",
                                     "avg_rental_count", floor=False)

    @cached_property
    def category_average_floor_left(self) -> DataFrame:
        return metrics.group_average(self.category_counts_left, "category_name", "rental_count",
                                     "avg_rental_count", floor=True)

    @cached_property
    def category_average_rewrite(self) -> DataFrame:
        return metrics.floor_column(self.category_average_raw, "avg_rental_count")

    @cached_property
    def percent_rank_within_customer(self) -> DataFrame:
        ranked = percent_rank_desc(self.category_counts_left, ["customer_id"], "rental_count",
                                   "percentile")
        return ranked.select("customer_id", "category_name", "rental_count", "percentile")

    @cached_property
    def percentile_within_customer(self) -> DataFrame:
        return self.percent_rank_within_customer.select(
            "customer_id", "category_name", ceil_percent("percentile").alias("percentile"))

    @cached_property
    def percentile_within_category(self) -> DataFrame:
        standing = peer_fraction(self.category_counts_left, ["category_name"], "rental_count",
                                 "_fraction")
        return standing.select("customer_id", "category_name",
                               ceil_percent("_fraction").alias("percentile"))

    def _profile(self) -> DataFrame:
        counts = self.category_counts_left
        return (
            counts.join(self.customer_totals_left, "customer_id")
            .join(self.category_average_floor_left, "category_name")
            .join(self.percentile_within_category, ["customer_id", "category_name"])
        )

    @cached_property
    def category_profile(self) -> DataFrame:
        return self._profile().select("customer_id", "category_name", "rental_count",
                                      "total_rental_count", "avg_rental_count", "percentile")

    @cached_property
    def category_profile_metrics(self) -> DataFrame:
        return self._profile().select(
            "customer_id", "category_name", "rental_count", "latest_rental_date",
            "total_rental_count", "avg_rental_count", "percentile",
            (F.col("rental_count") - F.col("avg_rental_count")).alias("average_comparison"),
            whole_percent_half_up("rental_count", "total_rental_count").alias("category_percentage"),
        )

    @cached_property
    def top_categories_row_number(self) -> DataFrame:
        ranked = top_k(self.category_profile_metrics, ["customer_id"],
                       [desc("rental_count"), desc("latest_rental_date"), asc("category_name")],
                       2, "category_ranking", method="row_number")
        return ranked.select("customer_id", "category_name", "rental_count", "average_comparison",
                             "percentile", "category_percentage", "category_ranking")


def plan_for(spark: SparkSession, root: str) -> ExplorationPlan:
    return ExplorationPlan(load_tables(spark, root))


def write_top_categories_profile(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Read the five category tables, build each customer's two leading categories
    with their metrics, and write them to ``output_path`` (replacing it)."""
    with own_stages(spark):
        table = plan_for(spark, input_root).with_saved_counts().top_categories_row_number
        table.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


__all__ = ["ExplorationPlan", "plan_for", "write_top_categories_profile"]
