"""Approximate versions of the counting jobs, for inputs where exact distinct
counts or exact per-group rankings become the bottleneck.

Each job states its error bound; small groups are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.numeric import top_percent
from rentwise.operators import sketches
from rentwise.plans.campaign import CATEGORY_STAGES, CampaignPlan
from rentwise.sources.tables import load_tables

# Misra-Gries counters (error N/1001).
TOP_FILM_COUNTERS = 1000


def _plan(spark: SparkSession, root: str) -> CampaignPlan:
    return CampaignPlan(load_tables(spark, root))


def _saved_plan(spark: SparkSession, root: str) -> CampaignPlan:
    """A plan whose per-customer-and-film counts and category joins are computed
    once, for jobs that read them in two passes."""
    return _plan(spark, root).with_saved_reductions(CATEGORY_STAGES)


def approx_renters_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct renters per category name (exact for small categories)."""
    plan = _plan(spark, root)
    rows = plan.rented_films.join(plan.film_category_names.select("film_id", "category_name"), "film_id")
    return sketches.distinct_estimate(rows, "category_name", "customer_id", "renters")


def approx_film_distinct_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct rentals per film with a cast (exact for little rented films)."""
    plan = _plan(spark, root)
    cast_films = plan.film_cast.select("film_id").distinct()
    rows = plan.rented_films.join(cast_films, "film_id", "left_semi")
    return sketches.distinct_estimate(rows, "film_id", "rental_id", "rental_count")


def approx_top_category_percentile(spark: SparkSession, root: str) -> DataFrame:
    """First-category "top N%" standing read from per-category quantile summaries.

    Every renter of a category counts once per favourite category they have,
    as in the exact job; the standing is within a fraction of a point of the
    exact one and never rises as the customer's count grows.
    """
    plan = _saved_plan(spark, root)
    members = plan.ranked_categories.select("category_name", "rental_count", "_w")
    firsts = plan.top_categories.filter(F.col("category_rank") == 1)
    standing = sketches.standing_from_quantiles(members, firsts, "category_name",
                                                "rental_count", "_w", "_fraction")
    return standing.select("customer_id", "category_name", "rental_count", "category_rank",
                           top_percent("_fraction").alias("percentile"))


def approx_top_films(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The most rented films (joined rows, as in film popularity) from bounded-memory counters.

    Every estimate is at least the true count and exceeds it by at most
    N / 1001 for N joined rows, so a film whose count clears the n-th largest by
    more than that is always listed.
    """
    plan = _plan(spark, root)
    links = plan.film_category_names.groupBy("film_id").agg(F.sum("links").alias("_links"))
    occurrences = plan.rented_films.join(links, "film_id").select("film_id", F.col("_links").alias("_weight"))
    estimates = sketches.heavy_hitters(occurrences, "film_id", "_weight", TOP_FILM_COUNTERS)
    top = estimates.orderBy(F.col("estimate").desc(), F.col("film_id")).limit(n)
    titles = plan.t.film.select("film_id", "title")
    return top.join(titles, "film_id").select(
        "film_id", "title", F.col("estimate").alias("estimated_count"))
