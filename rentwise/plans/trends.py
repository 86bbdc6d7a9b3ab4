"""Trends around the campaign: store mix, monthly favourites, lapsed renters.

Each job reads the rental table once.  Category counts follow the campaign's
rule: a rental of a film with k category links counts once per link, and
rentals whose copy, film or link is missing are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators import enrich, metrics
from rentwise.operators.ranking import asc, desc, top_k
from rentwise.plans.campaign import CampaignPlan
from rentwise.sources.tables import RentalTables
from rentwise.workspace import save_table

LAPSE_DAYS = 90


def store_category_mix(t: RentalTables) -> DataFrame:
    """Rentals per store and category, and each category's share of the store.

    Columns: ``store_id, category_name, rental_count, store_rental_count,
    store_share``; ``store_share`` is ``rental_count / store_rental_count``.
    """
    per_copy = (t.rental.filter(F.col("inventory_id").isNotNull())
                .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("_rentals")))
    copies = enrich.copy_categories(t, "inner", ["store_id"]).select(
        "inventory_id", "store_id", "category_name")
    mix = per_copy.join(copies, "inventory_id").groupBy("store_id", "category_name").agg(
        F.sum("_rentals").cast("long").alias("rental_count"))
    # The aggregate has one row per store and category, so a window over a
    # store holds at most one row per category.
    total = F.sum("rental_count").over(Window.partitionBy("store_id")).cast("long")
    return mix.select("store_id", "category_name", "rental_count",
                      total.alias("store_rental_count")).select(
        "*", (F.col("rental_count") / F.col("store_rental_count")).alias("store_share"))


def category_trend_by_month(t: RentalTables) -> DataFrame:
    """Each customer's favourite category in every calendar month they rented.

    Favourite means most rentals that month, then the later latest rental, then
    the category name, as for the campaign's favourites.  Rentals without a
    date are left out.  Columns: ``customer_id, month`` (first day),
    ``category_name, rental_count, month_rental_count`` (all category-joined
    rentals that month) and ``changed``: whether the favourite differs from
    the customer's previous month with rentals (NULL for the first month).
    """
    dated = t.rental.filter(F.col("rental_date").isNotNull()).select(
        "customer_id", "inventory_id", "rental_date",
        F.trunc(F.col("rental_date").cast("date"), "month").alias("month"))
    copies = enrich.copy_categories(t, "inner").select("inventory_id", "category_name")
    counts = dated.join(copies, "inventory_id").groupBy("customer_id", "month", "category_name").agg(
        F.count(F.lit(1)).alias("rental_count"), F.max("rental_date").alias("_latest"))
    by_month = Window.partitionBy("customer_id", "month")
    order = by_month.orderBy(desc("rental_count"), desc("_latest"), asc("category_name"))
    ranked = counts.select(
        "customer_id", "month", "category_name", "rental_count",
        F.sum("rental_count").over(by_month).cast("long").alias("month_rental_count"),
        F.row_number().over(order).alias("_rank"))
    favourites = ranked.filter(F.col("_rank") == 1).drop("_rank")
    previous = F.lag("category_name").over(Window.partitionBy("customer_id").orderBy("month"))
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("month")) == 1
    return favourites.select(
        "customer_id", "month", "category_name", "rental_count", "month_rental_count",
        F.when(first, F.lit(None).cast("boolean"))
        .otherwise(~previous.eqNullSafe(F.col("category_name"))).alias("changed"))


def actor_trend_by_month(t: RentalTables) -> DataFrame:
    """Each customer's favourite actor in every calendar month they rented.

    Favourite means most rentals that month, then the later latest rental, then
    first and last name; actors tied on all of them are all favourites.
    Rentals without a date are left out.  Columns: ``customer_id, month`` (first
    day), ``actor_id, first_name, last_name, rental_count`` and ``changed``:
    whether the actor was no favourite in the customer's previous month with
    rentals (false for the first month).
    """
    dated = t.rental.filter(F.col("rental_date").isNotNull()).select(
        "customer_id", "inventory_id", "rental_date",
        F.trunc(F.col("rental_date").cast("date"), "month").alias("month"))
    names = enrich.actor_names(t)
    cast = t.inventory.select("inventory_id", "film_id").join(enrich.cast_lists(enrich.film_cast(t), names), "film_id")
    rented = dated.join(cast, "inventory_id").withColumns(
        {"rental_count": F.lit(1), "latest_rental_date": F.col("rental_date")})
    favourites = top_k(metrics.actor_counts(rented, names, t.rental.count(), ["customer_id", "month"]), ["customer_id", "month"],
                       [desc("rental_count"), desc("latest_rental_date"), asc("first_name"), asc("last_name")], 1, "_rank")
    number = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("month"))
    last = F.lag("_number").over(Window.partitionBy("customer_id", "actor_id").orderBy("month"))
    kept = F.coalesce(last == F.col("_number") - 1, F.lit(False))
    return favourites.withColumn("_number", number).select(
        "customer_id", "month", "actor_id", "first_name", "last_name", "rental_count",
        ((F.col("_number") > 1) & ~kept).alias("changed"))


def lapsed_customers(t: RentalTables, days: int = LAPSE_DAYS) -> DataFrame:
    """Customers whose latest rental is more than ``days`` days older than the
    newest rental in the table, with their favourite category, for a win-back
    campaign.

    Columns: ``customer_id, latest_rental_date, days_since_last_rental``,
    ``favourite_category`` and ``favourite_category_rentals`` (NULL when none of
    the customer's rentals reaches a category).  Customers with no dated
    rental are left out.
    """
    # Rentals per customer and film, those without a known film included.
    copies = t.inventory.select("inventory_id", "film_id").join(t.film.select("film_id"), "film_id")
    counts = save_table(metrics.affinity_counts(
        t.rental.select("customer_id", "inventory_id", "rental_date").join(copies, "inventory_id", "left"),
        ["customer_id", "film_id"]), "customer-films")
    newest = counts.agg(F.max("latest_rental_date")).scalar()
    latest = counts.where("latest_rental_date is not null").groupBy("customer_id").agg(
        F.max("latest_rental_date").alias("latest_rental_date"))
    gap = F.datediff(newest.cast("date"), F.col("latest_rental_date").cast("date"))
    lapsed = latest.select("customer_id", "latest_rental_date",
                           gap.alias("days_since_last_rental")).filter(
        F.col("days_since_last_rental") > F.lit(days))
    plan = CampaignPlan(t, base={"customer_film_counts": counts.where("film_id is not null")})
    favourite = plan.top_categories.filter(F.col("category_rank") == 1).select(
        "customer_id", F.col("category_name").alias("favourite_category"),
        F.col("rental_count").alias("favourite_category_rentals"))
    return lapsed.join(favourite, "customer_id", "left")

