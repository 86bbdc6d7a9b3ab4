"""Favourites and recommendations by money spent instead of rentals counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.operators import metrics, recommend
from rentwise.operators.feed import latest_versions
from rentwise.operators.ranking import asc, desc, top_k
from rentwise.sources.tables import MONEY, RentalTables, distinct_payments
from rentwise.workspace import save_table


def customer_film_spend(t: RentalTables, payment: DataFrame) -> DataFrame:
    """Money paid for each customer's rentals of each film: ``customer_id, film_id, spend, latest``.

    A payment counts for the renter and film of its rental's current version,
    whoever paid.  ``latest`` is the newest date of a paid rental.  Payments
    whose rental, copy or film is missing count nowhere.
    """
    # One row per rental before the join, so parts and refunds don't travel apart.
    paid = distinct_payments(payment).where("rental_id is not null").groupBy("rental_id").agg(
        F.sum("amount").alias("amount"))
    copies = t.inventory.select("inventory_id", "film_id").join(t.film.select("film_id"), "film_id")
    rentals = latest_versions(t.rental.select("rental_id", "last_update", "customer_id", "inventory_id", "rental_date"))
    return (rentals.join(paid, "rental_id").join(copies, "inventory_id").groupBy("customer_id", "film_id")
            .agg(F.sum("amount").cast(MONEY).alias("spend"), F.max("rental_date").alias("latest")))


def _category_films(t: RentalTables) -> DataFrame:
    """Films with each distinct name among their categories."""
    names = t.category.select("category_id", F.col("name").alias("category_name"))
    return t.film_category.select("film_id", "category_id").join(names, "category_id").select(
        "film_id", "category_name").distinct()


def _actor_films(t: RentalTables) -> DataFrame:
    return t.film_actor.select("film_id", "actor_id").distinct()


def _customer_films(t: RentalTables, payment: DataFrame) -> DataFrame:
    """All films that each customer rented, with :func:`customer_film_spend` where they are ``paid``."""
    rented = (t.rental.select("customer_id", "inventory_id")
              .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
              .select("customer_id", "film_id").distinct())
    spent = customer_film_spend(t, payment).withColumn("paid", F.lit(True))
    # Both sides are dealt out by customer and film already, so they meet without moving again.
    return rented.join(spent, ["customer_id", "film_id"], "full")


def _favourites(t: RentalTables, films: DataFrame) -> DataFrame:
    """Favourites with ``_films``, how many of the customer's ``films`` belong to each.

    ``films`` may include unpaid ones if a column ``paid`` tells them apart; they
    are counted, but make no favourite.
    """
    totals = [F.sum("spend").cast(MONEY).alias("spend"), F.max("latest").alias("latest"),
              F.count(F.lit(1)).alias("_films")]

    def summed(rows: DataFrame, group: str) -> DataFrame:
        own = rows.groupBy("customer_id", group)
        if "paid" not in films.columns:
            return own.agg(*totals)
        return own.agg(*totals, F.bool_or("paid").alias("paid")).where("paid").drop("paid")

    by_category = summed(films.join(_category_films(t), "film_id"), "category_name")
    categories = top_k(by_category, ["customer_id"], [desc("spend"), desc("latest"), asc("category_name")], 2, "place")
    # A film moves to its customer's task once, whatever the size of its cast.
    casts = _actor_films(t).groupBy("film_id").agg(F.collect_list("actor_id").alias("actor_ids"))
    by_actor = summed(metrics.each_actor(films.join(casts, "film_id").drop("film_id"), films.count()), "actor_id")
    names = t.actor.select("actor_id", "first_name", "last_name")
    actors = top_k(by_actor.join(names, "actor_id", "left"), ["customer_id"],
                   [desc("spend"), desc("latest"), asc("first_name"), asc("last_name")], 1, "place")
    return categories.select(
        "customer_id", F.concat(F.lit("category_"), F.col("place").cast("string")).alias("source"),
        "category_name", F.lit(None).cast("long").alias("actor_id"), "spend", "_films").unionByName(
        actors.select("customer_id", F.lit("actor").alias("source"),
                      F.lit(None).cast("string").alias("category_name"), "actor_id", "spend", "_films"))


def spend_favourites(t: RentalTables, payment: DataFrame) -> DataFrame:
    """The two categories and the actor that each customer spent most on.

    Columns: ``customer_id, source`` (category_1, category_2 or actor),
    ``category_name, actor_id, spend``.  A film's money counts in full for each
    of its categories and actors.  Equal spend goes by the newest paid rental,
    then by name; actors equal in all of that each get a row.
    """
    return _favourites(t, save_table(customer_film_spend(t, payment), "film-spend")).drop("_films")


def spend_recommendations(t: RentalTables, payment: DataFrame, picks: int = 3) -> DataFrame:
    """The films that earn most among those a customer hasn't rented, per favourite by spend.

    Columns: ``customer_id, source, reco_rank, film_id, title, revenue``.  Films
    equal in revenue and title share a rank.  Films picked by category are not
    picked by actor again, and the films of tied actors form one list.
    """
    films = save_table(_customer_films(t, payment), "customer-films")
    favourites = save_table(_favourites(t, films), "spend-favourites")
    earned = save_table(
        films.where("paid").groupBy("film_id").agg(F.sum("spend").cast(MONEY).alias("revenue"))
        .join(t.film.select("film_id", "title"), "film_id"), "film-revenue")
    rented = films.select("customer_id", "film_id")

    def best(wanted: DataFrame, links: DataFrame, group: str, excluded: DataFrame) -> DataFrame:
        found = recommend.recommend_unseen(
            wanted.where(F.col(group).isNotNull()).select("customer_id", "source", group, "_films"),
            earned.join(links, "film_id"), excluded, group=group, rank_within=["customer_id", "source"],
            k=picks, score="revenue", skip_bound="_films")
        return found.select("customer_id", "source", "reco_rank", "film_id", "title", "revenue").distinct()

    by_category = save_table(best(favourites, _category_films(t), "category_name", rented), "category-picks")
    known = rented.unionByName(by_category.select("customer_id", "film_id"))
    # An actor's films are left out if the customer rented them or has them as picks by category.
    picked = by_category.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_picked"))
    by_actor = favourites.join(picked, "customer_id", "left").withColumn(
        "_films", F.col("_films") + F.coalesce("_picked", F.lit(0)))
    return by_category.unionByName(best(by_actor, _actor_films(t), "actor_id", known))
