"""Joins that attach catalogue facts (film, category, cast) to rentals.

The catalogue is joined among itself first (copy -> film -> category or cast),
so the rental table, by far the largest input, crosses the network once, on
``inventory_id``.  Catalyst and adaptive execution then choose a broadcast when
the catalogue side is measured small and a shuffle join (with skew splitting)
when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.sources.tables import RentalTables


def copy_categories(t: RentalTables, how: str = "inner",
                    copy_columns: Sequence[str] = ()) -> DataFrame:
    """One row per copy and category link: ``inventory_id, film_id, title, category_name``,
    followed by any ``copy_columns`` of the inventory table (such as ``store_id``).

    With ``how="left"`` every copy is kept; a copy naming a missing film keeps
    its ``film_id`` with NULL title and category, and a film without a link
    keeps its title with a NULL category.
    """
    inventory = t.inventory.select("inventory_id", "film_id", *copy_columns)
    film = t.film.select(F.col("film_id").alias("f_film_id"), "title")
    links = t.film_category.select(F.col("film_id").alias("l_film_id"), "category_id")
    category = t.category.select(F.col("category_id").alias("c_category_id"),
                                 F.col("name").alias("category_name"))
    return (
        inventory
        .join(film, inventory.film_id == film.f_film_id, how)
        .join(links, F.col("f_film_id") == links.l_film_id, how)
        .join(category, F.col("category_id") == category.c_category_id, how)
        .select("inventory_id", "film_id", "title", "category_name", *copy_columns)
    )


def rentals_enriched(t: RentalTables, how: str = "inner") -> DataFrame:
    """Each rental with its film and category: ``customer_id, rental_date, film_id, title, category_name``.

    ``how="inner"`` drops rentals whose copy, film or category link is missing;
    ``how="left"`` keeps every rental row with NULLs for what is missing.  A film
    in k categories yields k rows per rental.  Rental rows are taken as given:
    repeats and versions each count.
    """
    rental = t.rental.select("customer_id", "rental_date", "inventory_id")
    copies = copy_categories(t, how)
    return (
        rental.join(copies, "inventory_id", how)
        .select("customer_id", "rental_date", "film_id", "title", "category_name")
    )


def film_cast(t: RentalTables) -> DataFrame:
    """Cast links of catalogued films with actor names; repeated link rows are kept.

    Columns: ``film_id, actor_id, first_name, last_name``.
    """
    film = t.film.select("film_id")
    links = t.film_actor.select("film_id", "actor_id")
    actor = t.actor.select("actor_id", "first_name", "last_name")
    return links.join(film, "film_id").join(actor, "actor_id").select(
        "film_id", "actor_id", "first_name", "last_name")


def actor_names(t: RentalTables) -> DataFrame:
    """Each actor's distinct names: ``actor_id, name_number, first_name, last_name``.

    The number is 1, unless an id comes with several names.
    """
    number = F.row_number().over(Window.partitionBy("actor_id").orderBy("first_name", "last_name"))
    return t.actor.select("actor_id", "first_name", "last_name").distinct().select(
        "actor_id", number.alias("name_number"), "first_name", "last_name")


def cast_lists(cast: DataFrame, names: DataFrame) -> DataFrame:
    """The links of :func:`film_cast` as one list a film: ``film_id, name_number, actor_ids``, repeats kept."""
    known = names.select(F.col("actor_id").alias("_id"), "name_number", F.col("first_name").alias("_first"),
                         F.col("last_name").alias("_last"))
    same = ((F.col("actor_id") == F.col("_id")) & F.col("first_name").eqNullSafe(F.col("_first"))
            & F.col("last_name").eqNullSafe(F.col("_last")))
    return cast.join(known, same).groupBy("film_id", "name_number").agg(F.collect_list("actor_id").alias("actor_ids"))


def rented_films(t: RentalTables, rental_columns: Sequence[str] = ()) -> DataFrame:
    """Each rental whose copy names a catalogued film.

    Columns: ``customer_id, rental_id, rental_date, film_id, title``, followed by
    any ``rental_columns`` of the rental table.
    """
    rental = t.rental.select("customer_id", "rental_id", "rental_date", "inventory_id", *rental_columns)
    copies = t.inventory.select("inventory_id", "film_id").join(
        t.film.select("film_id", "title"), "film_id")
    return rental.join(copies, "inventory_id").select(
        "customer_id", "rental_id", "rental_date", "film_id", "title", *rental_columns)


def rentals_with_actors(t: RentalTables) -> DataFrame:
    """One row per rental and cast link of its film.

    Columns: ``customer_id, rental_id, rental_date, film_id, title, actor_id,
    first_name, last_name``.  Repeated rentals and repeated cast links multiply.
    This is the widest intermediate of the actor path; the aggregating jobs use
    :func:`rented_films` and :func:`film_cast` instead and join after reducing.
    """
    copies_cast = (
        t.inventory.select("inventory_id", "film_id")
        .join(t.film.select("film_id", "title"), "film_id")
        .join(film_cast(t), "film_id")
    )
    rental = t.rental.select("customer_id", "rental_id", "rental_date", "inventory_id")
    return rental.join(copies_cast, "inventory_id").select(
        "customer_id", "rental_id", "rental_date", "film_id", "title",
        "actor_id", "first_name", "last_name")


def rental_inventory(t: RentalTables, how: str) -> DataFrame:
    """Rental to inventory join under audit: ``customer_id, inventory_id, film_id``.

    ``inventory_id`` comes from the rental row, so the left join keeps NULL and
    unknown keys as they are.
    """
    rental = t.rental.select("customer_id", "inventory_id")
    inventory = t.inventory.select(F.col("inventory_id").alias("i_inventory_id"), "film_id")
    return rental.join(inventory, rental.inventory_id == inventory.i_inventory_id, how).select(
        "customer_id", "inventory_id", "film_id")
