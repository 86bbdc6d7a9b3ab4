"""Build the seven tables from a few hand-written rows.

Only the columns the jobs read need values; the rest are filled with plain
defaults so the frames carry the full declared schemas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rentwise.sources.tables import SCHEMAS, RentalTables, tables_from_frames

STAMP = dt.datetime(2024, 2, 1)


def day(n: int | None) -> dt.datetime | None:
    """Midnight of day ``n`` of January 2024."""
    return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n - 1)


def build_tables(spark: SparkSession, *, categories, films, film_categories, actors,
                 film_actors, copies, rentals) -> RentalTables:
    """Tables from tuples.

    categories: (category_id, name); films: (film_id, title);
    film_categories: (film_id, category_id); actors: (actor_id, first, last);
    film_actors: (film_id, actor_id); copies: (inventory_id, film_id);
    rentals: (rental_id, customer_id, inventory_id, rental_day).
    """
    rows = {
        "category": [(c, n, STAMP) for c, n in categories],
        "film": [(f, t, None, 2006, 1, 3, None, None, None, None, [], STAMP) for f, t in films],
        "film_category": [(f, c, STAMP) for f, c in film_categories],
        "actor": [(a, fn, ln, STAMP) for a, fn, ln in actors],
        "film_actor": [(f, a, STAMP) for f, a in film_actors],
        "inventory": [(i, f, 1, STAMP) for i, f in copies],
        "rental": [(r, day(d) if isinstance(d, int) or d is None else d, i, c, None, 1, STAMP)
                   for r, c, i, d in rentals],
    }
    frames = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}
    return tables_from_frames(frames)


def golden_tables(spark: SparkSession) -> RentalTables:
    """Five customers, eight films, three categories and two actors."""
    films = [(1, "ALPHA ONE"), (2, "BRAVO TWO"), (3, "CHARLIE THREE"), (4, "DELTA FOUR"),
             (5, "ECHO FIVE"), (6, "FOXTROT SIX"), (7, "GOLF SEVEN"), (8, "HOTEL EIGHT")]
    film_categories = [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3), (7, 3), (8, 1)]
    film_actors = [(1, 1), (1, 2), (2, 1), (3, 2), (4, 2), (5, 1), (6, 1), (7, 1), (7, 2)]
    copies = [(10, 1), (11, 1), (20, 2), (30, 3), (40, 4), (50, 5), (60, 6), (70, 7), (80, 8)]
    visits = {1: [10, 11, 20, 40], 2: [10, 30, 60], 3: [40, 20], 4: [50, 40], 5: [70, 60, 10]}
    rentals, n = [], 0
    for customer, inventory_ids in visits.items():
        for inventory_id in inventory_ids:
            n += 1
            rentals.append((n, customer, inventory_id, n))
    return build_tables(
        spark,
        categories=[(1, "Action"), (2, "Comedy"), (3, "Drama")],
        films=films, film_categories=film_categories,
        actors=[(1, "ANN", "LEE"), (2, "BOB", "RAY")],
        film_actors=film_actors, copies=copies, rentals=rentals)
