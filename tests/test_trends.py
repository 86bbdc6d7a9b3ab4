"""Hand-worked cases for the store mix, monthly favourites and lapsed renters."""

from __future__ import annotations

import datetime as dt

from builders import build_tables

from rentwise.plans import trends


def _tables(spark, rentals):
    return build_tables(
        spark, categories=[(1, "Action"), (2, "Comedy")],
        films=[(1, "ONE"), (2, "TWO"), (3, "THREE")],
        film_categories=[(1, 1), (2, 2)],  # film 3 has no category
        actors=[(1, "ANN", "LEE")], film_actors=[(1, 1)],
        copies=[(10, 1), (20, 2), (30, 3)], rentals=rentals)


def test_monthly_favourite_and_changes(spark):
    jan, feb, mar = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 3, 5)
    rentals = [(1, 1, 10, jan), (2, 1, 10, jan), (3, 1, 20, jan),
               (4, 1, 20, feb),
               (5, 1, 20, mar), (6, 1, 30, mar), (7, 1, 10, None)]
    rows = sorted(tuple(r) for r in trends.category_trend_by_month(_tables(spark, rentals)).collect())
    assert rows == [
        (1, dt.date(2024, 1, 1), "Action", 2, 3, None),
        (1, dt.date(2024, 2, 1), "Comedy", 1, 1, True),
        (1, dt.date(2024, 3, 1), "Comedy", 1, 1, False),
    ]


def test_lapsed_customers(spark):
    rentals = [(1, 1, 10, dt.datetime(2024, 1, 1)),
               (2, 2, 20, dt.datetime(2024, 6, 1)),
               (3, 3, 30, dt.datetime(2024, 1, 2)),   # only an uncategorised film
               (4, 4, 10, None),                      # no dated rental
               (5, 1, 20, dt.datetime(2024, 2, 1))]
    rows = sorted(tuple(r) for r in trends.lapsed_customers(_tables(spark, rentals)).collect())
    assert rows == [
        (1, dt.datetime(2024, 2, 1), 121, "Comedy", 1),  # tie broken by the later rental
        (3, dt.datetime(2024, 1, 2), 151, None, None),
    ]


def test_store_mix_shares_sum_to_one(spark):
    rentals = [(1, 1, 10, 1), (2, 2, 10, 2), (3, 3, 20, 3), (4, 3, 30, 4), (5, 4, None, 5)]
    rows = {(r["store_id"], r["category_name"]): (r["rental_count"], r["store_share"])
            for r in trends.store_category_mix(_tables(spark, rentals)).collect()}
    assert rows == {(1, "Action"): (2, 2 / 3), (1, "Comedy"): (1, 1 / 3)}
