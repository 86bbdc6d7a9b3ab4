"""A five-customer case worked out by hand, checked stage by stage."""

from __future__ import annotations

import pytest
from builders import golden_tables

from rentwise.plans import audit
from rentwise.plans.campaign import CAMPAIGN_COLUMNS, CampaignPlan


@pytest.fixture(scope="module")
def plan(spark):
    return CampaignPlan(golden_tables(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_favourite_categories(plan):
    assert rows(plan.top_categories, "customer_id", "category_rank", "category_name",
                "rental_count") == [
        (1, 1, "Action", 3), (1, 2, "Comedy", 1),
        (2, 1, "Action", 2), (2, 2, "Drama", 1),
        (3, 1, "Action", 1), (3, 2, "Comedy", 1),
        (4, 1, "Comedy", 2),
        (5, 1, "Drama", 2), (5, 2, "Action", 1),
    ]


def test_first_category_insights(plan):
    assert rows(plan.first_category_insights, "customer_id", "percentile",
                "average_comparison") == [(1, 1, 2), (2, 29, 1), (3, 57, 0), (4, 1, 1), (5, 1, 1)]


def test_second_category_shares(plan):
    assert rows(plan.second_category_insights, "customer_id", "percentage") == [
        (1, 25), (2, 33), (3, 50), (5, 33)]


def test_category_picks(plan):
    assert rows(plan.category_recommendations, "customer_id", "category_rank", "film_id") == [
        (1, 1, 3), (1, 2, 5), (2, 1, 2), (2, 2, 7), (3, 1, 1), (3, 1, 3), (3, 2, 5),
        (5, 2, 2), (5, 2, 3)]


def test_film_popularity_ignores_never_rented(plan):
    assert rows(plan.film_popularity, "film_id", "rental_count") == [
        (1, 4), (2, 2), (3, 1), (4, 3), (5, 1), (6, 2), (7, 1)]


def test_actor_path(plan):
    assert rows(plan.top_actor, "customer_id", "first_name", "rental_count") == [
        (1, "BOB", 3), (2, "ANN", 2), (3, "ANN", 1), (4, "BOB", 1), (5, "ANN", 3)]
    picks = rows(plan.actor_recommendations_distinct, "customer_id", "film_id")
    assert picks == [(1, 7), (2, 5), (3, 6), (3, 7), (4, 1), (4, 3), (4, 7), (5, 5)]
    assert plan.actor_recommendations.count() == 12


def test_row_counts(plan):
    assert plan.rentals_enriched.count() == 14
    assert plan.category_counts.count() == 9
    assert plan.seen_films.count() == 13
    assert plan.category_recommendations.count() == 9
    assert plan.rentals_with_actors.count() == 19
    assert plan.actor_film_popularity.count() == 19
    assert plan.actor_film_popularity.distinct().count() == 9
    assert plan.actor_exclusions.count() == 22


def test_audits(spark, plan):
    t = plan.t
    assert audit.orphan_key_count(t).first()["key_count"] == 0
    assert audit.unreferenced_key_count(t).first()["key_count"] == 1
    assert [r["inventory_id"] for r in audit.unreferenced_rows(t).collect()] == [80]
    assert rows(audit.join_type_comparison(t), "join_type", "record_count",
                "unique_key_values") == [("inner join", 14, 8), ("left join", 14, 8)]
    assert rows(audit.films_per_actor_histogram(t), "film_count", "total_actors") == [
        (4, 1), (5, 1)]
    assert rows(audit.actors_per_film_histogram(t), "actor_count", "total_films") == [
        (1, 5), (2, 2)]


def test_campaign_table(plan):
    table = plan.campaign_dataset
    assert table.columns == CAMPAIGN_COLUMNS
    by_customer = {r["customer_id"]: r for r in table.collect()}
    assert sorted(by_customer) == [1, 2, 3, 5]
    assert [by_customer[3][c] for c in CAMPAIGN_COLUMNS[:13]] == [
        3, "Action", "Alpha One", "Charlie Three", None, "Comedy", "Echo Five", None, None,
        "Ann Lee", "Foxtrot Six", "Golf Seven", None]
    assert [by_customer[5][f"cat_1_reco_{k}"] for k in (1, 2, 3)] == [None, None, None]
    assert by_customer[2]["insight_cat_1"] == (
        "You've watched 2 Action films, that's 1 more than the DVD Rental Co average and "
        "puts you in the top 29% of Action gurus!")
    assert by_customer[1]["insight_cat_2"] == (
        "You've watched 1 Comedy films making up 25% of your entire viewing history!")
    assert by_customer[1]["insight_actor"] == (
        "You've watched 3 films featuring Bob Ray! Here are some other films Bob stars in "
        "that might interest you!")
