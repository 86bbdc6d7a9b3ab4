"""Small cases for the rules the sample tables rarely exercise."""

from __future__ import annotations

import os
import random

from builders import build_tables, day
from pyspark.sql import functions as F
from sample_data import data_dir

from rentwise.functions.numeric import whole_percent_half_up
from rentwise.functions.text import title_case
from rentwise.operators.recommend import recommend_unseen
from rentwise.plans import audit, queries
from rentwise.plans.campaign import CampaignPlan, write_campaign
from rentwise.plans.exploration import ExplorationPlan, write_top_categories_profile


def _one_category(spark, rentals, copies=((10, 1),), films=((1, "ONE"),)):
    return build_tables(
        spark, categories=[(1, "Action")], films=list(films),
        film_categories=[(f, 1) for f, _ in films], actors=[(1, "ANN", "LEE")],
        film_actors=[(f, 1) for f, _ in films], copies=list(copies), rentals=rentals)


def test_unknown_and_null_copies(spark):
    # Rental 2 names a copy that does not exist, rental 3 names none.
    t = _one_category(spark, [(1, 1, 10, 1), (2, 1, 99, 2), (3, 1, None, 3)])
    assert CampaignPlan(t).rentals_enriched.count() == 1
    explore = ExplorationPlan(t)
    assert explore.rentals_enriched_left.count() == 3
    assert explore.customer_totals_left.first()["total_rental_count"] == 3
    assert audit.orphan_key_count(t).first()["key_count"] == 1
    joins = {r["join_type"]: (r["record_count"], r["unique_key_values"])
             for r in audit.join_type_comparison(t).collect()}
    assert joins == {"left join": (3, 2), "inner join": (1, 1)}


def test_film_in_two_categories(spark):
    t = build_tables(
        spark, categories=[(1, "Action"), (2, "Comedy")], films=[(1, "ONE")],
        film_categories=[(1, 1), (1, 2)], actors=[(1, "ANN", "LEE")], film_actors=[(1, 1)],
        copies=[(10, 1)], rentals=[(1, 1, 10, 1), (2, 2, 10, 2), (3, 3, 10, 3)])
    plan = CampaignPlan(t)
    assert sorted(r["rental_count"] for r in plan.film_popularity.collect()) == [6, 6]
    assert plan.film_distinct_rentals.first()["rental_count"] == 3


def test_half_up_share(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (1, 2), (7, 9)], "n long, total long")
    got = [r[0] for r in df.select(whole_percent_half_up("n", "total")).collect()]
    assert got == [13, 33, 50, 78]


def test_lone_renter_gets_top_one_percent(spark):
    t = _one_category(spark, [(1, 1, 10, 1)])
    assert CampaignPlan(t).top_category_percentile.first()["percentile"] == 1
    assert ExplorationPlan(t).percentile_within_category.first()["percentile"] == 0


def test_title_case_and_missing_last_name(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("MARY-JO O'NEIL",), ("éLAN 2ND",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Mary-Jo O'Neil", "Élan 2nd", None]
    t = build_tables(
        spark, categories=[(1, "Action")], films=[(1, "ONE")], film_categories=[(1, 1)],
        actors=[(1, "ANN", None)], film_actors=[(1, 1)], copies=[(10, 1)],
        rentals=[(1, 1, 10, 1)])
    assert CampaignPlan(t).actor_message.first()["actor_name"] == "Ann "


def test_null_dated_category_ranks_first_on_equal_count(spark):
    t = build_tables(
        spark, categories=[(1, "Action"), (2, "Comedy")], films=[(1, "ONE"), (2, "TWO")],
        film_categories=[(1, 1), (2, 2)], actors=[(1, "ANN", "LEE")], film_actors=[(1, 1)],
        copies=[(10, 1), (20, 2)], rentals=[(1, 1, 10, 5), (2, 1, 20, None)])
    top = {r["category_rank"]: r["category_name"] for r in CampaignPlan(t).top_categories.collect()}
    assert top == {1: "Comedy", 2: "Action"}


def test_tied_top_actors_repeat_the_campaign_row(spark):
    # Two namesakes in the same film: equal count, date and name.
    films = [(1, "ONE"), (2, "TWO"), (3, "THREE"), (4, "FOUR"), (5, "FIVE")]
    t = build_tables(
        spark, categories=[(1, "Action"), (2, "Comedy"), (3, "Drama")], films=films,
        film_categories=[(1, 1), (2, 2), (3, 1), (4, 2), (5, 3)],
        actors=[(1, "ANN", "LEE"), (2, "ANN", "LEE")],
        film_actors=[(1, 1), (1, 2), (3, 1), (4, 2), (2, 1), (2, 2), (5, 1), (5, 2)],
        copies=[(10, 1), (20, 2), (30, 3), (40, 4), (50, 5)],
        rentals=[(1, 1, 10, 1), (2, 1, 20, 2), (3, 2, 30, 3), (4, 3, 40, 4), (5, 4, 50, 5)])
    plan = CampaignPlan(t)
    assert plan.top_actor.filter(F.col("customer_id") == 1).count() == 2
    assert plan.campaign_dataset.filter(F.col("customer_id") == 1).count() == 2


def test_equal_title_and_popularity_share_a_rank(spark):
    films = [(1, "SEEN"), (2, "TWIN"), (3, "TWIN")]
    t = build_tables(
        spark, categories=[(1, "Action")], films=films, film_categories=[(1, 1), (2, 1), (3, 1)],
        actors=[(1, "ANN", "LEE")], film_actors=[(1, 1)], copies=[(10, 1), (20, 2), (30, 3)],
        rentals=[(1, 1, 10, 1), (2, 2, 20, 2), (3, 2, 30, 3)])
    picks = CampaignPlan(t).category_recommendations.filter(F.col("customer_id") == 1).collect()
    assert sorted((r["film_id"], r["reco_rank"]) for r in picks) == [(2, 1), (3, 1)]


def test_no_rentals(spark):
    t = _one_category(spark, [])
    assert CampaignPlan(t).campaign_dataset.count() == 0
    assert len(CampaignPlan(t).campaign_dataset.columns) == 16
    assert sorted(tuple(r) for r in audit.join_type_comparison(t).collect()) == [
        ("inner join", 0, 0), ("left join", 0, 0)]


def test_customer_who_saw_most_of_a_category(spark):
    # 63 films; film f is rented 100 - f times by others, customer 1 saw the top 60.
    films = [(f, f"FILM {f:02d}") for f in range(1, 64)]
    copies = [(f, f) for f in range(1, 64)]
    rentals, n = [], 0
    for f in range(1, 64):
        for _ in range(100 - f):
            n += 1
            rentals.append((n, 1000 + n, f, 1))
    for f in range(1, 61):
        n += 1
        rentals.append((n, 1, f, 2))
    t = _one_category(spark, rentals, copies=copies, films=films)
    picks = CampaignPlan(t).category_recommendations.filter(F.col("customer_id") == 1)
    assert sorted(r["film_id"] for r in picks.collect()) == [61, 62, 63]


def test_bounded_candidates_match_brute_force(spark):
    rng = random.Random(7)
    items = [(g, i, f"T{rng.randint(0, 12)}", rng.randint(1, 6)) for g in range(3)
             for i in range(g * 40, g * 40 + 40)]
    excluded = {(c, rng.randrange(120)) for c in range(30) for _ in range(rng.randint(0, 35))}
    favourites = [(c, g) for c in range(30) for g in rng.sample(range(3), 2)]
    items_df = spark.createDataFrame(items, "grp int, film_id int, title string, rental_count int")
    exc_df = spark.createDataFrame(sorted(excluded), "customer_id int, film_id int")
    fav_df = spark.createDataFrame(favourites, "customer_id int, grp int")
    got = recommend_unseen(fav_df, items_df, exc_df, "grp", ["customer_id", "grp"], k=3)
    got = sorted((r["customer_id"], r["grp"], r["film_id"], r["reco_rank"]) for r in got.collect())

    want = []
    for c, g in favourites:
        cands = [(s, t, i) for gg, i, t, s in items if gg == g and (c, i) not in excluded]
        keys = sorted({(-s, t) for s, t, _ in cands})
        rank = {k: r + 1 for r, k in enumerate(keys)}
        want += [(c, g, i, rank[(-s, t)]) for s, t, i in cands if rank[(-s, t)] <= 3]
    assert got == sorted(want)


def test_results_do_not_depend_on_partitioning(spark):
    t = build_tables(
        spark, categories=[(1, "Action"), (2, "Comedy")], films=[(1, "ONE"), (2, "TWO")],
        film_categories=[(1, 1), (2, 2)], actors=[(1, "ANN", "LEE")], film_actors=[(1, 1)],
        copies=[(10, 1), (20, 2)],
        rentals=[(i, i % 7, 10 if i % 3 else 20, day(i % 28 + 1)) for i in range(1, 200)])
    one = CampaignPlan(t).category_counts
    many = CampaignPlan(t.with_rental(t.rental.repartition(13))).category_counts
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_rental_inventory_audit_by_hand(spark):
    # Copy 10 is listed twice, copy 30 is never rented, rental 3 names an
    # unknown copy and rental 4 names none.
    t = build_tables(
        spark, categories=[(1, "Action")], films=[(1, "ONE")], film_categories=[(1, 1)],
        actors=[(1, "ANN", "LEE"), (2, "BOB", "RAY")], film_actors=[(1, 1), (1, 2), (1, 2)],
        copies=[(10, 1), (10, 1), (20, 1), (30, 1)],
        rentals=[(1, 1, 10, 1), (2, 1, 20, 2), (3, 2, 99, 3), (4, 2, None, 4), (5, 3, 10, 5)])
    got = {r["check"]: r["value"] for r in audit.rental_inventory_audit(t).collect()}
    assert got == {
        "orphan_keys": 1, "unreferenced_keys": 1, "null_key_rows": 1,
        "left_join_rows": 7, "left_join_keys": 3, "inner_join_rows": 5, "inner_join_keys": 2,
        "actors_in_several_films": 0, "films_with_several_actors": 1,
    }
    empty = build_tables(spark, categories=[], films=[], film_categories=[], actors=[],
                         film_actors=[], copies=[], rentals=[])
    assert sorted(r["value"] for r in audit.rental_inventory_audit(empty).collect()) == [0] * 9


def test_writers_delete_only_their_own_stages(spark, scratch):
    folder = data_dir("sf0.001")
    other = queries.top_category_percentile(spark, folder)
    kept = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    write_campaign(spark, folder, f"{scratch}/campaign")
    write_top_categories_profile(spark, folder, f"{scratch}/profile")
    assert other.count() > 0
    assert set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))) == kept
