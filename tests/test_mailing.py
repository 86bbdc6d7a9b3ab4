"""Jobs around a mailing against the same questions answered in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from builders import build_tables, golden_tables
from pyspark.sql import functions as F
from sample_data import data_dir

from rentwise.operators import enrich
from rentwise.plans import mailing, trends
from rentwise.plans import queries as q
from rentwise.plans.campaign import CampaignPlan, now_and_earlier
from rentwise.sources.tables import load_tables


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def world(spark, folder):
    """Rentals, the film of each copy, titles, and the campaign by customer."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    w = {"rental": read("rental"), "inventory": read("inventory")}
    w["title"] = {f["film_id"]: f["title"] for f in read("film")}
    w["film_of"] = {i["inventory_id"]: i["film_id"] for i in w["inventory"]}
    w["campaign"] = defaultdict(list)
    for row in q.campaign_dataset(spark, folder).collect():
        w["campaign"][row["customer_id"]].append(row)
    return w


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_campaign_changes(spark, folder, world):
    cutoff = max(r["rental_date"] for r in world["rental"] if r["rental_date"]) - dt.timedelta(days=30)
    t = load_tables(spark, folder)
    earlier = CampaignPlan(t.with_rental(spark.createDataFrame(
        [r for r in world["rental"] if r["last_update"] <= cutoff], t.rental.schema)))
    before = defaultdict(Counter)
    for row in earlier.campaign_dataset.collect():
        before[row["customer_id"]][row] += 1
    now = {customer: Counter(found) for customer, found in world["campaign"].items()}
    want = []
    for customer in now.keys() | before.keys():
        a, b = now.get(customer), before.get(customer)
        want.append((customer, "new" if not b else "dropped" if not a else "same" if a == b else "changed"))
    assert rows(q.campaign_changes(spark, folder)) == sorted(want)


def test_send_check_and_the_table_to_mail(spark, folder, world, scratch):
    casing = {r["title"]: r["shown"] for r in spark.createDataFrame(
        [(x,) for x in set(world["title"].values())], "title string").select(
        "title", mailing.title_case("title").alias("shown")).collect()}
    seen = defaultdict(set)
    for r in world["rental"]:
        if (film := world["film_of"].get(r["inventory_id"])) in world["title"]:
            seen[r["customer_id"]].add(casing[world["title"][film]])
    gaps = {r["customer_id"]: r["average_comparison"] for r in q.first_category_insights(spark, folder).collect()}
    want = set()
    for customer, found in world["campaign"].items():
        if gaps[customer] <= 0:
            want.add((customer, "not_above_average"))
        if len(found) > 1:
            want.add((customer, "repeated_customer"))
        for row in found:
            picks = [row[x] for x in mailing.PICK_COLUMNS if row[x] is not None]
            if len(set(picks)) < len(picks):
                want.add((customer, "repeated_pick"))
            if seen[customer] & set(picks):
                want.add((customer, "seen_pick"))
    assert rows(q.campaign_send_check(spark, folder)) == sorted(want)
    for _ in range(2):
        mailed = mailing.write_sendable_campaign(spark, folder, f"{scratch}/mail")
        held = {customer for customer, _ in want}
        assert {r["customer_id"] for r in mailed.collect()} == world["campaign"].keys() - held


def test_fallback_recommendations(spark, folder, world):
    popular = {r["film_id"]: (-r["rental_count"], r["title"], r["film_id"])
               for r in q.film_popularity(spark, folder).collect()}
    seen = defaultdict(set)
    for r in q.seen_films(spark, folder).collect():
        seen[r["customer_id"]].add(r["film_id"])
    want = []
    for r in q.campaign_dropped_customers(spark, folder).collect():
        best = sorted(key for film, key in popular.items() if film not in seen[r["customer_id"]])[:3]
        want += [(r["customer_id"], i + 1, film, title, -n) for i, (n, title, film) in enumerate(best)]
    assert rows(q.fallback_recommendations(spark, folder)) == sorted(want)


def test_fallback_breaks_ties_by_id(spark):
    films = [(n, "SAME") for n in (5, 4, 3, 2, 1)]
    t = build_tables(spark, categories=[(1, "Action")], films=films, film_categories=[(n, 1) for n, _ in films],
                     actors=[(1, "ANN", "LEE")], film_actors=[], copies=[(n, n) for n, _ in films],
                     rentals=[(n, n, n, n) for n, _ in films] + [(9, 9, None, 1)])
    got = rows(mailing.fallback_recommendations(t))
    assert [r[:3] for r in got if r[0] in (1, 9)] == [(1, 1, 2), (1, 2, 3), (1, 3, 4), (9, 1, 1), (9, 2, 2), (9, 3, 3)]


def test_association_rules(spark, folder):
    baskets = defaultdict(set)
    for r in q.seen_films(spark, folder).collect():
        baskets[r["customer_id"]].add(r["film_id"])
    single, shared = Counter(), Counter()
    for films in baskets.values():
        single.update(films)
        shared.update(permutations(films, 2))
    n = len(baskets)
    want = {pair: (k, k / single[pair[0]], k * n / single[pair[0]] / single[pair[1]])
            for pair, k in shared.items() if 100 * k >= n}
    in_blocks = mailing.film_association_rules(load_tables(spark, folder), block=5)
    for rules in (q.film_association_rules(spark, folder), in_blocks):
        found = rules.collect()
        got = {tuple(r[:2]): tuple(r[2:]) for r in found}
        assert want and got.keys() == want.keys() and len(found) == len(got)
        assert all(got[pair] == pytest.approx(want[pair]) for pair in want)


def test_backtest(spark, folder, world):
    cutoff = max(r["rental_date"] for r in world["rental"] if r["rental_date"]) - dt.timedelta(days=90)
    t = load_tables(spark, folder)
    plan = CampaignPlan(t.with_rental(spark.createDataFrame(
        [r for r in world["rental"] if r["rental_date"] and r["rental_date"] < cutoff], t.rental.schema)))
    offers = {(f"category_{r['category_rank']}", r["reco_rank"], r["customer_id"], r["film_id"])
              for r in plan.category_recommendations.collect()}
    offers |= {("actor", r["reco_rank"], r["customer_id"], r["film_id"])
               for r in plan.actor_recommendations_distinct.collect()}
    rented = {(r["customer_id"], world["film_of"].get(r["inventory_id"])) for r in world["rental"]
              if r["rental_date"] and r["rental_date"] >= cutoff}
    made, hits = Counter(x[:2] for x in offers), Counter(x[:2] for x in offers if x[2:] in rented)
    assert rows(q.recommendation_backtest(spark, folder)) == sorted(
        (*key, n, hits[key], hits[key] / n) for key, n in made.items())


def test_film_stock(spark, folder, world):
    offered = defaultdict(set)
    for found in (q.category_recommendations(spark, folder), q.actor_recommendations(spark, folder)):
        for r in found.collect():
            if r["customer_id"] in world["campaign"]:
                offered[r["film_id"]].add(r["customer_id"])
    versions = {}
    for r in world["rental"]:
        if r["rental_id"] not in versions or r["last_update"] > versions[r["rental_id"]]["last_update"]:
            versions[r["rental_id"]] = r
    newest = {}
    for r in versions.values():
        if r["rental_date"]:
            key = r["rental_date"], r["return_date"] is None
            newest[r["inventory_id"]] = max(newest.get(r["inventory_id"], key), key)
    copies, out = Counter(), Counter()
    for i in world["inventory"]:
        copies[i["film_id"]] += 1
        out[i["film_id"]] += newest.get(i["inventory_id"], (None, False))[1]
    assert rows(q.recommended_film_stock(spark, folder)) == sorted(
        (f, world["title"][f], len(c), copies[f], out[f], copies[f] - out[f]) for f, c in offered.items())


def test_favourite_actor_by_month(spark):
    jan, feb, apr = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 4, 5)
    t = build_tables(
        spark, categories=[(1, "Action")], films=[(1, "ONE"), (2, "TWO")], film_categories=[],
        actors=[(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BOB", None)], film_actors=[(1, 1), (1, 2), (2, 3)],
        copies=[(10, 1), (20, 2)],
        rentals=[(1, 7, 10, jan), (2, 7, 20, feb), (3, 7, 10, apr), (4, 7, 10, apr), (5, 7, 20, None), (6, 8, None, jan)])
    month = lambda n: dt.date(2024, n, 1)
    assert rows(trends.actor_trend_by_month(t)) == [
        (7, month(1), 1, "ANN", "LEE", 1, False), (7, month(1), 2, "ANN", "LEE", 1, False),
        (7, month(2), 3, "BOB", None, 1, True),
        (7, month(4), 1, "ANN", "LEE", 2, True), (7, month(4), 2, "ANN", "LEE", 2, True)]


def test_empty_rentals(spark):
    t = golden_tables(spark)
    t = t.with_rental(t.rental.limit(0))
    for job in (mailing.campaign_changes, mailing.campaign_send_check, mailing.fallback_recommendations,
                mailing.film_association_rules, mailing.recommendation_backtest, mailing.recommended_film_stock,
                trends.actor_trend_by_month, trends.lapsed_customers):
        assert job(t).collect() == [], job.__name__


def test_both_campaigns_of_a_comparison_share_one_reduction(spark, monkeypatch):
    """Rentals are joined with their films once, for the campaign of today and the earlier one."""
    calls, rented = [], enrich.rented_films
    monkeypatch.setattr(enrich, "rented_films", lambda *a: calls.append(a) or rented(*a))
    assert {r.change for r in mailing.campaign_changes(golden_tables(spark)).collect()} <= {"new"}
    assert len(calls) == 1


def test_earlier_rentals_are_counted_as_if_alone(spark):
    """Rows without a stamp, id, date or customer, and ids with versions on both sides of the day."""
    t = golden_tables(spark)
    stamp = dt.datetime(2024, 1, 10)
    odd = [(1, dt.datetime(2024, 1, 1), 10, 1, None, 1, stamp), (1, dt.datetime(2024, 1, 9), 10, 2, None, 1, None),
           (1, None, 10, 1, None, 1, dt.datetime(2024, 3, 1)), (None, None, 20, 1, None, 1, stamp),
           (None, dt.datetime(2024, 1, 2), 30, None, None, 1, stamp), (9, None, None, 3, None, 1, stamp)]
    t = t.with_rental(t.rental.unionByName(spark.createDataFrame(odd + odd[:1], t.rental.schema)))
    is_earlier = F.col("last_update") <= F.lit(stamp).cast("timestamp_ntz")
    now, earlier = now_and_earlier(t, is_earlier)
    for got, alone in ((now, CampaignPlan(t)), (earlier, CampaignPlan(t.with_rental(t.rental.where(is_earlier))))):
        for stage in ("customer_film_counts", "film_distinct_rentals"):
            found, want = getattr(got, stage), getattr(alone, stage)
            assert found.columns == want.columns
            assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))


def test_saved_category_counts_feed_totals_and_averages(spark):
    """Neither goes back to the counts per film."""
    plan = CampaignPlan(golden_tables(spark)).with_saved_picks()
    for frame in (plan.customer_totals, plan.category_average, plan.film_popularity):
        assert not any("customer_film_counts" in path for path in frame.inputFiles())


def test_send_check_reads_the_insights_of_the_sentences(spark):
    """It works out no percentile again, and finds the same as a plan that saves nothing."""
    t = golden_tables(spark)
    odd = [(90, dt.datetime(2024, 1, 1), 10, None, None, 1, None), (None, None, 20, 1, None, 1, None)]
    t = t.with_rental(t.rental.unionByName(spark.createDataFrame(odd * 2, t.rental.schema)))
    got = mailing.campaign_send_check(t)
    assert not any("ranked_categories" in path for path in got.inputFiles())
    assert rows(got) == rows(mailing.send_problems(CampaignPlan(t)))
