"""Jobs on groups of customers, spend and demand over the sample tables, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from math import dist, floor

import pytest
from builders import build_tables, golden_tables
from sample_data import data_dir

from rentwise.plans import customers, mailing, queries as q, spend, stock
from rentwise.sources.tables import PAYMENT_SCHEMA

NAMES = ("rental", "payment", "inventory", "film", "film_category", "category", "film_actor", "actor")


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def world(spark, folder) -> dict:
    world = {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in NAMES}
    current = {}
    for r in sorted(world["rental"], key=lambda r: r["last_update"]):
        current[r["rental_id"]] = r
    return world | {"current": current, "payments": {p["payment_id"]: p for p in world["payment"]}.values(),
                    "film_of": {i["inventory_id"]: i["film_id"] for i in world["inventory"]}}


def month(moment) -> tuple[int, int]:
    return moment.year, moment.month


def test_cohort_retention(spark, folder, world):
    months = defaultdict(set)
    for r in world["current"].values():
        if r["rental_date"]:
            months[r["customer_id"]].add(month(r["rental_date"]))
    cohort = {c: min(x) for c, x in months.items()}
    revenue = Counter()
    for p in world["payments"]:
        if p["customer_id"] in cohort and p["payment_date"]:
            revenue[cohort[p["customer_id"]], month(p["payment_date"])] += p["amount"]
    active = Counter((cohort[c], m) for c, x in months.items() for m in x)
    last, sizes, want = max(max(x) for x in months.values()), Counter(cohort.values()), set()
    for start in sizes:
        at = start
        while at <= last:
            want.add((start, at, sizes[start], active[start, at], Decimal(revenue[start, at])))
            at = (at[0] + at[1] // 12, at[1] % 12 + 1)
    rows = q.cohort_retention(spark, folder).collect()
    assert all(r["cohort"].day == r["month"].day == 1 for r in rows)
    assert sorted((month(a), month(b), *rest) for a, b, *rest in rows) == sorted(want)


def test_customer_scores(spark, folder, world):
    rentals, latest, spend = Counter(), {}, Counter()
    for r in world["current"].values():
        rentals[r["customer_id"]] += 1
        latest[r["customer_id"]] = max(latest.get(r["customer_id"], datetime.min), r["rental_date"] or datetime.min)
    for p in world["payments"]:
        spend[p["customer_id"]] += p["amount"]
    newest = max(latest.values())
    days = {c: (newest - x) // timedelta(days=1) for c, x in latest.items()}

    def scores(value) -> dict:
        return {c: 5 - floor(5 * sum(value(x) > value(c) for x in rentals) / len(rentals)) for c in rentals}

    by = [scores(lambda c: -days[c]), scores(lambda c: rentals[c]), scores(lambda c: spend[c])]
    want = {(c, days[c] if latest[c] > datetime.min else None, n, Decimal(spend[c]), *(x[c] for x in by))
            for c, n in rentals.items()}
    assert set(map(tuple, q.customer_rfm_scores(spark, folder).collect())) == want


def test_customer_without_dates_scores_worst(spark):
    t = build_tables(spark, categories=[], films=[(1, "A")], film_categories=[], actors=[], film_actors=[],
                     copies=[(1, 1)], rentals=[(1, 7, 1, None), (2, 8, 1, 3), (3, 9, 1, 1)])
    got = customers.customer_rfm_scores(t, spark.createDataFrame([], PAYMENT_SCHEMA)).collect()
    assert {r["customer_id"]: (r["recency_days"], r["recency_score"]) for r in got} == {7: (None, 2), 8: (0, 5), 9: (2, 4)}
    assert {r["spend_score"] for r in got} == {5}


def check_segments(got: dict, tastes: dict, segments: int) -> float:
    """Check a division of customers; returns its sum of squared distances."""
    assert got.keys() == tastes.keys()
    assert set(got.values()) == set(range(1, segments + 1))
    of_taste = defaultdict(set)
    for c, x in tastes.items():
        of_taste[x].add(got[c])
    assert all(len(x) == 1 for x in of_taste.values())
    centre = {}
    for s in range(1, segments + 1):
        own = [tastes[c] for c in got if got[c] == s]
        centre[s] = [sum(x) / len(own) for x in zip(*own, strict=True)]
    own = [dist(tastes[c], centre[s]) for c, s in got.items()]
    fits = [d <= min(dist(tastes[c], x) for x in centre.values()) + 1e-9 for c, d in zip(got, own, strict=True)]
    assert sum(fits) >= 0.99 * len(fits)
    return sum(d * d for d in own)


def test_taste_segments(spark, folder, world):
    names = {c["category_id"]: c["name"] for c in world["category"]}
    films, of_film = {f["film_id"] for f in world["film"]}, defaultdict(list)
    for x in world["film_category"]:
        of_film[x["film_id"]].append(names[x["category_id"]])
    counts = defaultdict(Counter)
    for r in world["rental"]:
        film = world["film_of"].get(r["inventory_id"])
        if film in films and of_film[film]:
            counts[r["customer_id"]].update(of_film[film])
    every = sorted(set(names.values()))
    tastes = {c: tuple(x[n] / x.total() for n in every) for c, x in counts.items()}
    spread = check_segments(dict(map(tuple, q.taste_segments(spark, folder).collect())), tastes, 8)
    middle = [sum(x) / len(tastes) for x in zip(*tastes.values(), strict=True)]
    assert spread < sum(dist(x, middle) ** 2 for x in tastes.values())


def test_few_tastes_are_segments_of_their_own(spark):
    t = build_tables(spark, categories=[(1, "A"), (2, "B.c")], films=[(1, "A"), (2, "B")], film_categories=[(1, 1), (2, 2)],
                     actors=[], film_actors=[], copies=[(1, 1), (2, 2)],
                     rentals=[(1, 7, 1, 1), (2, 8, 1, 3), (3, 9, 1, 1), (4, 9, 2, 1), (5, 6, 1, 1), (6, 6, 2, 1), (7, 6, 1, 1), (8, 6, 2, 1)])
    tastes = {7: (1, 0), 8: (1, 0), 9: (0.5, 0.5), 6: (0.5, 0.5)}
    check_segments(dict(map(tuple, customers.taste_segments(t).collect())), tastes, 2)
    # One taste more than segments: two of the three share one.
    more = t.with_rental(t.rental.where("customer_id <> 8 or rental_id = 2").unionByName(
        t.rental.where("rental_id = 4").selectExpr(*("5L as customer_id" if c == "customer_id" else c for c in t.rental.columns))))
    check_segments(dict(map(tuple, customers.taste_segments(more, 2).collect())), tastes | {5: (0, 1)}, 2)
    assert customers.taste_segments(t.with_rental(t.rental.limit(0))).count() == 0


def spend_favourites(world) -> tuple[dict, dict, dict]:
    """Favourites by customer and source, revenue by film, and the films of each category and actor."""
    films = {f["film_id"] for f in world["film"]}
    name = {c["category_id"]: c["name"] for c in world["category"]}
    actor = {a["actor_id"]: tuple((x is None, x or "") for x in (a["first_name"], a["last_name"])) for a in world["actor"]}
    groups = defaultdict(set)
    for x in world["film_category"]:
        groups[x["film_id"]].add(name[x["category_id"]])
    for x in world["film_actor"]:
        groups[x["film_id"]].add(x["actor_id"])
    spent, newest, revenue = Counter(), {}, Counter()
    for p in world["payments"]:
        r = world["current"].get(p["rental_id"])
        film = r and world["film_of"].get(r["inventory_id"])
        if film in films:
            revenue[film] += p["amount"]
            for g in groups[film]:
                spent[r["customer_id"], g] += p["amount"]
                newest[r["customer_id"], g] = max(newest.get((r["customer_id"], g), datetime.min), r["rental_date"] or datetime.min)
    found = defaultdict(list)
    for (c, g), amount in spent.items():
        date = newest[c, g]
        age = (datetime.max - date) if date > datetime.min else timedelta(-1)
        found[c, isinstance(g, int)].append(((-amount, age, actor[g] if isinstance(g, int) else g), g, amount))
    favourites = {}
    for (c, by_actor), own in found.items():
        own.sort(key=lambda x: x[0])
        if by_actor:
            favourites[c, "actor"] = [(g, a) for key, g, a in own if key == own[0][0]]
        else:
            favourites.update({(c, f"category_{i}"): [(g, a)] for i, (_, g, a) in enumerate(own[:2], 1)})
    members = defaultdict(set)
    for film in revenue:
        for g in groups[film]:
            members[g].add(film)
    return favourites, revenue, members


def test_spend_favourites(spark, folder, world):
    want = Counter((c, source, None if source == "actor" else g, g if source == "actor" else None, amount)
                   for (c, source), own in spend_favourites(world)[0].items() for g, amount in own)
    assert Counter(map(tuple, q.spend_favourites(spark, folder).collect())) == want


def test_spend_recommendations(spark, folder, world):
    favourites, revenue, members = spend_favourites(world)
    title = {f["film_id"]: f["title"] for f in world["film"]}
    known, want = defaultdict(set), Counter()
    for r in world["rental"]:
        known[r["customer_id"]].add(world["film_of"].get(r["inventory_id"]))
    picked = defaultdict(set)
    for (c, source), own in sorted(favourites.items(), key=lambda x: x[0][1] == "actor"):
        left = set().union(*(members[g] for g, _ in own)) - known[c] - (picked[c] if source == "actor" else set())
        keys = sorted({(-revenue[f], title[f]) for f in left})[:3]
        for f in left:
            if (-revenue[f], title[f]) in keys:
                want[c, source, keys.index((-revenue[f], title[f])) + 1, f, title[f], revenue[f]] += 1
                picked[c].add(f)
    assert Counter(map(tuple, q.spend_recommendations(spark, folder).collect())) == want


def test_unpaid_films_are_left_out_without_counting_them_again(spark):
    """Customer 7 paid for one of three films; a rental without a customer leaves out nothing."""
    films = range(1, 8)
    t = build_tables(spark, categories=[(1, "Action")], films=[(f, f"F{f}") for f in films],
                     film_categories=[(f, 1) for f in range(1, 7)], actors=[(1, "ANN", "LEE")],
                     film_actors=[(f, 1) for f in films], copies=[(f, f) for f in films],
                     rentals=[*((f, 8, f, 1) for f in films), (11, 7, 1, 1), (12, 7, 2, 1), (13, 7, 3, 1), (14, None, 1, 1)])
    paid = [(f, Decimal(10 - f)) for f in films] + [(11, Decimal(1)), (14, None)]
    payment = spark.createDataFrame([(r, None, None, r, amount, None) for r, amount in paid], PAYMENT_SCHEMA)
    got = spend.spend_recommendations(t, payment)
    assert {(r.customer_id, r.source, r.reco_rank, r.film_id) for r in got.collect()} == {
        *((7, "category_1", n, n + 3) for n in (1, 2, 3)), (7, "actor", 1, 7),
        *((None, source, n, n) for source in ("category_1", "actor") for n in (1, 2, 3))}
    assert "array_intersect" not in got._jdf.queryExecution().toString()


def test_demand_forecast(spark, folder, world):
    rented = [(world["film_of"][r["inventory_id"]], r["rental_date"]) for r in world["current"].values()
              if r["rental_date"] and r["inventory_id"] in world["film_of"]]
    newest, oldest = max(x for _, x in rented), min(x for _, x in rented)
    period = timedelta(days=stock.FORECAST_DAYS)
    counts = defaultdict(Counter)
    for film, date in rented:
        counts[film][(newest - date) // period] += 1
    length = (newest - oldest) // period + 1

    def smoothed(own: Counter, first: int) -> float:
        weights = [(1 - stock.NEWEST_WEIGHT) ** i for i in range(length - first)]
        return sum(w * own[first + i] for i, w in enumerate(weights)) / sum(weights)

    got = {r[0]: tuple(r[1:]) for r in q.film_demand_forecast(spark, folder).collect()}
    assert got == {film: (pytest.approx(smoothed(own, 0)), pytest.approx(smoothed(own, 1)), own[0])
                   for film, own in counts.items()}


def test_forecast_beats_the_period_before(spark):
    folder = data_dir("sf0.01")
    got = q.film_demand_forecast(spark, folder).collect()
    rented = q.rental_latest_versions(spark, folder).join(
        spark.read.parquet(f"{folder}/inventory.parquet").select("inventory_id", "film_id"), "inventory_id").select(
        "film_id", "rental_date").where("rental_date is not null").collect()
    newest = max(r["rental_date"] for r in rented)
    before = Counter(r["film_id"] for r in rented if (newest - r["rental_date"]) // timedelta(days=30) == 1)
    assert (sum(abs(r["backtest_rentals"] - r["actual_rentals"]) for r in got)
            < sum(abs(before[r["film_id"]] - r["actual_rentals"]) for r in got))


def test_forecast_from_one_period(spark):
    t = build_tables(spark, categories=[], films=[(1, "A")], film_categories=[], actors=[], film_actors=[],
                     copies=[(1, 1)], rentals=[(1, 7, 1, 1), (2, 8, 1, 3), (3, 9, 9, 30), (4, 9, 1, None)])
    assert stock.film_demand_forecast(t).collect() == [(1, pytest.approx(2.0), 0.0, 2)]
    assert stock.film_demand_forecast(t.with_rental(t.rental.limit(0))).count() == 0


def test_holdout_is_an_exact_random_tenth(spark):
    # Made-up customers, 5000 of one favourite category and 19 of another.
    campaign = spark.range(5019).selectExpr("id as customer_id", "if(id < 5000, 'Action', 'Drama') as cat_1")
    groups = mailing._holdout_groups(campaign.unionByName(campaign), "May").collect()
    held = {r["customer_id"] for r in groups if r["send_group"] == "holdout"}
    assert len(groups) == 5019 and {r["send_group"] for r in groups} == {"holdout", "mail"}
    assert Counter(x < 5000 for x in held) == {True: 500, False: 1}
    assert abs(sum(held) / len(held) - 2509) < 4 * 1449 / len(held) ** 0.5
    again = mailing._holdout_groups(campaign.orderBy("customer_id", ascending=False), "May")
    assert {r["customer_id"] for r in again.where("send_group = 'holdout'").collect()} == held
    other = mailing._holdout_groups(campaign, "June").where("send_group = 'holdout'").collect()
    assert len({r["customer_id"] for r in other} & held) < 120


def test_mailing_with_holdout(spark, folder, scratch):
    mailing.write_mailing_with_holdout(spark, folder, f"{scratch}/mail", f"{scratch}/held")
    groups = {r["customer_id"]: r["send_group"] for r in q.campaign_holdout_groups(spark, folder).collect()}
    mailed, held = ({r["customer_id"] for r in spark.read.parquet(f"{scratch}/{x}").collect()} for x in ("mail", "held"))
    assert mailed == {c for c, x in groups.items() if x == "mail"}
    assert held == {c for c, x in groups.items() if x == "holdout"}


def test_no_payments(spark):
    t, none = golden_tables(spark), spark.createDataFrame([], PAYMENT_SCHEMA)
    assert {r["revenue"] for r in customers.cohort_retention(t, none).collect()} == {0}
    assert customers.cohort_retention(t.with_rental(t.rental.limit(0)), none).count() == 0
