"""Queries over the sample tables against the same questions answered in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from sample_data import data_dir

from rentwise.plans import queries as q


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def world(spark, folder):
    """The tables as lists of rows, and the lookups that the questions share."""
    names = ["rental", "inventory", "film", "film_category", "category", "film_actor", "actor"]
    w = {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in names}
    w["title"] = {f["film_id"]: f["title"] for f in w["film"]}
    w["film_of"] = {i["inventory_id"]: i["film_id"] for i in w["inventory"]}
    category = {c["category_id"]: c["name"] for c in w["category"]}
    w["categories"], w["cast"] = defaultdict(list), defaultdict(list)
    for x in w["film_category"]:
        w["categories"][x["film_id"]].append(category[x["category_id"]])
    actors = {a["actor_id"] for a in w["actor"]}
    for x in w["film_actor"]:
        if x["actor_id"] in actors:
            w["cast"][x["film_id"]].append(x["actor_id"])
    w["rented"] = [(r, f) for r in w["rental"] if (f := w["film_of"].get(r["inventory_id"])) in w["title"]]
    return w


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def counts(w) -> dict:
    found = Counter()
    for r, f in w["rented"]:
        for name in w["categories"][f]:
            found[r["customer_id"], name] += 1
    return found


def test_customer_totals(spark, folder, world):
    want = Counter()
    for (customer, _), n in counts(world).items():
        want[customer] += n
    assert rows(q.customer_totals(spark, folder)) == Counter(want.items())


def test_category_averages(spark, folder, world):
    by_name = defaultdict(list)
    for (_, name), n in counts(world).items():
        by_name[name].append(n)
    want = Counter((name, sum(x) // len(x)) for name, x in by_name.items())
    assert rows(q.category_average_floor(spark, folder)) == want


def test_seen_films(spark, folder, world):
    want = {(r["customer_id"], f) for r, f in world["rented"] if world["categories"][f]}
    assert rows(q.seen_films(spark, folder)) == Counter(want)


def test_film_distinct_rentals(spark, folder, world):
    found = defaultdict(set)
    for r, f in world["rented"]:
        if world["cast"][f]:
            found[f].add(r["rental_id"])
    assert rows(q.film_distinct_rentals(spark, folder)) == Counter((f, len(x)) for f, x in found.items())


def test_actor_film_popularity(spark, folder, world):
    distinct, want = defaultdict(set), Counter()
    for r, f in world["rented"]:
        distinct[f].add(r["rental_id"])
    for _, f in world["rented"]:
        for actor in world["cast"][f]:
            want[f, actor, world["title"][f], len(distinct[f])] += 1
    got = q.actor_film_popularity(spark, folder).select("film_id", "actor_id", "title", "rental_count")
    assert rows(got) == want


def test_top_films_overall(spark, folder, world):
    n = Counter()
    for _, f in world["rented"]:
        n[f] += len(world["categories"][f])
    got = q.top_films_overall(spark, folder)
    best = sorted((x for x in n.values() if x), reverse=True)[:got.count()]
    assert sorted((r["rental_count"] for r in got.collect()), reverse=True) == best


def test_key_coverage(spark, folder, world):
    rented = {r["inventory_id"] for r in world["rental"]} - {None}
    copies = {i["inventory_id"] for i in world["inventory"]}
    assert q.orphan_key_count(spark, folder).first()[0] == len(rented - copies)
    assert q.unreferenced_key_count(spark, folder).first()[0] == len(copies - rented)
    assert {r["inventory_id"] for r in q.unreferenced_rows(spark, folder).collect()} == copies - rented


def test_latest_versions(spark, folder, world):
    latest = {}
    for r in world["rental"]:
        latest[r["rental_id"]] = max(latest.get(r["rental_id"], r["last_update"]), r["last_update"])
    got = q.rental_latest_versions(spark, folder).collect()
    assert Counter((r["rental_id"], r["last_update"]) for r in got) == Counter(latest.items())


def test_quarantine(spark, folder, world):
    want = Counter()
    for r in world["rental"]:
        if r["inventory_id"] is None:
            want[r["rental_id"], "null_inventory_id"] += 1
        elif r["inventory_id"] not in world["film_of"]:
            want[r["rental_id"], "unknown_inventory_id"] += 1
        if r["rental_date"] is None:
            want[r["rental_id"], "null_rental_date"] += 1
    assert rows(q.rental_quarantine(spark, folder).select("rental_id", "reason")) == want


def test_dropped_customers_and_campaign_cover_all(spark, folder, world):
    kept = {r["customer_id"] for r in q.campaign_dataset(spark, folder).collect()}
    dropped = q.campaign_dropped_customers(spark, folder).collect()
    assert kept | {r["customer_id"] for r in dropped} == {r["customer_id"] for r in world["rental"]}
    assert not kept & {r["customer_id"] for r in dropped}
    assert all(any(r[1:]) for r in dropped)


def test_recommendations_are_the_best_unseen(spark, folder, world):
    popular, seen = Counter(), defaultdict(set)
    for r, f in world["rented"]:
        popular[f] += len(world["categories"][f])
        seen[r["customer_id"]].add(f)
    for r in q.top_categories(spark, folder).join(
            q.category_recommendations(spark, folder), ["customer_id", "category_name", "category_rank"], "left") \
            .groupBy("customer_id", "category_name").agg({"film_id": "collect_list"}).collect():
        open_films = [f for f in popular if r["category_name"] in world["categories"][f] and f not in seen[r["customer_id"]]]
        keys = sorted({(-popular[f], world["title"][f]) for f in open_films})[:3]
        assert sorted(r[2]) == sorted(f for f in open_films if (-popular[f], world["title"][f]) in keys)


@pytest.mark.parametrize("name", ["write_campaign", "write_latest_versions", "write_quarantine",
                                  "write_top_categories_profile", "write_rental_inventory_audit"])
def test_writers_replace_their_output(spark, folder, scratch, name):
    from rentwise.plans import audit, campaign, exploration, feed

    job = next(getattr(m, name) for m in (campaign, feed, exploration, audit) if hasattr(m, name))
    paths = [f"{scratch}/{name}"] + [f"{scratch}/clean"] * (name == "write_quarantine")
    first = rows(job(spark, folder, *paths))
    assert first and rows(job(spark, folder, *paths)) == first
    assert rows(spark.read.parquet(paths[0])) == first


# ---- exploratory profile: every rental counts, without a category too --------

@pytest.fixture(scope="module")
def profile(world) -> dict:
    """The profile's figures for each customer and category."""
    n, latest = Counter(), {}
    for r in world["rental"]:
        film = world["film_of"].get(r["inventory_id"])
        for name in (world["categories"][film] if film in world["title"] else None) or [None]:
            key = r["customer_id"], name
            n[key] += 1
            latest[key] = max(filter(None, (latest.get(key), r["rental_date"])), default=None)
    by_customer, by_name = defaultdict(list), defaultdict(list)
    for (customer, name), count in n.items():
        by_customer[customer].append(count)
        by_name[name].append(count)

    def ahead(count, group):
        return sum(x > count for x in group) / (len(group) - 1) if len(group) > 1 else 0.0

    return {(customer, name): {
        "count": count, "latest": latest[customer, name], "total": sum(by_customer[customer]),
        "average": sum(by_name[name]) / len(by_name[name]), "in_customer": ahead(count, by_customer[customer]),
        "in_category": math.ceil(100 * ahead(count, by_name[name])),
        "share": (200 * count + sum(by_customer[customer])) // (2 * sum(by_customer[customer])),
    } for (customer, name), count in n.items()}


def test_averages_with_unknown_category(spark, folder, profile):
    want = {name: x["average"] for (_, name), x in profile.items()}
    got = {r["category_name"]: r["avg_rental_count"] for r in q.category_average_raw(spark, folder).collect()}
    assert got == pytest.approx(want, rel=1e-12)
    floors = Counter((name, math.floor(x)) for name, x in want.items())
    assert rows(q.category_average_floor_left(spark, folder)) == floors
    assert rows(q.category_average_rewrite(spark, folder)) == floors


def test_standing_within_customer_and_category(spark, folder, profile):
    got = {r[:2]: r for r in map(tuple, q.percent_rank_within_customer(spark, folder).collect())}
    assert got == {k: (*k, x["count"], pytest.approx(x["in_customer"], abs=1e-12)) for k, x in profile.items()}
    assert rows(q.percentile_within_customer(spark, folder)) == Counter(
        (*k, math.ceil(100 * x["in_customer"])) for k, x in profile.items())
    assert rows(q.percentile_within_category(spark, folder)) == Counter((*k, x["in_category"]) for k, x in profile.items())


def test_category_profile(spark, folder, profile):
    named = {k: x | {"floor": math.floor(x["average"])} for k, x in profile.items() if k[1] is not None}
    assert rows(q.category_profile(spark, folder)) == Counter(
        (*k, x["count"], x["total"], x["floor"], x["in_category"]) for k, x in named.items())
    assert rows(q.category_profile_metrics(spark, folder)) == Counter(
        (*k, x["count"], x["latest"], x["total"], x["floor"], x["in_category"], x["count"] - x["floor"], x["share"])
        for k, x in named.items())
    want = Counter()
    for customer in {k[0] for k in named}:
        # A missing date counts as the latest.
        own = sorted((-x["count"], -(x["latest"] or datetime.max).timestamp(), k[1].encode(), k)
                     for k, x in named.items() if k[0] == customer)
        for place, (*_, k) in enumerate(own[:2], 1):
            x = named[k]
            want[(*k, x["count"], x["count"] - x["floor"], x["in_category"], x["share"], place)] += 1
    assert rows(q.top_categories_row_number(spark, folder)) == want


# ---- audits ----------------------------------------------------------------

def test_rental_inventory_joins(spark, folder, world):
    want = Counter((r["customer_id"], r["inventory_id"], world["film_of"].get(r["inventory_id"])) for r in world["rental"])
    assert rows(q.rental_inventory_left(spark, folder)) == want
    assert rows(q.rental_inventory_inner(spark, folder)) == Counter({k: n for k, n in want.items() if k[2] is not None})


def test_fan_out_through_the_cast(spark, folder, world):
    joined, distinct = Counter(), defaultdict(set)
    for r, f in world["rented"]:
        if world["cast"][f]:
            joined[f] += len(world["cast"][f])
            distinct[f].add(r["rental_id"])
    assert rows(q.fanout_inflated_counts(spark, folder)) == Counter(
        {(f, actor, n): 1 for f, n in joined.items() for actor in world["cast"][f]})
    assert rows(q.film_count_inflation(spark, folder)) == Counter(
        (f, n, len(distinct[f]), n / len(distinct[f])) for f, n in joined.items())


def test_exclusions_by_cast_and_by_category(spark, folder, world):
    picks = {(r["customer_id"], r["film_id"]) for r in q.category_recommendations(spark, folder).collect()}
    by_cast = picks | {(r["customer_id"], f) for r, f in world["rented"] if world["cast"][f]}
    by_category = picks | {(r["customer_id"], f) for r, f in world["rented"] if world["categories"][f]}
    assert rows(q.exclusions_from_actor_path(spark, folder)) == Counter(by_cast)
    assert rows(q.actor_exclusions(spark, folder)) == Counter(by_category)
    assert rows(q.actor_exclusion_path_diff(spark, folder)) == Counter(
        [(*x, "category_path_only") for x in by_category - by_cast] + [(*x, "actor_path_only") for x in by_cast - by_category])


def test_unweighted_percentile(spark, folder, world):
    by_name, found = defaultdict(list), counts(world)
    for (_, name), n in found.items():
        by_name[name].append(n)
    want = Counter()
    for r in q.top_categories(spark, folder).where("category_rank = 1").collect():
        group, n = by_name[r["category_name"]], r["rental_count"]
        assert n == found[r["customer_id"], r["category_name"]]
        ahead = sum(x > n for x in group) / (len(group) - 1) if len(group) > 1 else 0.0
        want[r["customer_id"], r["category_name"], n, round(100 * ahead) or 1] += 1
    assert rows(q.category_percentile_unweighted(spark, folder)) == want


def test_category_name_collisions(spark, folder, world):
    groups = defaultdict(list)
    for c in world["category"]:
        groups[c["name"].strip().lower()].append(c)
    assert rows(q.category_name_collisions(spark, folder)) == Counter(
        (name, len({c["category_id"] for c in x}), len({c["name"] for c in x})) for name, x in groups.items() if len(x) > 1)


def test_film_link_coverage(spark, folder, world):
    films = set(world["title"])
    links = defaultdict(set)
    for x in world["film_category"]:
        links[x["film_id"]].add(x["category_id"])
    named = {i["film_id"] for i in world["inventory"]}
    cast = {x["film_id"] for x in world["film_actor"]}
    want = (len(world["film"]), len(films - named), len(films - set(links)), sum(len(links[f]) > 1 for f in films),
            len(films - cast), sum(i["film_id"] not in films for i in world["inventory"]))
    assert rows(q.film_link_coverage(spark, folder)) == Counter([want])


def test_duplicate_report(spark, folder, world):
    versions = defaultdict(set)
    for r in world["rental"]:
        versions[r["rental_id"]].add(tuple(r))
    distinct, total = sum(map(len, versions.values())), len(world["rental"])
    want = total, distinct, len(versions), total - distinct, sum(len(x) > 1 for x in versions.values())
    assert rows(q.rental_duplicate_report(spark, folder)) == Counter([want])
