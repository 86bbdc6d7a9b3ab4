"""Approximate counting jobs against the exact jobs, and the sketches against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sample_data import data_dir

from rentwise.operators.sketches import distinct_estimate, heavy_hitters, standing_from_quantiles
from rentwise.plans import approximate, queries


def _folders():
    return [data_dir("sf0.01"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")]


FOLDERS = pytest.mark.parametrize("folder", _folders(), ids=["sf0.01", "odd"])


def _close(estimate: int, exact: int) -> bool:
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.15 * exact


@FOLDERS
def test_renters_per_category(spark, folder):
    exact = Counter(r["category_name"] for r in
                    queries.category_counts(spark, folder).select("category_name").collect())
    got = {r["category_name"]: r["renters"] for r in
           approximate.approx_renters_per_category(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact), (got, exact)


@FOLDERS
def test_film_distinct_rentals(spark, folder):
    exact = {r["film_id"]: r["rental_count"] for r in
             queries.film_distinct_rentals(spark, folder).collect()}
    got = {r["film_id"]: r["rental_count"] for r in
           approximate.approx_film_distinct_rentals(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


@FOLDERS
def test_top_category_percentile(spark, folder):
    exact = {r["customer_id"]: r for r in queries.top_category_percentile(spark, folder).collect()}
    got = {r["customer_id"]: r for r in
           approximate.approx_top_category_percentile(spark, folder).collect()}
    assert set(got) == set(exact)
    by_category = {}
    for key, row in got.items():
        want = exact[key]
        assert (row["category_name"], row["rental_count"], row["category_rank"]) == (
            want["category_name"], want["rental_count"], want["category_rank"])
        assert 1 <= row["percentile"] <= 100
        assert abs(row["percentile"] - want["percentile"]) <= 2
        by_category.setdefault(row["category_name"], []).append(
            (row["rental_count"], row["percentile"]))
    # More rentals never put a customer further from the top.
    for pairs in by_category.values():
        pairs.sort()
        assert all(a[1] >= b[1] for a, b in zip(pairs, pairs[1:]))


@FOLDERS
def test_top_films(spark, folder):
    popularity = queries.film_popularity(spark, folder).select("film_id", "rental_count") \
        .dropDuplicates(["film_id"]).collect()
    c = {r["film_id"]: r["rental_count"] for r in popularity}
    n_rows = queries.rentals_enriched(spark, folder).count()
    e = n_rows / 1000
    fifteenth = sorted(c.values(), reverse=True)[14]
    got = {r["film_id"]: r["estimated_count"] for r in
           approximate.approx_top_films(spark, folder).collect()}
    assert len(got) <= 15
    assert {f for f, v in c.items() if v > fifteenth + e} <= set(got)
    for film, estimate in got.items():
        assert c[film] >= fifteenth - e
        assert c[film] <= estimate <= c[film] + e


def test_heavy_hitters_against_brute_force(spark):
    # A third of the weight on one item, a long tail, and a few null items.
    rng = random.Random(7)
    rows = [(1, 1)] * 3000 + [(rng.randint(2, 5000), rng.randint(1, 3)) for _ in range(6000)]
    rows += [(None, 2)] * 5
    df = spark.createDataFrame(rows, "item long, weight long").repartition(6)
    counters = 50
    truth = Counter()
    for item, weight in rows:
        if item is not None:
            truth[item] += weight
    total = sum(w for _, w in rows)
    got = {r["item"]: r["estimate"] for r in heavy_hitters(df, "item", "weight", counters).collect()}
    bound = total / (counters + 1)
    assert 1 in got
    for item, estimate in got.items():
        assert truth[item] <= estimate <= truth[item] + bound
    assert {i for i, c in truth.items() if c > bound} <= set(got)


def test_distinct_estimate_exact_for_small_groups(spark):
    rows = [("big", i) for i in range(5000)] + [("small", i % 7) for i in range(300)]
    rows += [("small", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r["n"] for r in distinct_estimate(df, "g", "v", "n").collect()}
    assert got["small"] == 7
    assert got["none"] == 0
    assert abs(got["big"] - 5000) <= 0.1 * 5000


def test_standing_from_quantiles_against_brute_force(spark):
    rng = random.Random(3)
    members = [("a", rng.randint(1, 40), rng.randint(1, 2)) for _ in range(3000)]
    members += [("b", 5, 1), ("b", 9, 1)]
    mdf = spark.createDataFrame(members, "g string, v long, w long")
    targets = spark.createDataFrame([("a", v) for v in range(0, 42)] + [("b", 5), ("b", 9)],
                                    "g string, v long")
    got = standing_from_quantiles(mdf, targets, "g", "v", "w", "f").collect()
    expanded = {}
    for g, v, w in members:
        expanded.setdefault(g, []).extend([v] * w)
    for row in got:
        values = expanded[row["g"]]
        exact = sum(1 for x in values if x > row["v"]) / (len(values) - 1)
        assert abs(row["f"] - exact) <= 0.01
