"""Steps whose work must grow no faster than their input."""

from __future__ import annotations

from builders import build_tables, golden_tables

from rentwise.operators import recommend
from rentwise.plans.campaign import CampaignPlan
from rentwise.streaming import jobs


def _plan(frame) -> str:
    return frame._jdf.queryExecution().explainString(
        frame.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_cast_lists_are_taken_apart_after_the_last_shuffle(spark):
    """The favourite actor needs no exchange of one row per rental and actor."""
    above, found, _ = _plan(CampaignPlan(golden_tables(spark)).top_actor).partition("Generate explode(actor_ids")
    assert found
    exchanges = [line for line in above.splitlines() if "Exchange hashpartitioning(customer_id" in line]
    assert not exchanges


def test_actors_with_one_id_and_repeated_rows_are_counted_as_joined(spark):
    t = build_tables(
        spark, categories=[(1, "Action")], films=[(1, "A"), (2, "B")], film_categories=[(1, 1)],
        actors=[(1, "ANN", "LEE"), (1, "ANN", "LEE"), (1, "BOB", None), (2, "CY", "RAY")],
        film_actors=[(1, 1), (1, 2), (2, 2), (2, 2)], copies=[(10, 1), (20, 2)],
        rentals=[(1, 7, 10, 1), (2, 7, 20, 2), (3, 7, 20, 3)])
    rows = {(r.actor_id, r.first_name, r.last_name, r.rental_count, r.latest_rental_date.day)
            for r in CampaignPlan(t).actor_counts.collect()}
    assert rows == {(1, "ANN", "LEE", 2, 1), (1, "BOB", None, 1, 1), (2, "CY", "RAY", 5, 3)}


def test_excluded_items_are_counted_without_moving_once_for_each_group(spark):
    """Films have many actors, of whom a customer favours few."""
    keep = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(keep)
    spark.conf.set(keep, "-1")
    try:
        items = spark.createDataFrame(
            [(g, f, f"T{f}", 10 - f) for g in range(5) for f in range(6)],
            "actor_id long, film_id long, title string, rental_count long")
        favourites = spark.createDataFrame([(1, 0), (2, 3)], "customer_id long, actor_id long")
        seen = spark.createDataFrame([(1, 0), (1, 0), (1, 2), (2, 5)], "customer_id long, film_id long")
        picks = recommend.recommend_unseen(favourites, items, seen, "actor_id", ["customer_id"], k=2)
        plan = _plan(picks)
        rows = {(r.customer_id, r.film_id, r.reco_rank) for r in picks.collect()}
    finally:
        spark.conf.set(keep, before)
    assert rows == {(1, 1, 1), (1, 3, 2), (2, 0, 1), (2, 1, 2)}
    above, found, _ = plan.partition("Generate explode(array_intersect(")
    assert found
    assert "[count(distinct film_id" in above.rpartition("Exchange")[2]


def test_rows_are_repeated_in_parts(spark, monkeypatch):
    monkeypatch.setattr(recommend, "REPEATS", 4)
    monkeypatch.setattr(recommend, "REPEATED_ROWS", 5)
    rows = recommend.repeat_rows(spark.createDataFrame([("a", 9), ("b", 4), ("c", 0)], "name string, n long"), "n")
    assert rows.columns == ["name"]
    assert sorted(r.name for r in rows.collect()) == ["a"] * 9 + ["b"] * 4
    assert rows.rdd.getNumPartitions() == 3


def test_streams_never_broadcast_copies(spark):
    """Copies grow with rentals, so sending them whole for every micro-batch does not last."""
    t = golden_tables(spark)
    for updates in (jobs.category_count_updates, jobs.customer_film_updates, jobs.film_distinct_rental_updates):
        assert "SortMergeJoin [inventory_id" in _plan(updates(t.rental, t))


def test_stream_state_settings_end_with_the_start(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    with jobs._state_settings(spark):
        assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(key) == before
