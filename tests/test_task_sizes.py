"""Steps whose rows grow several times must get more tasks when there are more rentals."""

from __future__ import annotations

import pytest
from builders import golden_tables

from rentwise.operators import metrics
from rentwise.plans import stock
from rentwise.plans.campaign import CampaignPlan


def test_more_rentals_get_more_tasks(spark, monkeypatch):
    tables = golden_tables(spark)
    monkeypatch.setattr(metrics, "RENTALS_A_TASK", 1)
    rentals = tables.rental.count()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        assert CampaignPlan(tables).actor_counts.rdd.getNumPartitions() == rentals > 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture()
def small_tasks(spark, monkeypatch):
    """One rental a task, where the session asks for two tasks."""
    monkeypatch.setattr(metrics, "RENTALS_A_TASK", 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_picks_get_more_tasks_with_more_films_seen(spark, small_tasks):
    plan = CampaignPlan(golden_tables(spark))
    assert plan.category_recommendations.rdd.getNumPartitions() == plan.seen_films.count() > 2


def test_times_out_get_more_tasks_with_more_rentals(spark, small_tasks):
    tables = golden_tables(spark)
    rentals = tables.rental.count()
    assert stock._times_out(tables, rentals).rdd.getNumPartitions() == rentals > 2
