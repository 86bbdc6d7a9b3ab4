"""Streaming jobs against the batch jobs over the same rentals.

Rentals land as files in two rounds; each round is processed by a restart from
the same checkpoint, so the tests also cover resuming without loss or repeats.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from builders import golden_tables
from pyspark.sql import functions as F

from rentwise.plans.campaign import CAMPAIGN_COLUMNS, CampaignPlan
from rentwise.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _rentals_with_odd_rows(spark, tables):
    # Made-up extra rows: a copy of rental 1 arriving again, a rental of an
    # unknown copy, and a rental with no date.
    extra = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 10, 1, None, 1, dt.datetime(2024, 3, 1)),
         (900, dt.datetime(2024, 1, 5), 999, 2, None, 1, dt.datetime(2024, 3, 1)),
         (901, None, 20, 3, None, 1, dt.datetime(2024, 3, 1))],
        tables.rental.schema)
    return tables.rental.unionByName(extra)


def _land_in_rounds(rentals, landing, rounds=2):
    pieces = [rentals.filter(F.col("rental_id") % rounds == i) for i in range(rounds)]
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{landing}/round-{i}")
        yield i


def _run(spark, tables, scratch, start):
    landing, output, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    rentals = _rentals_with_odd_rows(spark, tables)
    for _ in _land_in_rounds(rentals, landing):
        stream = jobs.rental_stream(spark, landing, max_files_per_trigger=1)
        start(stream, output, checkpoint).awaitTermination()
    return output, dataclasses.replace(tables, rental=rentals)


def test_category_counts_match_batch(spark, scratch):
    tables = golden_tables(spark)
    output, batch_tables = _run(spark, tables, scratch, lambda r, o, c: jobs.start_category_counts(
        spark, r, tables, o, c, available_now=True))
    cols = ["customer_id", "category_name", "rental_count", "latest_rental_date"]
    assert _rows(jobs.read_category_counts(spark, output), cols) == _rows(
        CampaignPlan(batch_tables).category_counts, cols)


def test_distinct_rentals_match_batch(spark, scratch):
    tables = golden_tables(spark)
    output, batch_tables = _run(spark, tables, scratch, lambda r, o, c: jobs.start_film_popularity(
        spark, r, tables, o, c, available_now=True))
    cols = ["film_id", "rental_count"]
    assert _rows(jobs.read_film_popularity(spark, output), cols) == _rows(
        CampaignPlan(batch_tables).film_distinct_rentals, cols)


def test_top_categories_match_batch(spark, scratch):
    tables = golden_tables(spark)
    output, batch_tables = _run(spark, tables, scratch, lambda r, o, c: jobs.start_top_categories(
        spark, r, tables, o, c, available_now=True))
    cols = ["customer_id", "category_name", "rental_count", "category_rank"]
    assert _rows(jobs.read_top_categories(spark, output), cols) == _rows(
        CampaignPlan(batch_tables).top_categories, cols)


def test_campaign_refresh_matches_batch(spark, scratch):
    tables = golden_tables(spark)
    rentals = _rentals_with_odd_rows(spark, tables)
    landing = f"{scratch}/landing"
    refresh = jobs.CampaignRefresh(spark, tables, landing, f"{scratch}/state",
                                   f"{scratch}/campaign", max_files_per_trigger=1)
    for _ in _land_in_rounds(rentals, landing):
        published = refresh.refresh()
    want = CampaignPlan(dataclasses.replace(tables, rental=rentals)).campaign_dataset
    assert published.columns == CAMPAIGN_COLUMNS
    assert _rows(published, CAMPAIGN_COLUMNS) == _rows(want, CAMPAIGN_COLUMNS)


def test_concurrent_merges_keep_every_row(spark, scratch):
    # Two merges at once in one session, as two streaming queries run them.
    import threading

    from rentwise.operators.feed import merge_by_key, read_merged

    errors = []

    def merge_rounds(name):
        try:
            for round_ in range(4):
                rows = spark.range(round_ * 50, (round_ + 1) * 50).select(
                    F.col("id").alias("key"), F.lit(round_).cast("long").alias("v"))
                merge_by_key(spark, rows, f"{scratch}/{name}", ["key"], "v")
        except Exception as exc:  # surfaced below
            errors.append(exc)

    threads = [threading.Thread(target=merge_rounds, args=(n,)) for n in ("a", "b")]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert not errors
    for name in ("a", "b"):
        keys = sorted(r["key"] for r in read_merged(spark, f"{scratch}/{name}", "key long, v long").collect())
        assert keys == list(range(200))


def test_stopped_merge_loses_nothing(spark, scratch):
    import os

    from rentwise.operators.feed import merge_by_key, read_merged

    target = f"{scratch}/table"
    batches = [spark.createDataFrame([(k, v) for k in keys], "key long, v long")
               for v, keys in enumerate([range(0, 10), range(5, 15)])]
    merge_by_key(spark, batches[0], target, ["key"], "v")
    before = {f: os.path.getmtime(f"{target}/{f}") for f in os.listdir(target)}
    # A merge that stops before its end leaves files without the mark of a complete batch.
    half = f"{target}/batch-half"
    batches[1].limit(3).write.parquet(half)
    os.rename(f"{half}/_SUCCESS", f"{scratch}/moved")
    assert {tuple(r) for r in read_merged(spark, target, "key long, v long").collect()} == {(k, 0) for k in range(10)}
    merge_by_key(spark, batches[1], target, ["key"], "v")
    want = {(k, int(k >= 5)) for k in range(15)}
    assert {tuple(r) for r in read_merged(spark, target, "key long, v long").collect()} == want
    assert all(os.path.getmtime(f"{target}/{f}") == t for f, t in before.items())


def test_merged_table_compacts_itself(spark, scratch):
    import os

    from rentwise.operators.feed import LEVEL_FOLDERS, merge_by_key, read_merged

    target, merges = f"{scratch}/table", 3 * LEVEL_FOLDERS + 1
    assert read_merged(spark, target, "key long, v long").collect() == []
    for v in range(merges):
        merge_by_key(spark, spark.createDataFrame([(v % 5, v), (100 + v, v)], "key long, v long"), target, ["key"], "v")
    want = {(k, max(v for v in range(merges) if v % 5 == k)) for k in range(5)} | {(100 + v, v) for v in range(merges)}
    assert {tuple(r) for r in read_merged(spark, target, "key long, v long").collect()} == want
    # The folders of all but the last compaction are gone.
    assert len([x for x in os.listdir(target) if x.startswith("level-0")]) == LEVEL_FOLDERS + 1


def test_stream_leaves_no_stages_behind(spark, scratch):
    import os

    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    tables, before = golden_tables(spark), set(os.listdir(root))
    _run(spark, tables, scratch, lambda r, o, c: jobs.start_top_categories(spark, r, tables, o, c, available_now=True))
    assert set(os.listdir(root)) == before


def test_favourites_need_only_changed_counts(spark, scratch, monkeypatch):
    tables = golden_tables(spark)
    # Reading the merged counts for every batch would cost what all customers hold.
    read = []
    monkeypatch.setattr(jobs, "read_merged", lambda s, target, *_, **__: read.append(target))
    _run(spark, tables, scratch, lambda r, o, c: jobs.start_top_categories(spark, r, tables, o, c, available_now=True))
    assert read == []
