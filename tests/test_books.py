"""Stock, month-end and payment jobs over the sample tables, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from sample_data import data_dir

from rentwise.plans import queries as q


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def tables(spark, folder) -> dict:
    return {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in ("rental", "inventory", "film", "payment")}


def current(rentals, before=datetime.max) -> dict:
    """Each rental's newest row written before a moment."""
    found = {}
    for r in rentals:
        if r["last_update"] < before and (r["rental_id"] not in found or r["last_update"] > found[r["rental_id"]]["last_update"]):
            found[r["rental_id"]] = r
    return found


def test_copies_out_by_day(spark, folder, tables):
    copies = {i["inventory_id"]: (i["film_id"], i["store_id"]) for i in tables["inventory"]}
    by_copy, spans = defaultdict(list), defaultdict(list)
    for r in current(tables["rental"]).values():
        if r["rental_date"] and r["inventory_id"] in copies:
            by_copy[r["inventory_id"]].append(r)
    for copy, rentals in by_copy.items():
        for r in rentals:
            later = [x["rental_date"] for x in rentals if x["rental_date"] > r["rental_date"]]
            spans[copies[copy]].append((copy, r["rental_date"], r["return_date"] or min(later, default=datetime.max)))
    want = Counter()
    for place, own in spans.items():
        moments = sorted({x for _, a, b in own if b > a for x in (a, b)} - {datetime.max})
        levels = [len({c for c, a, b in own if a <= m < b}) for m in moments]
        held, by_day = 0, {}
        for moment, level in zip(moments, levels, strict=True):
            if level != held:
                day = by_day.setdefault(moment.date(), [] if moment == datetime.combine(moment, datetime.min.time()) else [held])
                day.append(level)
            held = level
        size = sum(x == place for x in copies.values())
        want.update((*place, day, size, max(x), x[-1]) for day, x in by_day.items())
    got = Counter(map(tuple, q.film_copies_out_by_day(spark, folder).collect()))
    assert got == want
    assert all(0 <= end <= peak <= size for _, _, _, size, peak, end in got)


def test_month_end_restatement(spark, folder, tables):
    now = current(tables["rental"])
    dates = [r["rental_date"] for r in now.values() if r["rental_date"]]
    month, want = min(dates).date().replace(day=1), []
    while month <= max(dates).date():
        following = (month + timedelta(days=32)).replace(day=1)
        begin, end = (datetime.combine(x, datetime.min.time()) for x in (month, following))
        row = [month]
        for test in (lambda r: begin <= r["rental_date"] < end,
                     lambda r: r["rental_date"] < end and (r["return_date"] is None or r["return_date"] >= end)):
            row += [sum(bool(r["rental_date"]) and test(r) for r in known.values())
                    for known in (current(tables["rental"], end), now)]
        want.append(tuple(row))
        month = following
    assert sorted(map(tuple, q.month_end_restatement(spark, folder).collect())) == want
    assert isinstance(want[0][0], date)


def test_payment_reconciliation(spark, folder, tables):
    price = {f["film_id"]: f["rental_rate"] for f in tables["film"]}
    price = {i["inventory_id"]: price.get(i["film_id"]) for i in tables["inventory"]}
    rentals, paid, want = current(tables["rental"]), defaultdict(list), Counter()
    for p in set(tables["payment"]):
        renter = rentals.get(p["rental_id"])
        if p["rental_id"] is not None:
            paid[p["rental_id"]].append(p["amount"])
            if renter is None or renter["customer_id"] != p["customer_id"]:
                problem = "other_payer" if renter else "unknown_rental"
                want[problem, p["rental_id"], p["payment_id"], p["customer_id"], p["amount"]] += 1
    for number, r in rentals.items():
        due, amounts = price.get(r["inventory_id"]), paid[number]
        if not amounts:
            want["unpaid", number, None, r["customer_id"], due] += 1
        elif due is not None and Decimal(0) not in amounts and sum(amounts) < due:
            want["underpaid", number, None, r["customer_id"], due - sum(amounts)] += 1
    got = Counter(map(tuple, q.payment_reconciliation(spark, folder).collect()))
    assert got == want
    assert {x[0] for x in got} >= {"unpaid", "other_payer"}
