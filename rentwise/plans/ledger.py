"""Checks of the books: figures restated after a month's end, and payments against rentals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.feed import latest_by_key, latest_versions
from rentwise.sources.tables import MONEY, RentalTables, distinct_payments


def _month(moment: str) -> Column:
    """The months from year 0 to that of ``moment``."""
    return F.year(moment) * 12 + F.month(moment) - 1


def _open_months(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Changes that add up to the number of rows with ``first`` <= month <= ``last`` (null: no end)."""
    return rows.where(last.isNull() | (first <= last)).select(F.explode(F.array(
        F.struct(first.alias("month"), F.lit(1).alias("by")),
        F.struct((last + 1).alias("month"), F.lit(-1).alias("by")))).alias("x")).select(
        "x.month", F.lit(name).alias("name"), "x.by").where("month is not null")


def month_end_restatement(t: RentalTables) -> DataFrame:
    """Rental figures as known at each month's end, beside what is known now.

    Late rows and later versions change figures that were once reported.  For
    every calendar ``month`` (first day): rentals that started in it
    (``started_reported``, ``started_now``) and rentals out when it ended
    (``out_reported``, ``out_now``).

    Each version of a rental was the known one from its ``last_update`` to the
    next one's.  A version thus counts for an unbroken run of month ends, and
    adds one where the run begins and takes one where it ends; sums over the
    months then give all figures, without a row for each rental and month.
    """
    rental = t.rental.select("rental_id", "rental_date", "return_date", "last_update")
    versions = latest_by_key(rental, ["rental_id", "last_update"], "rental_date")
    following = F.lead("last_update").over(Window.partitionBy("rental_id").orderBy("last_update"))
    versions = versions.withColumn("following", following).select(
        _month("rental_date").alias("started"), _month("return_date").alias("returned"),
        _month("last_update").alias("known"), _month("following").alias("replaced"),
        F.col("following").isNull().alias("current"))
    dated = versions.where("started is not null")
    now = dated.where("current")

    started, one = F.col("started"), F.lit(1)
    reported = dated.where("known <= started and (replaced is null or started < replaced)")
    in_month = (reported.select(started.alias("month"), F.lit("started_reported").alias("name"), one.alias("by"))
                .unionByName(now.select(started.alias("month"), F.lit("started_now").alias("name"), one.alias("by"))))
    out = (_open_months(dated, F.greatest("started", "known"), F.least("returned", "replaced") - 1, "out_reported")
           .unionByName(_open_months(now, started, F.col("returned") - 1, "out_now")))

    names = ["started_reported", "started_now", "out_reported", "out_now"]
    figures = in_month.unionByName(out).groupBy("month").agg(
        *(F.coalesce(F.sum(F.when(F.col("name") == x, F.col("by"))), F.lit(0)).alias(x) for x in names))
    months = now.agg(F.min("started").alias("low"), F.max("started").alias("high")).where("low is not null")
    every = months.select(F.explode(F.sequence("low", "high")).alias("month"))
    # One row for each month of the calendar, however many rentals there are.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = every.join(figures, "month", "full").select(
        "month", *(F.coalesce(x, F.lit(0)).alias(x) for x in names[:2]),
        *(F.sum(F.coalesce(x, F.lit(0))).over(so_far).alias(x) for x in names[2:]))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return sums.join(every, "month", "left_semi").select(
        first_day.alias("month"), "started_reported", "started_now", "out_reported", "out_now")


def payment_reconciliation(t: RentalTables, payment: DataFrame) -> DataFrame:
    """Rentals and payments that don't match, one row for each problem.

    ``problem`` is unpaid (no payment at all), underpaid (less than the film's
    price, and no voucher), unknown_rental (a payment for a rental that isn't
    there) or other_payer (paid by somebody else).  ``customer_id`` is the
    renter for the first two and the payer for the others; ``amount`` is what is
    missing, or what was paid.  Repeated payment rows count once, and rentals by
    their current version.
    """
    payments = distinct_payments(payment).where("rental_id is not null").drop("payment_date")
    prices = t.inventory.select("inventory_id", "film_id").join(
        t.film.select("film_id", F.col("rental_rate").cast(MONEY).alias("price")), "film_id").drop("film_id")
    rentals = latest_versions(t.rental).select("rental_id", F.col("customer_id").alias("renter"), "inventory_id").join(
        prices, "inventory_id", "left").drop("inventory_id")

    paid = payments.groupBy("rental_id").agg(F.sum("amount").alias("paid"), F.bool_or(F.col("amount") == 0).alias("voucher"))
    missing = F.col("price") - F.coalesce("paid", F.lit(0))
    problem = F.when(F.col("paid").isNull(), "unpaid").when(~F.col("voucher") & (missing > 0), "underpaid")
    owed = rentals.join(paid, "rental_id", "left").select(
        problem.alias("problem"), "rental_id", F.lit(None).cast("long").alias("payment_id"),
        F.col("renter").alias("customer_id"), missing.cast(MONEY).alias("amount"))

    # A rental always has a renter, so a missing one means that there is no such rental.
    stray = F.when(F.col("renter").isNull(), "unknown_rental").when(F.col("renter") != F.col("customer_id"), "other_payer")
    paid_wrong = payments.join(rentals.select("rental_id", "renter"), "rental_id", "left").select(
        stray.alias("problem"), "rental_id", "payment_id", "customer_id", "amount")
    return owed.unionByName(paid_wrong).where("problem is not null")
