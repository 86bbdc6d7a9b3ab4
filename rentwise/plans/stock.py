"""How many copies of each film are out and will be wanted, from the current version of every rental."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.feed import latest_versions
from rentwise.operators.metrics import deal
from rentwise.sources.tables import RentalTables
from rentwise.workspace import save_table

#: Days of one forecast, and the weight of the newest such period against all earlier ones.
FORECAST_DAYS = 30
NEWEST_WEIGHT = 0.15


def _times_out(t: RentalTables, rows: int) -> DataFrame:
    """When each copy was out, without overlaps: ``inventory_id, start, end`` (null: still out).

    A rental without a return date lasts until the copy is rented again.  ``rows``
    is the size of the rental table.
    """
    rentals = latest_versions(t.rental.select("rental_id", "last_update", "inventory_id", "rental_date", "return_date"))
    # All that follows is done copy by copy, so the rentals move once.
    rentals = deal(rentals.where("inventory_id is not null and rental_date is not null"), rows, "inventory_id")
    returned = F.when(F.col("return_date") > F.col("rental_date"), F.col("return_date"))
    starts = rentals.groupBy("inventory_id", F.col("rental_date").alias("start")).agg(
        F.max(returned).alias("returned"), F.bool_or(F.col("return_date").isNull()).alias("open"))
    by_copy = Window.partitionBy("inventory_id").orderBy("start")
    again = F.lead("start").over(by_copy)
    spans = starts.select("inventory_id", "start", "returned", "open", again.alias("again"),
                          (F.col("open") & again.isNull()).alias("endless"))
    spans = spans.withColumn("end", F.greatest("returned", F.when(F.col("open"), F.col("again"))))
    # Of a span that overlaps earlier ones only the rest counts.
    earlier = by_copy.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.greatest("start", F.max("end").over(earlier))
    return (spans.withColumn("start", rest).where(F.col("endless") | (F.col("end") > F.col("start")))
            .select("inventory_id", "start", F.when(~F.col("endless"), F.col("end")).alias("end")))


def film_copies_out_by_day(t: RentalTables) -> DataFrame:
    """Copies of each film that were out at once, per store and day.

    One row for each ``film_id, store_id`` and ``day`` on which the number of
    copies out changes, with ``copies`` (all that the store has), ``peak_out``
    (most copies out at any moment of the day) and ``out_at_end`` (copies out
    when the day ends, and until the next row).

    The numbers are sums over all changes so far.  They are summed within each
    day first and then over the days, so no task holds all rentals of a
    popular film.
    """
    place = ["film_id", "store_id"]
    rows = t.rental.count()
    change = F.explode(F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("by")),
                               F.struct(F.col("end").alias("moment"), F.lit(-1).alias("by"))))
    changes = (_times_out(t, rows).select("inventory_id", change.alias("change"))
               .join(t.inventory.select("inventory_id", *place), "inventory_id")
               .where("change.moment is not null")
               .select(*place, F.to_date("change.moment").alias("day"), "change.moment", "change.by"))
    changes = (deal(changes, rows, *place, "day").groupBy(*place, "day", "moment")
               .agg(F.sum("by").alias("by")).where("by <> 0"))
    so_far = F.sum("by").over(Window.partitionBy(*place, "day").orderBy("moment"))
    days = (changes.withColumn("so_far", so_far).groupBy(*place, "day").agg(
        F.sum("by").alias("by"), F.max("so_far").alias("most"), F.min("moment").alias("first")))
    # What was out before counts for the day, unless that changed at midnight.
    most = F.when(F.col("first") > F.col("day").cast("timestamp_ntz"), F.greatest("most", F.lit(0))).otherwise(F.col("most"))
    before = F.coalesce(F.sum("by").over(
        Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    copies = t.inventory.groupBy(*place).agg(F.count(F.lit(1)).alias("copies"))
    return (days.select(*place, "day", "by", most.alias("most"), before.alias("before")).join(copies, place)
            .select(*place, "day", "copies", (F.col("before") + F.col("most")).alias("peak_out"),
                    (F.col("before") + F.col("by")).alias("out_at_end")))


def film_demand_forecast(t: RentalTables, days: int = FORECAST_DAYS, newest_weight: float = NEWEST_WEIGHT) -> DataFrame:
    """Each film's expected rentals in the ``days`` after the newest rental.

    Columns: ``film_id, expected_rentals, backtest_rentals`` (what the same
    method would have forecast for the last period, from rentals before it) and
    ``actual_rentals`` (those of the last period).

    The forecast is an exponentially smoothed mean of the film's rentals per
    period, where each older period counts ``1 - newest_weight`` times as much as
    the next.  It is a weighted sum over the rentals, so one aggregation
    gives both forecasts, and Spark sums popular films within each task first.
    """
    rentals = latest_versions(t.rental.select("rental_id", "last_update", "inventory_id", "rental_date")).where(
        "rental_date is not null")
    rented = save_table(rentals.join(t.inventory.select("inventory_id", "film_id"), "inventory_id").select(
        "film_id", "rental_date"), "film-rentals")
    newest, oldest = (rented.agg(x("rental_date")).scalar() for x in (F.max, F.min))

    def age(moment: Column) -> Column:
        """Whole periods from ``moment`` to the newest rental."""
        return F.floor(F.extract(F.lit("DAY"), newest - moment) / days)

    kept = 1 - newest_weight
    periods = rented.groupBy("film_id", age(F.col("rental_date")).alias("age")).agg(F.count(F.lit(1)).alias("rentals"))
    before = F.col("age") > 0

    def mean(weighted: Column, length: Column) -> Column:
        """``weighted`` over the sum of the weights of ``length`` periods."""
        return F.coalesce(F.sum(weighted) * newest_weight / F.nullif(1 - F.pow(F.lit(kept), length), F.lit(0.0)), F.lit(0.0))

    weight = F.pow(F.lit(kept), F.col("age"))
    return periods.groupBy("film_id").agg(
        mean(F.col("rentals") * weight, age(oldest) + 1).alias("expected_rentals"),
        mean(F.when(before, F.col("rentals") * weight / kept), age(oldest)).alias("backtest_rentals"),
        F.coalesce(F.sum(F.when(~before, F.col("rentals"))), F.lit(0)).alias("actual_rentals"))
