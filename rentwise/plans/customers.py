"""Groups of customers: by starting month, by value to the business and by taste."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.feed import latest_versions
from rentwise.plans.campaign import CATEGORY_STAGES, CampaignPlan
from rentwise.sources.tables import MONEY, RentalTables, distinct_payments
from rentwise.workspace import save_table

#: Scores run from 1 to this.
BEST_SCORE = 5
#: Starting points tried for the segments; the tightest division is kept.
SEGMENT_STARTS = 6


def _month(moment: str) -> Column:
    return F.trunc(F.col(moment).cast("date"), "month").alias("month")


def cohort_retention(t: RentalTables, payment: DataFrame) -> DataFrame:
    """How many customers of each starting month still rent, and what they pay, month by month.

    A customer's ``cohort`` is the month of their first rental.  There is one row
    for each cohort and ``month`` up to the newest rental, with ``customers``
    (size of the cohort), ``active_customers`` (those who rented in the month)
    and ``revenue`` (all that they paid in it).  Rentals count by their current
    version and repeated payment rows once.
    """
    dated = latest_versions(t.rental.select("rental_id", "last_update", "customer_id", "rental_date")).where(
        "rental_date is not null")
    # A customer has at most one row per month of the calendar from here on.
    by_customer = Window.partitionBy("customer_id")
    active = save_table(
        dated.select("customer_id", _month("rental_date")).distinct()
        .withColumn("cohort", F.min("month").over(by_customer)), "active-months")
    renting = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    paid = (distinct_payments(payment).groupBy("customer_id", _month("payment_date")).agg(F.sum("amount").alias("amount"))
            .join(active.where("month = cohort").select("customer_id", "cohort"), "customer_id")
            .groupBy("cohort", "month").agg(F.sum("amount").alias("revenue")))
    # As many rows as the calendar has months.
    cohorts = renting.groupBy("cohort").agg(
        F.max("month").alias("newest"), F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_customers"))).alias("customers"))
    newest = F.max("newest").over(Window.partitionBy())
    every = cohorts.select("cohort", "customers", newest.alias("newest")).select(
        "cohort", F.explode(F.sequence("cohort", "newest", F.expr("interval 1 month"))).alias("month"), "customers")
    return every.join(renting, ["cohort", "month"], "left").join(paid, ["cohort", "month"], "left").select(
        "cohort", "month", "customers", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def _score(customers: DataFrame, value: Column) -> Column:
    """Score of ``value`` among all customers, from 1 to 5 for the greatest fifth.

    A score depends on the share of customers with a greater value, so equal
    values score equally.  The window runs over distinct values (days, counts or
    cents), not over customers, and leaves the least value of each score.
    """
    sizes = customers.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ahead = F.sum("n").over(so_far) - F.col("n")
    everyone = F.sum("n").over(Window.partitionBy())
    scored = sizes.select("value", (BEST_SCORE - F.floor(BEST_SCORE * ahead / everyone)).alias("score"))
    least = scored.agg(F.array(*(F.min(F.when(F.col("score") >= s, F.col("value")))
                                 for s in range(2, BEST_SCORE + 1))).alias("least")).scalar()
    return reduce(add, [(value >= F.get(least, F.lit(i))).cast("long") for i in range(BEST_SCORE - 1)], F.lit(1).cast("long"))


def customer_rfm_scores(t: RentalTables, payment: DataFrame) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they rent.

    Columns: ``customer_id, recency_days`` (whole days from their newest rental
    to the newest of all; null without a date, which scores worst), ``rentals,
    spend`` (all that they paid), ``recency_score, frequency_score, spend_score``.
    """
    rentals = latest_versions(t.rental.select("rental_id", "last_update", "customer_id", "rental_date")).groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("latest"))
    spend = distinct_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("spend"))
    known = save_table(rentals.join(spend, "customer_id", "left").withColumn(
        "spend", F.coalesce("spend", F.lit(0)).cast(MONEY)), "customer-values")
    newest = known.agg(F.max("latest")).scalar()
    customers = known.withColumn("recency_days", F.extract(F.lit("DAY"), newest - F.col("latest")).cast("long"))
    recent = F.coalesce(-F.col("recency_days"), F.lit(-2**62))
    return customers.select(
        "customer_id", "recency_days", "rentals", "spend", _score(customers, recent).alias("recency_score"),
        _score(customers, F.col("rentals")).alias("frequency_score"),
        _score(customers, F.col("spend")).alias("spend_score"))


# ---- taste -------------------------------------------------------------------

def _distance(taste: str, centre: list[float]) -> Column:
    """Squared distance of an array column from a point."""
    return reduce(add, [(F.get(taste, F.lit(i)) - F.lit(x)) * (F.get(taste, F.lit(i)) - F.lit(x))
                        for i, x in enumerate(centre)])


def _nearest(taste: str, centres: list[list[float]]) -> Column:
    """``distance`` to the nearest centre and its ``segment`` number, from 1; ties go to the lower one."""
    return F.array_min(F.array(*(F.struct(_distance(taste, x).alias("distance"), F.lit(i).cast("long").alias("segment"))
                                 for i, x in enumerate(centres, 1))))


def _centres(tastes: DataFrame, segments: int) -> list[list[float]]:
    """Centres of a tight division of the distinct ``taste`` rows, weighted by ``customers``."""
    few = tastes.select("taste").limit(segments + 1).collect()
    if len(few) <= segments:
        return sorted(x["taste"] for x in few)
    points = tastes.select(array_to_vector("taste").alias("features"), F.col("customers").cast("double").alias("customers"))
    models = [KMeans(k=segments, seed=seed, maxIter=100, tol=1e-6, weightCol="customers").fit(points)
              for seed in range(SEGMENT_STARTS)]
    best = min(models, key=lambda x: x.summary.trainingCost)
    centres = [x.tolist() for x in best.clusterCenters()]
    while True:
        placed = tastes.select("taste", _nearest("taste", centres).alias("x"))
        used = [x["segment"] for x in placed.select("x.segment").distinct().collect()]
        if len(used) == segments:
            return centres
        # A centre without customers moves to the taste that is worst served.  That
        # always tightens the division, so it comes to an end.
        far = placed.orderBy(F.desc("x.distance"), "taste").limit(segments - len(used)).collect()
        centres = [centres[i - 1] for i in sorted(used)] + [x["taste"] for x in far]


def taste_segments(t: RentalTables, segments: int = 8) -> DataFrame:
    """Customers divided into groups of similar taste: ``customer_id, segment`` (from 1).

    A taste is the share of each category in a customer's rentals.  Customers of
    equal taste share a segment; with fewer tastes than ``segments``, each
    taste is a segment of its own.
    """
    names = [x["name"] for x in t.category.select("name").distinct().orderBy("name").collect()]
    counts = CampaignPlan(t).with_saved_reductions(CATEGORY_STAGES).category_counts
    wide = counts.groupBy("customer_id").pivot("category_name", names).agg(F.sum("rental_count"))
    share = [F.coalesce(F.col(f"`{x}`"), F.lit(0)) for x in names]
    taste = F.array(*(x / reduce(add, share) for x in share)) if names else F.array().cast("array<double>")
    customers = save_table(wide.select("customer_id", taste.alias("taste")), "tastes")
    tastes = save_table(customers.groupBy("taste").agg(F.count(F.lit(1)).alias("customers")), "distinct-tastes")
    centres = _centres(tastes, segments)
    segment = _nearest("taste", centres)["segment"] if centres else F.lit(1).cast("long")
    return customers.select("customer_id", segment.alias("segment"))
