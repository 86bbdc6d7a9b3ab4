"""Audit jobs: key coverage, join losses, fan-out and catalogue coverage.

These jobs check the assumptions the campaign job relies on: that rentals
find their copies, that copies find their films, that the film-actor link is
many-to-many (so counting joined rows inflates popularity), and that category
names identify categories.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators import audit, enrich
from rentwise.plans.campaign import CampaignPlan
from rentwise.sources.tables import RentalTables, read_table


def _rented_copies(t: RentalTables) -> DataFrame:
    """Distinct non-NULL copy keys of the rentals, so that few rows meet the inventory."""
    return t.rental.select("inventory_id").where("inventory_id is not null").distinct()


def orphan_key_count(t: RentalTables) -> DataFrame:
    """Distinct non-NULL rental copy keys that match no inventory row."""
    orphans = audit.orphan_keys(_rented_copies(t), "inventory_id", t.inventory, "inventory_id")
    return audit.count_distinct_keys(orphans, "inventory_id")


def unreferenced_rows(t: RentalTables) -> DataFrame:
    """Inventory rows that no rental names (NULL rental keys match nothing)."""
    rented = _rented_copies(t).select(F.col("inventory_id").alias("_rented"))
    return t.inventory.join(rented, t.inventory.inventory_id == rented._rented, "left_anti")


def unreferenced_key_count(t: RentalTables) -> DataFrame:
    """Distinct inventory copies never rented."""
    return audit.count_distinct_keys(unreferenced_rows(t), "inventory_id")


def rental_inventory_left(t: RentalTables) -> DataFrame:
    return enrich.rental_inventory(t, "left")


def rental_inventory_inner(t: RentalTables) -> DataFrame:
    return enrich.rental_inventory(t, "inner")


def join_type_comparison(t: RentalTables) -> DataFrame:
    """Rows and distinct keys of the left and inner rental-inventory joins."""
    return audit.compare_joins(t.rental, "inventory_id", t.inventory, "inventory_id")


def films_per_actor_histogram(t: RentalTables) -> DataFrame:
    return audit.degree_histogram(t.film_actor, "actor_id", "film_id", "film_count", "total_actors")


def actors_per_film_histogram(t: RentalTables) -> DataFrame:
    return audit.degree_histogram(t.film_actor, "film_id", "actor_id", "actor_count", "total_films")


def fanout_inflated_counts(plan: CampaignPlan) -> DataFrame:
    """Per rented film and actor, the film's row count after the cast join (all actors)."""
    per_film = F.sum("joined_rows").over(Window.partitionBy("film_id")).cast("long")
    return plan.actor_film_links.select("film_id", "actor_id", per_film.alias("rental_count"))


def film_count_inflation(plan: CampaignPlan) -> DataFrame:
    """Per film: joined rental-cast rows, distinct rentals and their ratio."""
    per_film = plan.actor_film_links.groupBy("film_id").agg(
        F.sum("joined_rows").cast("long").alias("joined_rows"),
        F.max("rental_count").cast("long").alias("distinct_rentals"))
    return per_film.withColumn(
        "inflation", F.col("joined_rows").cast("double") / F.col("distinct_rentals").cast("double"))


def actor_exclusion_path_diff(plan: CampaignPlan) -> DataFrame:
    """Exclusion pairs found by only one of the two ways of building them."""
    category_path = plan.actor_exclusions.withColumn("_c", F.lit(True))
    actor_path = plan.exclusions_from_actor_path.withColumn("_a", F.lit(True))
    both = category_path.join(actor_path, ["customer_id", "film_id"], "full_outer")
    return (
        both.filter(F.col("_c").isNull() | F.col("_a").isNull())
        .select("customer_id", "film_id",
                F.when(F.col("_a").isNull(), F.lit("category_path_only"))
                .otherwise(F.lit("actor_path_only")).alias("side"))
    )


def category_name_collisions(t: RentalTables) -> DataFrame:
    """Category names that merge after trimming white space and lower-casing."""
    norm = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    normed = t.category.select("category_id", "name", norm.alias("normalized_name"))
    grouped = normed.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("category_id").cast("long").alias("id_count"),
        F.count_distinct("name").cast("long").alias("spelling_count"))
    return grouped.filter(F.col("_rows") >= 2).drop("_rows")


def film_link_coverage(t: RentalTables) -> DataFrame:
    """One row of catalogue coverage counts.

    The four sources are tagged and unioned, reduced to one row per film id and
    then totalled, so the report is two aggregations and no join of large sides.
    """
    zero, one = F.lit(0), F.lit(1)
    none = F.lit(None).cast("long")
    film = t.film.select("film_id", one.alias("is_film"), zero.alias("copies"),
                         none.alias("category_id"), zero.alias("cast_links"))
    copies = t.inventory.select("film_id", zero.alias("is_film"), one.alias("copies"),
                                none.alias("category_id"), zero.alias("cast_links"))
    links = t.film_category.select("film_id", "category_id").distinct().select(
        "film_id", zero.alias("is_film"), zero.alias("copies"), "category_id",
        zero.alias("cast_links"))
    cast = t.film_actor.select("film_id", zero.alias("is_film"), zero.alias("copies"),
                               none.alias("category_id"), one.alias("cast_links"))
    tagged = film.unionByName(copies).unionByName(links).unionByName(cast)
    per_film = tagged.groupBy("film_id").agg(
        F.max("is_film").alias("is_film"), F.sum("copies").alias("copies"),
        F.count("category_id").alias("categories"), F.sum("cast_links").alias("cast_links"))
    is_film = F.col("is_film") == 1

    def count_if(cond):
        return F.count(F.when(cond, 1)).cast("long")

    return per_film.agg(
        count_if(is_film).alias("films"),
        count_if(is_film & (F.col("copies") == 0)).alias("films_without_copy"),
        count_if(is_film & (F.col("categories") == 0)).alias("films_without_category"),
        count_if(is_film & (F.col("categories") >= 2)).alias("films_with_several_categories"),
        count_if(is_film & (F.col("cast_links") == 0)).alias("films_without_cast"),
        F.coalesce(F.sum(F.when(~is_film, F.col("copies"))), F.lit(0)).cast("long")
        .alias("copies_with_missing_film"),
    )


def rental_key_coverage(t: RentalTables) -> DataFrame:
    """Per copy key, rental rows and inventory rows: ``rental_key, rentals, copy_key, copies``.

    Both tables are reduced to one row per key before they meet, so the rental
    side crosses the network as at most one row per copy key and task.  The
    full outer join keeps keys found on one side only; NULL keys never match,
    so a NULL rental key is a row of its own with ``copies`` NULL.
    """
    rentals = t.rental.groupBy(F.col("inventory_id").alias("rental_key")).agg(
        F.count(F.lit(1)).alias("rentals"))
    copies = t.inventory.groupBy(F.col("inventory_id").alias("copy_key")).agg(
        F.count(F.lit(1)).alias("copies"))
    return rentals.join(copies, F.col("rental_key") == F.col("copy_key"), "full_outer")


def rental_inventory_audit(t: RentalTables) -> DataFrame:
    """Nine named checks of key coverage and join losses, one ``(check, value)`` row each.

    The seven rental checks are totals over :func:`rental_key_coverage`, so the
    rental table is read once; a rental key matching ``m`` copies gives ``m``
    inner-join rows per rental and at least one left-join row.
    """
    rented = F.col("rentals").isNotNull()
    known = F.col("copies").isNotNull()
    key = F.col("rental_key").isNotNull()
    copies = F.coalesce(F.col("copies"), F.lit(0))
    zero = F.lit(0).cast("long")

    def total(value):
        return F.coalesce(F.sum(value), zero).cast("long")

    def count_if(cond):
        return F.count(F.when(cond, 1)).cast("long")

    checks = rental_key_coverage(t).agg(
        count_if(key & ~known).alias("orphan_keys"),
        count_if(F.col("copy_key").isNotNull() & ~rented).alias("unreferenced_keys"),
        total(F.when(rented & ~key, F.col("rentals"))).alias("null_key_rows"),
        total(F.when(rented, F.col("rentals") * F.greatest(copies, F.lit(1)))).alias(
            "left_join_rows"),
        count_if(key).alias("left_join_keys"),
        total(F.when(rented, F.col("rentals") * copies)).alias("inner_join_rows"),
        count_if(key & known).alias("inner_join_keys"),
    )
    names = ["orphan_keys", "unreferenced_keys", "null_key_rows", "left_join_rows",
             "left_join_keys", "inner_join_rows", "inner_join_keys"]
    rental_checks = checks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).alias("value")) for n in names])).alias("r")
    ).select("r.*")

    def named(df: DataFrame, column: str, check: str) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col(column).cast("long").alias("value"))

    parts = [
        rental_checks,
        named(audit.nodes_with_degree_at_least(t.film_actor, "actor_id", "film_id", 2), "n",
              "actors_in_several_films"),
        named(audit.nodes_with_degree_at_least(t.film_actor, "film_id", "actor_id", 2), "n",
              "films_with_several_actors"),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_rental_inventory_audit(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Read rental, inventory and film_actor with their declared schemas and write the audit report."""
    t = RentalTables(
        rental=read_table(spark, input_root, "rental"),
        inventory=read_table(spark, input_root, "inventory"),
        film=None, film_category=None, category=None,
        film_actor=read_table(spark, input_root, "film_actor"),
        actor=None,
    )
    report = rental_inventory_audit(t)
    report.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
