"""Named queries: each takes a Spark session and the folder holding the seven tables.

These are the entry points a scheduler or a notebook calls.  Each one loads the
tables it reads with their declared schemas and returns a DataFrame; the caller
decides whether to collect, show or write it.  A query whose branches share a
stage computes and saves that stage when it is called.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.plans import audit, customers, feed, ledger, mailing, spend, stock, trends
from rentwise.plans.campaign import ACTOR_PICK_STAGES, CAST_STAGES, CATEGORY_STAGES, SHARED_STAGES, CampaignPlan
from rentwise.plans.exploration import ExplorationPlan
from rentwise.sources.tables import load_tables, read_payments


def _campaign(spark: SparkSession, root: str) -> CampaignPlan:
    return CampaignPlan(load_tables(spark, root))


def _shared_campaign(spark: SparkSession, root: str,
                     stages: Sequence[str] = SHARED_STAGES) -> CampaignPlan:
    """A campaign plan whose shared stages are computed once, for queries whose
    branches would otherwise each scan the rental table."""
    return _campaign(spark, root).with_saved_reductions(stages)


def _category_picks(spark: SparkSession, root: str) -> CampaignPlan:
    """A campaign plan whose category picks are computed once, for queries without favourite actors."""
    return _shared_campaign(spark, root, CATEGORY_STAGES).with_saved_reductions(["category_recommendations"])


def _exploration(spark: SparkSession, root: str) -> ExplorationPlan:
    return ExplorationPlan(load_tables(spark, root))


def _shared_exploration(spark: SparkSession, root: str) -> ExplorationPlan:
    """A profile plan whose per-customer-and-category counts are computed once."""
    return _exploration(spark, root).with_saved_counts()


# ---- campaign: category path -----------------------------------------------

def rentals_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Rentals with film and category; rentals that cannot be fully joined drop."""
    return _campaign(spark, root).rentals_enriched


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and latest rental date per customer and category name."""
    return _campaign(spark, root).category_counts


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Joined rental rows per customer over all categories."""
    return _campaign(spark, root).customer_totals


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's two favourite categories by count, recency, then name."""
    return _campaign(spark, root).top_categories


def category_average_floor(spark: SparkSession, root: str) -> DataFrame:
    """Floored mean rental count per category among its renters."""
    return _campaign(spark, root).category_average


def top_category_percentile(spark: SparkSession, root: str) -> DataFrame:
    """The "top N%" standing of each customer in their first category."""
    return _shared_campaign(spark, root, CATEGORY_STAGES).top_category_percentile


def category_percentile_unweighted(spark: SparkSession, root: str) -> DataFrame:
    """First-category standing with every renter counted once."""
    return _shared_campaign(spark, root, CATEGORY_STAGES).category_percentile_unweighted


def first_category_insights(spark: SparkSession, root: str) -> DataFrame:
    """First-category count, gap to the category average and percentile."""
    return _shared_campaign(spark, root, CATEGORY_STAGES).first_category_insights


def second_category_insights(spark: SparkSession, root: str) -> DataFrame:
    """Second category's share of the customer's history, in whole percent."""
    return _shared_campaign(spark, root, CATEGORY_STAGES).second_category_insights


def film_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Joined rental rows per film, once per category of the film."""
    return _campaign(spark, root).film_popularity


def seen_films(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films each customer rented, through the category join."""
    return _campaign(spark, root).seen_films


def category_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to three most popular unseen films in each favourite category."""
    return _shared_campaign(spark, root, CATEGORY_STAGES).category_recommendations


def top_films_overall(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The ``n`` most popular films by joined rental rows, ties by title then id."""
    films = _campaign(spark, root).film_popularity.select("film_id", "title", "rental_count") \
        .dropDuplicates(["film_id"])
    top = films.orderBy(F.col("rental_count").desc(), F.col("title").asc_nulls_last(),
                        F.col("film_id").asc()).limit(n)
    position = F.row_number().over(Window.orderBy(
        F.col("rental_count").desc(), F.col("title").asc_nulls_last(), F.col("film_id").asc()))
    return top.select(position.cast("long").alias("position"), "film_id", "title", "rental_count")


# ---- campaign: actor path --------------------------------------------------

def rentals_with_actors(spark: SparkSession, root: str) -> DataFrame:
    """Rentals with every cast link of their film."""
    return _campaign(spark, root).rentals_with_actors


def actor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and latest date per customer and actor."""
    return _campaign(spark, root).actor_counts


def top_actor(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's favourite actor; full ties kept."""
    return _campaign(spark, root).top_actor


def film_distinct_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rentals per film with a cast."""
    return _campaign(spark, root).film_distinct_rentals


def actor_film_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Film popularity on every rental-cast row."""
    return _campaign(spark, root).actor_film_popularity


def actor_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Films an actor pick must skip: seen, or already picked by category."""
    return _category_picks(spark, root).actor_exclusions


def exclusions_from_actor_path(spark: SparkSession, root: str) -> DataFrame:
    """The same exclusions with "seen" taken from the cast join."""
    return _category_picks(spark, root).exclusions_from_actor_path


def actor_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to three most popular remaining films of the favourite actor, repeats kept."""
    return _campaign(spark, root).with_saved_picks().actor_recommendations


# ---- campaign: presentation ------------------------------------------------

def first_category_message(spark: SparkSession, root: str) -> DataFrame:
    return _shared_campaign(spark, root, CATEGORY_STAGES).first_category_message


def second_category_message(spark: SparkSession, root: str) -> DataFrame:
    return _shared_campaign(spark, root, CATEGORY_STAGES).second_category_message


def actor_message(spark: SparkSession, root: str) -> DataFrame:
    return _campaign(spark, root).actor_message


def category_recommendations_wide(spark: SparkSession, root: str) -> DataFrame:
    return _shared_campaign(spark, root, CATEGORY_STAGES).category_recommendations_wide


def actor_recommendations_wide(spark: SparkSession, root: str) -> DataFrame:
    return _campaign(spark, root).with_saved_picks(ACTOR_PICK_STAGES).actor_recommendations_wide


def campaign_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The campaign table: one wide row per customer (and tied top actor)."""
    return _campaign(spark, root).with_saved_picks().campaign_dataset


def campaign_dropped_customers(spark: SparkSession, root: str) -> DataFrame:
    """Renters missing from the campaign table, with the missing pieces flagged."""
    return _campaign(spark, root).with_saved_picks().with_saved_reductions(
        ["actor_recommendations_distinct"]).campaign_dropped_customers


# ---- exploratory profile ---------------------------------------------------

def rentals_enriched_left(spark: SparkSession, root: str) -> DataFrame:
    return _exploration(spark, root).rentals_enriched_left


def category_counts_left(spark: SparkSession, root: str) -> DataFrame:
    return _exploration(spark, root).category_counts_left


def customer_totals_left(spark: SparkSession, root: str) -> DataFrame:
    return _exploration(spark, root).customer_totals_left


def category_average_raw(spark: SparkSession, root: str) -> DataFrame:
    return _exploration(spark, root).category_average_raw


def category_average_floor_left(spark: SparkSession, root: str) -> DataFrame:
    return _exploration(spark, root).category_average_floor_left


def category_average_rewrite(spark: SparkSession, root: str) -> DataFrame:
    return _exploration(spark, root).category_average_rewrite


def percent_rank_within_customer(spark: SparkSession, root: str) -> DataFrame:
    return _exploration(spark, root).percent_rank_within_customer


def percentile_within_customer(spark: SparkSession, root: str) -> DataFrame:
    return _exploration(spark, root).percentile_within_customer


def percentile_within_category(spark: SparkSession, root: str) -> DataFrame:
    return _shared_exploration(spark, root).percentile_within_category


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    return _shared_exploration(spark, root).category_profile


def category_profile_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _shared_exploration(spark, root).category_profile_metrics


def top_categories_row_number(spark: SparkSession, root: str) -> DataFrame:
    return _shared_exploration(spark, root).top_categories_row_number


# ---- audits ------------------------------------------------------------------

def orphan_key_count(spark: SparkSession, root: str) -> DataFrame:
    return audit.orphan_key_count(load_tables(spark, root))


def unreferenced_key_count(spark: SparkSession, root: str) -> DataFrame:
    return audit.unreferenced_key_count(load_tables(spark, root))


def unreferenced_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.unreferenced_rows(load_tables(spark, root))


def rental_inventory_left(spark: SparkSession, root: str) -> DataFrame:
    return audit.rental_inventory_left(load_tables(spark, root))


def rental_inventory_inner(spark: SparkSession, root: str) -> DataFrame:
    return audit.rental_inventory_inner(load_tables(spark, root))


def join_type_comparison(spark: SparkSession, root: str) -> DataFrame:
    return audit.join_type_comparison(load_tables(spark, root))


def films_per_actor_histogram(spark: SparkSession, root: str) -> DataFrame:
    return audit.films_per_actor_histogram(load_tables(spark, root))


def actors_per_film_histogram(spark: SparkSession, root: str) -> DataFrame:
    return audit.actors_per_film_histogram(load_tables(spark, root))


def fanout_inflated_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.fanout_inflated_counts(_shared_campaign(spark, root, CAST_STAGES))


def film_count_inflation(spark: SparkSession, root: str) -> DataFrame:
    return audit.film_count_inflation(_shared_campaign(spark, root, CAST_STAGES))


def actor_exclusion_path_diff(spark: SparkSession, root: str) -> DataFrame:
    return audit.actor_exclusion_path_diff(_category_picks(spark, root))


def category_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return audit.category_name_collisions(load_tables(spark, root))


def film_link_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.film_link_coverage(load_tables(spark, root))


def rental_inventory_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.rental_inventory_audit(load_tables(spark, root))


# ---- rental feed -------------------------------------------------------------

def rental_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return feed.rental_duplicate_report(load_tables(spark, root))


def rental_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return feed.rental_latest_versions(load_tables(spark, root))


def rental_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return feed.rental_quarantine(load_tables(spark, root))


# ---- category trends -------------------------------------------------------

def store_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per store and category with the category's share of the store."""
    return trends.store_category_mix(load_tables(spark, root))


def category_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Favourite category per customer and calendar month, flagging changes of favourite."""
    return trends.category_trend_by_month(load_tables(spark, root))


def actor_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Favourite actor per customer and calendar month, flagging changes of favourite."""
    return trends.actor_trend_by_month(load_tables(spark, root))


def lapsed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with no rental in the last 90 days of the table, with their favourite."""
    return trends.lapsed_customers(load_tables(spark, root))


# ---- around one mailing ------------------------------------------------------

def campaign_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose campaign rows are new, dropped, changed or the same since the last mailing."""
    return mailing.campaign_changes(load_tables(spark, root))


def campaign_send_check(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose campaign rows say something untrue or repeat themselves."""
    return mailing.campaign_send_check(load_tables(spark, root))


def campaign_holdout_groups(spark: SparkSession, root: str) -> DataFrame:
    """The campaign's customers, a random tenth of them held back to measure its effect."""
    return mailing.campaign_holdout_groups(load_tables(spark, root))


def fallback_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Popular unseen films for the renters whom the campaign leaves out."""
    return mailing.fallback_recommendations(load_tables(spark, root))


def film_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of films that many customers share, with confidence and lift."""
    return mailing.film_association_rules(load_tables(spark, root))


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often customers went on to rent what the campaign would have recommended."""
    return mailing.recommendation_backtest(load_tables(spark, root))


def recommended_film_stock(spark: SparkSession, root: str) -> DataFrame:
    """Customers whom each film is recommended to, against its copies that are in."""
    return mailing.recommended_film_stock(load_tables(spark, root))


# ---- stock and books -----------------------------------------------------------

def film_copies_out_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each film that were out at once, per store and day."""
    return stock.film_copies_out_by_day(load_tables(spark, root))


def film_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected rentals of each film in the next 30 days, with a backtest."""
    return stock.film_demand_forecast(load_tables(spark, root))


def month_end_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Rental figures as known at each month's end, beside what is known now."""
    return ledger.month_end_restatement(load_tables(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid and underpaid rentals, payments for unknown rentals and by somebody else."""
    return ledger.payment_reconciliation(load_tables(spark, root), read_payments(spark, root))


# ---- customers -------------------------------------------------------------------

def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active customers and revenue per starting month and calendar month."""
    return customers.cohort_retention(load_tables(spark, root), read_payments(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much money they rent."""
    return customers.customer_rfm_scores(load_tables(spark, root), read_payments(spark, root))


def taste_segments(spark: SparkSession, root: str) -> DataFrame:
    """Eight groups of customers with similar shares of each category."""
    return customers.taste_segments(load_tables(spark, root))


def spend_favourites(spark: SparkSession, root: str) -> DataFrame:
    """The categories and actor that each customer spent most on."""
    return spend.spend_favourites(load_tables(spark, root), read_payments(spark, root))


def spend_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The films that earn most among those a customer hasn't rented, per favourite by spend."""
    return spend.spend_recommendations(load_tables(spark, root), read_payments(spark, root))
