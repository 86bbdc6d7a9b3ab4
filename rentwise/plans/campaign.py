"""The campaign job: favourite categories and actor, unseen picks and sentences.

:class:`CampaignPlan` declares every stage of the job as a lazy DataFrame over
one set of input tables.  The stages share sub-plans.  Branches prune them to
different columns, so Spark cannot always reuse one exchange for all of them;
:meth:`CampaignPlan.with_saved_reductions` therefore computes the rental
reductions, the catalogue joins and the category picks once.

The rental table, the only input that grows fast, is reduced once to rentals
per customer and film (and, for the actor path, to distinct rentals per film).
Everything else joins those reductions with the catalogue, so category and cast
fan-out multiply per-film counts instead of individual rentals::

    rentals x copies -> customer_film_counts
        x category names -> category_counts -> top_categories -> percentile, insights
        -> film_popularity, seen_films -> category_recommendations
        x cast -> actor_counts -> top_actor
    rentals of cast films -> film_distinct_rentals -> actor_recommendations

The two paths meet in the exclusions (an actor pick never repeats a film the
customer has seen or was offered by category) and in the final join on
``customer_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions.numeric import fraction_ahead, top_percent, whole_percent_half_up
from rentwise.operators import enrich, metrics, present, recommend
from rentwise.operators.ranking import asc, desc, peer_standing, top_k
from rentwise.sources.tables import RentalTables, load_tables
from rentwise.workspace import own_stages, save_table, side_by_side

# Stages that several branches read: the rental reductions and the catalogue joins.
CATEGORY_STAGES = ("customer_film_counts", "film_category_names")
CAST_STAGES = ("customer_film_counts", "film_distinct_rentals", "film_cast")
SHARED_STAGES = (*CATEGORY_STAGES, "film_distinct_rentals", "film_cast")
# What the actor picks alone read more than once.
ACTOR_PICK_STAGES = ("customer_film_counts", "film_category_names", "film_cast")

CAMPAIGN_COLUMNS = [
    "customer_id", "cat_1", "cat_1_reco_1", "cat_1_reco_2", "cat_1_reco_3",
    "cat_2", "cat_2_reco_1", "cat_2_reco_2", "cat_2_reco_3",
    "actor", "actor_reco_1", "actor_reco_2", "actor_reco_3",
    "insight_cat_1", "insight_cat_2", "insight_actor",
]


class CampaignPlan:
    """All stages of the campaign job over one set of input tables.

    ``picks`` is the number of recommendations per favourite (3) and
    ``top_categories_kept`` the number of favourite categories (2).
    ``weighted_percentile`` reproduces the established "top N%" figure, in which
    every renter of a category counts once per favourite category they have;
    set it to False to count every renter once.

    ``base`` may supply stages by name in place of computing them, typically
    the two reductions of the rental table that everything else derives from,
    ``customer_film_counts`` and ``film_distinct_rentals``, for example when a
    stream keeps them current; the rental table is then not read for the
    campaign table.
    """

    def __init__(self, tables: RentalTables, picks: int = 3, top_categories_kept: int = 2,
                 weighted_percentile: bool = True,
                 wording: present.Wording = present.DEFAULT_WORDING,
                 base: dict[str, DataFrame] | None = None):
        self.t = tables
        self.base = dict(base or {})
        self.picks = picks
        self.kept = top_categories_kept
        self.weighted = weighted_percentile
        self.wording = wording
        for name, frame in self.base.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown campaign stage: {name}")
            self.__dict__[name] = frame

    # ---- the two reductions of the rental table --------------------------
    @cached_property
    def rented_films(self) -> DataFrame:
        return enrich.rented_films(self.t)

    @cached_property
    def customer_film_counts(self) -> DataFrame:
        """Rentals and latest date per customer and film: the one reduction of the
        rental table that the category and actor paths start from.

        Columns: ``customer_id, film_id, rental_count, latest_rental_date``.
        """
        return metrics.affinity_counts(self.rented_films, ["customer_id", "film_id"])

    @cached_property
    def film_distinct_rentals(self) -> DataFrame:
        """Distinct rental ids per film with a cast: ``film_id, rental_count``."""
        return metrics.distinct_count(self.rented_cast_films, "film_id", "rental_id", "rental_count")

    @cached_property
    def rented_cast_films(self) -> DataFrame:
        """The rows of :attr:`rented_films` whose film has a cast."""
        cast_films = self.film_cast.select("film_id").distinct()
        return self.rented_films.join(cast_films, "film_id", "left_semi")

    # ---- catalogue ---------------------------------------------------------
    @cached_property
    def film_category_names(self) -> DataFrame:
        """Catalogued films with each category name and its number of links.

        Columns: ``film_id, title, category_name, links``.  Two category ids
        with one name give one row with two links.
        """
        film = self.t.film.select("film_id", "title")
        links = self.t.film_category.select("film_id", "category_id")
        names = self.t.category.select("category_id", F.col("name").alias("category_name"))
        return (film.join(links, "film_id").join(names, "category_id")
                .groupBy("film_id", "title", "category_name")
                .agg(F.count(F.lit(1)).alias("links")))

    @cached_property
    def film_cast(self) -> DataFrame:
        return enrich.film_cast(self.t)

    # ---- category path -------------------------------------------------
    @cached_property
    def rentals_enriched(self) -> DataFrame:
        return enrich.rentals_enriched(self.t, "inner")

    @cached_property
    def category_film_counts(self) -> DataFrame:
        """Category counts plus ``_films``, the number of the category's films the customer rented.

        A customer's rentals of a film count once per category link of the film,
        exactly as rows of the rental-category join would, but the fan-out is
        applied to per-film counts rather than to individual rentals.
        """
        per_link = self.customer_film_counts.join(
            self.film_category_names.select("film_id", "category_name", "links"), "film_id")
        return per_link.groupBy("customer_id", "category_name").agg(
            F.sum(F.col("rental_count") * F.col("links")).cast("long").alias("rental_count"),
            F.max("latest_rental_date").alias("latest_rental_date"),
            F.count(F.lit(1)).alias("_films"))

    @cached_property
    def category_counts(self) -> DataFrame:
        """Joined rental rows and latest date per customer and category name."""
        return self.category_film_counts.drop("_films")

    @cached_property
    def customer_totals(self) -> DataFrame:
        return metrics.group_totals(self.category_counts, "customer_id", "rental_count", "total_count")

    @cached_property
    def ranked_categories(self) -> DataFrame:
        """Category counts with ``category_rank`` and the customer's number of favourites ``_w``."""
        by_customer = Window.partitionBy("customer_id")
        order = by_customer.orderBy(desc("rental_count"), desc("latest_rental_date"),
                                    asc("category_name"))
        return self.category_film_counts.select(
            "*",
            F.dense_rank().over(order).cast("long").alias("category_rank"),
            F.least(F.count(F.lit(1)).over(by_customer), F.lit(self.kept)).cast("long").alias("_w"),
        )

    @cached_property
    def top_categories(self) -> DataFrame:
        return self.favourite_categories.drop("_films")

    @cached_property
    def favourite_categories(self) -> DataFrame:
        """Top categories with ``_films``, the films of the category the customer rented."""
        return (self.ranked_categories.filter(F.col("category_rank") <= self.kept)
                .select("customer_id", "category_name", "rental_count", "category_rank", "_films"))

    @cached_property
    def category_average(self) -> DataFrame:
        return metrics.group_average(self.category_counts, "category_name", "rental_count",
                                     "category_avg", floor=True)

    def _first_category_percentile(self, weighted: bool) -> DataFrame:
        counts = self.ranked_categories
        standing = peer_standing(counts, ["category_name"], "rental_count",
                                 "_w" if weighted else None)
        return (
            standing.filter(F.col("category_rank") == 1)
            .select("customer_id", "category_name", "rental_count", "category_rank",
                    top_percent(fraction_ahead("ahead", "peers")).alias("percentile"))
        )

    @cached_property
    def top_category_percentile(self) -> DataFrame:
        return self._first_category_percentile(self.weighted)

    @cached_property
    def category_percentile_unweighted(self) -> DataFrame:
        return self._first_category_percentile(False).drop("category_rank")

    @cached_property
    def first_category_insights(self) -> DataFrame:
        avg = self.category_average
        return (
            self.top_category_percentile.join(avg, "category_name", "left")
            .select("customer_id", "category_name", "rental_count",
                    (F.col("rental_count") - F.col("category_avg")).alias("average_comparison"),
                    "percentile")
        )

    @cached_property
    def second_category_insights(self) -> DataFrame:
        second = self.top_categories.filter(F.col("category_rank") == 2)
        return (
            second.join(self.customer_totals, "customer_id", "left")
            .select("customer_id", "category_name", "rental_count",
                    whole_percent_half_up("rental_count", "total_count").alias("percentage"))
        )

    @cached_property
    def film_rows(self) -> DataFrame:
        """Rental rows per catalogued film: ``film_id, rental_rows``."""
        return self.customer_film_counts.groupBy("film_id").agg(
            F.sum("rental_count").cast("long").alias("rental_rows"))

    @cached_property
    def film_popularity(self) -> DataFrame:
        """Joined rental rows per film (rentals times category links), once per category name."""
        names = self.film_category_names
        all_links = F.sum("links").over(Window.partitionBy("film_id"))
        names = names.select("film_id", "title", "category_name", all_links.alias("_all_links"))
        return names.join(self.film_rows, "film_id").select(
            "film_id", "title", "category_name",
            (F.col("rental_rows") * F.col("_all_links")).cast("long").alias("rental_count"))

    @cached_property
    def category_film_ranks(self) -> DataFrame:
        """Film popularity with each film's position in its category."""
        return recommend.rank_items(self.film_popularity, "category_name")

    @cached_property
    def seen_films(self) -> DataFrame:
        """Films each customer rented that have a category (distinct pairs)."""
        categorized = self.film_category_names.select("film_id").distinct()
        return self.customer_film_counts.select("customer_id", "film_id").join(
            categorized, "film_id", "left_semi").select("customer_id", "film_id")

    @cached_property
    def category_recommendations(self) -> DataFrame:
        # A customer has seen exactly the category's films they rented, so that
        # count bounds the excluded candidates of the category.
        favourites = self.favourite_categories.select(
            "customer_id", "category_name", "category_rank", "_films")
        picks = recommend.recommend_unseen(
            favourites, self.category_film_ranks, self.seen_films, group="category_name",
            rank_within=["customer_id", "category_rank"], k=self.picks, skip_bound="_films")
        return picks.select("customer_id", "category_name", "category_rank", "film_id",
                            "title", "rental_count", "reco_rank")

    # ---- actor path ----------------------------------------------------
    @cached_property
    def rentals_with_actors(self) -> DataFrame:
        return enrich.rentals_with_actors(self.t)

    @cached_property
    def actor_film_counts(self) -> DataFrame:
        """Actor counts plus ``_films``, the customer's rented films featuring the actor
        (counted per cast link, so never fewer than the distinct films)."""
        names = enrich.actor_names(self.t)
        rows = self.base.get("customer_film_counts", self.t.rental).count()
        return metrics.actor_counts(
            self.customer_film_counts.join(enrich.cast_lists(self.film_cast, names), "film_id"), names, rows)

    @cached_property
    def actor_counts(self) -> DataFrame:
        return self.actor_film_counts.drop("_films")

    @cached_property
    def favourite_actors(self) -> DataFrame:
        """Top actors with ``_films`` (see :attr:`actor_film_counts`)."""
        ranked = top_k(self.actor_film_counts, ["customer_id"],
                       [desc("rental_count"), desc("latest_rental_date"),
                        asc("first_name"), asc("last_name")],
                       1, "_actor_rank")
        return ranked.select("customer_id", "actor_id", "first_name", "last_name", "rental_count",
                             "_films")

    @cached_property
    def top_actor(self) -> DataFrame:
        return self.favourite_actors.drop("_films")

    @cached_property
    def actor_film_links(self) -> DataFrame:
        """Rented films of each actor: ``film_id, actor_id, title, rental_count`` (distinct
        rentals) and ``joined_rows`` (rentals of the film times the pair's link rows)."""
        links = self.film_cast.groupBy("film_id", "actor_id").agg(F.count(F.lit(1)).alias("_links"))
        titles = self.t.film.select("film_id", "title")
        return (links.join(self.film_rows, "film_id").join(self.film_distinct_rentals, "film_id")
                .join(titles, "film_id")
                .select("film_id", "actor_id", "title", "rental_count",
                        (F.col("_links") * F.col("rental_rows")).cast("long").alias("joined_rows")))

    @cached_property
    def actor_film_ranks(self) -> DataFrame:
        """Rented films of each actor with their position among them."""
        return recommend.rank_items(
            self.actor_film_links.select("actor_id", "film_id", "title", "rental_count"), "actor_id")

    @cached_property
    def actor_film_popularity(self) -> DataFrame:
        """Film popularity on every rental-cast row; repeats kept."""
        titles = self.t.film.select("film_id", "title")
        return (self.rental_cast_rows.join(self.film_distinct_rentals, "film_id").join(titles, "film_id")
                .select("film_id", "actor_id", "title", "rental_count"))

    @cached_property
    def rental_cast_rows(self) -> DataFrame:
        """Film and actor of every joined rental and cast link."""
        return self.rented_films.select("film_id").join(self.film_cast.select("film_id", "actor_id"), "film_id")

    @cached_property
    def _seen_or_picked(self) -> DataFrame:
        return self.seen_films.unionByName(self.category_recommendations.select("customer_id", "film_id"))

    @cached_property
    def actor_exclusions(self) -> DataFrame:
        return self._seen_or_picked.distinct()

    @cached_property
    def exclusions_from_actor_path(self) -> DataFrame:
        cast_films = self.film_cast.select("film_id").distinct()
        watched = self.customer_film_counts.select("customer_id", "film_id").join(
            cast_films, "film_id", "left_semi").select("customer_id", "film_id")
        recos = self.category_recommendations.select("customer_id", "film_id")
        return watched.unionByName(recos).distinct()

    @cached_property
    def actor_recommendations_distinct(self) -> DataFrame:
        """Actor picks with one row per customer, top actor and film."""
        # Excluded films of the actor are either rented by the customer (at most
        # ``_films``) or picked by category (at most the customer's category picks).
        category_picks = self.category_recommendations.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("_picks"))
        favourites = (
            self.favourite_actors.withColumnRenamed("rental_count", "actor_rental_count")
            .join(category_picks, "customer_id", "left")
            .withColumn("_bound", F.col("_films") + F.coalesce(F.col("_picks"), F.lit(0)))
            .drop("_films", "_picks")
        )
        picks = recommend.recommend_unseen(
            favourites, self.actor_film_ranks, self._seen_or_picked, group="actor_id",
            rank_within=["customer_id"], k=self.picks, skip_bound="_bound")
        return picks.select("customer_id", "first_name", "last_name",
                            F.col("actor_rental_count").alias("rental_count"),
                            "title", "film_id", "actor_id", "reco_rank")

    @cached_property
    def actor_recommendations(self) -> DataFrame:
        """Actor picks repeated once per rental-cast row of the film and actor."""
        times = self.actor_film_links.select("film_id", "actor_id", "joined_rows")
        picks = self.actor_recommendations_distinct.join(times, ["film_id", "actor_id"])
        return recommend.repeat_rows(picks, "joined_rows").select(
            "customer_id", "first_name", "last_name", "rental_count", "title", "film_id",
            "actor_id", "reco_rank")

    # ---- presentation --------------------------------------------------
    @cached_property
    def first_category_message(self) -> DataFrame:
        return present.first_category_message(self.first_category_insights, self.wording)

    @cached_property
    def second_category_message(self) -> DataFrame:
        return present.second_category_message(self.second_category_insights, self.wording)

    @cached_property
    def actor_message(self) -> DataFrame:
        return present.actor_message(self.top_actor, self.wording)

    @cached_property
    def category_recommendations_wide(self) -> DataFrame:
        return present.category_recommendations_wide(self.category_recommendations)

    @cached_property
    def actor_recommendations_wide(self) -> DataFrame:
        return present.actor_recommendations_wide(self.actor_recommendations_distinct)

    @cached_property
    def campaign_dataset(self) -> DataFrame:
        c1 = self.first_category_message.select(
            "customer_id", F.col("category_name").alias("cat_1"),
            F.col("insight").alias("insight_cat_1"))
        c2 = self.second_category_message.select(
            "customer_id", F.col("category_name").alias("cat_2"),
            F.col("insight").alias("insight_cat_2"))
        a = self.actor_message.select(
            "customer_id", F.col("actor_name").alias("actor"),
            F.col("insight").alias("insight_actor"))
        joined = (
            c1.join(c2, "customer_id")
            .join(a, "customer_id")
            .join(self.category_recommendations_wide, "customer_id")
            .join(self.actor_recommendations_wide, "customer_id")
        )
        return joined.select(*CAMPAIGN_COLUMNS)

    @cached_property
    def campaign_dropped_customers(self) -> DataFrame:
        """Renters missing from the campaign table, with a flag per missing piece."""
        customers = self.t.rental.select("customer_id").distinct()
        missing = customers.join(self.campaign_dataset.select("customer_id"), "customer_id",
                                 "left_anti")
        flags = {
            "no_first_category": self.top_category_percentile,
            "no_second_category": self.second_category_insights,
            "no_top_actor": self.top_actor,
            "no_category_picks": self.category_recommendations,
            "no_actor_picks": self.actor_recommendations_distinct,
        }
        out = missing
        for name, frame in flags.items():
            present_ids = frame.select("customer_id").distinct().withColumn(name, F.lit(False))
            out = out.join(present_ids, "customer_id", "left").withColumn(
                name, F.coalesce(F.col(name), F.lit(True)))
        return out.select("customer_id", *flags)

    # ---- execution -----------------------------------------------------
    def with_saved_reductions(self, stages: Sequence[str] = SHARED_STAGES) -> "CampaignPlan":
        """The same plan over the rental reductions and catalogue joins, computed once and saved.

        The category, cast, popularity and exclusion branches each read
        ``customer_film_counts``, pruned to different columns, so without this
        every branch scans and shuffles the rental table again.  Saved (see
        :func:`rentwise.workspace.save_table`), the rental table is read
        once and every branch starts from the per-customer-and-film counts.
        The film-to-category and film-to-cast joins, catalogue-sized, are
        saved too, so the branches do not rebuild them either.  ``stages``
        names what to save; a query of the category path alone needs only
        :data:`CATEGORY_STAGES`.
        """
        # The plan itself is declared here; only the saving runs in threads.
        frames = [getattr(self, name) for name in stages]
        saved = side_by_side(*(partial(save_table, df, name) for name, df in zip(stages, frames, strict=True)))
        return self.given(dict(zip(stages, saved, strict=True)))

    def given(self, stages: dict[str, DataFrame]) -> "CampaignPlan":
        """The same plan with some stages supplied."""
        return CampaignPlan(self.t, picks=self.picks, top_categories_kept=self.kept,
                            weighted_percentile=self.weighted, wording=self.wording,
                            base=self.base | stages)

    def with_saved_picks(self, stages: Sequence[str] = SHARED_STAGES) -> "CampaignPlan":
        """The same plan over saved reductions, film positions and category picks.

        The picks feed their own columns, the actor path's exclusions and its
        bound, so without this they are worked out three times, and the favourite
        actors, which feed sentences and picks, twice.  The ranked categories hold
        every category count, so totals and averages start from them, and
        film positions start from the saved rentals per film.  Both kinds of
        film positions are found side by side, as neither needs the other.
        """
        plan = self.with_saved_reductions(stages) if stages else self
        plan = plan.with_saved_reductions(["ranked_categories", "film_rows"])
        films, actors = side_by_side(lambda: plan.category_film_ranks, lambda: plan.actor_film_ranks)
        return plan.given({"category_film_ranks": films, "actor_film_ranks": actors,
                           "category_film_counts": plan.ranked_categories.drop("category_rank", "_w")}
                          ).with_saved_reductions(["category_recommendations", "favourite_actors"])


def now_and_earlier(t: RentalTables, is_earlier: Column) -> tuple[CampaignPlan, CampaignPlan]:
    """Plans over all rentals of ``t`` and over those where ``is_earlier`` is true, with saved reductions.

    The two share most rentals and all of the catalogue, so each reduction runs
    once and counts both.
    """
    marked = t.with_rental(t.rental.withColumn("earlier", F.coalesce(is_earlier, F.lit(False))))
    rented = CampaignPlan(t, base={"rented_films": enrich.rented_films(marked, ["earlier"])})
    both = rented.given({
        "customer_film_counts": metrics.affinity_counts(
            rented.rented_films, ["customer_id", "film_id"], part="earlier"),
        "film_distinct_rentals": metrics.distinct_count(
            rented.rented_cast_films, "film_id", "rental_id", "rental_count", part="earlier"),
    }).with_saved_reductions()
    catalogue = {"film_category_names": both.film_category_names, "film_cast": both.film_cast}
    counts, films = both.customer_film_counts, both.film_distinct_rentals
    count = F.col("earlier_count").alias("rental_count")
    now = CampaignPlan(t, base=catalogue | {
        "customer_film_counts": counts.drop("earlier_count", "earlier_latest_date"),
        "film_distinct_rentals": films.drop("earlier_count")})
    earlier = CampaignPlan(t.with_rental(t.rental.where(is_earlier)), base=catalogue | {
        "customer_film_counts": counts.where("earlier_count is not null").select(
            "customer_id", "film_id", count, F.col("earlier_latest_date").alias("latest_rental_date")),
        "film_distinct_rentals": films.where("earlier_count is not null").select("film_id", count)})
    return now, earlier


def plan_for(spark: SparkSession, root: str, **options) -> CampaignPlan:
    """A campaign plan over the seven tables stored under ``root``."""
    return CampaignPlan(load_tables(spark, root), **options)


def write_campaign(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Build the campaign table from ``input_root`` and write it to ``output_path``.

    The table is replaced as a whole, so a rerun after a stop writes the same
    table again.
    """
    with own_stages(spark):
        table = plan_for(spark, input_root).with_saved_picks().campaign_dataset
        table.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
