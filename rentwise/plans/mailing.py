"""Jobs around one mailing of the campaign: what to hold back, whom else to reach, what it brought.

Each job starts from the stages of :class:`~rentwise.plans.campaign.CampaignPlan`
and saves those that it reads more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions.text import title_case
from rentwise.operators import feed, recommend
from rentwise.operators.ranking import asc, desc, top_k
from rentwise.plans.campaign import CAMPAIGN_COLUMNS, CATEGORY_STAGES, CampaignPlan, now_and_earlier, plan_for
from rentwise.sources.tables import RentalTables
from rentwise.workspace import own_stages, save_table

#: Days between two mailings, and days over which picks are given time to be rented.
MAILING_DAYS = 30
BACKTEST_DAYS = 90
#: Share of all customers, in percent, who must have rented both films of a rule.
LEAST_SUPPORT_PERCENT = 1
#: Films of one customer that a task pairs with as many others.
BASKET_BLOCK = 1000
#: One customer in so many is held back from a mailing.
HOLDOUT_PARTS = 10

PICK_COLUMNS = [name for name in CAMPAIGN_COLUMNS if "_reco_" in name]


def _days_before_newest(rental: DataFrame, days: int) -> Column:
    """The newest rental date less ``days``, as a constant that scans can filter by."""
    newest = rental.agg((F.max("rental_date") - F.expr(f"interval {days} days")).cast("string")).first()[0]
    return F.lit(newest).cast("timestamp_ntz")


def campaign_changes(t: RentalTables, days: int = MAILING_DAYS) -> DataFrame:
    """How each customer's campaign rows differ from those of ``days`` earlier.

    The earlier campaign uses the rental rows last updated by then.  Columns:
    ``customer_id`` and ``change``: new, dropped, same or changed.  Rows are
    compared as a bag, NULLs equal to each other.
    """
    plans = now_and_earlier(t, F.col("last_update") <= _days_before_newest(t.rental, days))
    one, zero = F.lit(1), F.lit(0)
    now, before = (plan.with_saved_picks(()).campaign_dataset for plan in plans)
    now = now.select("*", one.alias("_now"), zero.alias("_before"))
    before = before.select("*", zero.alias("_now"), one.alias("_before"))
    rows = now.unionByName(before).groupBy(*CAMPAIGN_COLUMNS).agg(
        F.sum("_now").alias("_now"), F.sum("_before").alias("_before"))
    change = (F.when(F.sum("_before") == 0, "new").when(F.sum("_now") == 0, "dropped")
              .when(F.bool_and(F.col("_now") == F.col("_before")), "same").otherwise("changed"))
    return rows.groupBy("customer_id").agg(change.alias("change"))


def _with_saved_campaign(plan: CampaignPlan) -> CampaignPlan:
    return plan.with_saved_picks().with_saved_reductions(["campaign_dataset"])


def _with_checkable_campaign(plan: CampaignPlan) -> CampaignPlan:
    """The saved campaign over saved insights, which its first sentences and their check both read."""
    return plan.with_saved_picks().with_saved_reductions(["first_category_insights"]).with_saved_reductions(
        ["campaign_dataset"])


def send_problems(plan: CampaignPlan) -> DataFrame:
    """Customers whose campaign rows are untrue or repeat themselves: ``customer_id, problem``.

    * not_above_average: the first sentence says "more than" the average, but
      the customer's count is not above it.
    * repeated_pick: two slots of a row hold the same title.
    * seen_pick: a slot holds the title of a film that the customer rented.
    * repeated_customer: the customer has several rows.
    """
    picks = F.array_compact(F.array(*PICK_COLUMNS))
    rows = plan.campaign_dataset.select("customer_id", picks.alias("picks"))
    customers = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(F.size(F.array_distinct("picks")) < F.size("picks")).alias("repeats"))
    titles = plan.t.film.select("film_id", title_case("title").alias("title"))
    rented = plan.customer_film_counts.select("customer_id", "film_id").join(titles, "film_id")
    seen = rows.select("customer_id", F.explode("picks").alias("title")).join(
        rented, ["customer_id", "title"], "left_semi")
    not_above = plan.first_category_insights.where("average_comparison <= 0").join(
        customers, "customer_id", "left_semi")

    def named(found: DataFrame, problem: str) -> DataFrame:
        return found.select("customer_id", F.lit(problem).alias("problem"))

    return (named(not_above, "not_above_average")
            .unionByName(named(customers.where("repeats"), "repeated_pick"))
            .unionByName(named(seen.select("customer_id").distinct(), "seen_pick"))
            .unionByName(named(customers.where("rows > 1"), "repeated_customer")))


def campaign_send_check(t: RentalTables) -> DataFrame:
    """The problems of the campaign over ``t``; see :func:`send_problems`."""
    return send_problems(_with_checkable_campaign(CampaignPlan(t)))


def write_sendable_campaign(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Write the campaign rows of all customers without a problem to ``output_path`` (replacing it)."""
    with own_stages(spark):
        plan = _with_checkable_campaign(plan_for(spark, input_root))
        sendable = plan.campaign_dataset.join(send_problems(plan), "customer_id", "left_anti")
        sendable.select(*CAMPAIGN_COLUMNS).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def _holdout_groups(campaign: DataFrame, mailing: str) -> DataFrame:
    customers = campaign.select("customer_id", "cat_1").distinct()
    draw = F.xxhash64("customer_id", F.lit(mailing))
    # Customers are numbered within small ranges of their draws, and ranges in turn,
    # so no task holds everybody who likes a popular category.
    drawn = save_table(customers.select("*", draw.alias("draw"), F.shiftright(draw, 52).alias("slot")), "draws")
    number = F.row_number().over(Window.partitionBy("cat_1", "slot").orderBy("draw", "customer_id"))
    by_category = Window.partitionBy("cat_1")
    slots = drawn.groupBy("cat_1", "slot").agg(F.count(F.lit(1)).alias("n")).select(
        "cat_1", "slot", F.floor(F.sum("n").over(by_category) / HOLDOUT_PARTS).alias("held"),
        (F.sum("n").over(by_category.orderBy("slot")) - F.col("n")).alias("before"))
    held = F.col("before") + F.col("number") <= F.col("held")
    return drawn.withColumn("number", number).join(slots, ["cat_1", "slot"]).select(
        "customer_id", "cat_1", F.when(held, "holdout").otherwise("mail").alias("send_group"))


def campaign_holdout_groups(t: RentalTables, mailing: str = "campaign") -> DataFrame:
    """A random tenth of the campaign's customers to hold back, so that its effect can be measured.

    Columns: ``customer_id, cat_1`` and ``send_group``: holdout for a tenth of the
    customers of each first category (rounded down), else mail.  The draw depends
    on the customer's id and the name of the ``mailing`` only, so a rerun gives the
    same groups, and another name gives others.
    """
    return _holdout_groups(CampaignPlan(t).with_saved_picks().campaign_dataset, mailing)


def write_mailing_with_holdout(spark: SparkSession, input_root: str, mail_path: str, holdout_path: str,
                               mailing: str = "campaign") -> None:
    """Write the campaign rows to mail to ``mail_path`` and the customers held back to ``holdout_path``.

    Both tables are replaced.  Compare later rentals of the two groups.
    """
    with own_stages(spark):
        campaign = _with_saved_campaign(plan_for(spark, input_root)).campaign_dataset
        groups = save_table(_holdout_groups(campaign, mailing), "send-groups")
        held = groups.where("send_group = 'holdout'")
        campaign.join(held, "customer_id", "left_anti").write.mode("overwrite").parquet(mail_path)
        held.select("customer_id", "cat_1").write.mode("overwrite").parquet(holdout_path)


def fallback_recommendations(t: RentalTables, picks: int = 3) -> DataFrame:
    """The most popular unseen films for each renter whom the campaign leaves out.

    Films are ordered by popularity, then title, then id.  Columns:
    ``customer_id, reco_rank`` (from 1, without ties), ``film_id, title,
    rental_count``.
    """
    plan = CampaignPlan(t).with_saved_picks()
    dropped = save_table(plan.campaign_dropped_customers.select("customer_id"), "dropped-customers")
    seen = plan.seen_films.join(dropped, "customer_id", "left_semi")
    # All films form one group; films tied in count and title share a rank there.
    films = plan.film_popularity.select("film_id", "title", "rental_count").distinct()
    best = recommend.recommend_unseen(
        dropped.withColumn("shelf", F.lit("all")), films.withColumn("shelf", F.lit("all")), seen,
        group="shelf", rank_within=["customer_id"], k=picks, rank_col="_rank")
    ranked = top_k(best, ["customer_id"], [desc("rental_count"), asc("title"), asc("film_id")], picks,
                   "reco_rank", method="row_number")
    return ranked.select("customer_id", "reco_rank", "film_id", "title", "rental_count")


def film_association_rules(t: RentalTables, percent: int = LEAST_SUPPORT_PERCENT, block: int = BASKET_BLOCK) -> DataFrame:
    """Films that at least ``percent`` of all customers rented both of, one row per direction.

    Columns: ``film_id, other_film_id, shared_renters, confidence`` (share of
    the film's renters who rented the other one) and ``lift`` (that share over
    the other film's share of all customers).  A pair can only be that frequent
    if both films are, so rarer films leave the baskets before any are paired.
    Baskets of more than ``block`` films are cut into blocks, and each two blocks
    are paired on their own, so the busiest customer's pairs spread over tasks.
    """
    baskets = save_table(CampaignPlan(t).with_saved_reductions(CATEGORY_STAGES).seen_films, "baskets")
    customers = baskets.select("customer_id").distinct().count()
    renters = baskets.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters")).where(
        F.col("renters") * 100 >= customers * percent)
    frequent = save_table(baskets.join(renters, "film_id"), "frequent-films")
    blocks = frequent.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    cut = frequent.join(blocks, "customer_id").withColumn("own", F.pmod(F.xxhash64("film_id"), "blocks"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    first = cut.select("customer_id", "film_id", "renters", F.col("own").alias("block"), each.alias("other_block"))
    other = cut.select("customer_id", F.col("film_id").alias("other_film_id"), F.col("renters").alias("other_renters"),
                       each.alias("block"), F.col("own").alias("other_block"))
    pairs = (first.join(other, ["customer_id", "block", "other_block"]).where("film_id < other_film_id")
             .groupBy("film_id", "other_film_id", "renters", "other_renters")
             .agg(F.count(F.lit(1)).alias("shared_renters"))
             .where(F.col("shared_renters") * 100 >= customers * percent))
    both = F.explode(F.array(*(F.struct(F.col(a).alias("film_id"), F.col(b).alias("other_film_id"),
                                        F.col(n).alias("renters"))
                               for a, b, n in (("film_id", "other_film_id", "renters"),
                                               ("other_film_id", "film_id", "other_renters")))))
    lift = F.col("shared_renters") * F.lit(float(customers)) / (F.col("renters") * F.col("other_renters"))
    return pairs.select(both.alias("rule"), "shared_renters", lift.alias("lift")).select(
        "rule.film_id", "rule.other_film_id", "shared_renters",
        (F.col("shared_renters") / F.col("rule.renters")).alias("confidence"), "lift")


def recommendation_backtest(t: RentalTables, days: int = BACKTEST_DAYS) -> DataFrame:
    """How many picks made ``days`` before the newest rental were rented since.

    Columns: ``source`` (category_1, category_2 or actor), ``reco_rank, offers,
    hits, hit_rate``.  An offer is one film for one customer; it is a hit if
    the customer rented any copy of the film from that day on.
    """
    start = _days_before_newest(t.rental, days)
    plan = CampaignPlan(t.with_rental(t.rental.where(F.col("rental_date") < start))).with_saved_picks()
    columns = ["source", "reco_rank", "customer_id", "film_id"]
    by_category = plan.category_recommendations.withColumn(
        "source", F.concat(F.lit("category_"), F.col("category_rank").cast("string")))
    by_actor = plan.actor_recommendations_distinct.withColumn("source", F.lit("actor"))
    offers = by_category.select(*columns).unionByName(by_actor.select(*columns)).distinct()
    rented = (t.rental.where(F.col("rental_date") >= start).select("customer_id", "inventory_id")
              .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
              .select("customer_id", "film_id").distinct().withColumn("_hit", F.lit(1)))
    return (offers.join(rented, ["customer_id", "film_id"], "left").groupBy("source", "reco_rank")
            .agg(F.count(F.lit(1)).alias("offers"), F.count("_hit").alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("offers")))


def recommended_film_stock(t: RentalTables) -> DataFrame:
    """How many customers each film is offered to, and how many of its copies are in.

    Columns: ``film_id, title, customers_offered, copies, copies_out,
    copies_available``.  A copy is out if its newest rental, by the current
    version of each rental, has no return date.
    """
    plan = CampaignPlan(t).with_saved_picks().with_saved_reductions(["actor_recommendations_distinct"])
    pairs = ["customer_id", "film_id"]
    offered = (plan.category_recommendations.select(*pairs)
               .unionByName(plan.actor_recommendations_distinct.select(*pairs)).distinct()
               .join(plan.campaign_dataset.select("customer_id"), "customer_id", "left_semi")
               .groupBy("film_id").agg(F.count(F.lit(1)).alias("customers_offered")))
    newest = F.max(F.struct("rental_date", F.col("return_date").isNull().alias("out")))
    out = (feed.latest_versions(t.rental).where("rental_date is not null and inventory_id is not null")
           .groupBy("inventory_id").agg(newest["out"].alias("out")).where("out"))
    copies = (t.inventory.select("inventory_id", "film_id").join(out, "inventory_id", "left")
              .groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"), F.count("out").alias("copies_out")))
    return (offered.join(t.film.select("film_id", "title"), "film_id").join(copies, "film_id")
            .select("film_id", "title", "customers_offered", "copies", "copies_out",
                    (F.col("copies") - F.col("copies_out")).alias("copies_available")))
