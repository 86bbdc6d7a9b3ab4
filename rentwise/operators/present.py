"""Presentation: campaign sentences and wide recommendation slots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.text import sentence, title_case


@dataclass(frozen=True)
class Wording:
    """Fixed text of the three campaign sentences; the values come from the data.

    Each sentence is assembled as ``pieces`` in order, where a piece is either
    literal text or the name of an input column.
    """

    company: str = "DVD Rental Co"

    def first_category(self) -> list[str | Column]:
        c = F.col
        return ["You've watched ", c("rental_count"), " ", c("category_name"),
                " films, that's ", c("average_comparison"),
                f" more than the {self.company} average and puts you in the top ",
                c("percentile"), "% of ", c("category_name"), " gurus!"]

    def second_category(self) -> list[str | Column]:
        c = F.col
        return ["You've watched ", c("rental_count"), " ", c("category_name"),
                " films making up ", c("percentage"), "% of your entire viewing history!"]

    def actor(self, first: Column, last: Column) -> list[str | Column]:
        return ["You've watched ", F.col("rental_count"), " films featuring ", first, " ", last,
                "! Here are some other films ", first, " stars in that might interest you!"]


DEFAULT_WORDING = Wording()


def first_category_message(insights: DataFrame, wording: Wording = DEFAULT_WORDING) -> DataFrame:
    """``customer_id, category_name, insight`` from the first-category insights."""
    return insights.select("customer_id", "category_name",
                           sentence(*wording.first_category()).alias("insight"))


def second_category_message(insights: DataFrame, wording: Wording = DEFAULT_WORDING) -> DataFrame:
    """``customer_id, category_name, insight`` from the second-category insights."""
    return insights.select("customer_id", "category_name",
                           sentence(*wording.second_category()).alias("insight"))


def actor_message(top_actor: DataFrame, wording: Wording = DEFAULT_WORDING) -> DataFrame:
    """``customer_id, actor_name, insight`` with the actor's name in title case.

    A NULL name part prints as empty text, so a missing last name leaves a
    trailing space in ``actor_name``.
    """
    first = F.coalesce(title_case("first_name"), F.lit(""))
    last = F.coalesce(title_case("last_name"), F.lit(""))
    return top_actor.select(
        "customer_id",
        F.concat(first, F.lit(" "), last).alias("actor_name"),
        sentence(*wording.actor(first, last)).alias("insight"),
    )


def widen(recommendations: DataFrame, slots: Sequence[tuple[str, dict[str, int]]],
          value: Column) -> DataFrame:
    """One row per customer with one column per slot.

    ``slots`` maps each output column to the values its rows must have, for
    example ``("cat_1_reco_2", {"category_rank": 1, "reco_rank": 2})``.  A slot
    holds the greatest ``value`` (binary order) among matching rows, or NULL.
    Repeated rows make no difference.
    """
    aggs = []
    for name, where in slots:
        cond = None
        for col, v in where.items():
            term = F.col(col) == F.lit(v)
            cond = term if cond is None else cond & term
        aggs.append(F.max(F.when(cond, value)).alias(name))
    return recommendations.groupBy("customer_id").agg(*aggs)


CATEGORY_SLOTS = [
    (f"cat_{r}_reco_{k}", {"category_rank": r, "reco_rank": k}) for r in (1, 2) for k in (1, 2, 3)
]
ACTOR_SLOTS = [(f"actor_reco_{k}", {"reco_rank": k}) for k in (1, 2, 3)]


def category_recommendations_wide(recommendations: DataFrame) -> DataFrame:
    """Six slots of title-cased category picks per customer."""
    return widen(recommendations, CATEGORY_SLOTS, title_case("title"))


def actor_recommendations_wide(recommendations: DataFrame) -> DataFrame:
    """Three slots of title-cased actor picks per customer."""
    return widen(recommendations, ACTOR_SLOTS, title_case("title"))
