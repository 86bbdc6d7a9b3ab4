"""Exact and floating-point rounding rules used by the insight metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to a whole number, in exact integer arithmetic.

    ``(200 * part + whole) div (2 * whole)`` never goes through a float, so 1 of 8
    gives 13 and 1 of 3 gives 33.  NULL when ``whole`` is NULL or not positive.
    """
    part, whole = _c(part), _c(whole)
    value = F.call_function("div", F.lit(200) * part + whole, F.lit(2) * whole)
    return F.when(whole > 0, value)


def fraction_ahead(ahead: Column | str, peers: Column | str) -> Column:
    """Share of the other members of a group that are strictly ahead, as a double.

    ``ahead / (peers - 1)``, and 0 for a group of one, matching SQL ``percent_rank``.
    """
    ahead, peers = _c(ahead), _c(peers)
    return F.when(peers > 1, ahead.cast("double") / (peers - 1).cast("double")).otherwise(F.lit(0.0))


def ceil_percent(fraction: Column | str) -> Column:
    """``ceil(100 * fraction)`` in double precision: 7 of 25 ahead gives 29, and 0 stays 0."""
    return F.ceil(F.lit(100.0) * _c(fraction)).cast("long")


def top_percent(fraction: Column | str) -> Column:
    """``100 * fraction`` rounded to nearest with halves to even, and 1 instead of 0.

    This is the "top N%" figure of the first-category insight: nobody is in the
    top 0%.
    """
    rounded = F.bround(F.lit(100.0) * _c(fraction), 0).cast("long")
    return F.when(rounded == 0, F.lit(1).cast("long")).otherwise(rounded)
