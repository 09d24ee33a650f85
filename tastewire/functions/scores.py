"""The trending score, and helpers for sorting, rounding and formatting scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def trending_score(event_count: Column, mean_rating: Column) -> Column:
    """Return event count times mean rating, favoring items that are both popular and highly rated."""
    return event_count * mean_rating


def score_sort_key(score: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a sort key that treats scores differing only by floating-point error as ties."""
    return F.rint(score * 10.0**decimals)


def ranking_order(score_col: str, tiebreaker_col: str = "item_id") -> list[Column]:
    """Return the ranking sort order: ``score_col`` descending at six decimals, then ``tiebreaker_col`` ascending."""
    return [score_sort_key(F.col(score_col)).desc(), F.col(tiebreaker_col).asc()]


def round_two_decimals(value: Column) -> Column:
    """Round ``value`` half up to two decimals, pre-rounding so summation error cannot affect exact halves."""
    return F.round(F.round(value, 12), 2)


def format_mean_rating(mean_rating: Column) -> Column:
    """Format a mean rating for display, e.g. ``5.0``, ``4.6`` or ``4.75``."""
    return F.regexp_replace(
        F.format_string("%.2f", F.round(mean_rating, 2)), r"0\z", ""
    )
