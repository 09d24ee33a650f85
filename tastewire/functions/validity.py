"""Validation predicates for ratings."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the rating scale.
MIN_RATING = 0.5
MAX_RATING = 5.0


def is_complete(required_cols: Sequence[str]) -> Column:
    """Check that all ``required_cols`` are non-null and the rating is not NaN.

    Unlike ``dropna``, this supports predicate pushdown to a Parquet scan.
    """
    return reduce(and_, (F.col(name).isNotNull() for name in required_cols)) & ~F.isnan(
        "rating"
    )


def is_rating_in_range(
    min_rating: float = MIN_RATING, max_rating: float = MAX_RATING
) -> Column:
    """Check that the rating is within the inclusive bounds. It need not be a multiple of 0.5."""
    return F.col("rating").between(min_rating, max_rating)
