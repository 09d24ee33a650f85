"""Exact quantiles without a global sort."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 12


def exact_quantile(df: DataFrame, column: str, probability: float) -> int | None:
    """Return the smallest value of an integer ``column`` whose cumulative distribution is at least ``probability``.

    Each pass builds a histogram of about 4,096 buckets and narrows the range to the bucket containing the quantile,
    so six passes are enough for any 64-bit values. Returns ``None`` if there are no non-null values.
    """
    value = F.col(column)
    agg_exprs = (
        F.count(value).alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    count, low, high = df.agg(*agg_exprs).first()
    target_rank = math.ceil(Fraction(str(probability)) * count)
    while low != high:
        shift = max(0, (high - low).bit_length() - _BUCKET_BITS)
        buckets = (
            df.filter(value.between(low, high))
            .groupBy(F.shiftright(value, shift))
            .agg(*agg_exprs)
        )
        for _, count, low, high in sorted(buckets.collect()):
            if target_rank <= count:
                break
            target_rank -= count
    return low
