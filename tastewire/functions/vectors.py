"""Vector arithmetic on fixed-length array columns, referenced by name.

Sums are unrolled because ``aggregate`` and ``zip_with`` are interpreted and do not support code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def entries(vector_col: str, rank: int) -> list[str]:
    """Return SQL expressions for the first ``rank`` elements of ``vector_col``, cast to double."""
    return [f"double(get({vector_col}, {dim}))" for dim in range(rank)]


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two vectors in double precision."""
    return F.expr(
        " + ".join(
            f"{a} * {b}" for a, b in zip(entries(left, rank), entries(right, rank))
        )
    )


def squared_distance(left: Sequence[str], right: Sequence[str]) -> Column:
    """Compute the squared Euclidean distance between two points whose coordinates are SQL expressions."""
    return F.expr(" + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right)))


def mean_vector(vector_col: str, rank: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean, in double precision."""
    return F.array(*(F.expr(f"avg({entry})") for entry in entries(vector_col, rank)))


def is_nonzero(vector_col: str) -> Column:
    """Check that ``vector_col`` has at least one nonzero element."""
    return (F.array_max(vector_col) != 0) | (F.array_min(vector_col) != 0)
