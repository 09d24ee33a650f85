"""Solve exactly for the user or item factors while holding the other side fixed."""

from dataclasses import replace
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.functions.vectors import dot, entries
from tastewire.model.factors import FactorModel
from tastewire.model.kernels import solve_non_negative
from tastewire.storage.scratch import materialize

REGULARISATION = 0.1


def solve_factors(
    model: FactorModel,
    ratings: DataFrame,
    side: str,
    regularisation: float = REGULARISATION,
) -> DataFrame:
    """Return each user's or item's ``rating_count``, optimal non-negative ``features`` and minimised ``loss``.

    The loss is the sum of squared errors plus ``regularisation`` times the rating count times the squared L2 norm.
    Spark partially aggregates the normal equations before the shuffle, so an id's ratings reduce to one small row.
    """
    fixed_side = "item" if side == "user" else "user"
    fixed_entries = entries(f"{fixed_side}_features", model.rank)
    penalty = f" + double({regularisation}) * count(*)"
    gram = (
        f"sum({a} * {b}){penalty if a == b else ''}"
        for a, b in combinations_with_replacement(fixed_entries, 2)
    )
    moment = (f"sum(rating * {entry})" for entry in fixed_entries)
    equations = (
        model.with_features(ratings, fixed_side)
        .groupBy(f"{side}_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.array(*map(F.expr, gram)).alias("gram"),
            F.array(*map(F.expr, moment)).alias("moment"),
            F.sum(F.pow("rating", 2)).alias("squares"),
        )
    )
    solved = equations.withColumn(
        "features", F.arrow_udf(solve_non_negative, "array<double>")("gram", "moment")
    )
    # At the minimum x'Gx equals m'x, so the loss simplifies to r'r - m'x.
    loss = F.col("squares") - dot("moment", "features", model.rank)
    return solved.select(f"{side}_id", "rating_count", "features", loss.alias("loss"))


def fold_in_users(
    model: FactorModel, ratings: DataFrame, regularisation: float = REGULARISATION
) -> DataFrame:
    """Compute factors for users missing from the model, using their valid ratings of known items."""
    return solve_factors(model, model.of_unknown_users(ratings), "user", regularisation)


def build_new_user_model(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Return a model with the same item factors and only the users returned by :func:`fold_in_users`."""
    users = fold_in_users(model, ratings).select(
        "user_id", F.col("features").cast("array<float>")
    )
    return replace(model, users=materialize(users))
