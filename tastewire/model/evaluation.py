"""Evaluation metrics for rating predictions and recommendations."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewire.model.factors import FactorModel
from tastewire.model.recommend import Recommender
from tastewire.operators.batches import BATCH_SECONDS
from tastewire.operators.frames import explode_by_entity, union_all
from tastewire.schemas import USER_ITEM_KEY

RMSE_THRESHOLD = 1.5
RELEVANCE_THRESHOLD = 4.0
FOLLOW_UP_SECONDS = 600


def squared_error() -> Column:
    error = F.col("prediction") - F.col("rating")
    return error * error


def rmse(condition: Column | None = None) -> Column:
    """Return the aggregate RMSE of rows with a prediction, optionally filtered by ``condition``; null if none."""
    return F.sqrt(
        F.avg(
            squared_error() if condition is None else F.when(condition, squared_error())
        )
    )


def evaluate_rmse(
    model: FactorModel, ratings: DataFrame, threshold: float = RMSE_THRESHOLD
) -> DataFrame:
    """Return one row with ``scored_rows``, ``cold_rows``, ``rmse`` and ``acceptable`` (RMSE <= ``threshold``)."""
    return model.score(ratings).agg(
        F.count("prediction").alias("scored_rows"),
        F.count_if(F.col("prediction").isNull()).alias("cold_rows"),
        rmse().alias("rmse"),
        (rmse() <= threshold).alias("acceptable"),
    )


def evaluate_by_entity(
    model: FactorModel, ratings: DataFrame, previous: FactorModel
) -> DataFrame:
    """Compute rating statistics and RMSE per user and item, flagging ids missing from ``previous`` as ``is_new``."""
    entity_metrics = (
        explode_by_entity(model.predict(ratings))
        .groupBy("side", "entity_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            rmse().alias("fit_rmse"),
        )
    )
    known_entities = previous.entities().select(
        "side", "entity_id", F.lit(True).alias("was_known")
    )
    return entity_metrics.join(known_entities, ["side", "entity_id"], "left").select(
        "side",
        "entity_id",
        "rating_count",
        "avg_rating",
        F.col("was_known").isNull().alias("is_new"),
        "fit_rmse",
    )


def evaluate_ranking(
    recommender: Recommender,
    events: DataFrame,
    relevance_threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG at k, averaged over known users with at least one relevant item."""
    k = recommender.k
    relevant_pairs = events.filter(F.col("rating") >= relevance_threshold).select(
        *USER_ITEM_KEY
    )
    combined = union_all(
        relevant_pairs.withColumn("liked", F.lit(True)),
        recommender.lists(relevant_pairs),
    )
    pairs = combined.groupBy(*USER_ITEM_KEY).agg(
        F.max("liked").alias("liked"), F.max("rank_no").alias("rank_no")
    )
    hit_rank = F.when(F.col("liked"), F.col("rank_no"))
    user_metrics = pairs.groupBy("user_id").agg(
        F.count("liked").alias("likes"),
        F.count(hit_rank).alias("hits"),
        F.coalesce(F.sum(1 / F.log2(hit_rank + 1)), F.lit(0.0)).alias("gain"),
    )
    idcg_by_rank = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    idcg = F.element_at(idcg_by_rank, F.least("likes", F.lit(k)).cast("int"))
    return user_metrics.join(recommender.model.users, "user_id", "left_semi").agg(
        F.count("*").alias("user_count"),
        F.avg(F.signum("hits")).alias("hit_rate"),
        F.avg(F.col("hits") / k).alias(f"precision_at_{k}"),
        F.avg(F.col("hits") / F.col("likes")).alias(f"recall_at_{k}"),
        F.avg(F.col("gain") / idcg).alias(f"ndcg_at_{k}"),
    )


def compute_item_exposure(recommender: Recommender, ratings: DataFrame) -> DataFrame:
    """Count how often each item in the model is recommended and ranked first, alongside its ``rating_count``."""
    model = recommender.model
    by_item = recommender.lists().groupBy("item_id")
    exposure = by_item.agg(
        F.count("*").alias("listed_users"),
        F.count_if(F.col("rank_no") == 1).alias("first_users"),
    )
    rating_counts = ratings.groupBy("item_id").agg(F.count("*").alias("rating_count"))
    items = (
        model.items.select("item_id")
        .join(exposure, "item_id", "left")
        .join(rating_counts, "item_id", "left")
        .fillna(0)
    )
    exposure_rate = F.col("listed_users") / max(1, model.user_count)
    return items.select(
        "item_id",
        "listed_users",
        "first_users",
        exposure_rate.alias("listed_share"),
        "rating_count",
    )


def match_ratings_to_recommendations(
    recommender: Recommender, batch_ratings: DataFrame
) -> DataFrame:
    """Return one row per batch and known active user; bit r - 1 of ``rated`` is set if they rated their rank-r item."""
    if recommender.k > 64:
        raise ValueError("follow-ups are tracked for lists of at most 64 items")
    rank_bits = recommender.lists(batch_ratings).select(
        *USER_ITEM_KEY, F.expr("shiftleft(1L, rank_no - 1)").alias("bit")
    )
    user_batches = (
        batch_ratings.join(rank_bits, list(USER_ITEM_KEY), "left")
        .groupBy("batch_start", "user_id")
        .agg(F.coalesce(F.bit_or("bit"), F.lit(0)).alias("rated"))
    )
    # Avoid skew by joining on user only after hot users have been aggregated to one row per batch.
    return user_batches.join(recommender.model.users, "user_id", "left_semi")


def compute_follow_up_metrics(
    user_batches: DataFrame,
    horizon: int = FOLLOW_UP_SECONDS,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Count the users served at the end of each batch and the recommended items they rated within ``horizon`` seconds.

    ``user_batches`` is the output of :func:`match_ratings_to_recommendations`.
    """
    if horizon % batch_seconds:
        raise ValueError("the horizon must be a whole number of batches")
    # Each user has one row per batch regardless of event volume, so hot users do not skew the window.
    horizon_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_seconds("batch_start"))
        .rangeBetween(batch_seconds, horizon)
    )
    follow_ups = user_batches.withColumn(
        "followed",
        F.coalesce(F.bit_count(F.bit_or("rated").over(horizon_window)), F.lit(0)),
    )
    return follow_ups.groupBy("batch_start").agg(
        F.count("*").alias("served_users"),
        F.count_if(F.col("followed") > 0).alias("followed_users"),
        F.sum("followed").alias("followed_items"),
    )
