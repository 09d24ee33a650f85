"""Exact top-k recommendations from a factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.functions.vectors import is_nonzero
from tastewire.model.factors import FactorModel, get_factor_rank
from tastewire.model.matching import VectorIndex, repartition_for_scoring, search_cells
from tastewire.operators.batches import (
    get_active_users,
    compute_item_stats,
    get_top_trending_items,
)
from tastewire.operators.frames import join_summary, union_all
from tastewire.session import fits_broadcast
from tastewire.storage.scratch import materialize

LIST_LENGTH = 5
TRENDING_CANDIDATES = 20
RECOMMENDATION_COLUMNS = ("batch_start", "user_id", "rank_no", "item_id", "score")

_CELL_COLUMNS = ("cell", "id", "features")


class Recommender:
    """Serves recommendations from a factor model, reusing its item index across requests.

    Each user gets the top ``k`` items by unclipped score, with ties broken by lower item id. Unknown users get none.
    """

    def __init__(self, model: FactorModel, k: int = LIST_LENGTH):
        self.model = model
        self.k = k
        self.catalogue = VectorIndex(model.vectors("item"), model.rank)

    def release(self) -> None:
        """Free executor memory once this model is no longer in use."""
        self.catalogue.release()
        self.model.release()

    def lists(
        self, users: DataFrame | None = None, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return ``user_id``, ``rank_no``, ``item_id`` and ``score`` rows for ``users`` (all users by default).

        Previously rated items are included unless the user-item pair is in ``seen``.
        """
        queries = self.model.vectors("user")
        if users is not None:
            queries = queries.join(
                users.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi"
            )
        excluded = (
            None
            if seen is None
            else seen.select("user_id", "item_id").dropna().toDF("id", "match_id")
        )
        matches = self.catalogue.search(
            repartition_for_scoring(queries, self.model.user_count), self.k, excluded
        )
        return matches.toDF("user_id", "rank_no", "item_id", "score")

    def serve(self, active_users: DataFrame) -> DataFrame:
        """Recommend items for each distinct ``batch_start`` and ``user_id``, scoring each user once across batches."""
        return active_users.join(self.lists(active_users), "user_id").select(
            *RECOMMENDATION_COLUMNS
        )

    def serve_with_fallback(self, interaction_stats: DataFrame) -> DataFrame:
        """Recommend items for every active user, falling back to the batch's trending items for cold-start users."""
        active_users = materialize(get_active_users(interaction_stats))
        cold_start_users = active_users.join(self.model.users, "user_id", "left_anti")
        trending = get_top_trending_items(interaction_stats, self.k).withColumnRenamed(
            "trending_score", "score"
        )
        return union_all(
            self.serve(active_users).withColumn("origin", F.lit("model")),
            join_summary(cold_start_users, trending, "batch_start").select(
                *RECOMMENDATION_COLUMNS, F.lit("trending").alias("origin")
            ),
        )

    def serve_among_trending(
        self, interaction_stats: DataFrame, num_candidates: int = TRENDING_CANDIDATES
    ) -> DataFrame:
        """Recommend items for each known active user from the batch's top ``num_candidates`` trending items.

        A batch's event count, computed with its trending items, bounds its user count and sets the number of tiles.
        """
        cell = F.unix_seconds("batch_start")

        def to_cell_vectors(df: DataFrame, side: str) -> DataFrame:
            features_df = self.model.with_features(df, side)
            return features_df.select(cell, f"{side}_id", f"{side}_features").toDF(
                *_CELL_COLUMNS
            )

        # Trending items and batch totals use the same per-item aggregates, so they share one scan and shuffle.
        aggregations = (
            F.sum(name).alias(name) for name in ("interaction_count", "trending_score")
        )
        totals = (
            compute_item_stats(interaction_stats)
            .groupBy("batch_start")
            .agg(*aggregations)
        )
        trending = get_top_trending_items(interaction_stats, num_candidates).select(
            "batch_start", "rank_no", "item_id"
        )
        trending_and_totals = materialize(union_all(trending, totals))
        items = to_cell_vectors(
            trending_and_totals.filter("rank_no IS NOT NULL"), "item"
        )
        event_counts = (
            trending_and_totals.filter("rank_no IS NULL")
            .select(cell, "interaction_count")
            .toDF("cell", "count")
        )

        if fits_broadcast(
            interaction_stats.sparkSession, self.model.size_bytes("user")
        ):
            # The broadcast join needs no shuffle and drops unknown users before the one that follows.
            active_users = get_active_users(
                self.model.with_features(interaction_stats, "user")
            )
        else:
            # Materialize because the shuffle join reads its input twice, first to detect skewed keys.
            active_users = materialize(get_active_users(interaction_stats))
        matches = search_cells(
            to_cell_vectors(active_users, "user"),
            items,
            self.k,
            few_candidates=True,
            most_queries=event_counts,
        )
        return matches.select(
            F.timestamp_seconds("cell"), "id", "rank_no", "match_id", "score"
        ).toDF(*RECOMMENDATION_COLUMNS)


def recommend_users_for_items(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Return the ``k`` users with the highest predicted rating for each item."""
    user_index = VectorIndex(model.vectors("user"), model.rank)
    matches = user_index.search(model.vectors("item"), k, query_count=model.item_count)
    return matches.toDF("item_id", "rank_no", "user_id", "score")


def find_similar_items(item_factors: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each item's ``k`` nearest other items by cosine similarity, ignoring items with a zero vector."""
    items = item_factors.withColumnRenamed("item_id", "id").filter(
        is_nonzero("features")
    )
    index = VectorIndex(items, get_factor_rank(items), cosine=True, skip_self=True)
    return index.search(repartition_for_scoring(items, index.size), k).toDF(
        "item_id", "rank_no", "similar_item_id", "similarity"
    )
