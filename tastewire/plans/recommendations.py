"""Queries that generate and evaluate recommendations from the saved model."""

from pyspark.sql import DataFrame, SparkSession

from tastewire.jobs.live import create_serving_jobs
from tastewire.jobs.training import precompute_recommendations
from tastewire.model import (
    approximate,
    corating,
    evaluation,
    fold_in,
    recommend,
    segments,
)
from tastewire.model.recommend import Recommender
from tastewire.plans.inputs import (
    read_live_ratings,
    model_in_service,
    new_output_path,
    replay_table,
    valid_history,
)
from tastewire.schemas import USER_ITEM_KEY
from tastewire.storage.tables import read_table
from tastewire.streaming.model_upkeep import FollowUps
from tastewire.streaming.serving import (
    FallbackFeed,
    PersonalTrendsFeed,
    RecommendationFeed,
)


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the top five items for every known user and write them to a table."""
    return precompute_recommendations(
        model_in_service(spark, data_dir), new_output_path(spark)
    )


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five items for each known user, excluding items in their historical or live ratings."""
    historical_pairs, live_pairs = (
        read_table(spark, data_dir, table_name).select(*USER_ITEM_KEY)
        for table_name in ("ratings", "interactions")
    )
    return _load_recommender(spark, data_dir).lists(
        seen=historical_pairs.union(live_pairs)
    )


def recommend_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in cold-start users from their live ratings and recommend five unseen items for each."""
    model = model_in_service(spark, data_dir)
    ratings = read_live_ratings(spark, data_dir)
    return Recommender(fold_in.build_new_user_model(model, ratings)).lists(
        seen=model.of_unknown_users(ratings)
    )


def approx_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top five items for every known user from a shortlist of candidate items."""
    return approximate.shortlist_recommendations(model_in_service(spark, data_dir))


def item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users for each item by predicted rating."""
    return recommend.recommend_users_for_items(model_in_service(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar items for each item in the saved model."""
    return recommend.find_similar_items(read_table(spark, data_dir, "item_factors"))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each user from the user factors."""
    return approximate.find_similar_users(read_table(spark, data_dir, "user_factors"))


def corated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, find the five items with the greatest overlap in raters."""
    return corating.find_corated_items(valid_history(spark, data_dir))


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of eight segments based on their latent factors."""
    return segments.segment_users(read_table(spark, data_dir, "user_factors"))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the recommendations against the items that users later rated highly in the stream."""
    return evaluation.evaluate_ranking(
        _load_recommender(spark, data_dir), read_live_ratings(spark, data_dir)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's exposure in the recommendations with its popularity."""
    return evaluation.compute_item_exposure(
        _load_recommender(spark, data_dir), valid_history(spark, data_dir)
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic through the serving job and return the recommendations for each batch's active users."""
    jobs = create_serving_jobs(
        spark, new_output_path(spark), model_in_service(spark, data_dir)
    )
    return replay_table(data_dir, "topic_records", *jobs)


def batch_latency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream in four slices and return each trigger's latency for its batches and users, including writes."""
    job = RecommendationFeed(
        spark, new_output_path(spark), model_in_service(spark, data_dir)
    )
    replay_table(data_dir, "interactions", job, least_slices=4)
    return job.latencies.read()


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model recommendations per batch, falling back to the batch's trending items for unknown users."""
    job = FallbackFeed(spark, new_output_path(spark), model_in_service(spark, data_dir))
    return replay_table(data_dir, "interactions", job)


def recommend_among_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each batch's top twenty trending items and return the top five for each known active user."""
    job = PersonalTrendsFeed(
        spark, new_output_path(spark), model_in_service(spark, data_dir)
    )
    return replay_table(data_dir, "interactions", job)


def recommendation_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users served in each batch who rate a recommended item within ten minutes."""
    job = FollowUps(spark, new_output_path(spark), model_in_service(spark, data_dir))
    return replay_table(data_dir, "interactions", job)


def _load_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    return Recommender(model_in_service(spark, data_dir))
