"""Queries for model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.jobs import training
from tastewire.model.als import TrainingSet
from tastewire.model.baseline import fit_biases
from tastewire.model.evaluation import RMSE_THRESHOLD, evaluate_rmse
from tastewire.model.export import ModelExport
from tastewire.model.factors import explode_features
from tastewire.model.fold_in import fold_in_users
from tastewire.model.store import ModelStore
from tastewire.model.tuning import HoldoutSplit, backtest
from tastewire.plans.inputs import (
    read_live_ratings,
    model_in_service,
    new_output_path,
    replay_table,
    valid_history,
)
from tastewire.storage.tables import create_literal_df, read_table, table_path
from tastewire.streaming.model_upkeep import ModelErrorWatch, RetrainingFeed
from tastewire.streaming.serving import RecommendationFeed

_ATTEMPT_SCHEMA = (
    "gate DOUBLE, attempt INT, model_rank INT, rounds INT, regularisation DOUBLE, "
    "scored_rows BIGINT, rmse DOUBLE, kept BOOLEAN"
)


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV export and return the counts and error metrics."""
    return training.train_recommender(
        spark, table_path(data_dir, "rating_lines"), new_output_path(spark)
    ).summary


def train_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV export and return each streamed user's recommendations with the number of batches served."""
    model_path = new_output_path(spark)
    training.train_if_missing(spark, table_path(data_dir, "rating_lines"), model_path)
    feed = RecommendationFeed(
        spark, new_output_path(spark), ModelStore(spark, model_path).load()
    )
    recs = replay_table(data_dir, "interactions", feed).groupBy(
        "user_id", "rank_no", "item_id", "score"
    )
    return recs.agg(F.count("*").alias("batch_count")).select(
        "user_id", "rank_no", "batch_count", "item_id", "score"
    )


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on all valid historical ratings and return the latent factors."""
    training_set = TrainingSet(valid_history(spark, data_dir))
    factors = (
        training_set.fit().entities().join(training_set.counts, ["side", "entity_id"])
    )
    return explode_features(factors).select(
        "side", "entity_id", "dim", "rating_count", "weight"
    )


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict valid historical ratings with the saved model, excluding cold-start users and items."""
    return model_in_service(spark, data_dir).predict(valid_history(spark, data_dir))


def als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE on valid historical ratings and check it against the threshold."""
    return evaluate_rmse(
        model_in_service(spark, data_dir), valid_history(spark, data_dir)
    )


def als_retune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training attempts on one split at the default RMSE threshold and at 0, which forces a refit."""
    holdout = HoldoutSplit(valid_history(spark, data_dir))
    rows = []
    for threshold in (RMSE_THRESHOLD, 0.0):
        trials = holdout.gated_fit(threshold)
        for attempt, trial in enumerate(trials, 1):
            params = (
                trial.settings.rank,
                trial.settings.iterations,
                trial.settings.regularisation,
            )
            rows.append(
                (
                    threshold,
                    attempt,
                    *params,
                    trial.scored_rows,
                    trial.test_rmse,
                    attempt == len(trials),
                )
            )
    return create_literal_df(spark, rows, _ATTEMPT_SCHEMA)


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors for two ranks and two regularisation values on one split, saving the best model."""
    return training.search_settings(
        read_table(spark, data_dir, "ratings"), new_output_path(spark)
    )


def als_temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest 20% of historical ratings with a model trained on the rest."""
    return backtest(valid_history(spark, data_dir))


def als_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on historical and live ratings, replace the saved model and return fit metrics per user and item."""
    store = _copy_saved_model(spark, data_dir)
    return training.refresh_model(
        *(read_table(spark, data_dir, name) for name in ("ratings", "interactions")),
        store
    )


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use live ratings to compare the saved model with one trained on historical ratings, and promote the better."""
    tables = (read_table(spark, data_dir, name) for name in ("ratings", "interactions"))
    return training.promote_if_better(*tables, _copy_saved_model(spark, data_dir))


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved model, reload it with MLlib and return its weights with their stored IDs."""
    export = ModelExport(spark, new_output_path(spark))
    export.write(model_in_service(spark, data_dir))
    return explode_features(export.read()).select(
        "side", "entity_id", "dim", "stored_id", "is_remapped", "weight"
    )


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latent factors for users who have live ratings but are missing from the saved model."""
    factors = fold_in_users(
        model_in_service(spark, data_dir), read_live_ratings(spark, data_dir)
    )
    return explode_features(factors).select(
        "user_id", "dim", "rating_count", "weight", "loss"
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the bias model and return the baseline rating for each user and item."""
    return fit_biases(valid_history(spark, data_dir))


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's per-minute RMSE and cold-start counts on live ratings."""
    job = ModelErrorWatch(
        spark, new_output_path(spark), model_in_service(spark, data_dir)
    )
    return replay_table(data_dir, "interactions", job)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return served recommendations with their ``model_version``, retraining at each full hour of arrival time."""
    store = _copy_saved_model(spark, data_dir)
    feed = RetrainingFeed(
        spark, new_output_path(spark), valid_history(spark, data_dir), store
    )
    replay_table(data_dir, "interactions", feed)
    return feed.served.read()


def _copy_saved_model(spark: SparkSession, data_dir: str) -> ModelStore:
    store = ModelStore(spark, new_output_path(spark))
    store.save(model_in_service(spark, data_dir))
    return store
