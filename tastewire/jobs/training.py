"""Jobs that train models and generate recommendations."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.model.als import AlsSettings, fit_als
from tastewire.model.evaluation import RMSE_THRESHOLD, evaluate_by_entity, squared_error
from tastewire.model.factors import FactorModel
from tastewire.model.fold_in import build_new_user_model
from tastewire.model.recommend import Recommender
from tastewire.model.store import ModelStore
from tastewire.model.tuning import PARAM_GRID, HoldoutSplit
from tastewire.operators.events import filter_valid_events
from tastewire.operators.ratings import (
    SEED,
    get_preview_users,
    merge_live_ratings,
    sample_ratings,
    filter_valid_ratings,
)
from tastewire.schemas import USER_ITEM_KEY
from tastewire.session import sized_tasks
from tastewire.sources.ratings_csv import read_ratings_csv
from tastewire.storage.scratch import materialize, scratch_scope
from tastewire.storage.tables import create_literal_df

_SUMMARY_SCHEMA = (
    "valid_rows BIGINT, train_rows BIGINT, test_rows BIGINT, scored_rows BIGINT, first_rmse DOUBLE, "
    "refitted BOOLEAN, model_rank INT, final_rmse DOUBLE, train_rmse DOUBLE"
)
_SEARCH_SCHEMA = (
    "model_rank INT, regularisation DOUBLE, valid_rows BIGINT, scored_rows BIGINT, "
    "train_rmse DOUBLE, test_rmse DOUBLE, is_best BOOLEAN"
)
_PROMOTION_SCHEMA = (
    "model_name STRING, user_count BIGINT, item_count BIGINT, covered_rows BIGINT, shared_rows BIGINT, "
    "rmse DOUBLE, in_service BOOLEAN"
)


@dataclass(frozen=True)
class TrainingReport:
    """A one-row summary of counts and RMSE, plus the saved model's recommendations for a few training users."""

    summary: DataFrame
    preview: DataFrame


@scratch_scope()
def train_recommender(
    spark: SparkSession,
    csv_path: str,
    model_path: str,
    sample_fraction: float = 1.0,
    gate: float = RMSE_THRESHOLD,
    seed: int = SEED,
) -> TrainingReport:
    """Clean and split CSV ratings, train, retrain once if test RMSE exceeds ``gate``, and save the final model."""
    ratings = sample_ratings(
        filter_valid_ratings(read_ratings_csv(spark, csv_path)), sample_fraction, seed
    )
    holdout = HoldoutSplit(ratings, seed=seed)
    trials = holdout.gated_fit(gate)
    first, final = trials[0], trials[-1]
    store = ModelStore(spark, model_path)
    store.save(final.model)

    recommendations = Recommender(store.load()).lists(get_preview_users(holdout.train))
    preview = spark.createDataFrame(recommendations.toArrow()).orderBy(
        "user_id", "rank_no"
    )
    metrics = (
        first.test_rmse,
        final is not first,
        final.settings.rank,
        final.test_rmse,
        final.train_rmse,
    )
    return TrainingReport(
        create_literal_df(
            spark, [(*holdout.counts, first.scored_rows, *metrics)], _SUMMARY_SCHEMA
        ),
        preview,
    )


@scratch_scope()
def train_if_missing(spark: SparkSession, csv_path: str, model_path: str) -> None:
    """Train on all valid CSV ratings and save the model, unless a saved model already exists."""
    store = ModelStore(spark, model_path)
    if not store.version():
        ratings = filter_valid_ratings(
            read_ratings_csv(spark, csv_path, numbered=False)
        )
        store.save(fit_als(materialize(ratings.select(*USER_ITEM_KEY, "rating"))))


@scratch_scope()
def search_settings(
    ratings: DataFrame, model_path: str, param_grid: Sequence[AlsSettings] = PARAM_GRID
) -> DataFrame:
    """Run a grid search on one holdout split, save the best model and return the metrics for every trial."""
    spark = ratings.sparkSession
    holdout = HoldoutSplit(filter_valid_ratings(ratings))
    trials = holdout.search(param_grid)
    ModelStore(spark, model_path).save(trials[0].model)
    rows = []
    for trial in trials:
        settings = trial.settings
        counts = (holdout.counts.valid_rows, trial.scored_rows)
        metrics = trial.train_rmse, trial.test_rmse
        rows.append(
            (
                settings.rank,
                settings.regularisation,
                *counts,
                *metrics,
                trial is trials[0],
            )
        )
    return create_literal_df(spark, rows, _SEARCH_SCHEMA)


def refresh_model(
    history: DataFrame, events: DataFrame, store: ModelStore
) -> DataFrame:
    """Retrain on history merged with live events, replace the model in ``store`` and return per-entity metrics."""
    spark = history.sparkSession
    with sized_tasks(spark, history.count() + events.count()):
        ratings = materialize(
            merge_live_ratings(
                filter_valid_ratings(history), filter_valid_events(events)
            )
        )
    model = fit_als(ratings)
    with sized_tasks(spark, ratings.count()):
        report = materialize(evaluate_by_entity(model, ratings, previous=store.load()))
    store.save(model)
    return report


@scratch_scope()
def promote_if_better(
    history: DataFrame,
    events: DataFrame,
    store: ModelStore,
    gate: float = RMSE_THRESHOLD,
) -> DataFrame:
    """Train a candidate on ``history`` and promote it only if it beats the stored model's RMSE on ``events``.

    Both models are evaluated on the valid events that both can score. The candidate's RMSE must not exceed ``gate``.
    The comparison is returned and appended as JSON Lines to the store's ``promotions`` directory.
    """
    models = {
        "current": store.load(),
        "candidate": fit_als(filter_valid_ratings(history)),
    }
    errors = filter_valid_events(events).select(*USER_ITEM_KEY, "rating")
    for name, model in models.items():
        errors = model.score(errors).select(
            *errors.columns, squared_error().alias(name)
        )
    is_scored_by_both = F.isnotnull("current") & F.isnotnull("candidate")
    shared_count, scored_counts, rmse = errors.agg(
        F.count_if(is_scored_by_both),
        F.struct(*(F.count(name).alias(name) for name in models)),
        F.struct(
            *(
                F.sqrt(F.avg(F.when(is_scored_by_both, F.col(name)))).alias(name)
                for name in models
            )
        ),
    ).first()
    winner = (
        "candidate"
        if shared_count and rmse.candidate <= gate and rmse.candidate < rmse.current
        else "current"
    )
    rows = [
        (
            name,
            model.user_count,
            model.item_count,
            scored_counts[name],
            shared_count,
            rmse[name],
            name == winner,
        )
        for name, model in models.items()
    ]
    if winner == "candidate":
        store.save(models[winner])
    comparison = create_literal_df(store.spark, rows, _PROMOTION_SCHEMA)
    audit_log = comparison.withColumns(
        {"decided_at": F.current_timestamp(), "version": F.lit(store.version())}
    )
    audit_log.write.mode("append").json((store.folder / "promotions").path)
    return comparison


@scratch_scope()
def admit_newcomers(events: DataFrame, store: ModelStore) -> int:
    """Fold new users from ``events`` into the model in ``store`` without retraining. Return the number added."""
    model = store.load()
    new_user_model = build_new_user_model(model, filter_valid_events(events))
    if new_user_model.user_count:
        store.save(replace(model, users=model.users.unionByName(new_user_model.users)))
    return new_user_model.user_count


def precompute_recommendations(
    model: FactorModel, output_path: str, users: DataFrame | None = None
) -> DataFrame:
    """Write recommendations for ``users`` (default: all users in the model) to a new table and return it."""
    recommendations = Recommender(model).lists(users)
    recommendations.write.parquet(output_path)
    return recommendations.sparkSession.read.schema(recommendations.schema).parquet(
        output_path
    )
