"""Jobs that monitor the serving model and retrain it as ratings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewire.functions.times import interval_start
from tastewire.model.als import AlsSettings, fit_als
from tastewire.model.evaluation import (
    FOLLOW_UP_SECONDS,
    RMSE_THRESHOLD,
    compute_follow_up_metrics,
    match_ratings_to_recommendations,
    squared_error,
)
from tastewire.model.factors import FactorModel
from tastewire.model.store import ModelStore
from tastewire.operators.batches import BATCH_SECONDS, get_active_users
from tastewire.operators.events import filter_valid_events
from tastewire.operators.ratings import get_latest_ratings, merge_live_ratings
from tastewire.schemas import USER_ITEM_KEY
from tastewire.session import sized_tasks
from tastewire.storage.scratch import materialize
from tastewire.streaming.batching import BatchJob, TriggerContext
from tastewire.streaming.serving import ModelJob, RecommendationFeed
from tastewire.streaming.sinks import (
    AppendTable,
    StateTable,
    UpsertTable,
    foreach_nonempty_batch,
)

RETRAINING_SECONDS = 3600

_COUNT_COLUMNS = (
    "event_count",
    "cold_user_events",
    "cold_item_events",
    "scored_events",
)
_ERROR_SCHEMA = ", ".join(
    [
        "minute_start TIMESTAMP",
        *(f"{name} BIGINT" for name in _COUNT_COLUMNS),
        "squared_error DOUBLE",
    ]
)
_FOLLOW_UP_SCHEMA = "batch_start TIMESTAMP, served_users BIGINT, followed_users BIGINT, followed_items BIGINT"
_LIVE_RATING_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, rating FLOAT, arrived_at TIMESTAMP"
)


class ModelErrorWatch(ModelJob):
    """Tracks the model's per-minute RMSE on live ratings and the number of cold-start ratings it cannot score."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        gate: float = RMSE_THRESHOLD,
    ):
        super().__init__(spark, folder, model)
        self.gate = gate
        self.table = UpsertTable(
            self.folder / "model_error", _ERROR_SCHEMA, merge=_aggregate_by_minute
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        minute_start = interval_start(F.col("arrived_at"), 60).alias("minute_start")
        ratings = filter_valid_events(events).select(
            minute_start, *USER_ITEM_KEY, "rating"
        )
        return {"model_error": foreach_nonempty_batch(ratings, self._measure)}

    def result(self) -> DataFrame:
        rmse = F.sqrt(F.try_divide("squared_error", "scored_events"))
        metrics = self.table.read().select(
            "minute_start", *_COUNT_COLUMNS, rmse.alias("rmse")
        )
        return metrics.withColumn("above_gate", F.col("rmse") > self.gate)

    def _measure(self, ratings: DataFrame, trigger: int) -> None:
        by_minute = self.recommender.model.score(ratings).groupBy("minute_start")
        metrics = by_minute.agg(
            F.count("*").alias("event_count"),
            F.count_if("is_cold_user").alias("cold_user_events"),
            F.count_if("is_cold_item").alias("cold_item_events"),
            F.count("prediction").alias("scored_events"),
            F.sum(squared_error()).alias("squared_error"),
        )
        self.table.upsert(metrics, trigger)


def _aggregate_by_minute(parts: DataFrame) -> DataFrame:
    return parts.groupBy("minute_start").agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "squared_error"))
    )


class FollowUps(ModelJob, BatchJob):
    """Counts, per batch, the served users who rate one of their recommended items within ``horizon`` seconds.

    A batch is written once this attribution window has elapsed, and only visits inside it are kept as state.
    Results are not final before then, so the job uses a long trigger interval.
    """

    name = "follow_ups"
    trigger = "2 minutes"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        horizon: int = FOLLOW_UP_SECONDS,
    ):
        super().__init__(spark, folder, model)
        self.horizon = horizon
        self.settled = AppendTable(self.folder / "follow_ups", _FOLLOW_UP_SCHEMA)
        self.waiting = StateTable(
            self.folder / "open_visits",
            "batch_start TIMESTAMP, user_id BIGINT, rated BIGINT",
        )

    def handle(self, context: TriggerContext) -> None:
        if context.has_closed:
            self._advance(
                materialize(
                    context.closed_tallies()
                    .select("batch_start", *USER_ITEM_KEY)
                    .distinct()
                ),
                context,
            )

    def finish(self) -> None:
        final_trigger = self.waiting.next_trigger()
        visits = self.waiting.before(final_trigger)
        self.settled.append(
            compute_follow_up_metrics(visits, self.horizon), final_trigger
        )
        self.waiting.hold(visits.limit(0), final_trigger)

    def result(self) -> DataFrame:
        return self.settled.read()

    def _advance(self, user_item_pairs: DataFrame, context: TriggerContext) -> None:
        visits = materialize(
            self.waiting.before(context.trigger).unionByName(
                match_ratings_to_recommendations(self.recommender, user_item_pairs)
            )
        )
        is_final = F.unix_seconds("batch_start") + self.horizon < context.closed_until
        self.settled.append(
            compute_follow_up_metrics(visits, self.horizon).filter(is_final),
            context.trigger,
        )
        self.waiting.hold(visits.filter(~is_final), context.trigger)


class RetrainingFeed(RecommendationFeed):
    """Serves recommendations for closed batches and periodically retrains on the valid ``history`` plus live ratings.

    Arrival time is divided into epoch-aligned periods of ``period`` seconds. Before a period's first batch is served, a
    model is trained on the ratings that arrived before the period and replaces the one in ``store``. This prevents data
    leakage: no batch is served by a model trained on that batch or later data. Trigger boundaries and restarts affect
    neither the models nor which batches they serve. Batches from before the stored model's period are skipped.
    """

    # A trigger's output is committed per model version before the next retraining, so a retry need not serve it again.
    layout = ("model_version",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        store: ModelStore,
        period: int = RETRAINING_SECONDS,
        als: AlsSettings = AlsSettings(),
        console: bool = False,
    ):
        if period <= 0 or period % BATCH_SECONDS:
            raise ValueError("the period must be a whole number of batches")
        super().__init__(spark, folder, store, console=console)
        self.history = history
        self.period = period
        self.als = als
        self.live = UpsertTable(
            self.folder / "live_ratings",
            _LIVE_RATING_SCHEMA,
            merge=_get_latest_by_arrival,
        )

    def handle(self, context: TriggerContext) -> None:
        if not context.has_closed:
            return
        ratings = filter_valid_events(context.closed_events()).select(
            *USER_ITEM_KEY, "rating", "arrived_at"
        )
        active_users = materialize(get_active_users(context.closed_tallies()))
        period_start_col = F.unix_seconds(
            interval_start(F.col("batch_start"), self.period)
        )
        for (period_start,) in sorted(
            active_users.select(period_start_col).distinct().collect()
        ):
            fitted_until = self._store.fitted_until()
            if period_start > fitted_until:
                self._refit(
                    self.live.read()
                    .unionByName(ratings)
                    .filter(F.unix_seconds("arrived_at") < period_start),
                    period_start,
                )
            if period_start >= fitted_until:
                self._serve(
                    active_users.filter(period_start_col == period_start),
                    context.trigger,
                )
        self._record_latency(active_users, context)
        self.live.upsert(_get_latest_by_arrival(ratings), context.trigger)

    def _refit(self, live_ratings: DataFrame, training_cutoff: int) -> None:
        if live_count := live_ratings.count():
            # Resize the tasks: they are sized for this trigger's events, which may be a small fraction of the training data.
            with sized_tasks(
                self.history.sparkSession, self.history.count() + live_count
            ):
                ratings = materialize(merge_live_ratings(self.history, live_ratings))
            self._store.save(fit_als(ratings, self.als), training_cutoff)


def _get_latest_by_arrival(ratings: DataFrame) -> DataFrame:
    return get_latest_ratings(ratings, "arrived_at")
