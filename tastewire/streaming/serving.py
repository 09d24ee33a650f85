"""Streaming jobs that serve recommendations to active users."""

import logging
import time
from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.model.factors import FactorModel
from tastewire.model.recommend import LIST_LENGTH, Recommender
from tastewire.model.store import ModelStore
from tastewire.operators.alerts import (
    Thresholds,
    is_high_rated,
    detect_repeated_ratings,
)
from tastewire.operators.batches import (
    count_ratings_by_pair,
    get_top_trending_items,
    with_batch,
)
from tastewire.storage.scratch import materialize
from tastewire.streaming.batching import BatchJob, TriggerContext
from tastewire.streaming.job import StreamJob
from tastewire.streaming.sinks import AppendTable, show_first

log = logging.getLogger(__name__)

LATENCY_TARGET = 5.0

_RECOMMENDATION_SCHEMA = (
    "batch_start TIMESTAMP, user_id BIGINT, rank_no INT, item_id BIGINT, score DOUBLE"
)
_LATENCY_SCHEMA = (
    "trigger BIGINT, first_batch TIMESTAMP, last_batch TIMESTAMP, batch_count BIGINT, active_users BIGINT, "
    "latency_s DOUBLE, within_target BOOLEAN"
)
_TRENDING_SCHEMA = (
    "batch_start TIMESTAMP, rank_no INT, item_id BIGINT, interaction_count BIGINT, avg_rating DOUBLE, "
    "trending_score DOUBLE, high_rated BOOLEAN"
)
_REPEAT_RATING_SCHEMA = (
    "batch_start TIMESTAMP, user_id BIGINT, item_id BIGINT, rating_count BIGINT"
)


class ModelJob(StreamJob):
    """Base class for jobs that load a model once and cache it on the executors until they stop."""

    def __init__(
        self, spark: SparkSession, folder: str, model: FactorModel, k: int = LIST_LENGTH
    ):
        super().__init__(spark, folder)
        self.recommender = Recommender(model.cached(), k)

    def release(self) -> None:
        self.recommender.release()


class RecommendationFeed(ModelJob, BatchJob):
    """Writes recommendations for each known user once per batch, in the trigger that first sees them in that batch.

    ``source`` is a model, or a store whose latest model is reloaded between triggers without a restart.
    ``latencies`` records each trigger's latency (including the write), batch range and distinct user count.
    If ``console`` is set, the first rows of each trigger are also printed.
    """

    name = "recommendations"
    layout: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: FactorModel | ModelStore,
        k: int = LIST_LENGTH,
        latency_target: float = LATENCY_TARGET,
        console: bool = False,
    ):
        self._store = source if isinstance(source, ModelStore) else None
        self._version = self._store.version() if self._store else None
        super().__init__(
            spark, folder, self._store.load(self._version) if self._store else source, k
        )
        self.latency_target = latency_target
        echo = show_first if console else None
        self.served = AppendTable(
            self.folder / self.name,
            f"{_RECOMMENDATION_SCHEMA}, model_version INT",
            self.layout,
            echo=echo,
        )
        self.latencies = AppendTable(self.folder / "latencies", _LATENCY_SCHEMA)

    def handle(self, context: TriggerContext) -> None:
        if not context.has_fresh:
            return
        batch_users = (
            with_batch(context.events)
            .groupBy("batch_start", "user_id")
            .agg(F.every("is_fresh").alias("is_new"))
        )
        batch_users = materialize(batch_users.filter("is_new").drop("is_new"))
        if not batch_users.isEmpty():
            self._serve(batch_users, context.trigger)
            self._record_latency(batch_users, context)

    def result(self) -> DataFrame:
        return self.served.read().drop("model_version")

    def _serve(self, batch_users: DataFrame, trigger_id: int) -> None:
        self._take_up_new_model()
        recommendations = self.recommender.serve(batch_users)
        self.served.append(
            recommendations.withColumn(
                "model_version", F.lit(self._version).cast("int")
            ),
            trigger_id,
        )

    def _record_latency(self, batch_users: DataFrame, context: TriggerContext) -> None:
        latency = time.monotonic() - context.started
        within_target = latency < self.latency_target
        log.log(
            logging.INFO if within_target else logging.WARNING,
            "trigger %d was served in %.3f s",
            context.trigger,
            latency,
        )
        metrics = batch_users.agg(
            F.min("batch_start").alias("first_batch"),
            F.max("batch_start").alias("last_batch"),
            F.count_distinct("batch_start").alias("batch_count"),
            F.count_distinct("user_id").alias("active_users"),
            F.lit(latency).alias("latency_s"),
            F.lit(within_target).alias("within_target"),
        )
        self.latencies.append(metrics, context.trigger)

    def _take_up_new_model(self) -> None:
        version = self._store.version() if self._store else None
        if version != self._version:
            self.release()
            self.recommender = Recommender(
                self._store.load(version).cached(), self.recommender.k
            )
            self._version = version
            log.info("now serving model version %d", version)


class BatchHighlights(BatchJob):
    """Writes each batch's top trending items, with a high-rating flag, and its repeatedly rated user-item pairs."""

    name = "highlights"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = Thresholds(),
        console: bool = False,
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        echo = show_first if console else None
        self.trending = AppendTable(
            self.folder / "trending", _TRENDING_SCHEMA, echo=echo
        )
        self.repeats = AppendTable(
            self.folder / "repeats", _REPEAT_RATING_SCHEMA, echo=echo
        )

    def handle(self, context: TriggerContext) -> None:
        if context.has_closed:
            self._write(context.closed_tallies(), context.trigger)

    def result(self) -> DataFrame:
        return self.trending.read()

    def _write(self, batch_aggregates: DataFrame, trigger_id: int) -> None:
        trending_items = get_top_trending_items(batch_aggregates).withColumn(
            "high_rated", is_high_rated(self.thresholds.rating)
        )
        self.trending.append(trending_items, trigger_id)
        self.repeats.append(
            detect_repeated_ratings(
                count_ratings_by_pair(batch_aggregates), self.thresholds.repeats
            ),
            trigger_id,
        )


class TrendAwareFeed(ModelJob, BatchJob):
    """Writes recommendations that depend on a batch's trending items, and so must wait for the batch to close."""

    schema: ClassVar[str] = _RECOMMENDATION_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, model: FactorModel, k: int = LIST_LENGTH
    ):
        super().__init__(spark, folder, model, k)
        self.served = AppendTable(self.folder / self.name, self.schema)

    @abstractmethod
    def lists(self, batch_aggregates: DataFrame) -> DataFrame:
        """Return the recommendations for closed batches."""

    def handle(self, context: TriggerContext) -> None:
        if context.has_closed:
            self.served.append(self.lists(context.closed_tallies()), context.trigger)

    def result(self) -> DataFrame:
        return self.served.read()


class FallbackFeed(TrendAwareFeed):
    """Serves every active user: known users from the model, cold-start users from the batch's trending items."""

    name = "with_fallback"
    schema = f"{_RECOMMENDATION_SCHEMA}, origin STRING"

    def lists(self, batch_aggregates: DataFrame) -> DataFrame:
        return self.recommender.serve_with_fallback(batch_aggregates)


class PersonalTrendsFeed(TrendAwareFeed):
    """Ranks each batch's top trending items by predicted rating for each known active user."""

    name = "among_trending"

    def lists(self, batch_aggregates: DataFrame) -> DataFrame:
        return self.recommender.serve_among_trending(batch_aggregates)
