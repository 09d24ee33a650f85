"""Running aggregations over the whole stream, without windowing."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewire.functions.times import interval_start, seconds_between
from tastewire.operators.events import filter_complete_events, filter_valid_events
from tastewire.operators.frames import explode_by_entity
from tastewire.storage.scratch import materialize
from tastewire.streaming.job import StreamJob
from tastewire.streaming.sinks import UpsertTable

HALF_LIFE = 600
HOT_KEY_MIN_SHARE = 0.01

_DECAYED_SCORE_SCHEMA = (
    "item_id BIGINT, interaction_count BIGINT, trending_score DOUBLE, decayed_score DOUBLE, "
    "as_of TIMESTAMP, last_at TIMESTAMP"
)
_RATING_DRIFT_SCHEMA = (
    "item_id BIGINT, live_count BIGINT, live_avg DOUBLE, history_count BIGINT, history_avg DOUBLE, "
    "overall_avg DOUBLE, rating_shift DOUBLE"
)


class DecayedTrending(StreamJob):
    """Maintains an exponentially decayed score per item: a rating's weight halves every ``half_life`` seconds.

    Each score is stored with an ``as_of`` timestamp and can be decayed to any later time, so a trigger updates
    only the items that it has events for.
    """

    def __init__(self, spark: SparkSession, folder: str, half_life: int = HALF_LIFE):
        super().__init__(spark, folder)
        self.half_life = half_life
        self.table = UpsertTable(
            self.folder / "decayed_scores", _DECAYED_SCORE_SCHEMA, merge=self._merge
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        ratings = filter_complete_events(events).select(
            "item_id", "rating", "arrived_at"
        )
        return {"decayed_scores": ratings.writeStream.foreachBatch(self._add)}

    def result(self) -> DataFrame:
        """Return every item's scores as of the latest event."""
        scores = self.table.read()
        latest_ts = scores.agg(F.max("last_at")).scalar()
        return scores.select(
            "item_id",
            "interaction_count",
            "trending_score",
            self._faded(latest_ts).alias("decayed_score"),
        )

    def _add(self, ratings: DataFrame, trigger_id: int) -> None:
        # Weights within one half-life bucket lie between 1 and 2, so they can be summed before the latest time is known.
        bucketed = ratings.withColumn(
            "as_of", interval_start(F.col("arrived_at"), self.half_life)
        )
        weight = F.pow(
            2.0, seconds_between(F.col("as_of"), F.col("arrived_at")) / self.half_life
        )
        scores = bucketed.groupBy("item_id", "as_of").agg(
            F.count("*").alias("interaction_count"),
            F.sum("rating").alias("trending_score"),
            F.sum(F.col("rating") * weight).alias("decayed_score"),
            F.max("arrived_at").alias("last_at"),
        )
        self.table.upsert(self._merge(scores), trigger_id)

    def _merge(self, scores: DataFrame) -> DataFrame:
        with_latest_ts = scores.withColumn(
            "now", F.max("last_at").over(Window.partitionBy("item_id"))
        )
        return with_latest_ts.groupBy("item_id").agg(
            *(
                F.sum(name).alias(name)
                for name in ("interaction_count", "trending_score")
            ),
            F.sum(self._faded(F.col("now"))).alias("decayed_score"),
            *(F.max("now").alias(name) for name in ("as_of", "last_at")),
        )

    def _faded(self, target_ts: Column) -> Column:
        return F.col("decayed_score") * F.pow(
            0.5, seconds_between(F.col("as_of"), target_ts) / self.half_life
        )


class ReceptionShift(StreamJob):
    """Measures rating drift by comparing each item's live ratings with its valid ratings in ``history``."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = history
        self.table = UpsertTable(
            self.folder / "reception", _RATING_DRIFT_SCHEMA, key=["item_id"]
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        history_totals = materialize(_aggregate_item_totals(self.history, "history"))
        joined = (
            _aggregate_item_totals(filter_valid_events(events), "live")
            .join(history_totals, "item_id", "left")
            .fillna(0)
        )
        live_avg = F.col("live_sum") / F.col("live_count")
        history_avg = F.try_divide("history_sum", "history_count")
        overall_avg = (F.col("live_sum") + F.col("history_sum")) / (
            F.col("live_count") + F.col("history_count")
        )
        drift = joined.withColumns(
            {
                "live_avg": live_avg,
                "history_avg": history_avg,
                "overall_avg": overall_avg,
                "rating_shift": live_avg - history_avg,
            }
        ).drop("live_sum", "history_sum")
        return {
            "reception": drift.writeStream.outputMode("update").foreachBatch(
                self.table.upsert
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


def _aggregate_item_totals(ratings: DataFrame, prefix: str) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        F.count("*").alias(f"{prefix}_count"), F.sum("rating").alias(f"{prefix}_sum")
    )


class HotKeys(StreamJob):
    """Detects items and users with at least ``share`` of all events, using one fixed-size sketch per entity type.

    The estimation error is less than 5% of ``share``, so every key at or above ``share`` is
    reported, and none below 90% of it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, share: float = HOT_KEY_MIN_SHARE
    ):
        super().__init__(spark, folder)
        self.share = share
        schema = "side STRING, total_events BIGINT, heaviest ARRAY<STRUCT<item BIGINT, count BIGINT>>"
        self.table = UpsertTable(self.folder / "hot_keys", schema, key=["side"])

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        # The error of a frequent-items sketch with m counters is at most 3.5 / m of the total.
        top_k = math.ceil(1 / (0.9 * self.share))
        num_counters = math.ceil(3.5 / (0.05 * self.share))
        by_entity_type = explode_by_entity(filter_complete_events(events)).groupBy(
            "side"
        )
        sketches = by_entity_type.agg(
            F.count("*").alias("total_events"),
            F.expr(f"approx_top_k(entity_id, {top_k}, {num_counters})").alias(
                "heaviest"
            ),
        )
        return {
            "hot_keys": sketches.writeStream.outputMode("update").foreachBatch(
                self.table.upsert
            )
        }

    def result(self) -> DataFrame:
        candidates = self.table.read().select(
            "*", F.inline("heaviest").alias("entity_id", "approx_events")
        )
        hot_keys = candidates.filter(
            F.col("approx_events") >= 0.95 * self.share * F.col("total_events")
        )
        return hot_keys.select("side", "entity_id", "total_events", "approx_events")
