"""Sliding-window item trends and user activity for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.functions.times import format_utc_timestamp
from tastewire.operators.alerts import Thresholds, is_high_rated
from tastewire.operators.windows import (
    SlidingWindowSpec,
    aggregate_entity_windows,
    with_window_bounds,
)
from tastewire.session import default_settings
from tastewire.storage.dated import (
    DATE_PARTITION_COLUMNS,
    format_until_partition,
    with_date_and_hour,
)
from tastewire.storage.scratch import materialize
from tastewire.streaming.batching import BatchJob, TriggerContext
from tastewire.streaming.sinks import AppendTable, show_first

_CHANGE_SCHEMA = (
    "feed STRING, trigger BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, entity_id BIGINT, "
    "event_count BIGINT, avg_rating DOUBLE, trending_score DOUBLE"
)
_OUTPUT_SCHEMA = (
    "side STRING, window STRUCT<start TIMESTAMP, end TIMESTAMP>, item_id BIGINT, user_id BIGINT, "
    "interactions_count BIGINT, avg_rating DOUBLE, interaction_count BIGINT, trending_score DOUBLE"
)
# One concurrent writer per feed avoids sorting each task's rows by feed. The shuffle files are never reused.
_FEED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class WindowAnalytics(BatchJob):
    """Appends each closed item and user window exactly once, as JSON Lines, to ``item_path`` and ``user_path``.

    The output is partitioned by window end. If ``emit_changes`` is set, each trigger also emits the updated windows,
    including open ones, as the change feeds ``item``, ``high_rated`` and ``user``. These go to the ``changes`` table,
    or to the console if ``console`` is set. Both outputs share a single aggregation.
    """

    name = "windows"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_spec: SlidingWindowSpec = SlidingWindowSpec(),
        rating_threshold: float = Thresholds.rating,
        emit_changes: bool = True,
        console: bool = False,
    ):
        super().__init__(spark, folder)
        self.sliding = window_spec
        self.rating_threshold = rating_threshold
        self.emit_changes = emit_changes
        self.console = console
        self.memory = window_spec.length
        self.changes = AppendTable(self.folder / "changes", _CHANGE_SCHEMA, ["feed"])
        self._closed = AppendTable(
            self.folder / "windows",
            _OUTPUT_SCHEMA,
            ["side", *DATE_PARTITION_COLUMNS],
            "json",
        )
        self.item_path, self.user_path = (
            (self._closed.folder / f"side={side}").path for side in ("item", "user")
        )

    def handle(self, context: TriggerContext) -> None:
        window_end = F.unix_seconds("window_end")
        windows = aggregate_entity_windows(
            context.events, "arrived_at", "is_fresh", self.sliding
        ).filter(window_end > context.closed_from)
        if self.emit_changes and context.has_fresh:
            windows = self._emit_and_keep(windows, context.trigger)
        if context.has_closed:
            output_rows = _to_output_rows(
                windows.filter(window_end <= context.closed_until)
            )
            dated_rows = with_date_and_hour(
                output_rows, format_utc_timestamp(F.col("window.end"))
            )
            self._closed.append_as(
                dated_rows, format_until_partition(context.closed_until)
            )

    def result(self) -> DataFrame:
        """Return the closed item and user windows, distinguished by the ``side`` column."""
        return with_window_bounds(self._closed.read()).select(
            "side",
            F.coalesce("item_id", "user_id").alias("entity_id"),
            "window_start",
            "window_end",
            F.coalesce("interaction_count", "interactions_count").alias("event_count"),
            "avg_rating",
            "trending_score",
            F.when(F.col("side") == "item", is_high_rated(self.rating_threshold)).alias(
                "high_rated"
            ),
        )

    def _emit_and_keep(self, windows: DataFrame, trigger: int) -> DataFrame:
        """Emit the updated windows and return all ``windows`` materialized, to avoid recomputing the aggregation.

        In the first trigger, which reads an entire backfill, every window is new. The change feeds then serve as the
        materialized copy, unless they already contain rows from a previous run.
        """
        if trigger == 0 and not self.console and not self.changes.folder.exists():
            self._emit(windows.drop("is_fresh"), trigger)
            return self.changes.read_trigger(
                trigger, ["feed=item", "feed=user"]
            ).withColumnRenamed("feed", "side")
        windows = materialize(windows)
        self._emit(windows.filter("is_fresh").drop("is_fresh"), trigger)
        return windows

    def _emit(self, updated_windows: DataFrame, trigger: int) -> None:
        is_high_rated_item = (F.col("side") == "item") & is_high_rated(
            self.rating_threshold
        )
        feeds = F.when(is_high_rated_item, F.lit(["item", "high_rated"])).otherwise(
            F.array("side")
        )
        changes = updated_windows.select(F.explode(feeds).alias("feed"), "*").drop(
            "side"
        )
        if self.console:
            show_first(changes)
        else:
            with default_settings(changes.sparkSession, _FEED_WRITE_CONF):
                self.changes.append(changes, trigger)


def _to_output_rows(windows: DataFrame) -> DataFrame:
    """Project item and user windows onto one output schema. JSON omits nulls, so each keeps only its own fields."""
    is_item = F.col("side") == "item"
    return windows.select(
        "side",
        F.struct(
            F.col("window_start").alias("start"), F.col("window_end").alias("end")
        ).alias("window"),
        F.when(is_item, F.col("entity_id")).alias("item_id"),
        F.when(~is_item, F.col("entity_id")).alias("user_id"),
        F.when(~is_item, F.col("event_count")).alias("interactions_count"),
        "avg_rating",
        F.when(is_item, F.col("event_count")).alias("interaction_count"),
        "trending_score",
    )
