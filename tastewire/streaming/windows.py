"""Streaming jobs that each run a single windowed aggregation."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewire.operators.alerts import Thresholds, high_rated, detect_window_spikes
from tastewire.operators.windows import (
    SESSION_GAP,
    SlidingWindowSpec,
    aggregate_item_windows,
    compute_user_bursts,
    sessionise_events,
    estimate_window_cardinality,
)
from tastewire.storage.tables import read_output
from tastewire.streaming.batching import BatchJob, TriggerContext
from tastewire.streaming.clock import apply_arrival_watermark
from tastewire.streaming.job import NO_EMPTY_TRIGGERS_CONF, StreamJob
from tastewire.streaming.sinks import AppendTable, UpsertTable

_WINDOW_BOUNDS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP"
_ITEM_WINDOW_SCHEMA = f"{_WINDOW_BOUNDS_SCHEMA}, item_id BIGINT, interaction_count BIGINT, avg_rating DOUBLE, trending_score DOUBLE"


class ClosedWindows(StreamJob):
    """Appends each window to the Parquet table ``name`` once, with its final values, when the watermark passes it."""

    name: ClassVar[str]
    schema: ClassVar[str]
    state_rows_per_event = SlidingWindowSpec().overlap

    @abstractmethod
    def aggregate(self, events: DataFrame) -> DataFrame:
        """Aggregate complete, watermarked events into windows."""

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        windows = self.aggregate(apply_arrival_watermark(events, self.delay))
        return {
            self.name: windows.writeStream.format("parquet").option(
                "path", (self.folder / self.name).path
            )
        }

    def result(self) -> DataFrame:
        return read_output(self.folder / self.name, self.schema)


class HighRatedWindows(ClosedWindows):
    """Writes the sliding item windows whose final mean rating exceeds a threshold."""

    name = "high_rated_windows"
    schema = _ITEM_WINDOW_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = Thresholds.rating
    ):
        super().__init__(spark, folder)
        self.threshold = threshold

    def aggregate(self, events: DataFrame) -> DataFrame:
        return high_rated(aggregate_item_windows(events, "arrived_at"), self.threshold)


class UserSpikeWindows(BatchJob):
    """Detects user activity spikes in sliding windows, including bursts that span a batch boundary.

    User windows outnumber events and few are spikes, so they are not kept as state. Each is aggregated once, in
    the trigger that closes it.
    """

    name = "user_spike_windows"
    schema = f"{_WINDOW_BOUNDS_SCHEMA}, user_id BIGINT, interactions_count BIGINT, missed_by_batches BOOLEAN"
    memory = SlidingWindowSpec().length - SlidingWindowSpec().slide

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = Thresholds.activity
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self._spikes = AppendTable(self.folder / self.name, self.schema)

    def handle(self, context: TriggerContext) -> None:
        if context.has_closed:
            is_newly_closed = F.unix_seconds("window_end").between(
                context.closed_from + 1, context.closed_until
            )
            bursts = compute_user_bursts(context.events, "arrived_at").filter(
                is_newly_closed
            )
            self._spikes.append(
                detect_window_spikes(bursts, self.threshold), context.trigger
            )

    def result(self) -> DataFrame:
        return self._spikes.read()


class WindowAudience(ClosedWindows):
    """Estimates each sliding window's distinct users and items, with a few kilobytes of state per window."""

    name = "window_audience"
    schema = f"{_WINDOW_BOUNDS_SCHEMA}, event_count BIGINT, approx_users BIGINT, approx_items BIGINT"
    # All events in a window share one state row.
    state_rows_per_event = 0.01

    def aggregate(self, events: DataFrame) -> DataFrame:
        return estimate_window_cardinality(events, "arrived_at")


class UserSessions(ClosedWindows):
    """Groups each user's events into sessions separated by inactivity gaps."""

    name = "sessions"
    schema = (
        "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, "
        "event_count BIGINT, item_count BIGINT, avg_rating DOUBLE"
    )
    # Merge sessions locally first; otherwise every event of a hot user key would be shuffled to one task.
    settings: ClassVar = {
        name: {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }
    }

    def __init__(self, spark: SparkSession, folder: str, gap: int = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap

    def aggregate(self, events: DataFrame) -> DataFrame:
        return sessionise_events(events, self.gap)


class CurrentItemWindows(StreamJob):
    """Maintains a table of item windows, including open ones, by upserting only the rows each trigger changed."""

    settings: ClassVar = {"current_windows": NO_EMPTY_TRIGGERS_CONF}
    state_rows_per_event = 2 * SlidingWindowSpec().overlap

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            self.folder / "current_windows",
            _ITEM_WINDOW_SCHEMA,
            key=["window_start", "item_id"],
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        windows = aggregate_item_windows(
            apply_arrival_watermark(events, self.delay), "arrived_at"
        )
        return {
            "current_windows": windows.writeStream.outputMode("update").foreachBatch(
                self.table.upsert
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()
