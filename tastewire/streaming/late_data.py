"""Event-time item windows with a watermark that is independent of trigger boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewire.operators.events import ALLOWED_LATENESS, with_event_time
from tastewire.operators.lateness import (
    aggregate_event_time_panes,
    is_window_open,
    explode_panes_to_windows,
)
from tastewire.operators.windows import SlidingWindowSpec
from tastewire.schemas import EVENT_FIELDS
from tastewire.streaming.clock import apply_arrival_watermark
from tastewire.streaming.job import StreamJob
from tastewire.streaming.sinks import AppendTable, StateTable, foreach_nonempty_batch

_KEY_COLUMNS = ("window_start", "window_end", "item_id")
_WINDOW_COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, item_id BIGINT, interaction_count BIGINT"


class EventTimeWindows(StreamJob):
    """Writes each event-time item window exactly once, excluding events that arrived after it closed.

    Spark advances its built-in watermark between triggers, so the set of late events would vary with load and on
    every replay. That watermark is therefore used only to close arrival-time batches, and lateness is evaluated per
    batch by :mod:`tastewire.operators.lateness`. Only open windows are kept as state.
    """

    state_rows_per_event = 1

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: int = ALLOWED_LATENESS,
        window_spec: SlidingWindowSpec = SlidingWindowSpec(),
    ):
        super().__init__(spark, folder)
        self.lateness = allowed_lateness
        self.sliding = window_spec
        self.closed = AppendTable(
            self.folder / "event_time_windows",
            f"{_WINDOW_COUNT_SCHEMA}, avg_rating DOUBLE",
        )
        self.open = StateTable(
            self.folder / "open_windows",
            f"{_WINDOW_COUNT_SCHEMA}, rating_sum DOUBLE, latest TIMESTAMP",
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        watermarked = apply_arrival_watermark(
            with_event_time(events), self.delay, [*EVENT_FIELDS, "event_time"]
        )
        panes = aggregate_event_time_panes(watermarked, self.sliding, by=["item_id"])
        return {"event_time_windows": foreach_nonempty_batch(panes, self._advance)}

    def finish(self) -> None:
        final_trigger = self.open.next_trigger()
        open_windows = self.open.before(final_trigger)
        self._close(open_windows, final_trigger)
        self.open.hold(open_windows.limit(0), final_trigger)

    def result(self) -> DataFrame:
        return self.closed.read()

    def _advance(self, panes: DataFrame, trigger: int) -> None:
        # The latest event's windows are always open, so the state also gives the maximum event time seen so far.
        previous_state = self.open.before(trigger)
        on_time_rows = explode_panes_to_windows(
            panes, self.sliding, _get_max_event_time(previous_state)
        ).filter(is_window_open(F.col("clock"), self.lateness))
        windows = (
            previous_state.union(on_time_rows.select(*previous_state.columns))
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.sum("interaction_count").alias("interaction_count"),
                F.sum("rating_sum").alias("rating_sum"),
                F.max("latest").alias("latest"),
            )
        )
        is_open = is_window_open(
            F.greatest(_get_max_event_time(previous_state), _get_max_event_time(panes)),
            self.lateness,
        )
        self._close(windows.filter(~is_open), trigger)
        self.open.hold(windows.filter(is_open), trigger)

    def _close(self, windows: DataFrame, trigger: int) -> None:
        avg_rating = F.col("rating_sum") / F.col("interaction_count")
        self.closed.append(
            windows.select(
                *_KEY_COLUMNS, "interaction_count", avg_rating.alias("avg_rating")
            ),
            trigger,
        )


def _get_max_event_time(df: DataFrame) -> Column:
    return df.agg(F.max("latest")).scalar()
