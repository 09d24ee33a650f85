"""Event-time lateness, evaluated per batch so that results do not depend on trigger timing.

A batch's ``clock`` is the maximum event time of all earlier batches, and its watermark is that value minus the
allowed lateness. An event counts only in those of its windows that end after its batch's watermark.

The operators take *panes*: partial aggregates per batch and event-time slide interval. A pane has a
``batch_start``, its own start time as ``pane``, an ``interaction_count``, and its maximum event time as ``latest``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewire.functions.times import interval_start
from tastewire.operators.batches import batch_window
from tastewire.operators.frames import join_summary
from tastewire.operators.windows import SlidingWindowSpec, with_window_bounds
from tastewire.storage.scratch import materialize

LATENESS_SWEEP = (0, 10, 30, 60, 300, 3600)


def aggregate_event_time_panes(
    timestamped_events: DataFrame,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events with an ``event_time`` into panes, including ``rating_sum``, for each ``by`` group."""
    pane_start = interval_start(F.col("event_time"), window_spec.slide).alias("pane")
    panes = timestamped_events.groupBy(batch_window(), pane_start, *by).agg(
        F.count("*").alias("interaction_count"),
        F.sum("rating").alias("rating_sum"),
        F.max("event_time").alias("latest"),
    )
    return panes.withColumn("batch_start", F.col("window.start")).drop("window")


def explode_panes_to_windows(
    panes: DataFrame,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
    prior_max_event_time: Column | None = None,
) -> DataFrame:
    """Explode each pane into one row per window, with the window bounds and the batch's ``clock``.

    ``prior_max_event_time`` is the maximum event time of the batches preceding all those in ``panes``.
    """
    batches = panes.groupBy("batch_start").agg(F.max("latest").alias("latest"))
    # This unpartitioned window holds only one row per batch, regardless of event volume.
    preceding_window = Window.orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_time = F.greatest(
        F.max("latest").over(preceding_window), F.lit(prior_max_event_time)
    )
    panes_with_clock = join_summary(
        panes,
        batches.select("batch_start", max_event_time.alias("clock")),
        "batch_start",
    )
    return with_window_bounds(panes_with_clock.select(window_spec.over("pane"), "*"))


def is_window_open(max_event_time: Column, allowed_lateness: Column | int) -> Column:
    """Return whether a window ends after the watermark. True if ``max_event_time`` is null (no events seen yet)."""
    return F.coalesce(
        F.unix_seconds("window_end")
        > F.unix_seconds(max_event_time) - allowed_lateness,
        F.lit(True),
    )


def sweep_allowed_lateness(
    timestamped_events: DataFrame,
    lateness_values: Sequence[int] = LATENESS_SWEEP,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """For each ``lateness_s`` in ``lateness_values``, count events accepted by all, some and none of their windows."""
    pane_windows = explode_panes_to_windows(
        materialize(aggregate_event_time_panes(timestamped_events, window_spec)),
        window_spec,
    )
    pane_windows = pane_windows.withColumn(
        "lateness_s", F.explode(F.lit(sorted(set(lateness_values))))
    )
    panes = pane_windows.groupBy(
        "lateness_s", "batch_start", "pane", "interaction_count"
    ).agg(
        F.count_if(is_window_open(F.col("clock"), F.col("lateness_s"))).alias(
            "open_windows"
        )
    )

    def count_events_by_open_windows(min_open: int, max_open: int) -> Column:
        return F.sum(
            F.when(
                F.col("open_windows").between(min_open, max_open),
                F.col("interaction_count"),
            ).otherwise(0)
        )

    return panes.groupBy("lateness_s").agg(
        count_events_by_open_windows(window_spec.overlap, window_spec.overlap).alias(
            "whole_events"
        ),
        count_events_by_open_windows(1, window_spec.overlap - 1).alias(
            "partial_events"
        ),
        count_events_by_open_windows(0, 0).alias("lost_events"),
    )
