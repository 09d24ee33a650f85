"""Sliding window and session aggregations.

All except :func:`aggregate_entity_windows` and :func:`compute_rank_changes` support both batch and streaming input.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewire.functions.scores import ranking_order, trending_score
from tastewire.functions.times import interval_start, seconds
from tastewire.operators.frames import explode_by_entity

SESSION_GAP = 60
# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Half-open, epoch-aligned windows of ``length`` seconds that start every ``slide`` seconds."""

    length: int = 30
    slide: int = 10

    def __post_init__(self):
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError("a window must last a whole number of slides")

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length // self.slide

    def over(self, time_col: str) -> Column:
        return F.window(time_col, f"{self.length} seconds", f"{self.slide} seconds")


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return windows.select(*bounds, "*").drop("window")


def aggregate_item_windows(
    events: DataFrame,
    time_col: str,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """Compute each item's ``interaction_count``, ``avg_rating`` and ``trending_score`` per window over ``time_col``."""
    interaction_count = F.count("*")
    avg_rating = F.avg("rating")
    windows = events.groupBy(window_spec.over(time_col), "item_id").agg(
        interaction_count.alias("interaction_count"),
        avg_rating.alias("avg_rating"),
        trending_score(interaction_count, avg_rating).alias("trending_score"),
    )
    return with_window_bounds(windows)


def aggregate_user_windows(
    events: DataFrame,
    time_col: str,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """Each user's ``interactions_count`` and ``avg_rating`` per window of the column ``time``."""
    windows = events.groupBy(window_spec.over(time_col), "user_id").agg(
        F.count("*").alias("interactions_count"), F.avg("rating").alias("avg_rating")
    )
    return with_window_bounds(windows)


def aggregate_entity_windows(
    events: DataFrame,
    time_col: str,
    flag_col: str,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """Aggregate item and user windows in one pass, labelled by ``side``. Only items have a ``trending_score``.

    Events are pre-aggregated per slide before being expanded into windows. A window's ``flag_col`` is true if it is
    true for any event in the window.
    """
    panes = explode_by_entity(events).groupBy(
        interval_start(F.col(time_col), window_spec.slide).alias("pane"),
        "side",
        "entity_id",
    )
    panes = panes.agg(
        F.count("*").alias("events"),
        F.sum("rating").alias("rating_sum"),
        F.bool_or(flag_col).alias(flag_col),
    )
    totals = panes.groupBy(window_spec.over("pane"), "side", "entity_id").agg(
        F.sum("events").alias("event_count"),
        (F.sum("rating_sum") / F.sum("events")).alias("avg_rating"),
        F.bool_or(flag_col).alias(flag_col),
    )
    score = F.when(
        F.col("side") == "item",
        trending_score(F.col("event_count"), F.col("avg_rating")),
    )
    return with_window_bounds(totals).withColumn("trending_score", score)


def compute_user_bursts(
    events: DataFrame,
    time_col: str,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """Each user's ``interactions_count`` per window, and the most that one slide of it holds as ``busiest_slide``."""
    events_with_phase = events.withColumn(
        "phase",
        F.pmod(
            F.floor(F.unix_seconds(time_col) / window_spec.slide),
            F.lit(window_spec.overlap),
        ),
    )
    slide_counts = F.array(
        *(F.count_if(F.col("phase") == phase) for phase in range(window_spec.overlap))
    )
    windows = events_with_phase.groupBy(window_spec.over(time_col), "user_id").agg(
        F.count("*").alias("interactions_count"),
        F.array_max(slide_counts).alias("busiest_slide"),
    )
    return with_window_bounds(windows)


def estimate_window_cardinality(
    events: DataFrame,
    time_col: str,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """Compute each window's exact ``event_count``, plus ``approx_users`` and ``approx_items`` from fixed-size sketches."""
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(f"{entity}_id", _SKETCH_BITS)).alias(
            f"approx_{entity}s"
        )
        for entity in ("user", "item")
    )
    return with_window_bounds(
        events.groupBy(window_spec.over(time_col)).agg(
            F.count("*").alias("event_count"), *estimates
        )
    )


def sessionise_events(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Return one row per user session, starting a new session when inactivity exceeds ``gap_seconds``.

    Streaming aggregations do not support exact distinct counts, so each session collects its set of item IDs.
    That set is bounded by the catalogue size, regardless of the number of events in the session.
    """
    sessions = events.groupBy(
        "user_id", F.session_window("arrived_at", f"{gap_seconds} seconds")
    ).agg(
        F.timestamp_micros(F.min(F.unix_micros("arrived_at"))).alias("session_start"),
        F.timestamp_micros(F.max(F.unix_micros("arrived_at"))).alias("session_end"),
        F.count("*").alias("event_count"),
        F.size(F.collect_set("item_id")).cast("bigint").alias("item_count"),
        F.avg("rating").alias("avg_rating"),
    )
    return sessions.drop("session_window")


def compute_rank_changes(
    item_windows: DataFrame,
    k: int = 10,
    window_spec: SlidingWindowSpec = SlidingWindowSpec(),
) -> DataFrame:
    """Return the top ``k`` items per window, with their rank in the previous window.

    ``is_new`` flags items that were not in the previous window's top ``k``. The input has one row per window and
    item, so neither sort grows with the number of events.
    """
    ranking_window = Window.partitionBy("window_start").orderBy(
        *ranking_order("trending_score")
    )
    history_window = Window.partitionBy("item_id").orderBy("window_start")
    in_previous_window = F.lag("window_start").over(history_window) == F.col(
        "window_start"
    ) - seconds(window_spec.slide)
    ranked = item_windows.withColumn("rank_no", F.row_number().over(ranking_window))
    rank_changes = ranked.withColumn(
        "previous_rank",
        F.when(in_previous_window, F.lag("rank_no").over(history_window)),
    )
    is_new = F.coalesce(F.col("previous_rank") > k, F.lit(True))
    return rank_changes.filter(F.col("rank_no") <= k).select(
        "window_start",
        "rank_no",
        "item_id",
        "trending_score",
        "previous_rank",
        is_new.alias("is_new"),
    )
