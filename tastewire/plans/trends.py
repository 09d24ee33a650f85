"""Queries for trending items and user activity."""

from pyspark.sql import DataFrame, SparkSession

from tastewire.operators.batches import (
    get_active_users,
    compute_item_stats,
    get_top_items_by_votes,
    get_top_trending_items,
    count_events_by_user,
)
from tastewire.operators.events import filter_timestamped_events
from tastewire.operators.lateness import sweep_allowed_lateness
from tastewire.operators.reports import select_item_windows
from tastewire.operators.windows import (
    aggregate_item_windows,
    compute_rank_changes,
    aggregate_user_windows,
)
from tastewire.plans.inputs import (
    read_interactions,
    new_output_path,
    replay_table,
    read_stored_events,
    read_stored_tallies,
    valid_history,
)
from tastewire.sources.window_files import read_windows
from tastewire.streaming.analytics import WindowAnalytics
from tastewire.streaming.late_data import EventTimeWindows
from tastewire.streaming.running_totals import DecayedTrending, ReceptionShift
from tastewire.streaming.windows import CurrentItemWindows, UserSessions, WindowAudience


def batch_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's event count, mean rating and trending score per batch."""
    return compute_item_stats(read_stored_tallies(spark, data_dir))


def overall_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's event count, mean rating and trending score over all stored events."""
    return compute_item_stats(read_stored_tallies(spark, data_dir), by=())


def batch_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events per batch."""
    return count_events_by_user(read_stored_tallies(spark, data_dir))


def batch_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in each batch, for whom the serving job requests recommendations."""
    return get_active_users(read_stored_tallies(spark, data_dir))


def batch_top_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per batch by trending score."""
    return get_top_trending_items(read_stored_tallies(spark, data_dir))


def trending_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per batch after deduplicating ratings by user and item."""
    return get_top_items_by_votes(read_stored_events(spark, data_dir))


def item_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by item over sliding event-time windows, including late events."""
    return aggregate_item_windows(
        filter_timestamped_events(read_interactions(spark, data_dir)), "event_time"
    )


def user_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by user over sliding event-time windows, including late events."""
    return aggregate_user_windows(
        filter_timestamped_events(read_interactions(spark, data_dir)), "event_time"
    )


def trending_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per sliding arrival-time window, with their previous ranks."""
    return compute_rank_changes(
        aggregate_item_windows(read_stored_events(spark, data_dir), "arrived_at")
    )


def stream_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job on the raw topic and return its item and user window aggregates."""
    return replay_table(
        data_dir, "topic_records", WindowAnalytics(spark, new_output_path(spark))
    )


def window_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job on the raw topic and read item windows from its JSON sink, as the dashboard does."""
    job = WindowAnalytics(spark, new_output_path(spark), emit_changes=False)
    replay_table(data_dir, "topic_records", job)
    return select_item_windows(read_windows(spark, job.item_path))


def watermark_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream by item over event-time windows, using a watermark to drop late data."""
    return replay_table(
        data_dir, "interactions", EventTimeWindows(spark, new_output_path(spark))
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would be fully included, partially included or dropped at each of six watermark delays."""
    return sweep_allowed_lateness(
        filter_timestamped_events(read_interactions(spark, data_dir))
    )


def update_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changed item windows on each trigger and return the resulting table."""
    return replay_table(
        data_dir, "interactions", CurrentItemWindows(spark, new_output_path(spark))
    )


def decayed_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's running trending score with a ten-minute half-life."""
    return replay_table(
        data_dir, "interactions", DecayedTrending(spark, new_output_path(spark))
    )


def live_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's live and historical ratings."""
    job = ReceptionShift(spark, new_output_path(spark), valid_history(spark, data_dir))
    return replay_table(data_dir, "interactions", job)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's ratings, splitting on inactivity gaps longer than one minute."""
    return replay_table(
        data_dir, "interactions", UserSessions(spark, new_output_path(spark))
    )


def approx_window_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user and item counts per sliding window."""
    return replay_table(
        data_dir, "interactions", WindowAudience(spark, new_output_path(spark))
    )
