"""Queries that generate and analyse alerts."""

from pyspark.sql import DataFrame, SparkSession

from tastewire.operators import alerts, rings
from tastewire.operators.batches import (
    compute_item_stats,
    count_ratings_by_pair,
    get_top_trending_items,
    count_events_by_user,
)
from tastewire.plans.inputs import (
    new_output_path,
    replay_table,
    read_stored_events,
    read_stored_tallies,
)
from tastewire.streaming.alerting import AlertLog, AlertOnsets, RepeatRatings
from tastewire.streaming.windows import HighRatedWindows, UserSpikeWindows


def alert_trending_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose average rating in a batch exceeds 4.5."""
    items = alerts.high_rated(compute_item_stats(read_stored_tallies(spark, data_dir)))
    return items.select("batch_start", "item_id", "avg_rating", "interaction_count")


def alert_user_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with more than ten events in a batch."""
    return alerts.detect_user_spikes(
        count_events_by_user(read_stored_tallies(spark, data_dir))
    )


def alert_rating_manipulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who rate an item more than once in a batch."""
    return alerts.detect_repeated_ratings(
        count_ratings_by_pair(read_stored_tallies(spark, data_dir))
    )


def alert_top_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highly rated items among each batch's top five trending items."""
    return alerts.high_rated(
        get_top_trending_items(read_stored_tallies(spark, data_dir))
    )


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three alert rules to the stored events and return the log records."""
    return alerts.format_alert_records(
        alerts.detect_alerts(read_stored_tallies(spark, data_dir))
    )


def alert_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alerts for the stored events to a JSON Lines log in a single trigger and read them back."""
    job = AlertLog(spark, new_output_path(spark))
    job.log_alerts(read_stored_tallies(spark, data_dir), trigger=0)
    return job.result()


def alert_repeat_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each batch's repeated ratings, distinguishing producer resends from user actions."""
    return alerts.classify_repeated_ratings(read_stored_events(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts with the same type and subject in consecutive batches into episodes."""
    return alerts.group_alert_episodes(
        alerts.detect_alerts(read_stored_tallies(spark, data_dir))
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's alert volume at three thresholds."""
    return alerts.sweep_thresholds(read_stored_tallies(spark, data_dir))


def manipulation_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of accounts that repeatedly rate the same items in the same batches."""
    return rings.detect_manipulation_rings(alert_rating_manipulation(spark, data_dir))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic through the alerting job and return its log."""
    return replay_table(
        data_dir, "topic_records", AlertLog(spark, new_output_path(spark))
    )


def stream_alert_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic, logging each record that raises or withdraws an alert in its batch as it is read."""
    return replay_table(
        data_dir, "topic_records", AlertOnsets(spark, new_output_path(spark))
    )


def alert_window_high_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming item windows whose final average rating exceeds 4.5."""
    return replay_table(
        data_dir, "interactions", HighRatedWindows(spark, new_output_path(spark))
    )


def alert_window_user_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming user windows with more than ten events."""
    return replay_table(
        data_dir, "interactions", UserSpikeWindows(spark, new_output_path(spark))
    )


def stream_repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-item pairs with more than one rating across the entire stream."""
    return replay_table(
        data_dir, "interactions", RepeatRatings(spark, new_output_path(spark))
    )
