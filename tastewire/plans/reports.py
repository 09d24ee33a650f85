"""Queries over the window output directories and the alert log."""

from pyspark.sql import DataFrame, SparkSession

from tastewire.jobs import reporting
from tastewire.jobs.live import create_monitoring_jobs
from tastewire.operators import reports
from tastewire.operators.alerts import count_alerts_by_subject
from tastewire.plans.inputs import new_output_path, replay_table
from tastewire.sources.alert_log import read_alert_log
from tastewire.sources.window_files import read_windows
from tastewire.storage.tables import table_path

_ITEMS = "trend_lines"
_USERS = "activity_lines"
_LOG = "alert_lines"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five dashboard panels."""
    return reporting.refresh_dashboard(
        spark, *(table_path(data_dir, name) for name in (_ITEMS, _USERS, _LOG))
    )


def dashboard_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trending, activity and alert panels as of each past window end, for reviewing a run."""
    return reporting.replay_dashboard(
        spark, *(table_path(data_dir, name) for name in (_ITEMS, _USERS, _LOG))
    )


def topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic through both the analytics and alerting jobs and summarise their output files."""
    analytics, alerting = create_monitoring_jobs(spark, new_output_path(spark))
    replay_table(data_dir, "topic_records", analytics, alerting)
    return reporting.build_summary_report(
        spark, analytics.item_path, analytics.user_path, alerting.log_path
    )


def recent_output_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the latest ten windows from each output directory."""
    return _read_item_and_user_windows(spark, data_dir, reporting.RECENT_WINDOWS).drop(
        "position"
    )


def trending_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored item windows, backfilling missing trending scores."""
    return reports.backfill_scores(
        reports.select_item_windows(read_windows(spark, table_path(data_dir, _ITEMS)))
    )


def trend_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored item windows into hourly rankings."""
    return reports.rank_items_by_hour(read_windows(spark, table_path(data_dir, _ITEMS)))


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics over all stored item and user windows."""
    return reports.compute_summary_metrics(_read_item_and_user_windows(spark, data_dir))


def top_trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten item windows by trending score."""
    return reports.get_top_item_windows(
        read_windows(spark, table_path(data_dir, _ITEMS))
    )


def popular_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recent item windows with their mean ratings as popularity-based recommendations."""
    return reports.get_popular_items(
        read_windows(spark, table_path(data_dir, _ITEMS), last=reporting.RECENT_WINDOWS)
    )


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten user windows by interaction count."""
    return reports.get_top_user_windows(
        read_windows(spark, user_path=table_path(data_dir, _USERS))
    )


def window_output_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the user windows into a date-partitioned table and read it back."""
    table = reporting.CompactedActivity(spark, new_output_path(spark))
    table.compact(table_path(data_dir, _USERS))
    return table.read()


def alert_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all parseable alert log entries."""
    return _load_alert_log(spark, data_dir).drop("position")


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last twenty alert log entries, newest first."""
    return reports.get_latest_alerts(_load_alert_log(spark, data_dir))


def alert_log_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged alerts for each user, item and user-item pair."""
    return count_alerts_by_subject(_load_alert_log(spark, data_dir))


def _read_item_and_user_windows(
    spark: SparkSession, data_dir: str, last: int | None = None
) -> DataFrame:
    return read_windows(
        spark, table_path(data_dir, _ITEMS), table_path(data_dir, _USERS), last
    )


def _load_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_alert_log(spark, table_path(data_dir, _LOG))
