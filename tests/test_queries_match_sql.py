"""Compare every query that can be expressed in SQL against its reference SQL."""

import pytest

from tastewire.plans import (
    alerts,
    alerts_sql,
    history,
    history_sql,
    recommendations,
    recommendations_sql,
    reports,
    reports_sql,
    topic,
    topic_sql,
    training,
    training_sql,
    trends,
    trends_sql,
)
from tests.compare import assert_same_rows, run_sql

QUERY_SQL_PAIRS = [
    (alerts.alert_episodes, alerts_sql.ALERT_EPISODES),
    (alerts.alert_log_sink, alerts_sql.STORED_EVENT_ALERTS),
    (alerts.alert_rating_manipulation, alerts_sql.REPEATS_PER_BATCH),
    (alerts.alert_records, alerts_sql.STORED_EVENT_ALERTS),
    (alerts.alert_repeat_causes, alerts_sql.REPEAT_CAUSES),
    (alerts.alert_threshold_sweep, alerts_sql.THRESHOLD_SWEEP),
    (alerts.alert_top_trending, alerts_sql.HIGH_RATED_TOP_ITEMS),
    (alerts.alert_trending_item, alerts_sql.HIGH_RATED_ITEMS),
    (alerts.alert_user_spike, alerts_sql.USER_SPIKES),
    (alerts.alert_window_high_rated, alerts_sql.HIGH_RATED_WINDOWS),
    (alerts.alert_window_user_spike, alerts_sql.USER_SPIKE_WINDOWS),
    (alerts.manipulation_rings, alerts_sql.MANIPULATION_RINGS),
    (alerts.stream_alert_onsets, alerts_sql.ALERT_TRANSITIONS),
    (alerts.stream_alerts, alerts_sql.TOPIC_ALERTS),
    (alerts.stream_repeat_ratings, alerts_sql.REPEATS_IN_STREAM),
    (history.rating_range_filter, history_sql.VALID_RATINGS),
    (history.ratings_clean, history_sql.RATING_VALIDATION_STATUSES),
    (history.ratings_csv_scan, history_sql.TYPED_CSV_RATINGS),
    (history.ratings_upsert, history_sql.MERGED_RATINGS),
    (recommendations.als_recommend, recommendations_sql.TOP_ITEMS_PER_USER),
    (recommendations.corated_items, recommendations_sql.CORATED_ITEMS),
    (recommendations.item_audience, recommendations_sql.TOP_USERS_PER_ITEM),
    (recommendations.ranking_quality, recommendations_sql.RANKING_QUALITY),
    (
        recommendations.recommend_among_trending,
        recommendations_sql.TRENDING_RECOMMENDATIONS,
    ),
    (recommendations.recommend_unseen, recommendations_sql.TOP_UNSEEN_ITEMS_PER_USER),
    (
        recommendations.recommend_with_fallback,
        recommendations_sql.RECOMMENDATIONS_WITH_FALLBACK,
    ),
    (recommendations.recommendation_exposure, recommendations_sql.EXPOSURE),
    (recommendations.recommendation_follow_up, recommendations_sql.FOLLOW_UPS),
    (recommendations.similar_items, recommendations_sql.SIMILAR_ITEMS),
    (
        recommendations.stream_recommendations,
        recommendations_sql.RECOMMENDATIONS_PER_TOPIC_BATCH,
    ),
    (reports.alert_log_scan, reports_sql.LOG_ENTRIES),
    (reports.alert_log_subjects, reports_sql.ALERT_COUNTS_BY_SUBJECT),
    (reports.dashboard_playback, reports_sql.HISTORICAL_PANELS),
    (reports.dashboard_refresh, reports_sql.DASHBOARD_PANELS),
    (reports.latest_alerts, reports_sql.LATEST_ALERTS),
    (reports.popular_recommendations, reports_sql.POPULAR_ITEMS),
    (reports.recent_output_scan, reports_sql.RECENT_WINDOWS),
    (reports.stream_summary, reports_sql.SUMMARY_METRICS),
    (reports.top_active_users, reports_sql.TOP_USER_WINDOWS),
    (reports.top_trending_windows, reports_sql.TOP_ITEM_WINDOWS),
    (reports.topic_to_dashboard, reports_sql.TOPIC_SUMMARY_METRICS),
    (reports.trend_hourly_rollup, reports_sql.HOURLY_ITEM_RANKINGS),
    (reports.trending_score_backfill, reports_sql.BACKFILLED_SCORES),
    (reports.window_output_compaction, reports_sql.COMPACTED_USER_WINDOWS),
    (topic.assign_event_time, topic_sql.EVENT_TIMES),
    (topic.drop_incomplete, topic_sql.COMPLETE_EVENTS),
    (topic.interaction_decode, topic_sql.DECODED_RECORDS),
    (topic.partition_balance, topic_sql.PARTITION_BALANCE),
    (topic.stream_ratings_upsert, topic_sql.CURRENT_RATINGS),
    (topic.topic_archive, topic_sql.ARCHIVE_SUMMARY),
    (training.als_predict, training_sql.PREDICTIONS),
    (training.als_rmse, training_sql.MODEL_ERROR),
    (training.bias_baseline, training_sql.BIAS_BASELINES),
    (training.stream_model_error, training_sql.ERROR_PER_MINUTE),
    (trends.batch_active_users, trends_sql.BATCH_ACTIVE_USERS),
    (trends.batch_item_stats, trends_sql.BATCH_ITEM_STATS),
    (trends.batch_top_trending, trends_sql.BATCH_TOP_TRENDING),
    (trends.batch_user_activity, trends_sql.BATCH_USER_ACTIVITY),
    (trends.decayed_trending, trends_sql.DECAYED_SCORES),
    (trends.item_window_stats, trends_sql.EVENT_TIME_ITEM_WINDOWS),
    (trends.live_vs_history, trends_sql.RECEPTION_SHIFTS),
    (trends.overall_trending, trends_sql.OVERALL_ITEM_STATS),
    (trends.stream_analytics, trends_sql.TOPIC_WINDOWS),
    (trends.trending_rank_changes, trends_sql.RANK_CHANGES),
    (trends.trending_without_repeats, trends_sql.TOP_BY_VOTES),
    (trends.update_sink, trends_sql.ARRIVAL_ITEM_WINDOWS),
    (trends.user_sessions, trends_sql.USER_SESSIONS),
    (trends.user_window_activity, trends_sql.EVENT_TIME_USER_WINDOWS),
    (trends.watermark_delay_sweep, trends_sql.EVENTS_BY_LATENESS),
    (trends.watermark_late_data, trends_sql.WINDOWS_WITHOUT_LATE_EVENTS),
    (trends.window_json_sink, trends_sql.TOPIC_ITEM_WINDOWS),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)


@parametrize_queries
def test_matches_sql_on_standard_tables(spark, tiny, query, sql):
    expected = run_sql(sql, tiny)
    assert len(expected) > 0
    assert_same_rows(query(spark, tiny), expected)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_under_tight_limits(
    spark, awkward, tight_limits, query, sql
):
    expected = run_sql(sql, awkward)
    assert len(expected) > 0
    assert_same_rows(query(spark, awkward), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty, query, sql):
    assert_same_rows(query(spark, empty), run_sql(sql, empty))
