"""Test the physical plan properties that determine scalability."""

import re

import pytest
from pyspark.sql import functions as F

from tastewire.operators import frames
from tastewire.plans import alerts, recommendations, reports, topic, training, trends
from tests.compare import assert_same_rows, get_final_plan, to_pandas, settings


def count_shuffles(plan):
    return len(re.findall(r"Exchange (hash|range)partitioning", plan))


@pytest.mark.parametrize(
    "query",
    [
        trends.batch_item_stats,
        trends.item_window_stats,
        trends.user_window_activity,
        alerts.alert_records,
    ],
    ids=lambda query: query.__name__,
)
def test_aggregations_push_down_filters_and_shuffle_partial_aggregates_once(
    spark, tiny, query
):
    plan = get_final_plan(query(spark, tiny))
    assert "PushedFilters: [IsNotNull" in plan and "partial_" in plan
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Arrow", plan)


def test_prediction_pushes_down_rating_filter_and_broadcasts_small_factors(spark, tiny):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(training.als_predict(spark, tiny))
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert count_shuffles(plan) == 0


def test_top_k_limit_is_applied_before_shuffle(spark, tiny):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(trends.batch_top_trending(spark, tiny)),
    )
    assert "TakeOrderedAndProject(limit=10" in get_final_plan(
        reports.top_trending_windows(spark, tiny)
    )


@pytest.mark.parametrize("query", [reports.alert_log_scan, topic.partition_balance])
def test_log_lines_and_payloads_are_parsed_once(spark, tiny, query):
    assert get_final_plan(query(spark, tiny)).count("from_json(") == 1


def test_window_lines_are_reparsed_only_on_type_mismatch(spark, tiny):
    plan_prefix, typed_parse, fallback_parse = get_final_plan(
        reports.trending_score_backfill(spark, tiny)
    ).split("from_json(")
    assert (
        "coalesce(" in plan_prefix.splitlines()[-1]
        and "DoubleType" in typed_parse
        and "DoubleType" not in fallback_parse
    )


@pytest.mark.parametrize(
    "query",
    [
        recommendations.recommend_unseen,
        recommendations.item_audience,
        recommendations.similar_items,
        recommendations.corated_items,
        reports.dashboard_refresh,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_joins(spark, awkward, tight_limits, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_final_plan(query(spark, awkward))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, tight_limits, how
):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id END AS key"
    facts_df = spark.range(0, 24_000, 1, 8).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 24_000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = frames.skew_aware_join(
            facts_df, lookup_df, "key", table_bytes=1, how=how
        )
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
        partitions_pdf = to_pandas(
            joined_df.select("key", F.spark_partition_id().alias("task"))
        )
        assert partitions_pdf[partitions_pdf.key == 0].task.value_counts().max() < 3000


def test_prediction_scans_ratings_once_when_factors_are_too_large_to_broadcast(
    spark, tiny, tight_limits
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert (
            get_final_plan(training.als_predict(spark, tiny)).count("ratings.parquet")
            == 1
        )
