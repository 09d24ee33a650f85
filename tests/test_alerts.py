import pytest

from tastewire.operators import alerts, batches
from tastewire.operators.alerts import Thresholds
from tastewire.operators.events import filter_timestamped_events
from tastewire.operators.lateness import sweep_allowed_lateness
from tastewire.operators.windows import (
    SlidingWindowSpec,
    compute_user_bursts,
    sessionise_events,
)
from tests.compare import collect_rows
from tests.tables import to_arrow_table, make_event


def make_events_df(spark, events):
    return spark.createDataFrame(to_arrow_table("interactions", events))


@pytest.fixture
def on_every_boundary(spark):
    ratings = [(1, item_id, 3.0) for item_id in range(101, 112)] + [
        (2, item_id, 3.0) for item_id in range(101, 111)
    ]
    ratings += [
        (3, 200, 5.0),
        (3, 200, 5.0),
        (4, 201, 5.0),
        (5, 201, 4.0),
        (6, 202, 5.0),
    ]
    return batches.to_tallies(
        make_events_df(spark, [make_event(*rating, arrived=1) for rating in ratings])
    )


def test_thresholds_are_exclusive_and_alerts_follow_rule_order(on_every_boundary):
    records = alerts.sort_alert_records(
        alerts.format_alert_records(alerts.detect_alerts(on_every_boundary))
    ).collect()
    assert {record.stamp for record in records} == {"2024-01-01 00:00:10"}
    assert [(record.alert_type, record.message) for record in records] == [
        (
            "TRENDING_ITEM",
            "Item 200 is trending with avg rating 5.0 and 2 interactions",
        ),
        (
            "TRENDING_ITEM",
            "Item 202 is trending with avg rating 5.0 and 1 interactions",
        ),
        ("USER_SPIKE", "User 1 has unusually high activity with 11 interactions"),
        ("RATING_MANIPULATION", "User 3 rated item 200 multiple times (2 times)"),
    ]


def test_thresholds_are_configurable(on_every_boundary):
    alerts_df = alerts.detect_alerts(
        on_every_boundary, Thresholds(rating=4.0, activity=9, repeats=2)
    )
    assert collect_rows(alerts_df.groupBy("alert_type").count()) == [
        ("TRENDING_ITEM", 3),
        ("USER_SPIKE", 2),
    ]


def test_top_trending_alert_is_limited_to_top_five_items(on_every_boundary):
    top_items_df = batches.get_top_trending_items(on_every_boundary)
    assert collect_rows(top_items_df.select("rank_no", "item_id")) == [
        (1, 200),
        (2, 201),
        (3, 101),
        (4, 102),
        (5, 103),
    ]
    assert collect_rows(alerts.high_rated(top_items_df).select("item_id")) == [(200,)]


def test_empty_grouping_keys_aggregate_across_batches(spark):
    tallies_df = batches.to_tallies(
        make_events_df(
            spark,
            [
                make_event(1, 7, 4.0, 0),
                make_event(1, 7, 2.0, 500),
                make_event(1, 8, 5.0, 500),
            ],
        )
    )
    assert (
        collect_rows(
            alerts.detect_repeated_ratings(batches.count_ratings_by_pair(tallies_df))
        )
        == []
    )
    assert collect_rows(
        alerts.detect_repeated_ratings(batches.count_ratings_by_pair(tallies_df, by=()))
    ) == [(1, 7, 2)]
    assert collect_rows(batches.get_top_trending_items(tallies_df, k=1, by=())) == [
        (1, 7, 2, 3.0, 6.0)
    ]


def test_floating_point_error_does_not_break_ties(spark):
    ratings = [(2, rating) for rating in (2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.5)] + [
        (1, 10.0),
        (1, 4.5),
    ]
    tallies_df = batches.to_tallies(
        make_events_df(
            spark, [make_event(1, item_id, rating, 0) for item_id, rating in ratings]
        )
    )
    assert collect_rows(
        batches.get_top_trending_items(tallies_df).select("rank_no", "item_id")
    ) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    ("ratings", "shown"),
    [
        ([4.6], "4.6"),
        ([4.5] * 3 + [5.0], "4.63"),
        ([4.5] * 13 + [5.0] * 7, "4.68"),
        ([4.5] * 199 + [5.0], "4.5"),
        ([10.0], "10.0"),
        ([2e7], "20000000.0"),
    ],
)
def test_avg_rating_is_rounded_half_up_without_zero_padding(spark, ratings, shown):
    tallies_df = batches.to_tallies(
        make_events_df(
            spark,
            [
                make_event(user_id, 1, rating, 0)
                for user_id, rating in enumerate(ratings)
            ],
        )
    )
    message = (
        f"Item 1 is trending with avg rating {shown} and {len(ratings)} interactions"
    )
    assert collect_rows(
        alerts.format_alert_records(alerts.detect_alerts(tallies_df)).select("message")
    ) == [(message,)]


def test_batch_without_alerts_ends_episode(spark):
    tallies_df = batches.to_tallies(
        make_events_df(
            spark, [make_event(time, 7, 5.0, time) for time in (0, 1, 19, 30)]
        )
    )
    assert collect_rows(
        alerts.group_alert_episodes(alerts.detect_alerts(tallies_df))
    ) == [
        ("TRENDING_ITEM", "7", 0, 20, 2, 3),
        ("TRENDING_ITEM", "7", 30, 40, 1, 1),
    ]


def test_distinguishes_redeliveries_from_repeated_and_changed_ratings(spark):
    resent = [make_event(1, 7, 5.0, arrived, sent=0) for arrived in (0, 1, 2)]
    repeated = [make_event(2, 7, 5.0, 0), make_event(2, 7, 5.0, 1)]
    changed = [make_event(3, 7, 5.0, 0), make_event(3, 7, 1.0, 0)]
    causes_df = alerts.classify_repeated_ratings(
        make_events_df(spark, [*resent, *repeated, *changed, make_event(4, 7, 5.0, 0)])
    )
    assert collect_rows(causes_df) == [
        (0, 1, 7, 3, 1, "resent"),
        (0, 2, 7, 2, 2, "repeated"),
        (0, 3, 7, 2, 2, "changed"),
    ]


def test_longer_watermark_delay_retains_late_events(spark):
    events = [
        make_event(1, 7, 3.0, 60),
        make_event(2, 7, 3.0, arrived=70, sent=35),
        make_event(3, 7, 3.0, arrived=70, sent=2),
    ]
    sweep_df = sweep_allowed_lateness(
        filter_timestamped_events(make_events_df(spark, events)), [10, 30, 60]
    )
    assert collect_rows(sweep_df) == [(10, 1, 1, 1), (30, 2, 0, 1), (60, 3, 0, 0)]


def test_sliding_windows_detect_burst_across_batch_boundary(spark):
    events_df = make_events_df(
        spark, [make_event(1, item_id, 3.0, 9.5 + item_id % 2) for item_id in range(12)]
    )
    assert (
        collect_rows(
            alerts.detect_user_spikes(
                batches.count_events_by_user(batches.to_tallies(events_df))
            )
        )
        == []
    )
    spikes_df = alerts.detect_window_spikes(
        compute_user_bursts(events_df, "arrived_at")
    )
    assert collect_rows(spikes_df) == [(-10, 20, 1, 12, True), (0, 30, 1, 12, True)]


def test_session_ends_only_when_gap_exceeds_one_minute(spark):
    events_df = make_events_df(
        spark,
        [
            make_event(1, 7, 3.0, 0),
            make_event(1, 7, 5.0, 60),
            make_event(1, 8, 1.0, 120.000001),
        ],
    )
    assert collect_rows(sessionise_events(events_df)) == [
        (1, 0, 60, 2, 1, 4.0),
        (1, 120.000001, 120.000001, 1, 1, 1.0),
    ]


def test_window_duration_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="whole number"):
        SlidingWindowSpec(25, 10)
