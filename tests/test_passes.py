"""Test how many times streaming jobs and their reports scan their input. All events and vectors are synthetic."""

from contextlib import contextmanager
from itertools import islice, takewhile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tastewire.operators.alerts import sort_alert_records
from tastewire.plans import (
    alerts,
    alerts_sql,
    recommendations,
    recommendations_sql,
    trends_sql,
)
from tastewire.plans.inputs import replay_table
from tastewire.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tastewire.sources.alert_log import read_alert_log
from tastewire.sources.window_files import read_windows
from tastewire.storage.files import OwnFolder
from tastewire.storage.tables import table_path
from tastewire.streaming.alerting import AlertLog
from tastewire.streaming.analytics import WindowAnalytics
from tastewire.streaming.batching import BatchJob
from tastewire.streaming.run import run_replay
from tests.compare import assert_same_rows, at, clock, collect_rows, run_sql, settings
from tests.tables import make_event, payload, write_tables
from tests.test_growth import NO_COALESCE_CONF, get_stages
from tests.test_text_sources import get_partition_path, make_window_line, write_lines

EVENT_COUNT = 6_000


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the stages run inside the block."""
    last_stage_id = max(
        (stage.stageId() for stage in islice(get_stages(spark), 1)), default=-1
    )
    stages = []
    yield stages
    stages.extend(
        takewhile(lambda stage: stage.stageId() > last_stage_id, get_stages(spark))
    )


def count_input_records(stages):
    return sum(stage.inputRecords() for stage in stages)


def write_topic(data_dir, duration_seconds):
    """Write a three-partition topic with events spread evenly over ``duration_seconds``."""
    payloads = (
        payload(n % 701, n % 97, 1.0 + n % 5, clock(0)) for n in range(EVENT_COUNT)
    )
    records = [
        (n, n % 3, at(n * duration_seconds / EVENT_COUNT), value)
        for n, value in enumerate(payloads)
    ]
    return write_tables(data_dir, topic_records=records)


def vectors(count):
    return [
        (entity_id, [float((entity_id + 1) ** dim % 7) for dim in range(10)])
        for entity_id in range(count)
    ]


class NoOpJob(BatchJob):
    name = "idle"

    def handle(self, batch):
        pass

    def result(self):
        return self.late.read()


def test_no_op_job_scans_replayed_topic_once(spark, tmp_path):
    with stages_run(spark) as stages:
        replay_table(
            write_topic(tmp_path, 600),
            "topic_records",
            NoOpJob(spark, str(tmp_path / "output")),
        )
    assert EVENT_COUNT <= count_input_records(stages) < 1.1 * EVENT_COUNT


def test_trending_recommendations_scan_once_for_items_and_once_for_users(
    spark, tmp_path
):
    events = [
        make_event(n % 2_000, n % 31, 1.0 + n % 5, n / 200) for n in range(EVENT_COUNT)
    ]
    data_dir = write_tables(
        tmp_path,
        interactions=events,
        user_factors=vectors(50),
        item_factors=vectors(30),
    )
    with stages_run(spark) as stages:
        recommendations_df = recommendations.recommend_among_trending(spark, data_dir)
    assert count_input_records(stages) < 3.1 * EVENT_COUNT
    assert_same_rows(
        recommendations_df,
        run_sql(recommendations_sql.TRENDING_RECOMMENDATIONS, data_dir),
    )


def test_large_batch_is_split_across_tasks(spark, tmp_path):
    events = [make_event(n, n, 4.0, 1) for n in range(1_000)]
    data_dir = write_tables(
        tmp_path,
        interactions=events,
        user_factors=vectors(1_000),
        item_factors=vectors(30),
    )
    with settings(spark, {ROWS_PER_TASK_CONF: 50, **NO_COALESCE_CONF}):
        recommendations_df = recommendations.recommend_among_trending(spark, data_dir)
    rows_per_task = [
        count
        for _, count in recommendations_df.groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 5_000 and max(rows_per_task) < 1_500


@pytest.mark.parametrize("room", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_trending_recommendations_handle_nulls_duplicates_and_unknown_ids(
    spark, tmp_path, room
):
    duplicate_events = [make_event(1, 10, 4.0, 1)] * 3 + [make_event(2, 11, -1.0, 2)]
    incomplete_events = [
        make_event(None, 12, 5.0, 3),
        make_event(3, None, 5.0, 3),
        make_event(3, 12, float("nan"), 3),
    ]
    unknown_user_events = [make_event(99, 10, 4.0, 11)]
    unknown_item_events = [make_event(1, 99, 4.0, 21)]
    data_dir = write_tables(
        tmp_path,
        interactions=[
            *duplicate_events,
            *incomplete_events,
            (3, 12, 5.0, None, at(3)),
            *unknown_user_events,
            *unknown_item_events,
        ],
        user_factors=[(user_id, [float(user_id)] * 10) for user_id in (1, 2, 2, 3)],
        item_factors=[(item_id, [item_id - 9.0] * 10) for item_id in (10, 11, 12)],
    )
    with settings(spark, {BROADCAST_BYTES_CONF: room}):
        rows = collect_rows(recommendations.recommend_among_trending(spark, data_dir))
    assert rows == [
        (0, 1, 1, 11, 20.0),
        (0, 1, 2, 10, 10.0),
        *[(0, 2, 1, 11, 40.0)] * 2,
        *[(0, 2, 2, 10, 20.0)] * 2,
    ]


def write_backfilled_windows(root_dir, lines_by_start):
    """Write window records in the backfill layout, with one part file per hourly partition."""
    lines_by_partition = {}
    for start, line in lines_by_start:
        lines_by_partition.setdefault(
            get_partition_path(root_dir, start + 30).with_name("until=99981231T235950"),
            [],
        ).append(line)
    for partition_dir, lines in lines_by_partition.items():
        write_lines(partition_dir / "part.json", *lines)
    return str(root_dir)


@pytest.mark.parametrize(("newest_ends", "most_read"), [(4, 450), (100, 250)])
def test_reading_latest_backfilled_windows_prunes_earlier_hours(
    spark, tmp_path, newest_ends, most_read
):
    starts = [10 * slide - 30 for slide in range(4 * 360 + newest_ends)]
    items_path = write_backfilled_windows(
        tmp_path, ((start, make_window_line(start, item_id=1)) for start in starts)
    )
    with stages_run(spark) as stages:
        latest_df = read_windows(spark, items_path, last=10)
    assert count_input_records(stages) < most_read
    assert collect_rows(latest_df.select("window_start")) == [
        (start,) for start in starts[-10:]
    ]


@pytest.mark.parametrize(
    "starts",
    [
        range(3300, 3600, 10),
        [*range(0, 200, 10), 3590],
        range(0, 3700, 60),
        [0, 3590],
        range(3300, 3500, 10),
    ],
    ids=["steady", "after a pause", "long slides", "too few", "newest part unusable"],
)
def test_reading_latest_backfilled_windows_handles_duplicate_and_malformed_lines(
    spark, tmp_path, starts
):
    # The truncated, empty and unusually formatted lines are synthetic edge cases.
    lines = [(start, make_window_line(start, item_id=1)) for start in starts] * 2 + [
        (3600, make_window_line(3600, item_id=None)),
        (3610, make_window_line(3610, item_id=2)[:-1]),
        (3610, ""),
        (3560, make_window_line(3560, item_id=3).replace('"end"', r'"\u0065nd"')),
        (
            3550,
            make_window_line(3550, item_id=4).replace(
                "2024-01-01T00:59:40+00:00", "2023-12-31T23:59:40-01:00"
            ),
        ),
    ]
    users_path = write_backfilled_windows(
        tmp_path / "users",
        ((start, make_window_line(start, user_id=5)) for start in range(-200, 0, 10)),
    )
    latest_df = read_windows(
        spark, write_backfilled_windows(tmp_path / "items", lines), users_path, last=10
    ).drop("position")
    all_rows = collect_rows(
        read_windows(spark, str(tmp_path / "items"), users_path).drop("position")
    )
    latest_by_side = {
        side: sorted({row[3] for row in all_rows if row[0] == side})[-10:]
        for side in ("item", "user")
    }
    assert collect_rows(latest_df) == [
        row for row in all_rows if row[3] in latest_by_side[row[0]]
    ]


def test_backfill_scans_written_windows_once(spark, tmp_path):
    data_dir = write_topic(tmp_path, 600)
    job = WindowAnalytics(spark, str(tmp_path / "output"))
    with stages_run(spark) as stages:
        windows_df = replay_table(data_dir, "topic_records", job)
    assert count_input_records(stages) < 2.1 * EVENT_COUNT + windows_df.count()
    assert_same_rows(windows_df, run_sql(trends_sql.TOPIC_WINDOWS, data_dir))


def test_backfill_with_nulls_and_duplicates_emits_each_window_to_change_feeds(
    spark, awkward, tmp_path
):
    job = WindowAnalytics(spark, str(tmp_path))
    windows_df = replay_table(awkward, "topic_records", job)
    assert_same_rows(windows_df, run_sql(trends_sql.TOPIC_WINDOWS, awkward))
    expected_df = windows_df.union(
        windows_df.filter("high_rated").withColumn("side", F.lit("high_rated"))
    ).drop("high_rated")
    assert_same_rows(
        job.changes.read()
        .withColumnRenamed("feed", "side")
        .select(expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize("lost", ["windows", "changes/feed=user"])
def test_restart_after_first_batch_publish_failure_writes_exactly_once(
    spark, awkward, tmp_path, monkeypatch, lost
):
    topic_path = table_path(awkward, "topic_records")
    original_publish_as = OwnFolder.publish_as

    def failing_publish_as(folder, target):
        if target.path.startswith(str(tmp_path / lost)):
            raise OSError("the store is away")
        return original_publish_as(folder, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the store is away"
    ):
        patch.setattr(OwnFolder, "publish_as", failing_publish_as)
        run_replay([WindowAnalytics(spark, str(tmp_path))], topic_path)
    job = WindowAnalytics(spark, str(tmp_path))
    run_replay([job], topic_path)
    assert_same_rows(job.result(), run_sql(trends_sql.TOPIC_WINDOWS, awkward))


def test_closed_windows_ignore_change_feeds_from_previous_run(spark, tmp_path):
    for item_id, offset_seconds in ((10, 100), (20, 7_300)):
        (tmp_path / str(item_id)).mkdir()
        data_dir = write_tables(
            tmp_path / str(item_id),
            interactions=[make_event(1, item_id, 4.0, offset_seconds)],
        )
        windows_df = replay_table(
            data_dir, "interactions", WindowAnalytics(spark, str(tmp_path / "output"))
        )
    assert collect_rows(
        windows_df.filter("side = 'item'").groupBy("entity_id").count()
    ) == [(10, 3), (20, 3)]


def test_sorting_alert_log_does_not_reevaluate_rules(spark, tmp_path):
    data_dir = write_topic(tmp_path, 60)
    with stages_run(spark) as stages:
        alerts_df = alerts.stream_alerts(spark, data_dir)
    assert sum(stage.shuffleReadRecords() > EVENT_COUNT for stage in stages) == 1
    assert_same_rows(alerts_df, run_sql(alerts_sql.TOPIC_ALERTS, data_dir))


def test_alert_log_is_written_in_order_with_nulls_and_duplicates(
    spark, awkward, tmp_path
):
    job = AlertLog(spark, str(tmp_path))
    with settings(spark, NO_COALESCE_CONF):
        alerts_df = replay_table(awkward, "topic_records", job)
    assert_same_rows(alerts_df, run_sql(alerts_sql.TOPIC_ALERTS, awkward))
    written_df = (
        read_alert_log(spark, job.log_path).orderBy("position").drop("position")
    )
    assert written_df.collect() == sort_alert_records(alerts_df).collect() != []
