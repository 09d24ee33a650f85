"""Tests for streaming jobs across triggers, restarts and crash recovery."""

import json
import os
import time
from itertools import count
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tastewire.jobs.live import create_monitoring_jobs, create_serving_jobs
from tastewire.jobs.training import refresh_model
from tastewire.model.recommend import Recommender
from tastewire.model.store import ModelStore
from tastewire.plans import (
    alerts_sql,
    recommendations,
    recommendations_sql,
    topic_sql,
    training,
    training_sql,
    trends_sql,
)
from tastewire.plans.inputs import model_in_service, replay_table, valid_history
from tastewire.session import ROWS_PER_TRIGGER_CONF, get_rows_per_trigger
from tastewire.sources import replay as replay_module
from tastewire.sources.alert_log import read_alert_log
from tastewire.sources.replay import Replay
from tastewire.storage.files import Folder
from tastewire.storage.scratch import get_checkpoint_root
from tastewire.storage.tables import table_path
from tastewire.streaming.alerting import AlertLog, AlertOnsets, RepeatRatings
from tastewire.streaming.analytics import WindowAnalytics
from tastewire.streaming.archive import CurrentRatings, TopicArchive
from tastewire.streaming.job import AVAILABLE_NOW
from tastewire.streaming.late_data import EventTimeWindows
from tastewire.streaming.model_upkeep import FollowUps, ModelErrorWatch, RetrainingFeed
from tastewire.streaming.run import run_live, run_replay, running
from tastewire.streaming.running_totals import DecayedTrending, HotKeys, ReceptionShift
from tastewire.streaming.serving import (
    BatchHighlights,
    FallbackFeed,
    PersonalTrendsFeed,
    RecommendationFeed,
)
from tastewire.streaming.windows import (
    CurrentItemWindows,
    HighRatedWindows,
    UserSessions,
    UserSpikeWindows,
    WindowAudience,
)
from tests.compare import (
    assert_same_rows,
    at,
    clock,
    to_pandas,
    collect_rows,
    run_sql,
    settings,
)
from tests.tables import to_arrow_table, make_event, payload, write_tables


class InputDirectory:
    """A streaming file source directory that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def add(self, table):
        table = (
            to_arrow_table("interactions", table) if isinstance(table, list) else table
        )
        pq.write_table(table, self.folder / "_incoming")
        (self.folder / "_incoming").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def stream(self):
        schema = self.spark.read.parquet(str(self.folder / "1.parquet")).schema
        return self.spark.readStream.schema(schema).parquet(str(self.folder))

    def feed(self, job, table):
        self.add(table)
        run_live([job], self.stream(), AVAILABLE_NOW)


@pytest.fixture
def inbox(spark, tmp_path):
    return InputDirectory(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between a trigger's write and its commit."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


RESUMABLE_JOB_CASES = [
    (WindowAnalytics, None, "topic_records", trends_sql.TOPIC_WINDOWS),
    (AlertLog, None, "topic_records", alerts_sql.TOPIC_ALERTS),
    (AlertOnsets, None, "topic_records", alerts_sql.ALERT_TRANSITIONS),
    (TopicArchive, None, "topic_records", topic_sql.ARCHIVE_SUMMARY),
    (
        RecommendationFeed,
        model_in_service,
        "topic_records",
        recommendations_sql.RECOMMENDATIONS_PER_TOPIC_BATCH,
    ),
    (CurrentRatings, None, "interactions", topic_sql.CURRENT_RATINGS),
    (EventTimeWindows, None, "interactions", trends_sql.WINDOWS_WITHOUT_LATE_EVENTS),
    (CurrentItemWindows, None, "interactions", trends_sql.ARRIVAL_ITEM_WINDOWS),
    (DecayedTrending, None, "interactions", trends_sql.DECAYED_SCORES),
    (ReceptionShift, valid_history, "interactions", trends_sql.RECEPTION_SHIFTS),
    (UserSessions, None, "interactions", trends_sql.USER_SESSIONS),
    (HighRatedWindows, None, "interactions", alerts_sql.HIGH_RATED_WINDOWS),
    (UserSpikeWindows, None, "interactions", alerts_sql.USER_SPIKE_WINDOWS),
    (RepeatRatings, None, "interactions", alerts_sql.REPEATS_IN_STREAM),
    (
        FallbackFeed,
        model_in_service,
        "interactions",
        recommendations_sql.RECOMMENDATIONS_WITH_FALLBACK,
    ),
    (
        PersonalTrendsFeed,
        model_in_service,
        "interactions",
        recommendations_sql.TRENDING_RECOMMENDATIONS,
    ),
    (FollowUps, model_in_service, "interactions", recommendations_sql.FOLLOW_UPS),
    (ModelErrorWatch, model_in_service, "interactions", training_sql.ERROR_PER_MINUTE),
]


@pytest.mark.parametrize(
    ("kind", "given", "table", "sql"),
    RESUMABLE_JOB_CASES,
    ids=[case[0].__name__ for case in RESUMABLE_JOB_CASES],
)
def test_output_is_exactly_once_after_mid_batch_crashes(
    spark, awkward, inbox, output, kind, given, table, sql
):
    def create_job():
        return kind(spark, str(output), *([given(spark, awkward)] if given else []))

    assert_same_rows(
        run_with_crashes(create_job, table_path(awkward, table), inbox, output),
        run_sql(sql, awkward),
    )


@pytest.mark.parametrize("kind", [HotKeys, WindowAudience])
def test_sketch_results_are_unchanged_after_crash_recovery(
    spark, awkward, inbox, output, tmp_path, kind
):
    recovered_df = run_with_crashes(
        lambda: kind(spark, str(output)),
        table_path(awkward, "interactions"),
        inbox,
        output,
    )
    assert (
        collect_rows(recovered_df)
        == collect_rows(
            replay_table(
                awkward, "interactions", kind(spark, str(tmp_path / "unbroken"))
            )
        )
        != []
    )


def run_with_crashes(job_factory, source_path, input_dir, output_dir):
    records = pq.read_table(source_path)
    arrived_at = pc.field("arrived_at")
    for predicate in (
        arrived_at < at(-18),
        (arrived_at >= at(-18)) & (arrived_at < at(502)),
    ):
        input_dir.feed(job_factory(), records.filter(predicate))
        delete_last_commits(output_dir)
    input_dir.add(records.filter(arrived_at >= at(502)))
    job = job_factory()
    input_dir.feed(
        job, records.from_pylist([{"arrived_at": at(10**6)}], records.schema)
    )
    job.finish()
    return job.result()


def test_replay_writes_requested_slices_with_one_file_each(spark, tmp_path):
    df = spark.range(15_000).selectExpr(
        "timestamp_seconds(id) AS arrived_at", "id AS user_id", "id AS unused"
    )
    df.repartition(8).write.parquet(str(tmp_path / "table"))
    replay = Replay(
        str(tmp_path / "table"), Folder(spark, str(tmp_path / "replay")), slice_rows=50
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("replay/**/*.parquet")
    ]
    assert len(row_counts) == 300 + 1 and max(row_counts) < 60
    assert replay.stream.columns == ["arrived_at", "user_id"]


def test_replay_delivers_each_row_once_in_arrival_order(spark, awkward, tmp_path):
    folder = Folder(spark, str(tmp_path / "replay"))
    replay = Replay(table_path(awkward, "interactions"), folder, least_slices=5)
    slices = []
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch_df, _: slices.append(collect_rows(batch_df.select("arrived_at")))
    )
    while replay.deliver_next():
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "query")
        ).awaitTermination()
    *arrivals, heartbeat = [row for rows in slices for row in rows]
    assert len(slices) == 5
    assert arrivals == collect_rows(
        spark.read.parquet(table_path(awkward, "interactions")).select("arrived_at")
    )
    assert heartbeat > arrivals[-1]


@pytest.mark.parametrize(("slices", "fatal_write"), [(1, 1), (4, 2), (4, 4)])
def test_failed_replay_resumes_from_checkpoint(
    spark, awkward, output, slices, fatal_write
):
    source_path = table_path(awkward, "topic_records")
    write_counter = count(1)

    class FailOnceJob(AlertLog):
        def log_alerts(self, aggregates_df, trigger):
            if next(write_counter) == fatal_write:
                raise OSError("disk full")
            super().log_alerts(aggregates_df, trigger)

    with pytest.raises(Exception, match="disk full"):
        run_replay([FailOnceJob(spark, str(output))], source_path, slices)
    for _ in range(2):
        job = FailOnceJob(spark, str(output))
        run_replay([job], source_path)
        assert_same_rows(job.result(), run_sql(alerts_sql.TOPIC_ALERTS, awkward))
    assert next(write_counter) == slices + 2


def test_completed_replay_deletes_staged_files_and_rerun_is_noop(
    spark, awkward, output
):
    for _ in range(2):
        job = CurrentItemWindows(spark, str(output))
        run_replay([job], table_path(awkward, "interactions"), least_slices=2)
        assert_same_rows(
            job.result(), run_sql(trends_sql.ARRIVAL_ITEM_WINDOWS, awkward)
        )
        assert list(output.glob("_checkpoints/**/*.parquet")) == []


@pytest.mark.parametrize("layout", [None, "partition_no"])
def test_multi_file_table_is_fully_replayed(
    spark, awkward, tmp_path, monkeypatch, layout
):
    source_path = table_path(tmp_path, "topic_records")
    spark.read.parquet(table_path(awkward, "topic_records")).repartition(
        3
    ).write.parquet(source_path, partitionBy=layout)
    for age_months, path in enumerate(Path(source_path).rglob("*.parquet")):
        os.utime(path, (0, time.time() - age_months * 30 * 86_400))
    monkeypatch.setattr(
        replay_module,
        "_TRIGGER_BYTES_PER_CORE",
        16_000 // spark.sparkContext.defaultParallelism,
    )
    archive_job = TopicArchive(spark, str(tmp_path / "archive"))
    alert_job = AlertLog(spark, str(tmp_path / "log"))
    assert_same_rows(
        replay_table(tmp_path, "topic_records", archive_job),
        run_sql(topic_sql.ARCHIVE_SUMMARY, awkward),
    )
    assert len({path.name for path in tmp_path.glob("archive/events/*/trigger=*")}) > 1
    assert_same_rows(
        replay_table(tmp_path, "topic_records", alert_job),
        run_sql(alerts_sql.TOPIC_ALERTS, awkward),
    )


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (HighRatedWindows, "interactions", alerts_sql.HIGH_RATED_WINDOWS),
        (UserSessions, "interactions", trends_sql.USER_SESSIONS),
    ],
    ids=["windows", "sessions"],
)
def test_cluster_uses_disk_backed_state_store(
    spark, awkward, output, monkeypatch, kind, table, sql
):
    monkeypatch.setattr("tastewire.streaming.job.is_local", lambda _: False)
    job = kind(spark, str(output))
    run_replay([job], table_path(awkward, table), least_slices=2)
    assert_same_rows(job.result(), run_sql(sql, awkward))
    assert any(output.glob("_checkpoints/*/state/**/*.changelog"))


def test_rows_per_trigger_scales_inversely_with_state_size(spark):
    assert get_rows_per_trigger(spark, 0) is None
    assert get_rows_per_trigger(spark, 1) == pytest.approx(
        3 * get_rows_per_trigger(spark, 3), abs=3
    )


def test_completed_job_deletes_scratch_files_and_unpersists_model(
    spark, awkward, output
):
    with settings(spark, {ROWS_PER_TRIGGER_CONF: 700}):
        before = get_checkpoint_root(spark).names()
        job = FollowUps(spark, str(output), model_in_service(spark, awkward))
        model = job.recommender.model
        assert model.users.storageLevel.useMemory and model.items.storageLevel.useMemory
        assert replay_table(awkward, "interactions", job).count() > 0
    assert get_checkpoint_root(spark).names() == before
    assert (
        not model.users.storageLevel.useMemory
        and not model.items.storageLevel.useMemory
    )


def test_dropped_out_of_order_records_are_logged(spark, inbox, output, caplog):
    job = HighRatedWindows(spark, str(output))
    inbox.feed(job, [make_event(1, 10, 5.0, 100)])
    assert "out of order" not in caplog.text
    inbox.feed(job, [make_event(1, 10, 5.0, 0)])
    assert "dropped 3 rows that arrived out of order" in caplog.text


def make_max_rating_records(*arrivals):
    """Build a topic record with a 5.0 rating per (partition, arrival second) pair, using the second as the item ID."""
    records = [
        (second, partition, at(second), payload(1, second, 5.0, clock(0)))
        for partition, second in arrivals
    ]
    return to_arrow_table("topic_records", records)


@pytest.mark.parametrize(
    ("delay", "logged", "late"), [(10, [1, 50], [(1, 12)]), (45, [1, 12, 50], [])]
)
def test_record_from_lagging_partition_is_counted_or_stored_as_late(
    spark, inbox, output, delay, logged, late
):
    job = AlertLog(spark, str(output))
    job.delay = delay
    for arrivals in ([(0, 1), (0, 50)], [(1, 12)], [(0, 999)]):
        inbox.feed(job, make_max_rating_records(*arrivals))
    assert (
        sorted(
            int(message.split()[1])
            for (message,) in collect_rows(job.result().select("message"))
        )
        == logged
    )
    assert collect_rows(job.late.read().select("partition_no", "item_id")) == late


def test_batches_wait_for_backlogged_partition(spark, inbox, output):
    job = AlertLog(spark, str(output))
    for arrivals in ([(0, 500), (1, 1)], [(0, 510), (1, 100)], [(0, 999)]):
        inbox.feed(job, make_max_rating_records(*arrivals))
    assert job.result().count() == 4 and job.late.read().isEmpty()


def test_every_alert_is_printed_and_logged_in_order(spark, inbox, output, capsys):
    job = AlertLog(spark, str(output), console=True)
    seconds = range(0, 9000, 30)
    inbox.feed(
        job,
        make_max_rating_records(
            *((0, second) for second in [*reversed(seconds), 10**6])
        ),
    )
    timestamps = [clock(second + 10) for second in seconds]
    assert [
        json.loads(line)["stamp"] for line in capsys.readouterr().out.splitlines()
    ] == timestamps
    assert [
        row.stamp
        for row in read_alert_log(spark, job.log_path).orderBy("position").collect()
    ] == timestamps


def test_alert_transition_is_logged_in_same_trigger_as_its_event(
    spark, inbox, output, capsys
):
    job = AlertOnsets(spark, str(output), console=True)
    logged = []
    for offset, rating in enumerate((5.0, 3.0)):
        inbox.feed(
            job,
            to_arrow_table(
                "topic_records",
                [(offset, 0, at(offset), payload(1, 10, rating, clock(0)))],
            ),
        )
        logged.append(
            collect_rows(
                job.result().select(
                    "record_offset", "alert_type", "subject", "action", "event_count"
                )
            )
        )
    raised = (0, "TRENDING_ITEM", "10", "raised", 1)
    withdrawn = (1, "TRENDING_ITEM", "10", "withdrawn", 2)
    assert logged == [
        [raised],
        [raised, (1, "RATING_MANIPULATION", "1:10", "raised", 2), withdrawn],
    ]
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_jobs_sharing_query_decode_records_once_and_must_resume_together(
    spark, awkward, inbox, output
):
    jobs = [
        *create_serving_jobs(spark, str(output), model_in_service(spark, awkward)),
        *create_monitoring_jobs(spark, str(output)),
    ]
    inbox.add(make_max_rating_records((0, 1), (0, 2), (0, 99)))
    with running(jobs, inbox.stream(), AVAILABLE_NOW) as (query,):
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert not any(job.result().isEmpty() for job in jobs)
    with pytest.raises(ValueError, match="cannot be resumed for alerts"):
        run_live([AlertLog(spark, str(output))], inbox.stream(), AVAILABLE_NOW)


def test_late_event_is_counted_only_in_open_windows(spark, inbox, output):
    job = EventTimeWindows(spark, str(output))
    on_time = [
        make_event(1, 10, 5.0, 1),
        make_event(2, 10, 4.0, 5),
        make_event(3, 20, 3.0, 60),
    ]
    late = [
        make_event(4, 10, 1.0, arrived=70, sent=2),
        make_event(5, 30, 2.0, arrived=70, sent=35),
    ]
    inbox.feed(job, [*on_time, *late, (None, None, None, None, at(100))])
    closed_windows = [(start, start + 30, 10, 2, 4.5) for start in (-20, -10, 0)]
    assert collect_rows(job.result()) == closed_windows
    state_df = job.open.before(job.open.next_trigger())
    assert collect_rows(state_df.select("window_start", "item_id")) == [
        (30, 30),
        (40, 20),
        (50, 20),
        (60, 20),
    ]

    for _ in range(2):
        job.finish()
    latest_windows = [(start, start + 30, 20, 1, 3.0) for start in (40, 50, 60)]
    assert collect_rows(job.result()) == [
        *closed_windows,
        (30, 60, 30, 1, 2.0),
        *latest_windows,
    ]


def test_triggers_emit_only_changes_and_write_closed_windows_as_json_lines(
    spark, inbox, output
):
    job = WindowAnalytics(spark, str(output))
    inbox.feed(job, [make_event(1, 10, 5.0, 1), make_event(2, 20, 3.0, 1)])
    inbox.feed(job, [make_event(1, 10, 2.0, 2)])
    changes = collect_rows(
        job.changes.read().select(
            "window_start", "trigger", "feed", "entity_id", "event_count"
        )
    )
    emitted = [change[2:] for change in changes if change[0] == 0]
    initial_changes = [
        ("high_rated", 10, 1),
        ("item", 10, 1),
        ("item", 20, 1),
        ("user", 1, 1),
        ("user", 2, 1),
    ]
    assert emitted == [*initial_changes, ("item", 10, 2), ("user", 1, 2)]
    assert collect_rows(job.result()) == []

    inbox.feed(job, [make_event(3, 30, 1.0, 20)])
    files = output.glob(
        "windows/*/utc_date=2024-01-01/utc_hour=00/until=20240101T000010/*.json"
    )
    lines = {line for path in files for line in path.read_text().splitlines()}
    window_prefix = '{"window":{"start":"2023-12-31T23:59:40.000Z","end":"2024-01-01T00:00:10.000Z"},'
    assert lines == {
        window_prefix
        + '"item_id":10,"avg_rating":3.5,"interaction_count":2,"trending_score":7.0}',
        window_prefix
        + '"item_id":20,"avg_rating":3.0,"interaction_count":1,"trending_score":3.0}',
        window_prefix + '"user_id":1,"interactions_count":2,"avg_rating":3.5}',
        window_prefix + '"user_id":2,"interactions_count":1,"avg_rating":3.0}',
    }


def test_quarantine_preserves_raw_payloads(spark, awkward, output):
    job = TopicArchive(spark, str(output))
    replay_table(awkward, "topic_records", job)
    quarantined_df = job.quarantine.read().select(
        "record_offset", "partition_no", "arrived_at", "payload"
    )
    assert (
        quarantined_df.count() > 50
        and quarantined_df.exceptAll(
            spark.read.parquet(table_path(awkward, "topic_records"))
        ).isEmpty()
    )
    date_partitions = sorted(path.name for path in (output / "events").iterdir())
    assert date_partitions == ["arrival_date=2023-12-31", "arrival_date=2024-01-01"]


def test_highlights_contain_top_items_and_repeated_ratings_per_batch(
    spark, awkward, output
):
    job = BatchHighlights(spark, str(output))
    trending_df = replay_table(awkward, "interactions", job, least_slices=3)
    expected_sql = f"SELECT *, avg_rating > 4.5 AS high_rated FROM ({trends_sql.BATCH_TOP_TRENDING})"
    assert_same_rows(trending_df, run_sql(expected_sql, awkward))
    assert_same_rows(job.repeats.read(), run_sql(alerts_sql.REPEATS_PER_BATCH, awkward))


def test_latency_records_include_batch_range_and_distinct_user_count(spark, tmp_path):
    events = [make_event(1 + second % 2, 10, 4.0, second) for second in range(120)]
    factors = {"user_factors": [(1, [1.0] * 10)], "item_factors": [(10, [1.0] * 10)]}
    latency_df = recommendations.batch_latency_check(
        spark, write_tables(tmp_path, interactions=events, **factors)
    )
    assert [row[:5] for row in collect_rows(latency_df)] == [
        (n, 30 * n, 30 * n + 20, 3, 2) for n in range(4)
    ]
    latency_pdf = to_pandas(latency_df)
    assert (latency_pdf.latency_s > 0).all() and (
        latency_pdf.within_target == (latency_pdf.latency_s < 5)
    ).all()


def test_feed_serves_users_before_batch_ends_and_flags_slow_trigger(
    spark, awkward, inbox, output
):
    feed = RecommendationFeed(
        spark, str(output), model_in_service(spark, awkward), latency_target=0
    )
    inbox.feed(feed, [make_event(1, 10, 5.0, 1)])
    assert feed.result().count() == 5
    assert collect_rows(feed.latencies.read().select("within_target")) == [(False,)]


def test_running_feed_reloads_retrained_model(spark, awkward, inbox, output):
    store = ModelStore(spark, str(output / "model"), keep_replaced=True)
    store.save(model_in_service(spark, awkward))
    feed = RecommendationFeed(spark, str(output), store)
    new_user_id = 777
    inbox.add([make_event(1, 10, 5.0, 0), make_event(new_user_id, 10, 5.0, 0)])
    with running([feed], inbox.stream(), "100 milliseconds") as (query,):
        query.processAllAvailable()
        refresh_model(
            valid_history(spark, awkward), spark.read.parquet(str(inbox.folder)), store
        )
        inbox.add([make_event(new_user_id, 11, 4.0, 10)])
        query.processAllAvailable()
    served_df = feed.served.read()
    assert collect_rows(
        served_df.select("batch_start", "user_id", "model_version").distinct()
    ) == [(0, 1, 1), (10, new_user_id, 2)]
    served_v2_df = served_df.where("model_version = 2").drop(
        "batch_start", "model_version"
    )
    assert_same_rows(served_v2_df, Recommender(store.load()).lists(served_v2_df))


def test_model_version_per_batch_is_independent_of_trigger_size(spark, awkward):
    results = []
    for rows_per_trigger in (700, 10**6):
        with settings(spark, {ROWS_PER_TRIGGER_CONF: rows_per_trigger}):
            recommendations_df = training.stream_model_refresh(spark, awkward)
            results.append(
                collect_rows(
                    recommendations_df.groupBy(
                        "batch_start", "user_id", "model_version"
                    ).count()
                )
            )
    assert results[0] == results[1]
    assert {
        (start >= 0, version, num_items) for start, _, version, num_items in results[0]
    } == {(False, 1, 5), (True, 2, 5)}


def test_retraining_has_no_data_leakage_even_after_crash(spark, awkward, inbox, output):
    store = ModelStore(spark, str(output / "model"))
    store.save(model_in_service(spark, awkward))
    # User 1 is in the initial model. The others are added by retraining on the period that contains their first rating.
    users_by_second = {
        0: [1, 777],
        50: [777],
        60: [777, 888],
        110: [888],
        130: [888],
        999: [1],
    }
    inbox.add(
        [
            make_event(user, 10, 5.0, second)
            for second, users in users_by_second.items()
            for user in users
        ]
    )
    for _ in range(2):
        feed = RetrainingFeed(
            spark, str(output), valid_history(spark, awkward), store, period=60
        )
        run_live([feed], inbox.stream(), AVAILABLE_NOW)
        delete_last_commits(output)
    served_df = (
        feed.served.read().groupBy("batch_start", "user_id", "model_version").count()
    )
    assert collect_rows(served_df) == [(0, 1, 1, 5), (60, 777, 2, 5), (130, 888, 3, 5)]


def test_job_failure_stops_all_queries(spark, inbox, output):
    class FailingJob(AlertLog):
        def log_alerts(self, aggregates_df, trigger):
            raise OSError("disk full")

    inbox.add([make_event(1, 10, 5.0, 0), make_event(1, 10, 5.0, 100)])
    with pytest.raises(Exception, match="disk full"):
        run_live(
            [DecayedTrending(spark, str(output)), FailingJob(spark, str(output))],
            inbox.stream(),
            "100 milliseconds",
        )
    assert spark.streams.active == []


def test_spike_windows_span_triggers_without_state_row_per_user_and_window(
    spark, inbox, output
):
    job = UserSpikeWindows(spark, str(output))
    inbox.add(
        [make_event(1, 7, 3.0, 0)] * 6
        + [make_event(user, 7, 3.0, 1) for user in range(2, 50)]
        + [make_event(2, 7, 3.0, 35)]
    )
    with running([job], inbox.stream(), AVAILABLE_NOW) as (query,):
        query.awaitTermination()
        assert (
            sum(
                state.numRowsUpdated
                for progress in query.recentProgress
                for state in progress.stateOperators
            )
            == 0
        )
    inbox.feed(job, [make_event(1, 7, 3.0, 29)] * 5)
    assert collect_rows(job.result()) == []
    for arrival_second in (40, 100):
        inbox.feed(job, [make_event(2, 7, 3.0, arrival_second)])
        assert collect_rows(job.result()) == [(0, 30, 1, 11, True)]
