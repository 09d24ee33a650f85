"""Scalability tests for shuffle volume and per-task load. All ratings and events are synthetic."""

from contextlib import ExitStack, contextmanager
from itertools import takewhile

import numpy as np
import pytest

from tastewire.jobs.training import refresh_model
from tastewire.model.als import AlsSettings, TrainingSet
from tastewire.model.baskets import Baskets, normal_equation_size
from tastewire.model.factors import FactorModel
from tastewire.model.store import ModelStore
from tastewire.model.tuning import HoldoutSplit
from tastewire.plans import alerts, alerts_sql, trends, trends_sql
from tastewire.plans.inputs import read_interactions
from tastewire.session import (
    ALS_BLOCKS_CONF,
    BROADCAST_BYTES_CONF,
    ROWS_PER_TASK_CONF,
    cores,
    get_shuffle_partitions,
    sized_tasks,
)
from tastewire.streaming.alerting import AlertLog
from tastewire.streaming.model_upkeep import RetrainingFeed
from tastewire.streaming.run import run_replay
from tests.compare import assert_same_rows, get_final_plan, to_pandas, run_sql, settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_ratings(spark, users, items=30, each=12):
    """Generate ratings for many users and few items, including duplicate user-item pairs."""
    return spark.range(0, users * each, 1, 4).selectExpr(
        f"id % {users} AS user_id",
        f"pmod(xxhash64(id), {items}) AS item_id",
        "float(pmod(hash(id), 10) / 2 + 0.5) AS rating",
        "id AS rated_at",
    )


def get_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def shuffling_less_than_user_vectors(spark, num_users, weights_per_user):
    """Assert that the enclosed code shuffles fewer bytes than sending all user factors to each of four item blocks."""
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {ALS_BLOCKS_CONF: 4}):
        yield
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < num_users * weights_per_user * 4 * 4
    )


def test_grid_search_does_not_shuffle_user_factors_every_iteration(spark):
    grid = [AlsSettings(regularisation=reg_param) for reg_param in (0.05, 0.1)]
    with shuffling_less_than_user_vectors(spark, 10_000, weights_per_user=200):
        assert len(HoldoutSplit(make_skewed_ratings(spark, 10_000)).search(grid)) == 2


@pytest.mark.parametrize(
    ("user_id", "task_rows"),
    [
        ("user_id - 700", 100_000),
        ("IF(rated_at % 7 < 2, 5, user_id) + 5000000000", 5_000),
    ],
    ids=["plain ids", "wide and hot ids"],
)
def test_basket_als_matches_mllib(spark, monkeypatch, user_id, task_rows):
    ratings_df = make_skewed_ratings(spark, 2_000).selectExpr(
        f"{user_id} AS user_id", "item_id", "rating"
    )
    calls = []
    original_alternate = Baskets.alternate
    fits = []
    monkeypatch.setattr(
        Baskets,
        "alternate",
        lambda *args: calls.append(len(fits)) or original_alternate(*args),
    )
    with settings(spark, {ROWS_PER_TASK_CONF: task_rows}):
        training_set = TrainingSet(ratings_df, blocks=3)
    for broadcast_bytes in (1 << 20, 0):
        with settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
            fits.append(
                to_pandas(training_set.fit(AlsSettings(iterations=4)).weights())
            )
    basket_weights, mllib_weights = (
        fit.set_index(["side", "entity_id", "dim"]).sort_index().weight for fit in fits
    )
    assert calls == [0] and basket_weights.index.equals(mllib_weights.index)
    np.testing.assert_allclose(basket_weights, mllib_weights, atol=1e-3)


def ratings_to_events(ratings_df):
    """Convert ratings to interaction events, interpreting ``rated_at`` as tenths of a second."""
    time_exprs = (
        "string(timestamp_seconds(rated_at div 10)) AS sent_at",
        "timestamp_millis(rated_at * 100) AS arrived_at",
    )
    return ratings_df.selectExpr("user_id", "item_id", "rating", *time_exprs)


@pytest.fixture
def store(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "model"))
    factors = (
        spark.range(1).selectExpr(f"id AS {side}_id", "array(1F) AS features")
        for side in ("user", "item")
    )
    store.save(FactorModel(*factors, 1))
    return store


def test_refresh_does_not_shuffle_user_factors_every_iteration(spark, store):
    with shuffling_less_than_user_vectors(spark, 10_000, weights_per_user=100):
        assert (
            refresh_model(
                make_skewed_ratings(spark, 10_000),
                ratings_to_events(make_skewed_ratings(spark, 100)),
                store,
            ).count()
            == 10_030
        )


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Write a table of 48,000 events with high-cardinality grouping keys."""
    data_dir = tmp_path_factory.mktemp("busy")
    events_df = ratings_to_events(make_skewed_ratings(spark, 4_000, items=3_000))
    events_df.write.option("maxRecordsPerFile", 500).parquet(
        str(data_dir / "interactions.parquet")
    )
    return str(data_dir)


def get_stages(spark):
    """Yield the stages in Spark's status store, newest first."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stage_iter = (
        sc.statusStore().stageList(None, False, False, no_quantiles, None).iterator()
    )
    while stage_iter.hasNext():
        yield stage_iter.next()


def assert_aggregates_distributed(spark, data_dir, query, sql, most=3_000):
    """Assert that the query matches the SQL and no stage averages over ``most`` shuffle records read or written per task."""
    last_stage_id = next(get_stages(spark)).stageId()
    with settings(spark, {ROWS_PER_TASK_CONF: most, **SMALL_PARTITIONS_CONF}):
        assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))
    stages = takewhile(lambda stage: stage.stageId() > last_stage_id, get_stages(spark))
    records_per_task = [
        max(stage.shuffleWriteRecords(), stage.shuffleReadRecords()) / stage.numTasks()
        for stage in stages
    ]
    assert 0 < max(records_per_task) <= most


def test_task_sizing_inherits_caller_conf_without_modifying_it(spark, busy):
    with settings(
        spark, {ROWS_PER_TASK_CONF: 100, "spark.sql.session.timeZone": "Asia/Tokyo"}
    ):
        original_conf = spark.conf.getAll
        assert (
            read_interactions(spark, busy).sparkSession.conf.getAll.items()
            > original_conf.items()
        )
        assert spark.conf.getAll == original_conf


def test_repeat_causes_are_aggregated_in_bounded_tasks(spark, busy):
    assert_aggregates_distributed(
        spark, busy, alerts.alert_repeat_causes, alerts_sql.REPEAT_CAUSES
    )


def test_sliding_windows_are_aggregated_in_bounded_tasks(spark, busy):
    assert_aggregates_distributed(
        spark, busy, trends.user_window_activity, trends_sql.EVENT_TIME_USER_WINDOWS
    )
    assert_aggregates_distributed(
        spark, busy, trends.item_window_stats, trends_sql.EVENT_TIME_ITEM_WINDOWS
    )


def test_episodes_are_aggregated_in_bounded_tasks(spark, busy):
    assert_aggregates_distributed(
        spark, busy, alerts.alert_episodes, alerts_sql.ALERT_EPISODES
    )


def test_logged_alerts_are_aggregated_in_bounded_tasks(spark, busy):
    assert_aggregates_distributed(
        spark, busy, alerts.alert_log_sink, alerts_sql.STORED_EVENT_ALERTS
    )


def test_alert_records_are_aggregated_in_bounded_tasks(spark, busy):
    assert_aggregates_distributed(
        spark, busy, alerts.alert_records, alerts_sql.STORED_EVENT_ALERTS
    )


def test_threshold_sweep_is_aggregated_in_bounded_tasks(spark, busy):
    assert_aggregates_distributed(
        spark, busy, alerts.alert_threshold_sweep, alerts_sql.THRESHOLD_SWEEP
    )


def test_streaming_retraining_does_not_shuffle_user_factors_every_iteration(
    spark, store, tmp_path
):
    events_path = str(tmp_path / "interactions.parquet")
    ratings_to_events(make_skewed_ratings(spark, 100)).write.parquet(events_path)
    with shuffling_less_than_user_vectors(spark, 10_000, weights_per_user=100):
        run_replay(
            [
                RetrainingFeed(
                    spark,
                    str(tmp_path / "output"),
                    make_skewed_ratings(spark, 10_000),
                    store,
                    period=60,
                )
            ],
            events_path,
        )
    assert (store.version(), store.load().user_count) == (2, 10_000)


def test_forced_refit_does_not_shuffle_user_factors_every_iteration(spark):
    with shuffling_less_than_user_vectors(spark, 5_000, weights_per_user=300):
        assert [
            trial.settings.rank
            for trial in HoldoutSplit(make_skewed_ratings(spark, 5_000)).gated_fit(0)
        ] == [10, 20]


@contextmanager
def sorting_in_bounded_tasks(spark, most=3_000):
    """Assert that no stage in the block averages over ``most`` shuffle records read per task, as oversized tasks spill."""
    last_stage_id = next(get_stages(spark)).stageId()
    with settings(spark, {ROWS_PER_TASK_CONF: most, **SMALL_PARTITIONS_CONF}):
        yield
    stages = takewhile(lambda stage: stage.stageId() > last_stage_id, get_stages(spark))
    assert (
        0
        < max(stage.shuffleReadRecords() / max(1, stage.numTasks()) for stage in stages)
        <= most
    )


def test_refresh_sorts_ratings_in_bounded_tasks(spark, store):
    history_df = make_skewed_ratings(spark, 2_000, items=100, each=24)
    events_df = ratings_to_events(make_skewed_ratings(spark, 100))
    with sorting_in_bounded_tasks(spark):
        report_df = refresh_model(history_df, events_df, store)
    pair_count = (
        history_df.select("user_id", "item_id")
        .union(events_df.select("user_id", "item_id"))
        .distinct()
        .count()
    )
    assert dict(report_df.groupBy("side").sum("rating_count").collect()) == {
        "user": pair_count,
        "item": pair_count,
    }


def test_retraining_sizes_tasks_by_history_not_micro_batch(spark, store, tmp_path):
    events_path = str(tmp_path / "interactions.parquet")
    history_df = make_skewed_ratings(spark, 2_000, items=100, each=24)
    ratings_to_events(make_skewed_ratings(spark, 100)).write.parquet(events_path)
    job = RetrainingFeed(
        spark,
        str(tmp_path / "output"),
        history_df,
        store,
        period=60,
        als=AlsSettings(iterations=1),
    )
    with sorting_in_bounded_tasks(spark):
        run_replay([job], events_path)
    assert (store.version(), store.load().user_count) == (2, 2_000)


def test_nested_task_sizing_overrides_outer_scope_but_not_caller_conf(spark):
    min_partitions_key = "spark.sql.files.minPartitionNum"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(spark, {ROWS_PER_TASK_CONF: 3, advisory_size_key: "1m"}):
        original_conf = spark.conf.getAll
        with sized_tasks(spark, 1_000):
            with sized_tasks(spark, 5_000):
                assert (
                    spark.conf.get(min_partitions_key),
                    spark.conf.get(advisory_size_key),
                ) == ("5000", "1m")
            assert spark.conf.get(min_partitions_key) == "1000"
        assert spark.conf.getAll == original_conf


@pytest.fixture(scope="module")
def compacted(spark, busy, tmp_path_factory):
    """Rewrite the ``busy`` events as a single Parquet row group."""
    data_dir = tmp_path_factory.mktemp("compacted")
    spark.read.parquet(f"{busy}/interactions.parquet").coalesce(1).write.parquet(
        str(data_dir / "interactions.parquet")
    )
    return str(data_dir)


def assert_task_aggregates_bounded(spark, data_dir, query, sql, rows_per_task=6_000):
    """Assert that the query matches the SQL and per-task shuffle writes are bounded.

    In stages that use execution memory, no task may exceed ``rows_per_task`` by more than 20%.
    """
    last_stage_id = next(get_stages(spark)).stageId()
    with settings(spark, {ROWS_PER_TASK_CONF: rows_per_task, **SMALL_PARTITIONS_CONF}):
        assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))
    sc, peak_write_records = spark.sparkContext, []
    max_quantile = sc._gateway.new_array(spark._jvm.double, 1)
    max_quantile[0] = 1.0
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, get_stages(spark)
    ):
        if stage.peakExecutionMemory():
            task_summary = (
                sc._jsc.sc()
                .statusStore()
                .taskSummary(stage.stageId(), stage.attemptId(), max_quantile)
                .get()
            )
            peak_write_records.append(
                task_summary.shuffleWriteMetrics().writeRecords().head()
            )
    assert 0 < max(peak_write_records) <= rows_per_task * 1.2


def test_episodes_from_large_row_group_are_aggregated_in_bounded_tasks(
    spark, compacted
):
    assert_task_aggregates_bounded(
        spark, compacted, alerts.alert_episodes, alerts_sql.ALERT_EPISODES
    )


def test_events_are_repartitioned_only_when_aggregating_large_row_groups(
    spark, busy, compacted
):
    with settings(spark, {ROWS_PER_TASK_CONF: 6_000}):
        scans = (
            read_interactions(spark, busy),
            read_interactions(spark, compacted, grouped=False),
            read_interactions(spark, compacted),
        )
        assert ["Exchange" in get_final_plan(scan) for scan in scans] == [
            False,
            False,
            True,
        ]
        assert_same_rows(scans[2], scans[0])


def test_logged_alerts_from_large_row_group_are_aggregated_in_bounded_tasks(
    spark, compacted
):
    assert_task_aggregates_bounded(
        spark, compacted, alerts.alert_log_sink, alerts_sql.STORED_EVENT_ALERTS
    )


def test_alert_records_from_large_row_group_are_aggregated_in_bounded_tasks(
    spark, compacted
):
    assert_task_aggregates_bounded(
        spark, compacted, alerts.alert_records, alerts_sql.STORED_EVENT_ALERTS
    )


def test_threshold_sweep_from_large_row_group_is_aggregated_in_bounded_tasks(
    spark, compacted
):
    assert_task_aggregates_bounded(
        spark, compacted, alerts.alert_threshold_sweep, alerts_sql.THRESHOLD_SWEEP
    )


def test_shuffle_bytes_per_iteration_do_not_grow_with_rating_partitions(spark):
    num_items, shuffle_bytes = 100, []
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        training_set = TrainingSet(
            make_skewed_ratings(spark, 1_000 * cores(spark), num_items),
            blocks=3 * cores(spark),
        )
        for iterations in (1, 2):
            bytes_before = get_shuffle_write_bytes(spark)
            training_set.fit(AlsSettings(iterations=iterations))
            shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert (
        0
        < shuffle_bytes[1] - shuffle_bytes[0]
        < 1.5 * cores(spark) * num_items * normal_equation_size(AlsSettings.rank) * 8
    )


@pytest.mark.parametrize(
    "own",
    [
        {"spark.sql.adaptive.enabled": "false"},
        {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 4},
    ],
    ids=["not adaptive", "few initial partitions"],
)
def test_alert_records_are_aggregated_in_bounded_tasks_with_few_session_partitions(
    spark, busy, own
):
    with settings(spark, own):
        original_conf = spark.conf.getAll
        assert_aggregates_distributed(
            spark, busy, alerts.alert_records, alerts_sql.STORED_EVENT_ALERTS
        )
        assert spark.conf.getAll == original_conf


def test_logged_alerts_are_aggregated_in_bounded_tasks_without_aqe_coalescing(
    spark, busy
):
    with settings(spark, NO_COALESCE_CONF):
        assert_aggregates_distributed(
            spark, busy, alerts.alert_log_sink, alerts_sql.STORED_EVENT_ALERTS
        )


def test_streamed_alerts_are_aggregated_in_bounded_tasks_without_aqe_coalescing(
    spark, busy, tmp_path
):
    job = AlertLog(spark, str(tmp_path / "output"))
    with settings(spark, NO_COALESCE_CONF), sorting_in_bounded_tasks(spark, most=8_000):
        original_conf = spark.conf.getAll
        run_replay([job], f"{busy}/interactions.parquet")
        assert spark.conf.getAll == original_conf
    assert_same_rows(job.result(), run_sql(alerts_sql.STORED_EVENT_ALERTS, busy))


def test_overlapping_task_sizing_scopes_exit_independently_and_restore_conf(spark):
    with settings(
        spark, {ROWS_PER_TASK_CONF: 3, **NO_COALESCE_CONF}
    ), ExitStack() as first_scope:
        original_conf = spark.conf.getAll
        first_scope.enter_context(sized_tasks(spark, 1_000))
        with sized_tasks(spark, 5_000):
            first_scope.close()
            assert get_shuffle_partitions(spark) == 5_000
        assert spark.conf.getAll == original_conf


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory):
    """Write 600,000 events with 64-bit hashed IDs, so their partial aggregates shuffle more than 16 MiB."""
    data_dir = tmp_path_factory.mktemp("scattered")
    select_exprs = (
        "xxhash64(user_id) AS user_id",
        "xxhash64(item_id) AS item_id",
        "rating",
        "rated_at",
    )
    ratings_to_events(
        make_skewed_ratings(spark, 50_000, items=50_000).selectExpr(*select_exprs)
    ).write.parquet(str(data_dir / "interactions.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "size", ["advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"]
)
def test_threshold_sweep_is_aggregated_in_bounded_tasks_with_aggressive_aqe_coalescing(
    spark, scattered, size
):
    coalesce_conf = {
        f"spark.sql.adaptive.{size}": "512MB",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    last_stage_id = next(get_stages(spark)).stageId()
    rows_per_task = 700_000
    with settings(spark, {ROWS_PER_TASK_CONF: rows_per_task, **coalesce_conf}):
        assert_same_rows(
            alerts.alert_threshold_sweep(spark, scattered),
            run_sql(alerts_sql.THRESHOLD_SWEEP, scattered),
        )
    stages = takewhile(lambda stage: stage.stageId() > last_stage_id, get_stages(spark))
    assert (
        0
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= rows_per_task
    )
