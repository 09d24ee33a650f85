"""Compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from tastewire.plans import topic, trends
from tastewire.plans.inputs_sql import (
    EVENTS_CTE,
    TIMESTAMPED_EVENTS_CTE,
    sliding_windows_cte,
)
from tastewire.session import ROWS_PER_TRIGGER_CONF
from tests.compare import at, clock, to_pandas, collect_rows, run_sql, settings
from tests.tables import write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write events whose ID cardinality exceeds the capacity of every sketch.

    User 1 has exactly 1% of the events, all at the start of the stream. User 2 has just under 0.9%.
    """
    rng = np.random.default_rng(6)
    num_events = 120_000
    users = np.concatenate(
        [[1] * 1200, rng.integers(3, 2**62, num_events - 2279), [2] * 1079]
    )
    items = rng.zipf(1.2, num_events)
    times = np.linspace(0, 120, num_events)
    delays = rng.exponential(5, num_events) - 1
    events = [
        (u, i, 3.0, clock(time - delay), at(time))
        for u, i, time, delay in zip(users, items, times, delays)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), interactions=events)


@pytest.fixture(
    params=[("awkward", 700), ("crowded", 40_000)], ids=lambda case: case[0]
)
def data_dir(spark, request):
    fixture_name, rows_per_trigger = request.param
    with settings(spark, {ROWS_PER_TRIGGER_CONF: rows_per_trigger}):
        yield request.getfixturevalue(fixture_name)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH {EVENTS_CTE}, {sliding_windows_cte("events", "arrived_at")}
        SELECT window_start, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
        FROM spread GROUP BY ALL ORDER BY ALL"""
    expected = run_sql(exact_sql, data_dir).to_pandas()
    actual = to_pandas(trends.approx_window_audience(spark, data_dir)).sort_values(
        "window_start", ignore_index=True
    )
    assert list(zip(actual.window_start, actual.event_count)) == list(
        zip(expected.window_start, expected.events)
    )
    for side in ("users", "items"):
        assert (
            abs(actual[f"approx_{side}"] - expected[side])
            <= np.maximum(2, 0.05 * expected[side])
        ).all()


def test_finds_all_hot_keys_with_counts_within_error_bound(spark, data_dir):
    events_pdf = run_sql(f"WITH {EVENTS_CTE} FROM events", data_dir).to_pandas()
    actual = to_pandas(topic.approx_hot_keys(spark, data_dir))
    assert set(actual.total_events) == {len(events_pdf)}
    for side in ("user", "item"):
        counts, reported_pdf = events_pdf[f"{side}_id"].value_counts(), actual[
            actual.side == side
        ].set_index("entity_id")
        required_keys, allowed_keys = (
            set(counts[counts >= threshold * len(events_pdf)].index)
            for threshold in (0.01, 0.009)
        )
        assert (
            required_keys and required_keys <= set(reported_pdf.index) <= allowed_keys
        )
        assert (
            abs(reported_pdf.approx_events - counts[reported_pdf.index])
            <= 0.001 * len(events_pdf)
        ).all()


def test_delay_quantile_rank_error_is_within_half_percent(spark, data_dir):
    events_pdf = run_sql(
        f"WITH {TIMESTAMPED_EVENTS_CTE} FROM timed", data_dir
    ).to_pandas()
    delays_by_minute = (
        (events_pdf.arrived_at - events_pdf.event_time)
        .dt.total_seconds()
        .groupby(events_pdf.arrived_at.dt.floor("min"))
    )
    actual = to_pandas(topic.arrival_delay_quantiles(spark, data_dir)).set_index(
        "minute_start"
    )
    assert len(actual) == len(delays_by_minute)
    for minute, delays in delays_by_minute:
        row = actual.loc[minute]
        assert (row.event_count, row.late_count, row.max_delay) == (
            len(delays),
            (delays > 10).sum(),
            delays.max(),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (delays == estimate).any()
            assert (delays < estimate).mean() <= quantile + 0.005 and (
                delays <= estimate
            ).mean() >= quantile - 0.005


@pytest.mark.parametrize(
    "query",
    [
        trends.approx_window_audience,
        topic.approx_hot_keys,
        topic.arrival_delay_quantiles,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty, query):
    assert collect_rows(query(spark, empty)) == []
