from datetime import date

from pyspark.sql import functions as F

from tastewire.functions.times import (
    format_utc_timestamp,
    interval_start,
    parse_utc_timestamp,
    utc_date,
)
from tastewire.storage.tables import create_literal_df
from tests.compare import collect_rows


def make_text_df(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "text STRING")


def test_invalid_or_malformed_timestamps_parse_as_null(spark):
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-13-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
    ]
    malformed = [
        "2024-01-01T00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01 00:00",
        "2024-01-01 00:00:00.5",
        "1704067200",
    ]
    padded_or_empty = [" 2024-01-01 00:00:00", "2024-01-01 00:00:00\n", "", None]
    assert set(
        collect_rows(
            make_text_df(spark, *out_of_range, *malformed, *padded_or_empty).select(
                parse_utc_timestamp(F.col("text"))
            )
        )
    ) == {(None,)}


def test_timestamps_stay_utc_across_session_dst_transitions(spark):
    timestamps = [
        "1969-12-31 23:59:59",
        "2024-02-29 00:00:00",
        "2024-03-10 02:30:00",
        "2024-11-03 04:45:00",
    ]
    timestamp_col = parse_utc_timestamp(F.col("text"))
    actual = collect_rows(
        make_text_df(spark, *timestamps).select(
            format_utc_timestamp(timestamp_col), utc_date(timestamp_col)
        )
    )
    assert actual == [
        (timestamp, date.fromisoformat(timestamp[:10])) for timestamp in timestamps
    ]
    assert collect_rows(
        make_text_df(spark, "2024-01-01 00:00:07").select(timestamp_col)
    ) == [(7,)]


def test_intervals_are_half_open_before_and_after_epoch(spark):
    micros_df = create_literal_df(
        spark, [(-1,), (0,), (9_999_999,), (10_000_000,)], "micros BIGINT"
    )
    starts_df = micros_df.select(
        F.unix_seconds(interval_start(F.timestamp_micros("micros"), 10))
    )
    assert collect_rows(starts_df) == [(-10,), (0,), (0,), (10,)]
