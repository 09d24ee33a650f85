"""Tests for the ratings CSV, window file and alert log readers. The malformed lines are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from tastewire.jobs.reporting import (
    CompactedActivity,
    replay_dashboard,
    refresh_dashboard,
)
from tastewire.operators.ratings import split_ratings
from tastewire.operators.reports import select_item_windows, get_latest_alerts
from tastewire.schemas import RATING_FIELDS
from tastewire.sources.alert_log import read_alert_log, read_alert_log_tail
from tastewire.sources.ratings_csv import HEADER, read_ratings_csv
from tastewire.sources.window_files import read_windows
from tastewire.storage import versions
from tastewire.storage.files import Folder
from tests.compare import at, clock, collect_rows, settings


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path.parent)


def make_window_line(start, **fields):
    bounds = {"start": at(start).isoformat(), "end": at(start + 30).isoformat()}
    return json.dumps({"window": bounds, **fields}, separators=(",", ":"))


def test_malformed_csv_fields_parse_as_null(spark, tmp_path):
    cases = {
        "1,2,4.50,3": (1, 2, 4.5, 3),
        " 007 , +2 , 4 , -3 ": (7, 2, 4.0, -3),
        '"1"," 2 ", ".5" ,"3"': (1, 2, 0.5, 3),
        '1,2,"3,5",3': (1, 2, None, 3),
        '"a"",b",2,9,3': (None, 2, 9.0, 3),
        '1,2,4,3,"' + 'long, ""quoted"" text ' * 20_000 + '"': (1, 2, 4.0, 3),
        f"12.5,{2**63},NA,{2**63 - 1}": (None, None, None, 2**63 - 1),
        "1L,٢,4f,0x3": (None, None, None, None),
        "1,2,inf,2024-01-01": (1, 2, None, None),
        ",2": (None, 2, None, None),
        "1;2;4;3": (None, None, None, None),
        '1,"2,4,3': (1, None, None, None),
    }
    csv_dir = write_lines(tmp_path / "a.csv", HEADER, "", "   ", *cases, HEADER)
    parsed_df = (
        read_ratings_csv(spark, csv_dir).orderBy("position").select(*RATING_FIELDS)
    )
    assert [tuple(row) for row in parsed_df.collect()] == list(cases.values())


def test_csv_rows_include_source_file_name(spark, tmp_path):
    write_lines(tmp_path / "a.csv", HEADER, "1,2,3,4")
    (tmp_path / "b c+d%.csv").write_bytes(f"﻿{HEADER}\r\n5,6,1,8\r\n".encode())
    assert collect_rows(read_ratings_csv(spark, str(tmp_path)).drop("position")) == [
        ("a.csv", 1, 2, 3.0, 4),
        ("b c+d%.csv", 5, 6, 1.0, 8),
    ]


def test_train_test_split_is_independent_of_csv_location_and_partitioning(
    spark, tmp_path
):
    def write_and_split(csv_dir, max_partition_bytes):
        for name in ("a.csv", "more/a.csv"):
            write_lines(
                csv_dir / name, HEADER, *(f"{i % 7},1,4.0,{i}" for i in range(400))
            )
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            return collect_rows(
                split_ratings(read_ratings_csv(spark, str(csv_dir))).select(
                    "position.*", "rated_at", "side"
                )
            )

    baseline = write_and_split(tmp_path / "here", 1 << 20)
    assert [row[:4] for row in baseline[:400]] == [
        ("/a.csv", 0, i + 1, i) for i in range(400)
    ]
    assert write_and_split(tmp_path / "a copy" / "there", 700) == baseline


def test_missing_csv_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_ratings_csv(spark, str(tmp_path / "missing"))


def test_malformed_window_line_does_not_affect_other_lines(spark, tmp_path):
    valid_line = make_window_line(
        0, item_id=1, avg_rating=4.0, interaction_count=2, trending_score=8.0
    )
    non_utc = '{"item_id":2,"window":{"end":"2024-01-01T02:00:30.000+02:00","start":"2024-01-01T02:00:00.000+02:00"}}'
    wrong_types = make_window_line(
        0, item_id=3, avg_rating="4", interaction_count=2.0, trending_score=[]
    )
    quoted_id = make_window_line(0, item_id="4")
    write_lines(
        tmp_path / "a.json",
        valid_line[:50],
        "",
        valid_line,
        quoted_id,
        '{"item_id":5}',
        non_utc,
        wrong_types,
    )
    write_lines(tmp_path / "b.json.tmp", valid_line)
    assert collect_rows(select_item_windows(read_windows(spark, str(tmp_path)))) == [
        (0, 30, 1, 2, 4.0, 8.0),
        (0, 30, 2, None, None, None),
        (0, 30, 3, 2, None, None),
    ]


def test_reads_only_committed_files_from_spark_json_sink(spark, tmp_path):
    source = write_lines(
        tmp_path / "source" / "a.json",
        make_window_line(0, item_id=1),
        make_window_line(10, item_id=2),
    )
    stream = spark.readStream.json(
        source, "window STRUCT<start TIMESTAMP, end TIMESTAMP>, item_id INT"
    )
    writer = stream.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "sink"), "json").awaitTermination()
    sink = write_lines(
        tmp_path / "sink" / "never-committed.json", make_window_line(20, item_id=3)
    )
    assert collect_rows(
        read_windows(spark, sink, last=1).select("window_start", "entity_id")
    ) == [(10, 2)]


def get_partition_path(root, end):
    return (
        root
        / f"utc_date={at(end):%Y-%m-%d}"
        / f"utc_hour={at(end):%H}"
        / f"until={at(end):%Y%m%dT%H%M%S}"
    )


@pytest.mark.parametrize("layout", ["by trigger", "by end"])
def test_falls_back_to_older_partitions_when_latest_lines_are_truncated(
    spark, tmp_path, layout
):
    for i in range(15):
        start = 10 * i - 100
        line = make_window_line(start, item_id=i)
        partition_dir = (
            get_partition_path(tmp_path, start + 30)
            if layout == "by end"
            else tmp_path / f"trigger={i:010d}"
        )
        write_lines(partition_dir / "part.json", line if i < 12 else line[:-5])
    items_df = select_item_windows(
        read_windows(spark, str(tmp_path), str(tmp_path / "missing"), last=10)
    )
    assert collect_rows(items_df.select("item_id")) == [(i,) for i in range(2, 12)]


def test_finds_latest_window_in_older_trigger_partition(spark, tmp_path):
    for trigger in range(14):
        write_lines(
            tmp_path / f"trigger={trigger:010d}" / "part.json",
            make_window_line(10 * trigger, item_id=trigger),
        )
    write_lines(
        tmp_path / "trigger=0000000003" / "late.json",
        make_window_line(9999, item_id=-1),
    )
    items_df = select_item_windows(read_windows(spark, str(tmp_path), last=10))
    assert collect_rows(items_df.select("item_id")) == [
        (-1,),
        *((trigger,) for trigger in range(5, 14)),
    ]


def test_lists_only_latest_hours_when_partitioned_by_window_end(
    spark, tmp_path, monkeypatch
):
    for i in range(300):
        write_lines(
            get_partition_path(tmp_path, 600 * i + 30) / "part.json",
            make_window_line(600 * i, item_id=i),
        )
    listed_paths, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, prefix="": listed_paths.append(folder.path)
        or list_names(folder, prefix),
    )
    assert collect_rows(
        read_windows(spark, str(tmp_path), last=10).select("entity_id")
    ) == [(n,) for n in range(290, 300)]
    assert [path.rpartition("/")[2] for path in listed_paths[1:]] == [
        "utc_date=2024-01-03",
        "utc_hour=01",
        "utc_hour=00",
    ]


def test_finds_latest_windows_regardless_of_file_order(spark, tmp_path):
    for i in range(30):
        write_lines(
            tmp_path / f"{i}.json", make_window_line(i * 7 % 15 * 10, item_id=i)
        )
    write_lines(
        tmp_path / "unusable.json",
        make_window_line(999),
        make_window_line(999, item_id=1)[:-1],
    )
    latest_df = select_item_windows(read_windows(spark, str(tmp_path), last=2))
    assert collect_rows(latest_df.select("window_start", "item_id")) == [
        (130, 4),
        (130, 19),
        (140, 2),
        (140, 17),
    ]


def test_finds_latest_window_ends_despite_invalid_lines_and_json_formatting(
    spark, tmp_path
):
    without_ids = [make_window_line(1000 + 10 * step) for step in range(100)]
    escaped_key = make_window_line(90, item_id=1).replace('"end"', r'"\u0065nd"')
    padded_key = (
        make_window_line(80, item_id=2)
        .replace('"end":', '"end" \t: ')
        .replace("+00:00", ".000Z")
    )
    top_level_end = make_window_line(0, item_id=3, end=at(5000).isoformat())
    regular_lines = [make_window_line(start, item_id=4) for start in (60, 70, 80)]
    items_dir = write_lines(
        tmp_path / "items" / "a.json",
        *without_ids,
        escaped_key,
        padded_key,
        top_level_end,
        *regular_lines,
    )
    users_dir = write_lines(
        tmp_path / "users" / "a.json", make_window_line(-500, user_id=5)
    )
    actual_df = read_windows(spark, items_dir, users_dir, last=3).select(
        "entity_id", "window_start"
    )
    assert collect_rows(actual_df) == [(1, 90), (2, 80), (4, 70), (4, 80), (5, -500)]


@pytest.mark.parametrize(("entries", "opened"), [(4, 8), (5, 64), (40, 70)])
def test_alert_log_tail_limits_files_scanned(spark, tmp_path, entries, opened):
    for trigger in range(70):
        line = json.dumps({"message": str(trigger)}) if trigger % 2 else ""
        write_lines(
            get_partition_path(tmp_path, 2000 * trigger).with_name(
                f"trigger={trigger:010d}"
            )
            / "part.json",
            line,
        )
    tail_df = read_alert_log_tail(spark, str(tmp_path), entries)
    assert len(tail_df.inputFiles()) == opened
    assert collect_rows(get_latest_alerts(tail_df, entries)) == collect_rows(
        get_latest_alerts(read_alert_log(spark, str(tmp_path)), entries)
    )


def test_skips_log_lines_with_trailing_content(spark, tmp_path):
    malformed = [
        '{"message":"m"}],"x":[1',
        '{"message":"m"}],"closed":true} junk',
        '{"message":"m"},{"message":"n"}',
    ]
    write_lines(
        tmp_path / "log.json", *malformed, '{"message":"kept","timestamp":1.50}'
    )
    assert collect_rows(read_alert_log(spark, str(tmp_path)).drop("position")) == [
        ("1.50", None, "kept")
    ]


def test_dashboard_replay_and_refresh_include_panel_details(spark, tmp_path):
    lines = (
        make_window_line(start, item_id=start, avg_rating=4.0, interaction_count=start)
        for start in (10, 20)
    )
    items_dir = write_lines(tmp_path / "items" / "a.json", *lines)
    users_dir = write_lines(
        tmp_path / "users" / "a.json",
        make_window_line(0, user_id=7, avg_rating=2.5, interactions_count=3),
    )
    entries = (
        json.dumps({"timestamp": clock(second), "alert_type": "T", "message": "m"})
        for second in (41, 40)
    )
    paths = items_dir, users_dir, write_lines(tmp_path / "log" / "a.json", *entries)
    assert collect_rows(replay_dashboard(spark, *paths, at(49))) == [
        (40, "activity", 1, 7, 3.0, 2.5, None, None, None),
        (40, "alerts", 1, None, None, None, clock(40), "T", "m"),
        (40, "trending", 1, 10, 40.0, 4.0, None, None, None),
    ]
    assert collect_rows(refresh_dashboard(spark, *paths, details=True))[:2] == [
        ("activity", 1, "7", 3.0, 2.5, None, None),
        ("alerts", 1, "m", None, None, clock(40), "T"),
    ]


def test_log_order_is_preserved_across_files_and_partitions(spark, tmp_path):
    entries = [json.dumps({"message": str(i)}) for i in range(300)]
    write_lines(tmp_path / "0.json", *entries[:100], '{"cut', *entries[100:290])
    write_lines(tmp_path / "1.json", *entries[290:])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        alerts = collect_rows(
            get_latest_alerts(read_alert_log(spark, str(tmp_path)), 60)
        )
    assert alerts == [(rank, "", "", str(300 - rank)) for rank in range(1, 61)]


def test_dashboard_metrics_are_zero_without_data(spark, tmp_path):
    (tmp_path / "users").mkdir()
    panels_df = refresh_dashboard(
        spark, *(str(tmp_path / name) for name in ("items", "users", "log"))
    )
    labels = ["total_interactions", "total_items", "total_users", "avg_rating"]
    assert collect_rows(panels_df) == [
        ("metrics", rank, label, 0.0) for rank, label in enumerate(labels, 1)
    ]


@pytest.mark.parametrize("in_new_runs", [False, True])
def test_compaction_overwrites_only_date_partitions_in_source(
    spark, tmp_path, monkeypatch, in_new_runs
):
    def make_line(start, count):
        return make_window_line(start, user_id=1, interactions_count=count)

    def compact(source):
        monkeypatch.setattr(versions, "RUN_ID", versions.RUN_ID + "0" * in_new_runs)
        table = CompactedActivity(spark, str(tmp_path / "table"))
        table.compact(source)
        assert len(table.read().inputFiles()) == 2
        assert spark.read.parquet(table.folder.path).count() == table.read().count()
        return collect_rows(
            table.read().select("window_start", "interactions_count", "copies")
        )

    two_day_source = write_lines(
        tmp_path / "first" / "a.json",
        make_line(-40, 1),
        make_line(-30, 2),
        make_line(-30, 3),
        make_line(0, 4),
    )
    assert (
        compact(two_day_source)
        == compact(two_day_source)
        == [(-40, 1, 1), (-30, 3, 2), (0, 4, 1)]
    )
    assert compact(write_lines(tmp_path / "second" / "a.json", make_line(0, 9))) == [
        (-40, 1, 1),
        (0, 9, 1),
    ]
