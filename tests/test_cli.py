"""End-to-end tests of CLI commands, chained as an operator would run them."""

from unittest.mock import Mock

import pytest

from tastewire import cli
from tastewire.model.store import ModelStore
from tastewire.plans import history_sql, trends_sql
from tastewire.plans.inputs import model_in_service
from tastewire.storage.tables import table_path
from tests.compare import assert_same_rows, to_pandas, collect_rows, run_sql


def run(*args):
    cli.main([str(arg) for arg in args])


def test_train_publish_and_serve(spark, awkward, tmp_path, capsys):
    model_path, topic_path, output_path = (
        tmp_path / name for name in ("model", "topic", "output")
    )
    run("train", table_path(awkward, "rating_lines"), model_path, "--gate", 9)
    assert "final_rmse" in capsys.readouterr().out
    run("recommend", model_path, tmp_path / "lists")
    run("publish", table_path(awkward, "interactions"), topic_path)
    run(
        "serve",
        topic_path,
        model_path,
        output_path,
        "--starting",
        "earliest",
        "--trigger",
        "available-now",
        "--console",
    )
    assert "model_version" in capsys.readouterr().out
    recommendations_df = spark.read.parquet(str(tmp_path / "lists"))
    assert recommendations_df.count() > 100
    assert_same_rows(
        spark.read.parquet(str(output_path / "recommendations")).select(
            *recommendations_df.columns
        ),
        recommendations_df,
    )


def test_monitor_then_dashboard_and_compaction(spark, awkward, tmp_path):
    run(
        "monitor",
        table_path(awkward, "topic_records"),
        tmp_path,
        "--rating-above",
        99,
        "--repeats-above",
        999,
    )
    items_path, users_path = (
        tmp_path / "windows" / f"side={side}" for side in ("item", "user")
    )
    run(
        "dashboard",
        items_path,
        users_path,
        tmp_path / "alerts",
        "--output",
        tmp_path / "panels",
    )
    panels = to_pandas(spark.read.parquet(str(tmp_path / "panels")))
    assert set(panels.panel) == {
        "trending",
        "activity",
        "metrics",
        "alerts",
        "recommendations",
    }
    assert (
        panels[panels.panel == "alerts"]
        .label.str.contains("unusually high activity")
        .all()
    )
    run(
        "playback",
        items_path,
        users_path,
        tmp_path / "alerts",
        "--at",
        "2024-01-01T00:00:05",
        "--output",
        tmp_path / "past",
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "past")).select("shown_at").distinct()
    ) == [(0,)]
    run("compact", users_path, tmp_path / "compacted")
    assert len(list((tmp_path / "compacted").glob("end_date=*"))) == 2


def test_clean_merge_tune_and_refresh(spark, awkward, tmp_path):
    valid_path = tmp_path / "clean" / "verdict=valid"
    run("clean", table_path(awkward, "ratings"), valid_path.parent)
    run(
        "merge",
        table_path(awkward, "rating_lines"),
        tmp_path / "latest",
        "--history",
        valid_path,
    )
    merged_df = spark.read.parquet(str(tmp_path / "latest")).drop("version")
    assert_same_rows(merged_df, run_sql(history_sql.MERGED_RATINGS, awkward))
    run("tune", valid_path, tmp_path / "model")
    run("refresh", valid_path, table_path(awkward, "interactions"), tmp_path / "model")
    run(
        "promote",
        valid_path,
        table_path(awkward, "interactions"),
        tmp_path / "model",
        "--gate",
        0,
    )
    assert ModelStore(spark, str(tmp_path / "model")).version() == 2
    run("export", tmp_path / "model", tmp_path / "export")
    assert (tmp_path / "export" / "model" / "userFactors").exists()


def test_fold_in_then_monitor_model_error(spark, awkward, tmp_path):
    model_path = tmp_path / "model"
    events_path = table_path(awkward, "interactions")
    ModelStore(spark, str(model_path)).save(model_in_service(spark, awkward))
    run("fold-in", events_path, model_path)
    run("stream", events_path, tmp_path, "model-error", "--model", model_path)
    run(
        "result",
        tmp_path,
        "model-error",
        "--model",
        model_path,
        "--output",
        tmp_path / "errors",
    )
    errors = to_pandas(spark.read.parquet(str(tmp_path / "errors")))
    assert errors.cold_user_events.sum() == 0 < errors.cold_item_events.sum()


def test_dashboard_refreshes_until_interrupted(spark, awkward, capsys, monkeypatch):
    mock_sleep = Mock(side_effect=[None, KeyboardInterrupt])
    monkeypatch.setattr(cli, "time", Mock(monotonic=lambda: 0, sleep=mock_sleep))
    paths = (
        table_path(awkward, name)
        for name in ("trend_lines", "activity_lines", "alert_lines")
    )
    with pytest.raises(SystemExit, match="interrupted"):
        run("dashboard", *paths, "--every", 3)
    assert capsys.readouterr().out.count("total_users") == 2
    mock_sleep.assert_called_with(3)


def test_runs_jobs_and_queries_by_name(spark, awkward, tmp_path):
    run("stream", table_path(awkward, "interactions"), tmp_path, "sessions", "hot-keys")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sessions")),
        run_sql(trends_sql.USER_SESSIONS, awkward),
    )
    run("query", awkward, "batch_top_trending", "--output", tmp_path / "top")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "top")),
        run_sql(trends_sql.BATCH_TOP_TRENDING, awkward),
    )


def test_stream_exits_when_required_model_option_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="--model is needed for model-error"):
        run("stream", tmp_path, tmp_path, "model-error")
