"""Command-line interface: ``python -m tastewire COMMAND``."""

import logging
import signal
import time
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tastewire.jobs import history, live, reporting, training
from tastewire.model.evaluation import RMSE_THRESHOLD
from tastewire.model.export import ModelExport
from tastewire.model.store import ModelStore
from tastewire.operators.alerts import Thresholds
from tastewire.operators.events import ALLOWED_LATENESS
from tastewire.operators.ratings import SEED, filter_valid_ratings
from tastewire.operators.wire import TOPIC_PARTITIONS
from tastewire.plans.catalogue import discover_queries
from tastewire.session import build_session
from tastewire.storage.scratch import scratch_scope
from tastewire.streaming import (
    alerting,
    analytics,
    archive,
    late_data,
    model_upkeep,
    running_totals,
    serving,
    windows,
)
from tastewire.streaming.job import StreamJob

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 50

_STREAM_JOBS: dict[str, type[StreamJob]] = {
    "analytics": analytics.WindowAnalytics,
    "alerts": alerting.AlertLog,
    "alert-onsets": alerting.AlertOnsets,
    "highlights": serving.BatchHighlights,
    "archive": archive.TopicArchive,
    "progress": archive.TopicProgress,
    "current-ratings": archive.CurrentRatings,
    "current-windows": windows.CurrentItemWindows,
    "event-time-windows": late_data.EventTimeWindows,
    "high-rated-windows": windows.HighRatedWindows,
    "spike-windows": windows.UserSpikeWindows,
    "repeat-ratings": alerting.RepeatRatings,
    "sessions": windows.UserSessions,
    "audience": windows.WindowAudience,
    "decayed-trending": running_totals.DecayedTrending,
    "hot-keys": running_totals.HotKeys,
    "reception": running_totals.ReceptionShift,
    "recommendations": serving.RecommendationFeed,
    "with-fallback": serving.FallbackFeed,
    "among-trending": serving.PersonalTrendsFeed,
    "follow-ups": model_upkeep.FollowUps,
    "model-error": model_upkeep.ModelErrorWatch,
}

# Shared argument definitions. A command lists "name" for a positional argument or "--name" for an option.
_ARGUMENTS = {
    "csv": {"help": "a CSV file of ratings, or a folder of them"},
    "history": {"help": "a Parquet table of user_id, item_id, rating and rated_at"},
    "events": {
        "help": "a Parquet table of user_id, item_id, rating, sent_at and arrived_at"
    },
    "users": {"help": "a Parquet table with the user_id values to recommend to"},
    "model": {"help": "the model folder"},
    "source": {
        "help": "kafka://HOST:PORT/TOPIC, a folder topic, or a .parquet table to replay"
    },
    "destination": {"help": "kafka://HOST:PORT/TOPIC or a folder topic"},
    "output": {"help": "the folder to write to"},
    "folder": {"help": "the folder that the job writes to"},
    "items": {"help": "the JSON folder of item windows"},
    "activity": {"help": "the JSON folder of user windows"},
    "log": {"help": "the alert log"},
    "data": {"help": "the folder of the standard tables"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": _STREAM_JOBS, "metavar": "job", "help": "one of: %(choices)s"},
    "jobs": {
        "nargs": "+",
        "choices": _STREAM_JOBS,
        "metavar": "job",
        "help": "any of: %(choices)s",
    },
    "sample": {
        "type": float,
        "default": 1.0,
        "help": "the share of the ratings to train and test on",
    },
    "gate": {
        "type": float,
        "default": RMSE_THRESHOLD,
        "help": "the highest error that a model may have",
    },
    "seed": {
        "type": int,
        "default": SEED,
        "help": "the seed of the sample and the split",
    },
    "partitions": {
        "type": int,
        "default": TOPIC_PARTITIONS,
        "help": "the topic's partitions",
    },
    "trigger": {
        "help": "an interval such as '10 seconds', or available-now; else the job's own"
    },
    "starting": {
        "choices": ["latest", "earliest"],
        "default": "latest",
        "help": "the offsets of a new job",
    },
    "heartbeats": {
        "action": "store_true",
        "help": "move the watermark by the wall clock",
    },
    "delay": {
        "type": int,
        "default": ALLOWED_LATENESS,
        "help": "the seconds to wait for records out of order",
    },
    "period": {
        "type": int,
        "default": model_upkeep.RETRAINING_SECONDS,
        "help": "the seconds between retrainings",
    },
    "keep-replaced": {
        "action": "store_true",
        "help": "keep the last two models for jobs that are serving from them",
    },
    "details": {
        "action": "store_true",
        "help": "add mean ratings and the alerts' stamps and types",
    },
    "at": {
        "type": datetime.fromisoformat,
        "help": "show only the panels of this ISO time, by default in UTC",
    },
    "console": {
        "action": "store_true",
        "help": "show each trigger's news on the terminal",
    },
    "rating-above": {
        "type": float,
        "default": Thresholds.rating,
        "help": "flag an item whose mean rating is higher",
    },
    "events-above": {
        "type": int,
        "default": Thresholds.activity,
        "help": "flag a user with more events in a batch",
    },
    "repeats-above": {
        "type": int,
        "default": Thresholds.repeats,
        "help": "flag a pair with more events in a batch",
    },
    "every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep refreshing on the terminal at this interval",
    },
}
_STREAMING_ARGS = ("--trigger", "--starting", "--heartbeats", "--delay")
_RETRAINING_ARGS = ("--csv", "--history", "--period", "--keep-replaced")
_THRESHOLD_ARGS = ("--rating-above", "--events-above", "--repeats-above")

_commands: dict[Handler, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tastewire").setLevel(logging.INFO)
    try:
        options.handler(
            SparkSession.getActiveSession() or _start_session(options.command), options
        )
    except KeyboardInterrupt:
        raise SystemExit(f"{options.command} was interrupted") from None


def _start_session(command: str) -> SparkSession:
    spark = build_session(f"tastewire {command}")
    # Shut down queries gracefully on either signal. PySpark's own handler would fail their in-flight micro-batches.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    return spark


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tastewire",
        description="Rating analytics, alerting and recommendation on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, arguments in _commands.items():
        name = handler.__name__.strip("_").replace("_", "-")
        description = handler.__doc__
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument.removeprefix("--")])
    return parser


def _register_command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register the decorated function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        _commands[handler] = arguments
        return handler

    return register


@_register_command("csv", "model", "--sample", "--gate", "--seed")
def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the recommender from CSV rating files and save it."""
    report = training.train_recommender(
        spark, options.csv, options.model, options.sample, options.gate, options.seed
    )
    _show(report.summary)
    _show(report.preview)


@_register_command("history", "model")
def _tune(spark: SparkSession, options: Namespace) -> None:
    """Choose rank and regularisation by hold-out error and save the best model."""
    _show(training.search_settings(spark.read.parquet(options.history), options.model))


@_register_command("history", "events", "model", "--keep-replaced")
def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Retrain on history plus stored live events and replace the saved model."""
    ratings = spark.read.parquet(options.history)
    events = spark.read.parquet(options.events)
    _show(
        training.refresh_model(ratings, events, _store(spark, options))
        .groupBy("side", "is_new")
        .count()
    )


@_register_command("history", "events", "model", "--gate", "--keep-replaced")
def _promote(spark: SparkSession, options: Namespace) -> None:
    """Fit a candidate on the history, and replace the saved model only if it does better on live events."""
    ratings = spark.read.parquet(options.history)
    events = spark.read.parquet(options.events)
    _show(
        training.promote_if_better(
            ratings, events, _store(spark, options), options.gate
        )
    )


@_register_command("events", "model", "--keep-replaced")
def _fold_in(spark: SparkSession, options: Namespace) -> None:
    """Add the unknown users of stored live events to the saved model, without retraining."""
    new_user_count = training.admit_newcomers(
        spark.read.parquet(options.events), _store(spark, options)
    )
    log.info("added %d users to the model", new_user_count)


@_register_command("model", "output")
def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the saved model in the form that MLlib's ALSModel loads."""
    export = ModelExport(spark, options.output)
    export.write(ModelStore(spark, options.model).load())
    log.info("exported the model to %s", export.model_path)


@_register_command("model", "output", "--users")
def _recommend(spark: SparkSession, options: Namespace) -> None:
    """Write the saved model's lists as a table."""
    users = spark.read.parquet(options.users) if options.users else None
    training.precompute_recommendations(
        ModelStore(spark, options.model).load(), options.output, users
    )


@_register_command("history", "output")
def _clean(spark: SparkSession, options: Namespace) -> None:
    """Write the rating history as a table laid out by verdict."""
    _show(
        history.clean_ratings(spark.read.parquet(options.history), options.output)
        .groupBy("verdict")
        .count()
    )


@_register_command("csv", "output", "--history")
def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a CSV export into the table of latest ratings, which starts from --history if it is new."""
    table = history.RatingTable(spark, options.output)
    if options.history:
        table.start_from(spark.read.parquet(options.history))
    table.merge_csv(options.csv)
    _show(table.read().groupBy("outcome").count())


@_register_command("events", "destination", "--partitions")
def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a table of events to a topic."""
    live.publish_events(
        spark.read.parquet(options.events), options.destination, options.partitions
    )


@_register_command("source", "output", *_STREAMING_ARGS, "--console", "--rating-above")
def _analytics(spark: SparkSession, options: Namespace) -> None:
    """Stream sliding item and user windows to JSON folders."""
    job = analytics.WindowAnalytics(
        spark,
        options.output,
        rating_threshold=options.rating_above,
        console=options.console,
    )
    _run_stream_jobs([job], options)


@_register_command("source", "output", *_STREAMING_ARGS, "--console", *_THRESHOLD_ARGS)
def _alerts(spark: SparkSession, options: Namespace) -> None:
    """Stream alerts to a JSON log."""
    _run_stream_jobs(
        [
            alerting.AlertLog(
                spark, options.output, _build_thresholds(options), options.console
            )
        ],
        options,
    )


@_register_command("source", "output", *_STREAMING_ARGS, *_THRESHOLD_ARGS)
def _onsets(spark: SparkSession, options: Namespace) -> None:
    """Log and print each alert as soon as its deciding event is read, and its withdrawal."""
    _run_stream_jobs(
        [
            alerting.AlertOnsets(
                spark, options.output, _build_thresholds(options), console=True
            )
        ],
        options,
    )


@_register_command("source", "output", *_STREAMING_ARGS, "--console", *_THRESHOLD_ARGS)
def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Run analytics and alerts side by side."""
    _run_stream_jobs(
        live.create_monitoring_jobs(
            spark, options.output, _build_thresholds(options), options.console
        ),
        options,
    )


@_register_command(
    "source",
    "model",
    "output",
    *_STREAMING_ARGS,
    "--console",
    "--rating-above",
    "--repeats-above",
    *_RETRAINING_ARGS,
)
def _serve(spark: SparkSession, options: Namespace) -> None:
    """Stream recommendations, trends and warnings, always from the newest saved model.

    With --csv a model is trained first if the folder has none. With --history it is retrained every --period.
    """
    if options.csv:
        training.train_if_missing(spark, options.csv, options.model)
    store = _store(spark, options)
    folder = options.output
    console = options.console
    thresholds = Thresholds(rating=options.rating_above, repeats=options.repeats_above)
    if options.history:
        ratings = _read_valid_ratings(spark, options.history)
        feed = model_upkeep.RetrainingFeed(
            spark, folder, ratings, store, options.period, console=console
        )
        jobs = feed, serving.BatchHighlights(spark, folder, thresholds, console)
    else:
        jobs = live.create_serving_jobs(spark, folder, store, thresholds, console)
    _run_stream_jobs(jobs, options)


@_register_command("source", "output", "jobs", *_STREAMING_ARGS, "--model", "--history")
def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run any streaming jobs side by side, with their usual settings."""
    _run_stream_jobs(
        [
            _create_stream_job(spark, name, options.output, options)
            for name in dict.fromkeys(options.jobs)
        ],
        options,
    )


@_register_command("folder", "job", "--model", "--history", "--output")
def _result(spark: SparkSession, options: Namespace) -> None:
    """Show what a streaming job has written so far, or copy it to a plain table."""
    _write_or_show(
        _create_stream_job(spark, options.job, options.folder, options).result(),
        options.output,
    )


@_register_command("items", "activity", "log", "--output", "--every", "--details")
def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Compute the five dashboard panels."""
    if options.every is not None and options.output:
        raise SystemExit(
            "--every shows the panels on the terminal and takes no --output"
        )
    while True:
        start_time = time.monotonic()
        with scratch_scope():
            panels = reporting.refresh_dashboard(
                spark, options.items, options.activity, options.log, options.details
            )
            _write_or_show(panels.orderBy("panel", "rank_no"), options.output)
        if options.every is None:
            return
        time.sleep(max(0.0, start_time + options.every - time.monotonic()))


@_register_command("items", "activity", "log", "--at", "--output")
def _playback(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the trending, activity and alert panels of a past run, with all details."""
    as_of = options.at and options.at.replace(tzinfo=options.at.tzinfo or UTC)
    panels = reporting.replay_dashboard(
        spark, options.items, options.activity, options.log, as_of
    )
    _write_or_show(panels.orderBy("shown_at", "panel", "rank_no"), options.output)


@_register_command("activity", "output")
def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the JSON files of user windows into a dated table."""
    reporting.CompactedActivity(spark, options.output).compact(options.activity)


@_register_command("data", "name", "--output")
def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of the standard tables."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data), options.output
    )


def _create_stream_job(
    spark: SparkSession, name: str, folder: str, options: Namespace
) -> StreamJob:
    def get_required_option(option: str) -> str:
        if getattr(options, option) is None:
            raise SystemExit(f"--{option} is needed for {name}")
        return getattr(options, option)

    job_class = _STREAM_JOBS[name]
    if issubclass(job_class, serving.ModelJob):
        return job_class(
            spark, folder, ModelStore(spark, get_required_option("model")).load()
        )
    if job_class is running_totals.ReceptionShift:
        return job_class(
            spark, folder, _read_valid_ratings(spark, get_required_option("history"))
        )
    return job_class(spark, folder)


def _run_stream_jobs(jobs: Sequence[StreamJob], options: Namespace) -> None:
    live.run_jobs(
        jobs,
        options.source,
        options.trigger,
        options.starting,
        options.heartbeats,
        options.delay,
    )


def _store(spark: SparkSession, options: Namespace) -> ModelStore:
    return ModelStore(spark, options.model, options.keep_replaced)


def _build_thresholds(options: Namespace) -> Thresholds:
    return Thresholds(options.rating_above, options.events_above, options.repeats_above)


def _read_valid_ratings(spark: SparkSession, path: str) -> DataFrame:
    return filter_valid_ratings(spark.read.parquet(path))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=100)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        _show(df)
