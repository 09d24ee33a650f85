"""Jobs that publish to or consume from the event topic.

A ``source`` is ``kafka://host:port/topic``, a directory-backed topic, or a ``.parquet`` table of topic records or
events. A topic is consumed until the job is stopped; a table is replayed to completion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastewire.model.factors import FactorModel
from tastewire.model.store import ModelStore
from tastewire.operators.alerts import Thresholds
from tastewire.operators.events import ALLOWED_LATENESS, filter_complete_events
from tastewire.operators.wire import TOPIC_PARTITIONS, encode_events
from tastewire.sources.topics import open_topic
from tastewire.streaming.alerting import AlertLog
from tastewire.streaming.analytics import WindowAnalytics
from tastewire.streaming.clock import add_heartbeats
from tastewire.streaming.job import StreamJob
from tastewire.streaming.run import run_live, run_replay
from tastewire.streaming.serving import BatchHighlights, RecommendationFeed


def publish_events(
    events: DataFrame, destination: str, num_partitions: int = TOPIC_PARTITIONS
) -> None:
    """Publish ``events`` to a topic, dropping incomplete ones. Each user's events are keyed to a single partition."""
    open_topic(events.sparkSession, destination).publish(
        encode_events(filter_complete_events(events), num_partitions)
    )


def publish_stream(
    events: DataFrame,
    destination: str,
    checkpoint_path: str,
    num_partitions: int = TOPIC_PARTITIONS,
) -> StreamingQuery:
    """Start a streaming query that publishes ``events`` to a topic.

    As with any Kafka sink, delivery is at-least-once: a retried micro-batch republishes its rows.
    """
    topic = open_topic(events.sparkSession, destination)
    records = encode_events(filter_complete_events(events), num_partitions)
    writer = records.writeStream.foreachBatch(
        lambda batch_df, _: topic.publish(batch_df)
    )
    return writer.start(checkpointLocation=checkpoint_path)


def run_jobs(
    jobs: Sequence[StreamJob],
    source: str,
    trigger: str | None = None,
    starting_offsets: str = "latest",
    heartbeats: bool = False,
    delay: int = ALLOWED_LATENESS,
) -> None:
    """Run streaming jobs concurrently on ``source``, allowing ``delay`` seconds for out-of-order records.

    The other arguments apply only to topics. While a topic is idle, batch-oriented jobs finalize their pending
    batches automatically. For the other jobs, ``heartbeats`` advances the watermark using wall-clock time.
    """
    is_table = source.rstrip("/").endswith(".parquet")
    for job in jobs:
        job.delay, job.follows_topic = delay, not is_table
    if is_table:
        run_replay(jobs, source)
    else:
        records = open_topic(jobs[0].spark, source).subscribe(
            jobs[0].folder.path, starting_offsets
        )
        run_live(jobs, add_heartbeats(records) if heartbeats else records, trigger)


def create_serving_jobs(
    spark: SparkSession,
    output_path: str,
    model: FactorModel | ModelStore,
    thresholds: Thresholds = Thresholds(),
    console: bool = False,
) -> tuple[RecommendationFeed, BatchHighlights]:
    """Create the jobs that produce recommendations for every active user, and per-batch trends and warnings."""
    feed = RecommendationFeed(spark, output_path, model, console=console)
    return feed, BatchHighlights(spark, output_path, thresholds, console)


def create_monitoring_jobs(
    spark: SparkSession,
    output_path: str,
    thresholds: Thresholds = Thresholds(),
    console: bool = False,
) -> tuple[WindowAnalytics, AlertLog]:
    """Create the two jobs whose output feeds the dashboard. With ``console``, they also print each trigger's updates."""
    analytics = WindowAnalytics(
        spark,
        output_path,
        rating_threshold=thresholds.rating,
        emit_changes=console,
        console=console,
    )
    return analytics, AlertLog(spark, output_path, thresholds, console)
