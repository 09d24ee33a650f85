"""Queries on the event topic: publishing, decoding, ingestion and health metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.functions.validity import is_complete
from tastewire.jobs.live import publish_events
from tastewire.operators import topic_health
from tastewire.operators.events import mark_late, filter_timestamped_events
from tastewire.operators.frames import repartition_small_scan
from tastewire.operators.wire import decode_records, encode_events
from tastewire.plans.inputs import new_output_path, replay_table, read_stored_events
from tastewire.schemas import EVENT_FIELDS, USER_ITEM_KEY
from tastewire.sources.topics import FolderTopic
from tastewire.storage.tables import read_table
from tastewire.streaming.archive import CurrentRatings, TopicArchive
from tastewire.streaming.running_totals import HotKeys


def interaction_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored events to a file-backed topic and read them back with decoded payloads."""
    topic_path = new_output_path(spark)
    publish_events(
        repartition_small_scan(read_table(spark, data_dir, "interactions")), topic_path
    )
    records = decode_records(FolderTopic(spark, topic_path).read())
    return records.select(
        _cast_to_string("record_key"),
        "partition_no",
        _cast_to_string("payload"),
        *EVENT_FIELDS
    )


def user_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored events as topic records without publishing, casting key and payload to strings."""
    records = encode_events(
        repartition_small_scan(read_stored_events(spark, data_dir, grouped=False))
    )
    return records.select(
        _cast_to_string("record_key"), "partition_no", _cast_to_string("payload")
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events that have all four fields required by the streaming jobs."""
    return read_stored_events(spark, data_dir, grouped=False)


def interaction_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the four event fields of each topic record and flag whether all are present."""
    decoded = _read_decoded_topic(spark, data_dir).select(
        "partition_no", "record_offset", *EVENT_FIELDS
    )
    return decoded.withColumn("is_complete", is_complete(EVENT_FIELDS))


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive event time from the producer timestamp and flag late arrivals."""
    events = mark_late(
        filter_timestamped_events(read_table(spark, data_dir, "interactions"))
    )
    return events.select(
        *USER_ITEM_KEY, "rating", "event_time", "arrived_at", "is_late"
    )


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job and summarise stored and quarantined records by arrival date and partition."""
    return replay_table(
        data_dir, "topic_records", TopicArchive(spark, new_output_path(spark))
    )


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed ratings and return the latest rating for each user-item pair."""
    return replay_table(
        data_dir, "interactions", CurrentRatings(spark, new_output_path(spark))
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic partition skew and count the users that span multiple partitions."""
    return topic_health.compute_partition_balance(_read_decoded_topic(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay quantiles per minute."""
    return topic_health.compute_delay_quantiles(
        filter_timestamped_events(read_table(spark, data_dir, "interactions"))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items and users account for at least 1% of streamed events."""
    return replay_table(
        data_dir, "interactions", HotKeys(spark, new_output_path(spark))
    )


def _read_decoded_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(
        repartition_small_scan(read_table(spark, data_dir, "topic_records"))
    )


def _cast_to_string(name: str) -> Column:
    return F.col(name).cast("string")
