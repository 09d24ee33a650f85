"""Validation and event-time handling for live rating events. Duplicates are a signal, so they are not removed here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewire.functions.once import with_columns_evaluated_once
from tastewire.functions.times import parse_utc_timestamp, seconds_between
from tastewire.functions.validity import is_complete, is_rating_in_range
from tastewire.schemas import EVENT_FIELDS

ALLOWED_LATENESS = 10


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Return events that have all four fields. Ratings may still be out of range."""
    return events.filter(is_complete(EVENT_FIELDS))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return complete events with an in-range rating, suitable as model input."""
    return filter_complete_events(events).filter(is_rating_in_range())


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from the producer timestamp, or null if parsing fails."""
    return with_columns_evaluated_once(
        events, event_time=parse_utc_timestamp(F.col("sent_at"))
    )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return complete events with a successfully parsed ``event_time``."""
    return with_event_time(filter_complete_events(events)).filter(
        F.col("event_time").isNotNull()
    )


def arrival_delay() -> Column:
    """Return the seconds from event time to arrival time; negative if the producer's clock runs ahead."""
    return seconds_between(F.col("event_time"), F.col("arrived_at"))


def mark_late(
    timestamped_events: DataFrame, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Add ``is_late``, true for events that arrived more than ``allowed_lateness`` seconds after their event time."""
    return timestamped_events.withColumn("is_late", arrival_delay() > allowed_lateness)
