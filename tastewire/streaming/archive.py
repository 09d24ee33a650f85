"""Jobs that archive the stream to tables for later training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewire.functions.times import utc_date
from tastewire.functions.validity import is_complete, is_rating_in_range
from tastewire.operators.events import filter_timestamped_events, with_event_time
from tastewire.operators.frames import union_all
from tastewire.operators.ratings import get_latest_ratings
from tastewire.schemas import EVENT_FIELDS, USER_ITEM_KEY
from tastewire.streaming.job import StreamJob
from tastewire.streaming.sinks import AppendTable, UpsertTable

_SOURCE_COLUMNS = ("arrival_date", "partition_no", "record_offset", "arrived_at")
_SOURCE_SCHEMA = (
    "arrival_date DATE, partition_no INT, record_offset BIGINT, arrived_at TIMESTAMP"
)
_TIMED_RATING_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, rating FLOAT, event_time TIMESTAMP"
)
_CURRENT_RATING_SCHEMA = f"{_TIMED_RATING_SCHEMA}, arrived_at TIMESTAMP"
_PROGRESS_SCHEMA = "partition_no INT, record_count BIGINT, first_offset BIGINT, last_offset BIGINT, last_arrived_at TIMESTAMP"


class TopicArchive(StreamJob):
    """Archives each topic record exactly once: events go to a typed table, the rest to quarantine with their raw payload.

    A record is marked ``rejected`` if it is not a complete event and ``bad_time`` if its timestamp cannot be parsed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = AppendTable(
            self.folder / "events",
            f"{_SOURCE_SCHEMA}, {_TIMED_RATING_SCHEMA}",
            ["arrival_date"],
        )
        self.quarantine = AppendTable(
            self.folder / "quarantine",
            f"{_SOURCE_SCHEMA}, payload BINARY, verdict STRING",
            ["arrival_date"],
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        quarantine_reason = F.when(~is_complete(EVENT_FIELDS), "rejected").when(
            F.col("event_time").isNull(), "bad_time"
        )
        dated_events = with_event_time(_drop_heartbeats(events)).withColumn(
            "arrival_date", utc_date(F.col("arrived_at"))
        )
        classified_events = dated_events.withColumn("verdict", quarantine_reason)
        invalid_payload = F.when(F.col("verdict").isNotNull(), F.col("payload")).alias(
            "payload"
        )
        records = classified_events.select(
            *_SOURCE_COLUMNS,
            *USER_ITEM_KEY,
            "rating",
            "event_time",
            "verdict",
            invalid_payload,
        )
        return {"archive": records.writeStream.foreachBatch(self._land)}

    def result(self) -> DataFrame:
        """Return the count and offset range of archived records per arrival date, partition and ``verdict``."""
        archived_records = union_all(
            self.events.read().withColumn("verdict", F.lit("stored")),
            self.quarantine.read(),
        )
        return archived_records.groupBy("arrival_date", "partition_no", "verdict").agg(
            *_build_offset_aggregates()
        )

    def _land(self, records: DataFrame, trigger: int) -> None:
        records.persist()
        try:
            is_valid = F.col("verdict").isNull()
            self.events.append(
                records.filter(is_valid).drop("verdict", "payload"), trigger
            )
            self.quarantine.append(
                records.filter(~is_valid).select(
                    *_SOURCE_COLUMNS, "payload", "verdict"
                ),
                trigger,
            )
        finally:
            records.unpersist()


class TopicProgress(StreamJob):
    """Tracks the consumed record count and offsets per partition, for monitoring consumer lag."""

    decodes_payloads = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            self.folder / "progress", _PROGRESS_SCHEMA, key=["partition_no"]
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        by_partition = _drop_heartbeats(events).groupBy("partition_no")
        progress = by_partition.agg(
            *_build_offset_aggregates(), F.max("arrived_at").alias("last_arrived_at")
        )
        return {
            "progress": progress.writeStream.outputMode("update").foreachBatch(
                self.table.upsert
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentRatings(StreamJob):
    """Maintains the latest rating per user and item. An out-of-order event never overwrites a newer rating."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            self.folder / "current_ratings",
            _CURRENT_RATING_SCHEMA,
            merge=_get_latest_by_event_time,
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        ratings = (
            filter_timestamped_events(events)
            .filter(is_rating_in_range())
            .select(*USER_ITEM_KEY, "rating", "event_time", "arrived_at")
        )
        return {"current_ratings": ratings.writeStream.foreachBatch(self._upsert)}

    def result(self) -> DataFrame:
        return self.table.read().drop("arrived_at")

    def _upsert(self, ratings: DataFrame, trigger: int) -> None:
        self.table.upsert(_get_latest_by_event_time(ratings), trigger)


def _drop_heartbeats(stream: DataFrame) -> DataFrame:
    """Filter out heartbeat rows, which have no topic offset."""
    return stream.filter(F.col("record_offset").isNotNull())


def _build_offset_aggregates() -> list[Column]:
    offset = F.col("record_offset")
    return [
        F.count("*").alias("record_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    ]


def _get_latest_by_event_time(ratings: DataFrame) -> DataFrame:
    return get_latest_ratings(ratings, "event_time", "arrived_at")
