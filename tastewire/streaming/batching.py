"""Per-batch jobs that share a single streaming query, so each record is decoded only once.

Spark's built-in watermark drops late rows silently, and a stateful query has only one output. These jobs therefore
buffer the events of open batches in a table, and determine on each trigger which batches close and which events are late.
"""

import logging
import time
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tastewire.functions.times import MICROS_PER_SECOND
from tastewire.functions.validity import is_complete
from tastewire.operators.batches import BATCH_SECONDS, to_tallies
from tastewire.operators.frames import union_all
from tastewire.schemas import EVENT_FIELDS
from tastewire.session import default_settings, sized_tasks
from tastewire.storage.scratch import materialize, scratch_scope
from tastewire.storage.tables import create_literal_df
from tastewire.streaming.job import StreamJob
from tastewire.streaming.sinks import AppendTable, StateTable

log = logging.getLogger(__name__)

_EVENT_SCHEMA = (
    "partition_no INT, record_offset BIGINT, arrived_at TIMESTAMP, "
    "user_id BIGINT, item_id BIGINT, rating FLOAT, sent_at STRING"
)
# Processing-time tick rows set only ``pulse``, the wall-clock time in microseconds.
# One metadata row in the event buffer stores the latest ``pulse`` and the stream time (``clock``).
_INGESTED_EVENT_SCHEMA = f"{_EVENT_SCHEMA}, pulse BIGINT"
_BUFFERED_EVENT_SCHEMA = f"{_INGESTED_EVENT_SCHEMA}, clock BIGINT"
_MIN_TIMESTAMP_MICROS = -62_135_596_800 * MICROS_PER_SECOND
# Cap the file size: a Parquet row group cannot be split across tasks and would otherwise hold millions of events.
_SMALL_FILES_CONF = {"spark.sql.files.maxRecordsPerFile": "250000"}


@dataclass(frozen=True)
class TriggerContext:
    """The input to a batch job for one trigger.

    ``events`` holds the complete events read in this trigger, marked ``is_fresh``, plus those buffered from earlier ones.
    The batches in ``[closed_from, closed_until)``, in epoch seconds, close in this trigger.
    """

    trigger: int
    started: float
    events: DataFrame
    closed_from: int
    closed_until: int
    has_fresh: bool
    has_closed: bool

    def closed_events(self) -> DataFrame:
        return self.events.filter(
            F.unix_seconds("arrived_at").between(
                self.closed_from, self.closed_until - 1
            )
        )

    def closed_tallies(self) -> DataFrame:
        return to_tallies(self.closed_events())


class BatchJob(StreamJob):
    """A job that handles each :class:`TriggerContext`. Events are retained for ``memory`` seconds after their batch.

    A batch closes once every active partition is ``delay`` seconds past its end, or once the topic has been
    idle for that long. Events that arrive for a closed batch are excluded and written to the ``late`` table.
    """

    name: ClassVar[str]
    needs_order = True
    memory = 0

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.late = AppendTable(self.folder / "late" / self.name, _EVENT_SCHEMA)

    @abstractmethod
    def handle(self, context: TriggerContext) -> None:
        """Write the results for one trigger. After a failure, the same trigger is retried."""

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        return BatchFeed([self]).writers(events)


def with_shared_feed(jobs: Sequence[StreamJob]) -> list[StreamJob]:
    """Return ``jobs`` with all batch jobs combined into a single :class:`BatchFeed`."""
    batch_jobs = [job for job in jobs if isinstance(job, BatchJob)]
    other_jobs = [job for job in jobs if job not in batch_jobs]
    return [BatchFeed(batch_jobs), *other_jobs] if batch_jobs else other_jobs


class BatchFeed(StreamJob):
    """Runs a group of batch jobs from one streaming query. They share its checkpoint, so they must be resumed together."""

    def __init__(self, jobs: Sequence[BatchJob]):
        first_job = jobs[0]
        job_names = {job.name for job in jobs}
        super().__init__(first_job.spark, first_job.folder.path)
        self.jobs = jobs
        self.name = "+".join(sorted(job_names))
        self.checkpoints = first_job.checkpoints
        self.delay = first_job.delay
        self.follows_topic = first_job.follows_topic
        self.trigger = first_job.trigger if len(jobs) == 1 else self.trigger
        self._held = StateTable(
            self.checkpoints / self.name / "open_events", _BUFFERED_EVENT_SCHEMA
        )
        for checkpoint_name in self.checkpoints.names():
            if checkpoint_name != self.name and job_names & set(
                checkpoint_name.split("+")
            ):
                raise ValueError(
                    f"{self.folder.path} was started for {checkpoint_name} and cannot be resumed for {self.name}"
                )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        if self.follows_topic:
            ticks = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            events = union_all(
                events,
                ticks.select(F.unix_micros(F.current_timestamp()).alias("pulse")),
            )
        schema = StructType.fromDDL(_INGESTED_EVENT_SCHEMA)
        missing_columns = {
            name: F.lit(None) for name in schema.names if name not in events.columns
        }
        conformed_events = events.withColumns(missing_columns).select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )
        return {self.name: conformed_events.writeStream.foreachBatch(self._advance)}

    def result(self) -> DataFrame:
        return self.jobs[0].result()

    @scratch_scope()
    def _advance(self, new_rows: DataFrame, trigger: int) -> None:
        start_time = time.monotonic()
        arrival_seconds = F.unix_seconds("arrived_at")
        buffered_rows = self._held.before(trigger)
        observation = Observation()
        with default_settings(new_rows.sparkSession, _SMALL_FILES_CONF):
            new_rows = materialize(
                new_rows.observe(observation, *self._summarise()), self.spark
            )
        buffered_stats = buffered_rows.agg(
            *self._summarise(), F.max("clock").alias("clock")
        ).first()
        new_stats = Row(**observation.get)
        all_rows = union_all(
            buffered_rows.withColumn("is_fresh", F.lit(False)),
            new_rows.withColumn("is_fresh", F.lit(True)),
        )
        previous_time, stream_time = self._clocks(buffered_stats, new_stats, new_rows)
        closed_from = self._closed_until(previous_time)
        closed_until = self._closed_until(stream_time)

        events = all_rows.filter(is_complete(EVENT_FIELDS)).drop("pulse", "clock")
        nonempty_stats = [
            stats
            for stats in (buffered_stats, new_stats)
            if stats.first_event is not None
        ]
        has_fresh = new_stats.first_event is not None
        if has_fresh and new_stats.first_event < closed_from:
            log.warning(
                "trigger %d has events that arrived out of order; see %s/late",
                trigger,
                self.folder.path,
            )
            is_late = F.col("is_fresh") & (arrival_seconds < closed_from)
            for job in self.jobs:
                job.late.append(events.filter(is_late).drop("is_fresh"), trigger)
            events = events.filter(~is_late)
        has_closed = any(
            max(stats.first_event, closed_from) < closed_until
            for stats in nonempty_stats
        )
        with sized_tasks(self.spark, buffered_stats.row_count + new_stats.row_count):
            for job in self.jobs:
                job.handle(
                    TriggerContext(
                        trigger,
                        start_time,
                        events,
                        closed_from,
                        closed_until,
                        has_fresh,
                        has_closed,
                    )
                )

        if nonempty_stats or stream_time > previous_time:
            retention_cutoff = closed_until - max(job.memory for job in self.jobs)
            has_retained_events = any(
                stats.last_event >= retention_cutoff for stats in nonempty_stats
            )
            retained_events = (
                events.filter(arrival_seconds >= retention_cutoff)
                if has_retained_events
                else events.limit(0)
            )
            metadata_row = create_literal_df(
                self.spark,
                [(new_stats.pulse, stream_time)],
                "pulse BIGINT, clock BIGINT",
            )
            self._held.hold(
                union_all(retained_events.drop("is_fresh"), metadata_row), trigger
            )

    @staticmethod
    def _summarise() -> list[Column]:
        """Build summary aggregates for buffered or new rows. They are ungrouped, so ``observe`` can compute them during a write."""
        arrival_micros = F.unix_micros("arrived_at")
        event_arrival_seconds = F.when(
            is_complete(EVENT_FIELDS), F.unix_seconds("arrived_at")
        )
        return [
            F.count("*").alias("row_count"),
            F.min("partition_no").alias("first_partition"),
            F.max("partition_no").alias("last_partition"),
            F.max(arrival_micros).alias("last_record"),
            F.max(F.when(F.isnull("partition_no"), arrival_micros)).alias("everywhere"),
            F.min(event_arrival_seconds).alias("first_event"),
            F.max(event_arrival_seconds).alias("last_event"),
            F.max("pulse").alias("pulse"),
        ]

    @staticmethod
    def _clocks(
        buffered_stats: Row, new_stats: Row, new_rows: DataFrame
    ) -> tuple[int, int]:
        """Return the stream time before and after a trigger, in microseconds.

        ``new_rows`` is scanned only if it spans several partitions and one of them may be lagging.
        """
        previous_time = (
            _MIN_TIMESTAMP_MICROS
            if buffered_stats.clock is None
            else buffered_stats.clock
        )
        if new_stats.last_record is None:
            advance_while_idle = (
                new_stats.pulse
                and buffered_stats.pulse
                and buffered_stats.first_event is not None
            )
            return previous_time, previous_time + (
                max(0, new_stats.pulse - buffered_stats.pulse)
                if advance_while_idle
                else 0
            )
        # A row with a null partition, such as a heartbeat, advances the time for all partitions.
        lower_bound = (
            previous_time
            if new_stats.everywhere is None
            else max(previous_time, new_stats.everywhere)
        )
        candidate_time = new_stats.last_record
        if (
            candidate_time > lower_bound
            and new_stats.first_partition != new_stats.last_partition
        ):
            records = new_rows.dropna(subset=["partition_no", "arrived_at"])
            latest_by_partition = records.groupBy("partition_no").agg(
                F.max(F.unix_micros("arrived_at"))
            )
            candidate_time = min(
                latest_arrival for _, latest_arrival in latest_by_partition.collect()
            )
        return previous_time, max(lower_bound, candidate_time)

    def _closed_until(self, stream_time: int) -> int:
        return (
            (stream_time // MICROS_PER_SECOND - self.delay)
            // BATCH_SECONDS
            * BATCH_SECONDS
        )
