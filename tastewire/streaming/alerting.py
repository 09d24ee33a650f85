"""Streaming alert jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewire.operators.alerts import (
    Thresholds,
    detect_alert_transitions,
    format_alert_records,
    detect_alerts,
    sort_alert_records,
    detect_repeated_ratings,
)
from tastewire.operators.events import filter_complete_events
from tastewire.operators.ranking import top_per_group
from tastewire.schemas import USER_ITEM_KEY
from tastewire.storage.dated import DATE_PARTITION_COLUMNS, with_date_and_hour
from tastewire.storage.scratch import materialize
from tastewire.streaming.batching import BatchJob, TriggerContext
from tastewire.streaming.job import StreamJob
from tastewire.streaming.sinks import (
    AppendTable,
    UpsertTable,
    foreach_nonempty_batch,
    print_json_rows,
)

_ALERT_LOG_SCHEMA = "timestamp STRING, alert_type STRING, message STRING"
_TRANSITION_SCHEMA = (
    "partition_no INT, record_offset BIGINT, alert_type STRING, batch_start TIMESTAMP, arrived_at TIMESTAMP, "
    "subject STRING, action STRING, event_count BIGINT"
)
_PAIR_HISTORY_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, rating_count BIGINT, first_at TIMESTAMP, flagged_at TIMESTAMP, "
    "last_at TIMESTAMP, min_rating FLOAT, max_rating FLOAT"
)


class AlertLog(BatchJob):
    """Applies the three alert rules to each closed batch and appends the alerts to the JSON Lines log at ``log_path``.

    If ``console`` is set, each alert is also printed.
    """

    name = "alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = Thresholds(),
        console: bool = False,
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        self.console = console
        self._log = AppendTable(
            self.folder / self.name, _ALERT_LOG_SCHEMA, DATE_PARTITION_COLUMNS, "json"
        )
        self.log_path = self._log.folder.path

    def handle(self, context: TriggerContext) -> None:
        if context.has_closed:
            self.log_alerts(context.closed_tallies(), context.trigger)

    def log_alerts(self, tallies: DataFrame, trigger: int) -> None:
        """Log the alerts for closed batches. The write is idempotent per trigger."""
        records = format_alert_records(detect_alerts(tallies, self.thresholds))
        if self.console:
            records = materialize(records)
            print_json_rows(sort_alert_records(records))
        else:
            # A sort samples everything after the last shuffle to pick range bounds. Shuffle here so the rules run only once.
            records = records.repartition("stamp", "message")
        # The writer preserves the sort order only if it starts with the partition columns.
        sorted_records = sort_alert_records(
            with_date_and_hour(records, F.col("stamp")), *DATE_PARTITION_COLUMNS
        )
        self._log.append(
            sorted_records.withColumnRenamed("stamp", "timestamp"), trigger
        )

    def result(self) -> DataFrame:
        return self._log.read().withColumnRenamed("timestamp", "stamp")


class AlertOnsets(BatchJob):
    """Raises each alert in the trigger that reads the event causing it, and retracts it if later events invalidate it.

    If ``console`` is set, each logged row is also printed.
    """

    name = "alert_onsets"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = Thresholds(),
        console: bool = False,
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        self._log = AppendTable(
            self.folder / self.name,
            _TRANSITION_SCHEMA,
            echo=self._echo if console else None,
        )

    def handle(self, context: TriggerContext) -> None:
        if context.has_fresh:
            self._log.append(
                detect_alert_transitions(context.events, self.thresholds),
                context.trigger,
            )

    def result(self) -> DataFrame:
        return self._log.read()

    @staticmethod
    def _echo(transitions: DataFrame) -> None:
        print_json_rows(
            transitions.orderBy("arrived_at", "partition_no", "record_offset")
        )


class RepeatRatings(StreamJob):
    """Flags users who rate the same item more than once, regardless of the time between ratings.

    User-item pairs never expire, so they are stored in a table rather than in the executors' state stores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = UpsertTable(
            self.folder / "pair_history", _PAIR_HISTORY_SCHEMA, merge=_merge_histories
        )

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pair_history": foreach_nonempty_batch(
                filter_complete_events(events).select(
                    *USER_ITEM_KEY, "rating", "arrived_at"
                ),
                self._note,
            )
        }

    def result(self) -> DataFrame:
        return detect_repeated_ratings(self.pairs.read())

    def _note(self, events: DataFrame, trigger: int) -> None:
        pair_stats = events.groupBy(*USER_ITEM_KEY).agg(
            F.count("*").alias("rating_count"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        second_events = top_per_group(events, USER_ITEM_KEY, ["arrived_at"], 2).filter(
            F.col("rank_no") == 2
        )
        flagged_pairs = second_events.select(
            *USER_ITEM_KEY, F.col("arrived_at").alias("flagged_at")
        )
        self.pairs.upsert(
            pair_stats.join(flagged_pairs, list(USER_ITEM_KEY), "left"), trigger
        )


def _merge_histories(parts: DataFrame) -> DataFrame:
    """Merge partial histories into one row per user-item pair.

    A pair's second event overall is always among the first two of some part, and there are only a few parts to collect.
    """
    earliest_arrivals = F.sort_array(
        F.concat(F.collect_list("first_at"), F.collect_list("flagged_at"))
    )
    return parts.groupBy(*USER_ITEM_KEY).agg(
        F.sum("rating_count").alias("rating_count"),
        F.min("first_at").alias("first_at"),
        F.get(earliest_arrivals, 1).alias("flagged_at"),
        F.max("last_at").alias("last_at"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )
