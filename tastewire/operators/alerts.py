"""The three alert rules, their message templates, and alert analytics.

All threshold comparisons are strict, no rule has a minimum event count, and alerts are not suppressed across batches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tastewire.functions.scores import format_mean_rating
from tastewire.functions.times import format_utc_timestamp, seconds
from tastewire.operators.batches import BATCH_SECONDS, with_batch
from tastewire.schemas import USER_ITEM_KEY
from tastewire.storage.tables import create_literal_df

TRENDING_ITEM = "TRENDING_ITEM"
USER_SPIKE = "USER_SPIKE"
RATING_MANIPULATION = "RATING_MANIPULATION"

# Format string and argument names for each alert type, in the order they are logged within a batch.
MESSAGE_TEMPLATES = {
    TRENDING_ITEM: (
        "Item %s is trending with avg rating %s and %s interactions",
        ("item_id", "mean", "event_count"),
    ),
    USER_SPIKE: (
        "User %s has unusually high activity with %s interactions",
        ("user_id", "event_count"),
    ),
    RATING_MANIPULATION: (
        "User %s rated item %s multiple times (%s times)",
        ("user_id", "item_id", "event_count"),
    ),
}

SWEEP_THRESHOLDS = {
    TRENDING_ITEM: (4.0, 4.5, 4.75),
    USER_SPIKE: (5.0, 10.0, 20.0),
    RATING_MANIPULATION: (1.0, 2.0, 3.0),
}


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds for mean rating per item, event count per user and event count per user-item pair."""

    rating: float = 4.5
    activity: int = 10
    repeats: int = 1

    def by_alert_type(self) -> dict[str, float]:
        return {
            TRENDING_ITEM: self.rating,
            USER_SPIKE: self.activity,
            RATING_MANIPULATION: self.repeats,
        }


def is_high_rated(threshold: float = Thresholds.rating) -> Column:
    return F.col("avg_rating") > threshold


def high_rated(
    item_stats: DataFrame, threshold: float = Thresholds.rating
) -> DataFrame:
    """Filter item statistics to rows whose mean rating exceeds ``threshold``."""
    return item_stats.filter(is_high_rated(threshold))


def detect_user_spikes(
    activity: DataFrame, threshold: int = Thresholds.activity
) -> DataFrame:
    """Return users with more than ``threshold`` events in a batch."""
    return activity.filter(F.col("activity_count") > threshold)


def detect_repeated_ratings(
    pair_counts: DataFrame, threshold: int = Thresholds.repeats
) -> DataFrame:
    """Return user-item pairs rated more than ``threshold`` times, regardless of the rating values."""
    return pair_counts.filter(F.col("rating_count") > threshold)


def detect_window_spikes(
    user_windows: DataFrame, threshold: int = Thresholds.activity
) -> DataFrame:
    """Return user windows above ``threshold``, flagged ``missed_by_batches`` if no single slide exceeds it."""
    spikes = user_windows.filter(F.col("interactions_count") > threshold)
    return spikes.withColumn(
        "missed_by_batches", F.col("busiest_slide") <= threshold
    ).drop("busiest_slide")


def compute_rule_metrics(tallies: DataFrame) -> DataFrame:
    """Compute the ``measure`` per batch, ``alert_type`` and subject in one pass with a single shuffle."""
    grouping_sets = [
        ["batch_start", "item_id"],
        ["batch_start", "user_id"],
        ["batch_start", *USER_ITEM_KEY],
    ]
    totals = tallies.groupingSets(grouping_sets, "batch_start", *USER_ITEM_KEY).agg(
        F.when(F.grouping("user_id") == 1, TRENDING_ITEM)
        .when(F.grouping("item_id") == 1, USER_SPIKE)
        .otherwise(RATING_MANIPULATION)
        .alias("alert_type"),
        F.sum("event_count").alias("event_count"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    count = F.col("event_count")
    metric = F.when(
        F.col("alert_type") == TRENDING_ITEM, F.col("rating_sum") / count
    ).otherwise(count)
    return totals.withColumn("measure", metric).drop("rating_sum")


def detect_alerts(
    tallies: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows of :func:`compute_rule_metrics` that exceed their rule's threshold."""
    return compute_rule_metrics(tallies).filter(
        F.col("measure") > _match_alert_type(thresholds.by_alert_type())
    )


def format_alert_records(
    alerts: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Format alerts as log records with ``stamp`` (the batch end time), ``alert_type`` and ``message``."""
    formatted_fields = {"mean": format_mean_rating(F.col("measure"))}
    messages = {
        alert_type: F.format_string(
            template, *(formatted_fields.get(name, name) for name in field_names)
        )
        for alert_type, (template, field_names) in MESSAGE_TEMPLATES.items()
    }
    batch_end = format_utc_timestamp(F.col("batch_start") + seconds(batch_seconds))
    return alerts.select(
        batch_end.alias("stamp"),
        "alert_type",
        _match_alert_type(messages).alias("message"),
    )


def sort_alert_records(records: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort alert records by time, then rule. ``leading_cols`` are coarser time columns to sort by first."""
    rule_order = _match_alert_type(
        {name: index for index, name in enumerate(MESSAGE_TEMPLATES)}
    )
    return records.orderBy(*leading_cols, "stamp", rule_order, "message")


def detect_alert_transitions(
    events: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the alerts ``raised`` or ``withdrawn`` by each ``is_fresh`` event, using running metrics per batch.

    Non-fresh events in the batch are ordered first. Each window partition holds one subject's events for one batch.
    """
    subjects = {
        TRENDING_ITEM: F.col("item_id"),
        USER_SPIKE: F.col("user_id"),
        RATING_MANIPULATION: _subject_key(),
    }
    subject_by_rule = F.create_map(
        *(
            expr
            for name, key in subjects.items()
            for expr in (F.lit(name), key.cast("string"))
        )
    )
    rule_events = with_batch(events).select(
        "*", F.explode(subject_by_rule).alias("alert_type", "subject")
    )
    running_window = Window.partitionBy(
        "batch_start", "alert_type", "subject"
    ).rowsBetween(Window.unboundedPreceding, 0)
    running_window = running_window.orderBy(
        "is_fresh", "arrived_at", "partition_no", "record_offset"
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)

    def is_firing(window: WindowSpec) -> Column:
        metric = F.when(
            F.col("alert_type") == TRENDING_ITEM, F.avg("rating").over(window)
        )
        exceeds_threshold = metric.otherwise(
            F.count("*").over(window)
        ) > _match_alert_type(thresholds.by_alert_type())
        return F.coalesce(exceeds_threshold, F.lit(False))

    action = F.when(
        is_firing(running_window) > is_firing(preceding_window), "raised"
    ).when(is_firing(running_window) < is_firing(preceding_window), "withdrawn")
    transitions = rule_events.withColumns(
        {"action": action, "event_count": F.count("*").over(running_window)}
    )
    return transitions.filter("is_fresh AND action IS NOT NULL").select(
        "partition_no",
        "record_offset",
        "alert_type",
        "batch_start",
        "arrived_at",
        "subject",
        "action",
        "event_count",
    )


def group_alert_episodes(
    alerts: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Group alerts into episodes of consecutive batches with the same rule and subject."""
    # Gaps and islands: a subject has one row per batch, so batch index minus row number is constant within a run.
    subject_window = Window.partitionBy("alert_type", *USER_ITEM_KEY).orderBy(
        "batch_start"
    )
    runs = alerts.withColumn(
        "run",
        F.unix_seconds("batch_start") / batch_seconds
        - F.row_number().over(subject_window),
    )
    episodes = runs.groupBy("alert_type", *USER_ITEM_KEY, "run").agg(
        _subject_key().alias("subject"),
        F.min("batch_start").alias("episode_start"),
        (F.max("batch_start") + seconds(batch_seconds)).alias("episode_end"),
        F.count("*").alias("batch_count"),
        F.sum("event_count").alias("event_count"),
    )
    return episodes.drop(*USER_ITEM_KEY, "run")


def classify_repeated_ratings(
    events: DataFrame, threshold: int = Thresholds.repeats
) -> DataFrame:
    """Return user-item pairs rated repeatedly in a batch, with their ``distinct_events`` count and likely ``cause``.

    ``resent`` means all rows are duplicates of one event, which indicates a producer issue rather than user behavior.
    ``repeated`` means the same rating was sent at different times, and ``changed`` means the ratings differ.
    """
    duplicate_counts = (
        with_batch(events)
        .groupBy("batch_start", *USER_ITEM_KEY, "rating", "sent_at")
        .count()
    )
    cause = F.when(F.count("*") == 1, "resent").when(
        F.min("rating") == F.max("rating"), "repeated"
    )
    pair_counts = duplicate_counts.groupBy("batch_start", *USER_ITEM_KEY).agg(
        F.sum("count").alias("rating_count"),
        F.count("*").alias("distinct_events"),
        cause.otherwise("changed").alias("cause"),
    )
    return detect_repeated_ratings(pair_counts, threshold)


def sweep_thresholds(
    tallies: DataFrame, threshold_grid: Mapping[str, Sequence[float]] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the alerts, subjects and batches each value in ``threshold_grid`` would flag, including zero counts."""
    thresholds = _match_alert_type(
        {
            name: F.lit([float(value) for value in values])
            for name, values in threshold_grid.items()
        }
    )
    candidates = compute_rule_metrics(tallies).withColumn(
        "threshold", F.explode(thresholds)
    )
    alerts = candidates.filter(F.col("measure") > F.col("threshold"))
    # Add a placeholder row per rule and threshold so that those with no alerts still appear in the result.
    placeholder_rows = [
        (name, value, None, None)
        for name, values in threshold_grid.items()
        for value in values
    ]
    placeholders = create_literal_df(
        tallies.sparkSession,
        placeholder_rows,
        "alert_type STRING, threshold DOUBLE, subject STRING, batch_start TIMESTAMP",
    )
    padded_alerts = placeholders.union(
        alerts.select("alert_type", "threshold", _subject_key(), "batch_start")
    )
    return padded_alerts.groupBy("alert_type", "threshold").agg(
        F.count("subject").alias("alert_count"),
        F.count_distinct("subject").alias("subject_count"),
        F.count_distinct("batch_start").alias("batch_count"),
    )


def count_alerts_by_subject(alert_log: DataFrame) -> DataFrame:
    """Count alerts per subject by parsing the log messages. Messages that match no template are ignored."""
    message, parse_exprs = F.col("message"), []
    for alert_type, (template, field_names) in MESSAGE_TEMPLATES.items():
        capture_groups = tuple(
            r"\E(-?\d+(?:\.\d+)?)\Q" if name == "mean" else r"\E(\d+)\Q"
            for name in field_names
        )
        pattern = rf"\A\Q{template % capture_groups}\E\z"
        fields = {
            name: F.regexp_extract(message, pattern, index)
            for index, name in enumerate(field_names, 1)
        }
        parsed_alert = F.struct(
            F.lit(alert_type).alias("alert_type"),
            F.concat_ws(
                ":", *(fields[name] for name in USER_ITEM_KEY if name in fields)
            ).alias("subject"),
            fields["event_count"].try_cast("bigint").alias("event_count"),
        )
        parse_exprs.append(F.when(message.rlike(pattern), F.array(parsed_alert)))
    alerts = alert_log.select("stamp", F.inline(F.coalesce(*parse_exprs)))
    return alerts.groupBy("alert_type", "subject").agg(
        F.count("*").alias("alert_count"),
        F.max("event_count").alias("peak_events"),
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
    )


def _subject_key() -> Column:
    """Build the subject key: ``item``, ``user`` or ``user:item``. IDs unused by a rule are null and so are skipped."""
    return F.concat_ws(":", *USER_ITEM_KEY)


def _match_alert_type(values_by_type: Mapping[str, object]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("alert_type") == name, value)
            for name, value in values_by_type.items()
        )
    )
