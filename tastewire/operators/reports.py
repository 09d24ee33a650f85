"""Reports over the alert log and stored window aggregates, where ``side`` distinguishes item rows from user rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewire.functions.once import with_columns_evaluated_once
from tastewire.functions.scores import ranking_order, trending_score, round_two_decimals
from tastewire.functions.times import interval_start, parse_utc_timestamp, utc_date
from tastewire.operators.frames import union_all
from tastewire.operators.ranking import top_overall, top_as_of, top_per_group
from tastewire.operators.windows import SlidingWindowSpec
from tastewire.storage.scratch import materialize

FEED_LENGTH = 20
METRIC_COLUMNS = ("total_interactions", "total_items", "total_users", "avg_rating")
DETAIL_COLUMNS = ("avg_rating", "stamp", "alert_type")

_WINDOW_BOUNDS = ("window_start", "window_end")


def select_item_windows(windows: DataFrame) -> DataFrame:
    """Select the item windows, aliasing the generic columns to ``item_id`` and ``interaction_count``."""
    item_cols = F.col("entity_id").alias("item_id"), F.col("event_count").alias(
        "interaction_count"
    )
    return windows.filter("side = 'item'").select(
        *_WINDOW_BOUNDS, *item_cols, "avg_rating", "trending_score"
    )


def backfill_scores(items: DataFrame) -> DataFrame:
    """Backfill null ``trending_score`` values and flag them ``is_derived``. Null counts default to 1, means to 0."""
    derived_score = trending_score(
        F.coalesce("interaction_count", F.lit(1)), F.coalesce("avg_rating", F.lit(0.0))
    )
    flagged = items.withColumn("is_derived", F.isnull("trending_score"))
    return flagged.withColumn(
        "trending_score", F.coalesce("trending_score", derived_score)
    )


def get_top_item_windows(windows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` item windows by trending score. An item may appear several times."""
    order_by = [
        *ranking_order("trending_score"),
        "window_start",
        F.desc_nulls_last("avg_rating"),
    ]
    top_windows = top_overall(
        backfill_scores(select_item_windows(windows)), order_by, k
    )
    return top_windows.select(
        "rank_no", "item_id", "window_start", "avg_rating", "trending_score"
    )


def get_popular_items(windows: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` item windows, rounded for display, as non-personalized, model-free recommendations."""
    rounded_cols = (
        round_two_decimals(F.col(name)).alias(name)
        for name in ("avg_rating", "trending_score")
    )
    return get_top_item_windows(windows, k).select("rank_no", "item_id", *rounded_cols)


def get_top_user_windows(windows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` user windows by event count. A user may appear several times."""
    order_by = [
        F.desc("event_count"),
        "entity_id",
        "window_start",
        F.desc_nulls_last("avg_rating"),
    ]
    top_windows = top_overall(
        windows.filter("side = 'user' AND event_count IS NOT NULL"), order_by, k
    )
    user_id = F.col("entity_id").alias("user_id")
    count = F.col("event_count").alias("interactions_count")
    return top_windows.select("rank_no", user_id, "window_start", count, "avg_rating")


def get_latest_alerts(alert_log: DataFrame, k: int = FEED_LENGTH) -> DataFrame:
    """Return the last ``k`` log entries, newest first, with nulls replaced by empty strings."""
    return (
        top_overall(alert_log, [F.desc("position")], k)
        .select("rank_no", "stamp", "alert_type", "message")
        .fillna("")
    )


def compute_summary_metrics(windows: DataFrame) -> DataFrame:
    """Compute one row of summary metrics, each defaulting to 0 when there is no data.

    Windows overlap, so ``total_interactions`` counts an event once for each window it is in.
    ``avg_rating`` is the unweighted mean of the item windows' means.
    """
    totals = windows.groupBy("side", "entity_id").agg(
        F.sum("event_count").alias("events"),
        F.sum("avg_rating").alias("mean_sum"),
        F.count("avg_rating").alias("means"),
    )
    is_item = F.col("side") == "item"
    event_count, mean_sum, mean_count = (
        F.sum(F.when(is_item, F.col(name))) for name in ("events", "mean_sum", "means")
    )
    return totals.agg(
        F.coalesce(event_count, F.lit(0)).alias("total_interactions"),
        F.count_if(is_item).alias("total_items"),
        F.count_if(~is_item).alias("total_users"),
        F.coalesce(
            round_two_decimals(F.try_divide(mean_sum, mean_count)), F.lit(0.0)
        ).alias("avg_rating"),
    )


def build_dashboard_panels(windows: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Build the five panels as rows of ``panel``, ``rank_no``, ``label``, ``amount`` and any ``DETAIL_COLUMNS``."""

    def build_panel(
        name: str, df: DataFrame, label_col: str, amount: Column
    ) -> DataFrame:
        display_cols = F.col(label_col).cast("string").alias("label"), amount.cast(
            "double"
        ).alias("amount")
        detail_cols = (column for column in DETAIL_COLUMNS if column in df.columns)
        return df.select(
            F.lit(name).alias("panel"), "rank_no", *display_cols, *detail_cols
        )

    metrics = compute_summary_metrics(windows).unpivot(
        [], METRIC_COLUMNS, "metric", "value"
    )
    metrics = metrics.withColumn(
        "rank_no",
        F.array_position(F.lit(list(METRIC_COLUMNS)), F.col("metric")).cast("int"),
    )
    return union_all(
        build_panel(
            "trending",
            get_top_item_windows(windows),
            "item_id",
            F.col("trending_score"),
        ),
        build_panel(
            "activity",
            get_top_user_windows(windows),
            "user_id",
            F.col("interactions_count"),
        ),
        build_panel("metrics", metrics, "metric", F.col("value")),
        build_panel("alerts", get_latest_alerts(alert_log), "message", F.lit(None)),
        build_panel(
            "recommendations",
            get_popular_items(windows),
            "item_id",
            F.col("trending_score"),
        ),
    )


def build_historical_panels(
    windows: DataFrame, alert_log: DataFrame, lookback_windows: int, k: int = 10
) -> DataFrame:
    """Build snapshots of the trending, activity and alert panels, with details, as of each window end (``shown_at``).

    A snapshot covers the latest ``lookback_windows`` window ends per ``side`` and alerts timestamped at or before it.
    """
    is_item = F.col("side") == "item"
    scored = backfill_scores(
        windows.withColumnRenamed("event_count", "interaction_count")
    ).withColumns(
        {
            "panel": F.when(is_item, "trending").otherwise("activity"),
            "amount": F.when(is_item, F.col("trending_score")).otherwise(
                F.col("interaction_count")
            ),
        }
    )
    order_by = [*ranking_order("amount", "entity_id"), F.desc("position")]
    top_per_window = materialize(
        top_per_group(scored, ["panel", "window_end"], order_by, k)
    )
    window_ends = top_per_window.filter("rank_no = 1").select("panel", "window_end")
    snapshot_times = window_ends.select(F.col("window_end").alias("shown_at"))
    recent_windows = top_as_of(
        window_ends,
        "window_end",
        snapshot_times,
        ["panel"],
        [F.desc("window_end")],
        lookback_windows,
    ).drop("rank_no")
    charts = recent_windows.join(
        top_per_window.dropna(subset="amount"), ["panel", "window_end"]
    )
    charts = top_per_group(charts, ["shown_at", "panel"], order_by, k)

    alerts = with_columns_evaluated_once(
        alert_log, stamped_at=parse_utc_timestamp(F.col("stamp"))
    ).dropna(subset="stamped_at")
    alert_feeds = top_as_of(
        alerts, "stamped_at", snapshot_times, [], [F.desc("position")], FEED_LENGTH
    )
    return union_all(
        charts.select(
            "shown_at", "panel", "rank_no", "entity_id", "amount", "avg_rating"
        ),
        alert_feeds.select(
            "shown_at",
            F.lit("alerts").alias("panel"),
            "rank_no",
            "stamp",
            "alert_type",
            "message",
        ),
    )


def rank_items_by_hour(
    windows: DataFrame, window_spec: SlidingWindowSpec = SlidingWindowSpec()
) -> DataFrame:
    """Aggregate and rank items per hour, deduplicating windows and correcting counts for window overlap.

    Windows are assigned to the hour they start in, and must have a positive count and a non-null mean.
    """
    valid_windows = windows.filter(
        "side = 'item' AND event_count > 0 AND avg_rating IS NOT NULL"
    )
    grouped = valid_windows.groupBy(
        *_WINDOW_BOUNDS, F.col("entity_id").alias("item_id")
    )
    deduplicated = grouped.agg(
        *(
            F.max_by(name, "position").alias(name)
            for name in ("event_count", "avg_rating")
        )
    )
    count = F.sum("event_count") / window_spec.overlap
    avg_rating = F.expr("sum(event_count * avg_rating) / sum(event_count)")
    hourly_stats = deduplicated.groupBy(
        interval_start(F.col("window_start"), 3600).alias("hour_start"), "item_id"
    ).agg(
        F.count("*").alias("window_count"),
        count.alias("event_count"),
        avg_rating.alias("avg_rating"),
        trending_score(count, avg_rating).alias("trending_score"),
    )
    # After aggregation, each hourly partition has one row per item.
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(*ranking_order("trending_score"))
    )
    return hourly_stats.select(
        *hourly_stats.columns[:2], rank.alias("rank_no"), *hourly_stats.columns[2:]
    )


def deduplicate_user_windows(windows: DataFrame) -> DataFrame:
    """Return the last-written row per window and user, with its ``end_date`` and the number of ``copies``."""
    grouped = windows.filter("side = 'user'").groupBy(
        *_WINDOW_BOUNDS, F.col("entity_id").alias("user_id")
    )
    return grouped.agg(
        utc_date(F.col("window_end")).alias("end_date"),
        F.max_by("event_count", "position").alias("interactions_count"),
        F.max_by("avg_rating", "position").alias("avg_rating"),
        F.count("*").alias("copies"),
    )
