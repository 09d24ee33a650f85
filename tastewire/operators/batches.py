"""Per-batch statistics, where a batch is a half-open, epoch-aligned interval of arrival time.

The operators take *tallies*: partial aggregates with ``batch_start``, ``user_id``, ``item_id``, ``event_count`` and
``rating_sum``. A stored event becomes a tally with a count of 1, while a stream supplies pre-aggregated tallies.
Pass ``by=()`` to treat all rows as a single batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewire.functions.scores import ranking_order, trending_score
from tastewire.functions.times import interval_start
from tastewire.operators.ranking import top_per_group
from tastewire.schemas import USER_ITEM_KEY

BATCH_SECONDS = 10
BATCH_KEY = ("batch_start",)
TOP_ITEMS = 5


def with_batch(events: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch_start``, derived from the arrival time."""
    return events.withColumn(
        "batch_start", interval_start(F.col("arrived_at"), batch_seconds)
    )


def batch_window(batch_seconds: int = BATCH_SECONDS) -> Column:
    """Return an event's batch as a tumbling ``window`` grouping column, which a watermark can close."""
    return F.window("arrived_at", f"{batch_seconds} seconds")


def to_tallies(events: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Convert complete events to tallies with an ``event_count`` of 1."""
    return with_batch(events, batch_seconds).select(
        "batch_start",
        *USER_ITEM_KEY,
        F.lit(1).alias("event_count"),
        F.col("rating").cast("double").alias("rating_sum"),
    )


def compute_item_stats(tallies: DataFrame, by: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Compute ``interaction_count``, ``avg_rating`` and ``trending_score`` per item."""
    count = F.sum("event_count")
    avg_rating = F.sum("rating_sum") / count
    return tallies.groupBy(*by, "item_id").agg(
        count.alias("interaction_count"),
        avg_rating.alias("avg_rating"),
        trending_score(count, avg_rating).alias("trending_score"),
    )


def count_events_by_user(
    tallies: DataFrame, by: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Count events per user as ``activity_count``."""
    return tallies.groupBy(*by, "user_id").agg(
        F.sum("event_count").alias("activity_count")
    )


def count_ratings_by_pair(
    tallies: DataFrame, by: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Count ratings per user-item pair as ``rating_count``."""
    return tallies.groupBy(*by, *USER_ITEM_KEY).agg(
        F.sum("event_count").alias("rating_count")
    )


def get_active_users(tallies: DataFrame, by: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Return the distinct users in each ``by`` group."""
    return tallies.select(*by, "user_id").distinct()


def get_top_trending_items(
    tallies: DataFrame, k: int = TOP_ITEMS, by: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Return the top ``k`` items by trending score, with ``rank_no`` and their statistics."""
    top_items = top_per_group(
        compute_item_stats(tallies, by), by, ranking_order("trending_score"), k
    )
    return top_items.select(
        *by, "rank_no", "item_id", "interaction_count", "avg_rating", "trending_score"
    )


def get_top_items_by_votes(
    events: DataFrame, k: int = TOP_ITEMS, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return the top ``k`` items per batch, counting only each user's latest rating of an item.

    ``fair_score`` sums the deduplicated ratings. ``raw_score`` and ``raw_rank`` include repeated ratings.
    """
    votes = (
        with_batch(events, batch_seconds)
        .groupBy("batch_start", *USER_ITEM_KEY)
        .agg(
            F.max(F.struct("arrived_at", "rating"))["rating"].alias("vote"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    item_scores = votes.groupBy("batch_start", "item_id").agg(
        F.count("*").alias("voter_count"),
        F.sum("vote").alias("fair_score"),
        F.sum("rating_sum").alias("raw_score"),
    )
    # After aggregation, each window partition has one row per item regardless of event volume.
    raw_rank = F.row_number().over(
        Window.partitionBy("batch_start").orderBy(*ranking_order("raw_score"))
    )
    top_items = top_per_group(
        item_scores.withColumn("raw_rank", raw_rank),
        BATCH_KEY,
        ranking_order("fair_score"),
        k,
    )
    return top_items.select(
        "batch_start",
        "rank_no",
        "item_id",
        "voter_count",
        "fair_score",
        "raw_score",
        "raw_rank",
    )
