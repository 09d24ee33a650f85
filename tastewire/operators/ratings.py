"""Validating, sampling, splitting and merging the rating history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewire.functions.validity import is_complete, is_rating_in_range
from tastewire.operators.frames import union_all
from tastewire.operators.ranking import first_per_group
from tastewire.schemas import USER_ITEM_KEY, RATING_FIELDS

SEED = 42
SAMPLE_FRACTION = 0.08
TRAIN_FRACTION = 0.8
PREVIEW_USERS = 5


def with_validation_status(ratings: DataFrame) -> DataFrame:
    """Add the validation status as ``verdict``: ``incomplete``, ``out_of_range`` or ``valid``."""
    status = (
        F.when(~is_complete(RATING_FIELDS), "incomplete")
        .when(~is_rating_in_range(), "out_of_range")
        .otherwise("valid")
    )
    return ratings.withColumn("verdict", status)


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings that have all four fields."""
    return ratings.filter(is_complete(RATING_FIELDS))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return complete, in-range ratings suitable for training."""
    return filter_complete_ratings(ratings).filter(is_rating_in_range())


def sample_ratings(
    ratings: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the sample fraction must be above 0 and at most 1, not {fraction}"
        )
    return (
        ratings
        if fraction == 1
        else ratings.filter(_random_uniform(ratings, "sample", seed) < fraction)
    )


def split_ratings(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side``, assigning each row to ``train`` with probability ``train_fraction`` and to ``test`` otherwise."""
    return ratings.withColumn(
        "side",
        F.when(
            _random_uniform(ratings, "split", seed) < train_fraction, "train"
        ).otherwise("test"),
    )


def count_split_rows(ratings: DataFrame) -> DataFrame:
    """Summarize a train/test split as one row of ``valid_rows``, ``train_rows`` and ``test_rows``."""
    split_counts = (
        F.count_if(F.col("side") == split).alias(f"{split}_rows")
        for split in ("train", "test")
    )
    return ratings.agg(F.count("*").alias("valid_rows"), *split_counts)


def get_preview_users(ratings: DataFrame, num_users: int = PREVIEW_USERS) -> DataFrame:
    """Return the ``num_users`` lowest distinct user IDs as a deterministic sample for previewing a model."""
    return ratings.select("user_id").distinct().orderBy("user_id").limit(num_users)


def get_latest_ratings(ratings: DataFrame, *recency_cols: str) -> DataFrame:
    """Return the latest row per user-item pair according to ``recency_cols``, breaking ties by highest rating."""
    return first_per_group(
        ratings, USER_ITEM_KEY, [F.desc(column) for column in (*recency_cols, "rating")]
    )


def merge_ratings(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest rating per user-item pair, with ``outcome`` set to ``inserted``, ``updated`` or ``kept``.

    Timestamp ties prefer ``updates`` over ``history``, then the higher rating.
    """
    combined = union_all(
        history.withColumn("is_new", F.lit(False)),
        updates.withColumn("is_new", F.lit(True)),
    )
    latest = combined.groupBy(*USER_ITEM_KEY).agg(
        F.max(F.struct("rated_at", "is_new", "rating")).alias("winner"),
        F.every("is_new").alias("only_new"),
    )
    outcome = (
        F.when(F.col("only_new"), "inserted")
        .when(F.col("winner.is_new"), "updated")
        .otherwise("kept")
    )
    return latest.select(
        *USER_ITEM_KEY, "winner.rating", "winner.rated_at", outcome.alias("outcome")
    )


def merge_live_ratings(history: DataFrame, events: DataFrame) -> DataFrame:
    """Merge valid ``history`` and ``events`` into one rating per pair, preferring live events, then the latest."""
    historical = history.select(
        *USER_ITEM_KEY,
        "rating",
        F.lit(False).alias("is_live"),
        F.col("rated_at").alias("time"),
    )
    live = events.select(
        *USER_ITEM_KEY,
        "rating",
        F.lit(True).alias("is_live"),
        F.unix_micros("arrived_at").alias("time"),
    )
    return get_latest_ratings(historical.union(live), "is_live", "time").select(
        *USER_ITEM_KEY, "rating"
    )


def _random_uniform(ratings: DataFrame, salt: str, seed: int) -> Column:
    """Return a uniform random number in [0, 1) for each row.

    If there is a ``position`` column, the value is hash-based and therefore independent of partitioning.
    Otherwise this falls back to ``F.rand``, which is reproducible only while the partitioning stays the same.
    """
    if "position" not in ratings.columns:
        return F.rand(seed)
    return (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{salt}:{seed}"), "position", *USER_ITEM_KEY), 11
        )
        / 2.0**53
    )
