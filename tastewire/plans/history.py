"""Queries that prepare the rating history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tastewire.jobs.history import RatingTable, clean_ratings
from tastewire.operators.ratings import (
    get_preview_users,
    sample_ratings,
    count_split_rows,
    split_ratings,
    filter_valid_ratings,
)
from tastewire.plans.inputs import new_output_path, valid_history
from tastewire.sources.ratings_csv import read_ratings_csv
from tastewire.storage.tables import read_table, table_path, with_position

log = logging.getLogger(__name__)


def ratings_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export into typed columns, with null for malformed fields."""
    return read_ratings_csv(spark, table_path(data_dir, "rating_lines")).drop(
        "position"
    )


def ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every historical rating with its validation status to the training input table and return it."""
    return clean_ratings(read_table(spark, data_dir, "ratings"), new_output_path(spark))


def rating_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete historical ratings from 0.5 to 5, using predicate pushdown."""
    return valid_history(spark, data_dir)


def ratings_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 8% sample of the valid historical ratings."""
    return sample_ratings(_read_history_with_position(spark, data_dir)).drop("position")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the valid historical ratings 80/20 into training and test sets, and log the counts."""
    split_df = split_ratings(_read_history_with_position(spark, data_dir)).drop(
        "position"
    )
    log.info(
        "split %d valid ratings into %d for training and %d for testing",
        *count_split_rows(split_df).first()
    )
    return split_df


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, training and test ratings in the split."""
    return count_split_rows(split_ratings(_read_history_with_position(spark, data_dir)))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five training users used to preview a new model."""
    return get_preview_users(
        split_ratings(_read_history_with_position(spark, data_dir)).filter(
            "side = 'train'"
        )
    )


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV export into the rating history and return the latest rating per user-item pair."""
    table = RatingTable(spark, new_output_path(spark))
    table.start_from(read_table(spark, data_dir, "ratings"))
    table.merge_csv(table_path(data_dir, "rating_lines"))
    return table.read()


def _read_history_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(with_position(read_table(spark, data_dir, "ratings")))
