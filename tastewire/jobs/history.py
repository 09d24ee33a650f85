"""Jobs that maintain the rating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.operators.ratings import (
    get_latest_ratings,
    merge_ratings,
    filter_valid_ratings,
    with_validation_status,
)
from tastewire.schemas import RATING_SCHEMA, RATING_FIELDS
from tastewire.sources.ratings_csv import read_ratings_csv
from tastewire.storage.files import Folder
from tastewire.storage.tables import read_output
from tastewire.storage.versions import VersionedDataset


def clean_ratings(ratings: DataFrame, output_path: str) -> DataFrame:
    """Validate ``ratings``, write all rows to a new table partitioned by ``verdict``, and return the table.

    The ``verdict=valid`` partition is the training table; the others hold rejected rows by rejection reason.
    """
    with_validation_status(ratings.select(*RATING_FIELDS)).write.partitionBy(
        "verdict"
    ).parquet(output_path)
    return read_output(
        Folder(ratings.sparkSession, output_path), f"{RATING_SCHEMA}, verdict STRING"
    )


class RatingTable:
    """Table of the latest rating per user-item pair, with the ``outcome`` of the last merge for that pair.

    Merges replace the table atomically and are idempotent for ratings, so an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionedDataset(Folder(spark, path))

    def exists(self) -> bool:
        return self._versions.number() > 0

    def read(self) -> DataFrame:
        version_dirs = [self._versions.name()] if self.exists() else []
        return read_output(
            self._versions.folder, f"{RATING_SCHEMA}, outcome STRING", version_dirs
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table with the latest valid ratings in ``history``. Do nothing if it already exists."""
        if not self.exists():
            latest_ratings = get_latest_ratings(
                filter_valid_ratings(history).select(*RATING_FIELDS), "rated_at"
            )
            self._replace(latest_ratings.withColumn("outcome", F.lit("kept")))

    def merge_csv(self, csv_path: str) -> None:
        """Upsert the valid rows of a CSV export."""
        updates = filter_valid_ratings(
            read_ratings_csv(self.spark, csv_path, numbered=False)
        )
        self._replace(
            merge_ratings(
                self.read().select(*RATING_FIELDS), updates.select(*RATING_FIELDS)
            )
        )

    def _replace(self, df: DataFrame) -> None:
        with self._versions.next() as staging_dir:
            df.write.parquet(staging_dir.path)
