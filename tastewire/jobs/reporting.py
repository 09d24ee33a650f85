"""Reporting and compaction jobs over the output files of the streaming jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.operators.reports import (
    DETAIL_COLUMNS,
    FEED_LENGTH,
    build_dashboard_panels,
    compute_summary_metrics,
    deduplicate_user_windows,
    build_historical_panels,
)
from tastewire.sources.alert_log import read_alert_log, read_alert_log_tail
from tastewire.sources.window_files import read_windows
from tastewire.storage.files import Folder
from tastewire.storage.scratch import materialize
from tastewire.storage.tables import read_output
from tastewire.storage.versions import VersionedDataset

RECENT_WINDOWS = 10

_COMPACTED_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, user_id BIGINT, end_date DATE, "
    "interactions_count BIGINT, avg_rating DOUBLE, copies BIGINT"
)


def refresh_dashboard(
    spark: SparkSession,
    item_path: str,
    user_path: str,
    log_path: str,
    details: bool = False,
) -> DataFrame:
    """Build the five dashboard panels from the most recent item and user windows and the alert log.

    ``details`` adds the mean rating for each item and user, and each alert's timestamp and type.
    """
    windows = read_windows(spark, item_path, user_path, RECENT_WINDOWS)
    panels = build_dashboard_panels(
        windows, read_alert_log_tail(spark, log_path, FEED_LENGTH)
    )
    return panels if details else panels.drop(*DETAIL_COLUMNS)


def replay_dashboard(
    spark: SparkSession,
    item_path: str,
    user_path: str,
    log_path: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the trending, activity and alert panels as of every past window end.

    If ``as_of`` is given, return only the latest snapshot at or before that time.
    """
    panels = build_historical_panels(
        read_windows(spark, item_path, user_path),
        read_alert_log(spark, log_path),
        RECENT_WINDOWS,
    )
    if as_of is None:
        return panels
    snapshots = materialize(panels.filter(F.col("shown_at") <= as_of))
    return snapshots.filter(
        F.col("shown_at") == snapshots.agg(F.max("shown_at")).scalar()
    )


def build_summary_report(
    spark: SparkSession, item_path: str, user_path: str, log_path: str
) -> DataFrame:
    """Return one row with totals for the most recent windows and the ``alert_count`` of the entire log."""
    metrics = compute_summary_metrics(
        read_windows(spark, item_path, user_path, RECENT_WINDOWS)
    )
    return metrics.withColumn(
        "alert_count", read_alert_log(spark, log_path).agg(F.count("*")).scalar()
    )


class CompactedActivity:
    """Compacted, typed table of user windows with one row per window and user, partitioned by ``end_date``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def compact(self, user_path: str) -> None:
        """Overwrite only the partitions whose dates appear in the JSON Lines directory ``user_path``."""
        user_windows = deduplicate_user_windows(
            read_windows(self.spark, user_path=user_path)
        )
        with self.folder.staging() as staging_dir:
            # Rebalancing writes a small date partition as one file while still splitting a large one across tasks.
            user_windows.hint("rebalance", "end_date").write.partitionBy(
                "end_date"
            ).parquet(staging_dir.path)
            for partition in staging_dir.names("end_date="):
                VersionedDataset(self.folder / partition).adopt(staging_dir / partition)

    def read(self) -> DataFrame:
        partitions = {
            partition: VersionedDataset(self.folder / partition)
            for partition in self.folder.names("end_date=")
        }
        version_dirs = [
            f"{partition}/{versions.name()}"
            for partition, versions in partitions.items()
            if versions.number()
        ]
        return read_output(self.folder, _COMPACTED_SCHEMA, version_dirs)
