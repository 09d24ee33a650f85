"""Heartbeats and watermarks based on arrival time.

Events are assigned to batches and windows by their stored ``arrived_at``, never by processing time.
A backlog, a restart or a replay therefore produces the same results as a live run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewire.schemas import EVENT_FIELDS


def add_heartbeats(stream: DataFrame) -> DataFrame:
    """Add a row with only the current time every second, so the watermark advances while the source is idle.

    Use this only with a source that timestamps records on arrival and is fully consumed by every trigger.
    """
    ticks = stream.sparkSession.readStream.load(
        format="rate", rowsPerSecond=1, numPartitions=1
    )
    return stream.unionByName(
        ticks.select(F.col("timestamp").alias("arrived_at")), allowMissingColumns=True
    )


def apply_arrival_watermark(
    events: DataFrame,
    delay_seconds: int,
    required_columns: Sequence[str] = EVENT_FIELDS,
) -> DataFrame:
    """Watermark on ``arrived_at``, then drop rows with nulls in ``required_columns``. Dropped rows still advance the watermark."""
    watermarked = events.withWatermark("arrived_at", f"{delay_seconds} seconds")
    # Referencing the time column prevents the optimizer from pushing this filter below the watermark.
    return watermarked.dropna(subset=[*required_columns, "arrived_at"])
