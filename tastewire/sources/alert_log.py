"""Readers for the JSON Lines alert log."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.functions.json_fields import TEXT, parse_json_object
from tastewire.functions.once import with_columns_evaluated_once
from tastewire.sources.lines import read_lines, read_parts
from tastewire.storage.dated import iter_partitions_newest_first
from tastewire.storage.files import TRIGGER_PREFIX, Folder

# Schema of a log entry.
_ENTRY_FIELDS = {"timestamp": TEXT, "alert_type": TEXT, "message": TEXT}
_TAIL_GROWTH_FACTOR = 8


def read_alert_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ``position``, ``stamp``, ``alert_type`` and ``message`` for each line that is a JSON object.

    Corrupt lines are skipped. A missing log returns an empty DataFrame.
    """
    return _parse_entries(read_lines(spark, path, missing_ok=True))


def read_alert_log_tail(spark: SparkSession, path: str, min_entries: int) -> DataFrame:
    """Read at least the last ``min_entries`` entries. Older partitions of a streamed log are not listed or read."""
    num_partitions = _TAIL_GROWTH_FACTOR
    while True:
        partition_paths = list(
            islice(
                iter_partitions_newest_first(Folder(spark, path), TRIGGER_PREFIX),
                num_partitions,
            )
        )
        tail_df = _parse_entries(read_parts(spark, partition_paths))
        if (
            len(partition_paths) < num_partitions
            or len(tail_df.take(min_entries)) == min_entries
        ):
            return tail_df
        num_partitions *= _TAIL_GROWTH_FACTOR


def _parse_entries(lines_df: DataFrame) -> DataFrame:
    entries_df = with_columns_evaluated_once(
        lines_df, entry=parse_json_object(F.col("line"), _ENTRY_FIELDS)
    ).filter(F.col("entry").isNotNull())
    return entries_df.select(
        "position",
        F.col("entry.timestamp").alias("stamp"),
        "entry.alert_type",
        "entry.message",
    )
