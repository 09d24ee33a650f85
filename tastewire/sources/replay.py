"""Replay a stored table as a stream, so that backfills run the same code as live jobs."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.operators.frames import has_few_splits
from tastewire.schemas import EVENT_FIELDS
from tastewire.session import cores
from tastewire.storage.files import Folder, OwnFolder

END_OF_STREAM_TIMESTAMP = "9999-01-01T00:00:00Z"

_STREAM_COLUMNS = (
    "partition_no",
    "record_offset",
    "arrived_at",
    "payload",
    *EVENT_FIELDS,
)
_IN_PLACE = "table_in_place"
_MIN_ROWS_PER_FILE = 25_000
_TRIGGER_BYTES_PER_CORE = 256 << 20


def read_unordered_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet table of events or topic records in place, reading a few splits per core in each trigger."""
    return _stream_files(
        spark.read.parquet(path),
        path,
        maxBytesPerTrigger=cores(spark) * _TRIGGER_BYTES_PER_CORE,
    )


class Replay:
    """Streams a Parquet table of events or topic records in slices ordered by ``arrived_at``.

    The last slice ends with a heartbeat row containing only a far-future timestamp. Jobs do not count
    this row, but it advances their watermark and closes every window.

    Each slice has about ``slice_rows`` rows (unlimited if None). A single-slice table is read in place;
    a larger one is first partitioned by slice under ``folder``. Slices are delivered by renaming their folders,
    so a replay that reuses an existing ``folder`` resumes where the previous one stopped.
    """

    def __init__(
        self,
        path: str,
        folder: Folder,
        slice_rows: int | None = None,
        least_slices: int = 1,
    ):
        spark = folder.spark
        layout_dir = folder / "slices"
        source_df = spark.read.parquet(path)
        projected_df = source_df.select(
            *(name for name in source_df.columns if name in _STREAM_COLUMNS)
        )
        self._own_layout: OwnFolder | None = None
        if not layout_dir.exists():
            num_slices = math.ceil(source_df.count() / slice_rows) if slice_rows else 1
            with folder.staging() as staging_dir:
                _write_replay_layout(
                    projected_df, max(least_slices, num_slices), staging_dir
                )
                self._own_layout = staging_dir.publish_as(layout_dir)
        self._waiting = layout_dir / "waiting"
        self._arrived = layout_dir / "arrived"
        self._arrived.create()
        self._undelivered = iter(sorted(_list_slice_numbers(self._waiting)))
        self.stream = spark.readStream.schema(projected_df.schema).parquet(
            self._arrived.path, recursiveFileLookup=True
        )
        if (layout_dir / _IN_PLACE).exists():
            self.stream = (
                _stream_files(source_df, path)
                .select(projected_df.columns)
                .unionByName(self.stream)
            )

    def deliver_next(self) -> bool:
        """Add the next slice to the stream, or return False if none remain. Let the jobs catch up between calls."""
        slice_number = next(self._undelivered, None)
        if slice_number is not None:
            (self._waiting / f"slice={slice_number}").rename_to(
                self._arrived / str(slice_number)
            )
        return slice_number is not None

    def discard_slices(self) -> None:
        """Delete the delivered slices unless an earlier run wrote them. Call after the jobs have consumed them all."""
        if self._own_layout:
            (self._own_layout / "arrived").remove()


def _stream_files(df: DataFrame, path: str, **options: int) -> DataFrame:
    """Stream the files backing ``df``, which was read from ``path``."""
    spark = df.sparkSession
    # The file source only accepts a single file as a glob pattern, so wrap the name in braces.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    pattern = (
        f"{parent}{separator}{{{name}}}" if Folder(spark, path).is_file() else path
    )
    stream_df = spark.readStream.schema(df.schema).options(**options).parquet(pattern)
    return (
        stream_df.repartition(cores(spark))
        if "payload" in df.columns and has_few_splits(df)
        else stream_df
    )


def _write_replay_layout(df: DataFrame, num_slices: int, layout_dir: Folder) -> None:
    pending_dir = layout_dir / "waiting"
    if num_slices > 1:
        _write_slices(df, num_slices, pending_dir)
    else:
        (layout_dir / _IN_PLACE).create()
    end_timestamp = F.lit(END_OF_STREAM_TIMESTAMP).cast("timestamp").alias("arrived_at")
    last_slice_dir = (
        pending_dir / f"slice={max(_list_slice_numbers(pending_dir), default=0)}"
    )
    df.sparkSession.range(1, numPartitions=1).select(end_timestamp).write.mode(
        "append"
    ).parquet(last_slice_dir.path)


def _list_slice_numbers(folder: Folder) -> list[int]:
    return [int(name.removeprefix("slice=")) for name in folder.names("slice=")]


def _write_slices(df: DataFrame, num_slices: int, folder: Folder) -> None:
    """Write ``df`` in roughly equal slices, each with just enough files to keep all cores busy."""
    arrival_micros = F.unix_micros("arrived_at")
    percentiles = F.expr(
        f"array({', '.join(f'{index} / {num_slices}' for index in range(1, num_slices))})"
    )
    num_rows, bounds = df.agg(
        F.count("*"), F.percentile_approx(arrival_micros, percentiles, 20 * num_slices)
    ).first()
    sliced_df = df.withColumn(
        "slice", _slice_number(arrival_micros, sorted(set(bounds or [])))
    ).hint("rebalance", "slice")
    rows_per_file = max(
        _MIN_ROWS_PER_FILE, num_rows // (num_slices * cores(df.sparkSession))
    )
    sliced_df.write.partitionBy("slice").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(folder.path)


def _slice_number(arrival_micros: Column, bounds: list[int]) -> Column:
    """Return the slice index: the number of sorted upper ``bounds`` below ``arrival_micros``, by binary search."""
    bounds_array = F.expr(f"array({', '.join(map(str, bounds))})").cast("array<bigint>")

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) < arrival_micros, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]),
        F.lit(0),
        advance_index,
    )
