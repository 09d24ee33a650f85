"""Spark session creation and configuration helpers for task sizing."""

import math
import re
from collections import ChainMap
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark import SparkConf
from pyspark.sql import SparkSession

ALS_BLOCKS_CONF = "spark.tastewire.alsBlocks"
BROADCAST_BYTES_CONF = "spark.tastewire.broadcastBytes"
ROWS_PER_TASK_CONF = "spark.tastewire.rowsPerTask"
ROWS_PER_TRIGGER_CONF = "spark.tastewire.rowsPerTrigger"

# About twice a state row's heap size, which leaves half of the memory for task execution.
_BYTES_PER_STATE_ROW = 500
_MIN_ROWS_PER_TRIGGER = 100_000
# Each event contributes to three sliding windows or three alert rules.
_GROUPS_PER_EVENT = 3
# Roughly one million shuffled partial aggregates.
_MAX_COALESCED_SIZE = "16m"

_MIN_FILE_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_COALESCE_ENABLED_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_COALESCE_SIZE_CONFS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_PARALLELISM_FIRST_CONF = "spark.sql.adaptive.coalescePartitions.parallelismFirst"

# Per session: the original config values and the overrides of its active sized_tasks contexts, newest first.
_conf_overrides: dict[
    SparkSession, tuple[dict[str, str | None], list[dict[str, str]]]
] = {}
_conf_overrides_lock = Lock()


def build_session(
    app_name: str = "tastewire", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UI disabled. Master and resources come from ``settings`` or ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .set("spark.ui.enabled", "false")
        .set("spark.ui.showConsoleProgress", "false")
    )
    conf.set("spark.sql.session.timeZone", "UTC")
    # Capturing the Python call site of every column operation slows down query planning on each trigger.
    conf.set("spark.python.sql.dataFrameDebugging.enabled", "false")
    conf.setAll(list((settings or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 << 20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the per-task limit on in-memory ratings, graph edges or partial aggregates. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "2000000"))


def estimate_aggregation_tasks(spark: SparkSession, num_events: int) -> int:
    """Estimate the tasks needed to aggregate ``num_events`` with at most :func:`get_rows_per_task` groups each."""
    return math.ceil(num_events * _GROUPS_PER_EVENT / get_rows_per_task(spark))


def get_aggregation_settings(spark: SparkSession, num_events: int) -> dict[str, str]:
    """Return settings that limit an aggregation of ``num_events`` to about :func:`get_rows_per_task` groups per task.

    Spark sizes tasks by compressed bytes, but an event of a few bytes takes hundreds in a hash table.
    Session values that give smaller tasks are preserved. The result is empty if tasks are already small enough.
    """
    num_tasks = estimate_aggregation_tasks(spark, num_events)
    # Spark ignores initialPartitionNum unless AQE partition coalescing is enabled.
    partitions_key = (
        _INITIAL_PARTITIONS_CONF
        if all(_is_enabled(spark, key) for key in _COALESCE_ENABLED_CONFS)
        else _SHUFFLE_PARTITIONS_CONF
    )
    num_partitions = int(
        spark.conf.get(partitions_key, None) or get_shuffle_partitions(spark)
    )
    num_splits = int(spark.conf.get(_MIN_FILE_PARTITIONS_CONF, None) or cores(spark))
    min_coalesced_partitions = (
        cores(spark) if _is_enabled(spark, _PARALLELISM_FIRST_CONF) else 1
    )
    if num_tasks <= min(num_splits, num_partitions, min_coalesced_partitions):
        return {}
    size_settings = {
        key: min(spark.conf.get(key), _MAX_COALESCED_SIZE, key=_parse_bytes)
        for key in _COALESCE_SIZE_CONFS
    }
    return {
        _MIN_FILE_PARTITIONS_CONF: str(max(num_tasks, num_splits)),
        partitions_key: str(max(num_tasks, num_partitions)),
        **size_settings,
    }


def _is_enabled(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key).strip().lower() == "true"


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string such as ``4096``, ``16m`` or ``1GB`` into bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def get_als_blocks(spark: SparkSession) -> int | None:
    """Return the block count configured for every ALS fit in this session, or None if unset."""
    return int(spark.conf.get(ALS_BLOCKS_CONF, "0")) or None


def get_rows_per_trigger(
    spark: SparkSession, state_rows_per_event: float
) -> int | None:
    """Return the number of rows to replay per trigger.

    Defaults to the number of rows whose state fits in executor memory, or None (unlimited) for a stateless job.
    """
    if configured := spark.conf.get(ROWS_PER_TRIGGER_CONF, None):
        return int(configured)
    if not state_rows_per_event:
        return None
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    memory_bytes = sum(executor.totalOnHeapStorageMemory() for executor in executors)
    return max(
        _MIN_ROWS_PER_TRIGGER,
        int(memory_bytes / (_BYTES_PER_STATE_ROW * state_rows_per_event)),
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def sized_tasks(spark: SparkSession, num_rows: int) -> Iterator[None]:
    """Temporarily apply :func:`get_aggregation_settings` for aggregating or sorting ``num_rows`` rows.

    Contexts may nest or overlap across streaming query threads. The last to exit restores the original values.
    """
    with _conf_overrides_lock:
        overrides = get_aggregation_settings(spark, num_rows)
        original_settings, active_overrides = _conf_overrides.setdefault(
            spark, ({}, [])
        )
        original_settings.update(
            {
                key: spark.conf.get(key, None)
                for key in overrides.keys() - original_settings.keys()
            }
        )
        _apply_settings(spark, overrides)
        active_overrides.insert(0, overrides)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            active_overrides.remove(overrides)
            if not active_overrides:
                del _conf_overrides[spark]
            _apply_settings(spark, ChainMap(*active_overrides, original_settings))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session with the config of ``spark`` plus ``settings``, for deferred plans. ``spark`` is unchanged."""
    if not settings:
        return spark
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session
