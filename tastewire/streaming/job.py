"""Base class for streaming jobs, covering the output folder, checkpoints and trigger."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastewire.operators.events import ALLOWED_LATENESS
from tastewire.operators.wire import decode_records
from tastewire.session import cores, default_settings, is_local
from tastewire.storage.files import Folder

AVAILABLE_NOW = "available-now"
# For update-mode queries, where no-data micro-batches would emit nothing. This delays state eviction by one trigger.
NO_EMPTY_TRIGGERS_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# The number of state partitions is fixed on first start, when an autoscaling cluster may still have few cores.
_MIN_CLUSTER_PARTITIONS = 64
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# On a cluster, state may outgrow the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Hadoop already checksums local files, and its default commit mechanism spawns several processes per file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its outputs, and by default its ``checkpoints``, in one folder.

    Restarting it on the same folder resumes it without data loss or duplicates. Subclasses may set:

    - ``trigger``: the default trigger interval;
    - ``settings``: default Spark settings by query name. Values set on the session take precedence;
    - ``state_rows_per_event``: how many state store rows an event may add until the watermark evicts them.
      Used to size replay slices;
    - ``needs_order``: true if the job has a watermark but no state store rows, and so still requires ordered input;
    - ``decodes_payloads``: false if the job reads only record metadata such as partitions and offsets.

    Callers may set ``delay``, the watermark delay in seconds of arrival time, and
    ``follows_topic``, which indicates that the stream may go idle without having ended.
    """

    trigger = "10 seconds"
    settings: ClassVar[dict[str, dict[str, str]]] = {}
    state_rows_per_event: float = 0
    needs_order: ClassVar[bool] = False
    decodes_payloads: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.checkpoints = self.folder / "_checkpoints"
        self.delay = ALLOWED_LATENESS
        self.follows_topic = False

    @abstractmethod
    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's stream writers, keyed by query name, from decoded but unvalidated events."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the main output that the job has written so far."""

    def finish(self) -> None:
        """Flush any buffered results once the stream has permanently ended."""

    def release(self) -> None:
        """Release the job's executor memory after it has stopped."""

    def start(
        self, stream: DataFrame, trigger: str | None = None
    ) -> Iterator[StreamingQuery]:
        """Start the queries one by one, on events or topic records. ``trigger`` is an interval or ``available-now``."""
        events = (
            decode_records(stream)
            if self.decodes_payloads and "payload" in stream.columns
            else stream
        )
        trigger = trigger or self.trigger
        trigger_options = (
            {"availableNow": True}
            if trigger == AVAILABLE_NOW
            else {"processingTime": trigger}
        )
        for query_name, writer in self.writers(events).items():
            checkpoint = self.checkpoints / query_name
            with default_settings(self.spark, self._query_settings(query_name)):
                query = (
                    writer.trigger(**trigger_options)
                    .option("checkpointLocation", checkpoint.path)
                    .start()
                )
            yield query

    def _query_settings(self, query_name: str) -> dict[str, str]:
        num_partitions = max(
            cores(self.spark), 1 if is_local(self.spark) else _MIN_CLUSTER_PARTITIONS
        )
        return {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
            **({} if is_local(self.spark) else _ROCKSDB_STATE_CONF),
            **(_LOCAL_CHECKPOINT_CONF if self.checkpoints.is_local() else {}),
            **self.settings.get(query_name, {}),
        }
