"""Event topics backed by Kafka or by a folder of Parquet files.

Both return records with ``partition_no``, ``record_offset``, ``arrived_at``, ``record_key`` and ``payload``.
"""

from collections.abc import Mapping
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastewire.schemas import TOPIC_RECORD_SCHEMA
from tastewire.session import cores
from tastewire.storage.files import Folder
from tastewire.storage.tables import read_output

DEFAULT_TOPIC = "user-interactions"
_KAFKA_SCHEME = "kafka://"
_LOG_APPEND_TIME = 1
_TIMESTAMP_TYPE_ERROR = "records bear their producer's clock; set the topic's message.timestamp.type to LogAppendTime"
# Default per-core limits on how much of a backlog one trigger reads.
_TRIGGER_RECORDS = 1_000_000
_TRIGGER_BYTES = 256 << 20


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def subscribe(self, job_path: str, starting_offsets: str = "latest") -> DataFrame:
        """Stream records from the ``latest`` or ``earliest`` offsets. Checkpoints override ``starting_offsets``."""
        # Split offset ranges across all cores so that few or skewed Kafka partitions do not bottleneck decoding.
        num_tasks = cores(self.spark)
        options = {
            "minPartitions": str(num_tasks),
            "maxOffsetsPerTrigger": str(num_tasks * _TRIGGER_RECORDS),
            **self.options,
        }
        options |= {"subscribe": self.name, "startingOffsets": starting_offsets}
        return self.from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records_df: DataFrame) -> None:
        self.to_kafka(records_df).write.format("kafka").options(
            **self.options, topic=self.name
        ).save()

    @staticmethod
    def from_kafka(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka rows to topic records, failing the job on any row without a broker timestamp.

        With producer timestamps, one fast clock would make every other producer's records late.
        """
        has_broker_timestamp = F.col("timestampType") == _LOG_APPEND_TIME
        return kafka_df.select(
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("record_offset"),
            F.when(has_broker_timestamp, F.col("timestamp"))
            .otherwise(F.raise_error(_TIMESTAMP_TYPE_ERROR))
            .alias("arrived_at"),
            F.col("key").alias("record_key"),
            F.col("value").alias("payload"),
        )

    @staticmethod
    def to_kafka(records_df: DataFrame) -> DataFrame:
        return records_df.select(
            F.col("record_key").alias("key"),
            F.col("payload").alias("value"),
            F.col("partition_no").alias("partition"),
        )


class FolderTopic:
    """A file-based topic whose records are appended in arrival order. Supports one publisher at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._next_offset: int | None = None

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return read_output(self.folder, TOPIC_RECORD_SCHEMA)

    def subscribe(self, job_path: str, starting_offsets: str = "latest") -> DataFrame:
        """Stream records from the ``latest`` or ``earliest`` offsets.

        The latest offsets are saved under ``job_path`` on first use, so that a restart skips no additional records.
        """
        self.folder.create()
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", cores(self.spark) * _TRIGGER_BYTES
        )
        records_df = reader.schema(TOPIC_RECORD_SCHEMA).parquet(self.folder.path)
        if starting_offsets == "earliest":
            return records_df
        job_dir = Folder(self.spark, job_path)
        offsets_dir = job_dir / "_starting_offsets"
        if not offsets_dir.exists():
            with job_dir.staging() as staging_dir:
                latest_offsets_df = (
                    self.read()
                    .groupBy("partition_no")
                    .agg(F.max("record_offset").alias("skip_to"))
                )
                latest_offsets_df.write.parquet(staging_dir.path)
                staging_dir.publish_as(offsets_dir)
        # The saved offsets have one row per partition, so they are safe to broadcast.
        joined_df = records_df.join(
            F.broadcast(self.spark.read.parquet(offsets_dir.path)),
            "partition_no",
            "left",
        )
        return joined_df.filter(
            F.col("skip_to").isNull() | (F.col("record_offset") > F.col("skip_to"))
        ).drop("skip_to")

    def publish(self, records_df: DataFrame) -> None:
        """Append ``records_df`` with the current timestamp and offsets greater than all existing ones.

        Only a publisher's first call scans the folder for the maximum offset.
        """
        next_offset = (F.max("record_offset") + 1).alias("next_offset")
        observation = Observation()
        if self._next_offset is None:
            self._next_offset = self.read().agg(next_offset).first()[0] or 0
        output_df = records_df.select(
            "partition_no",
            (F.monotonically_increasing_id() + self._next_offset).alias(
                "record_offset"
            ),
            F.current_timestamp().alias("arrived_at"),
            "record_key",
            "payload",
        )
        output_df.observe(observation, next_offset).write.mode("append").parquet(
            self.folder.path
        )
        self._next_offset = observation.get["next_offset"] or self._next_offset


def open_topic(spark: SparkSession, address: str) -> KafkaTopic | FolderTopic:
    """Open a topic from a ``kafka://host:port[,host:port][/name][?option=value&...]`` URI or a folder path.

    Query options are passed to Spark's Kafka connector.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address)
    location, _, query_string = address.removeprefix(_KAFKA_SCHEME).partition("?")
    bootstrap_servers, _, name = location.partition("/")
    return KafkaTopic(
        spark, bootstrap_servers, name or DEFAULT_TOPIC, dict(parse_qsl(query_string))
    )
