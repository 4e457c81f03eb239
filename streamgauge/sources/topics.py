"""Kafka-backed and Parquet-backed message topics with a common schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.sources.parallelism import repartition_if_small
from streamgauge.storage.folders import Folder

MESSAGE_SCHEMA = (
    "msg_offset BIGINT, msg_partition BIGINT, topic STRING, record_time TIMESTAMP, "
    "timestamp_type INT, msg_key BINARY, msg_value BINARY"
)

KAFKA_FORMAT = "kafka"

# These columns uniquely identify a message; sorting by them in ascending order gives the arrival order.
ARRIVAL_ORDER = ("msg_offset", "msg_partition")

# Messages with nearby offsets share windows, so co-locating them makes partial aggregation effective.
_OFFSET_BUCKET_EXPR = "msg_offset >> 7"

# Spark manages starting offsets itself, so this consumer property must be translated to a source option.
_OFFSET_RESET_KEY = "auto.offset.reset"


class Topic(Protocol):
    """A source of messages in `MESSAGE_SCHEMA`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's `spark-sql-kafka-0-10` package.

    A job resumes from its checkpoint, not from its consumer group's offsets; `starting_offsets`
    applies to the first run only. `properties` are passed through to the consumer.

    Partitions are split by size into at least `min_tasks` tasks (default: one per core), so that
    a partition skewed by a high-volume device isn't decoded by a single task.
    """

    brokers: str
    name: str
    group: str | None = None
    starting_offsets: str | None = None
    max_messages_per_batch: int | None = None
    min_tasks: int | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            f"kafka.{name}": value
            for name, value in self.properties.items()
            if name != _OFFSET_RESET_KEY
        }
        options |= {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets
            or self.properties.get(_OFFSET_RESET_KEY, "latest"),
            "groupIdPrefix": self.group,
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            "minPartitions": self.min_tasks,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options_for(spark) | {
            "startingOffsets": self.starting_offsets or "earliest"
        }
        return from_kafka_records(
            spark.read.format(KAFKA_FORMAT).options(**options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format(KAFKA_FORMAT)
            .options(**self._options_for(spark))
            .load()
        )

    def _options_for(self, spark: SparkSession) -> dict[str, str]:
        return {
            "minPartitions": str(spark.sparkContext.defaultParallelism)
        } | self.options()


@dataclass(frozen=True)
class StoredTopic:
    """A topic stored as a Parquet file, or as a directory to which files and subdirectories may be added.

    A stream reads all available files in one micro-batch unless a file or byte limit is set. With a limit,
    files are processed in modification time order; use a `TopicRelay` when offset order matters.
    """

    path: str
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the messages without repartitioning, for workloads that don't parse them."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return repartition_if_small(self.scan(spark), self.path, _OFFSET_BUCKET_EXPR)

    def stream(self, spark: SparkSession) -> DataFrame:
        # By default Spark skips files that are a week older than the newest one.
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        if not Folder(spark, self.path).is_file():
            return reader.parquet(self.path, recursiveFileLookup=True)
        # The file source needs a directory or a glob. Unlike a directory, a file won't grow, so one size check is enough.
        parent, separator, name = self.path.rpartition("/")
        return repartition_if_small(
            reader.parquet(f"{parent}{separator}{{{name}}}"),
            self.path,
            _OFFSET_BUCKET_EXPR,
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        F.col("timestamp").alias("record_time"),
        F.col("timestampType").alias("timestamp_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
