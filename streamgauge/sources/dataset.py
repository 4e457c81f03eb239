"""Readers for a directory of stored topics and tables, each named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.sources.parallelism import repartition_if_small
from streamgauge.sources.topics import StoredTopic

READINGS_SCHEMA = (
    "reading_id BIGINT, device_id BIGINT, temperature DOUBLE, humidity DOUBLE, "
    "reading_time TIMESTAMP, record_time TIMESTAMP"
)
FILE_LINES_SCHEMA = "file_path STRING, line_no BIGINT, line_text STRING"
DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

_BATCH_BYTES_PER_CORE = 128 << 20
_BATCH_MESSAGES_PER_CORE = 250_000


def read_archived_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive of decoded readings, adding `record_ms` and `event_ms` (device time, null if not sent)."""
    archive = spark.read.schema(READINGS_SCHEMA).parquet(path)
    return archive.withColumns(
        {
            "event_ms": F.unix_millis("reading_time"),
            "record_ms": F.unix_millis("record_time"),
        }
    )


@dataclass(frozen=True)
class Dataset:
    """Input data for the built-in plans, read with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def topic(self, table: str) -> StoredTopic:
        return StoredTopic(self.path(table))

    def messages(self, table: str) -> DataFrame:
        return self.topic(table).read(self.spark)

    def backlog(self, table: str) -> DataFrame:
        """Stream a topic as a single micro-batch. The watermark advances only afterwards, so no data is late."""
        return self.topic(table).stream(self.spark)

    def batches(self, table: str) -> DataFrame:
        """Stream a topic in micro-batches sized to the cluster, for jobs that are insensitive to batch boundaries."""
        max_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return StoredTopic(self.path(table), max_bytes_per_batch=max_bytes).stream(
            self.spark
        )

    def messages_per_batch(self) -> int:
        """Return the maximum message count for a batch to fit in the cluster's cache."""
        return _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def readings(self) -> DataFrame:
        return read_archived_readings(self.spark, self.path("sensor_readings"))

    def file_lines(self) -> DataFrame:
        return self._spread(
            "legacy_file_lines", FILE_LINES_SCHEMA, "hash(file_path, line_no)"
        )

    def documents(self) -> DataFrame:
        return self._spread("documents", DOCUMENTS_SCHEMA, "doc_id")

    def events(self) -> DataFrame:
        return self.spark.read.parquet(self.path("events"))

    def _spread(self, table: str, schema: str, partition_expr: str) -> DataFrame:
        return repartition_if_small(
            self.spark.read.schema(schema).parquet(self.path(table)),
            self.path(table),
            partition_expr,
        )
