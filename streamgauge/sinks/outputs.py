"""Text sinks.

An output is a callable that takes a micro-batch, with its text in the `value` column, and the batch ID.
`AppendTable.append` is also an output: it preserves all columns, so it can replace a topic or the
console when these are unavailable.
"""

import itertools
import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamgauge.session import get_current_stream_id, is_local_mode
from streamgauge.sources.topics import KAFKA_FORMAT
from streamgauge.storage.folders import Folder

Output = Callable[[DataFrame, int], None]

# Hourly directory name format: yyyy-MM-dd--HH.
HOUR_FOLDER_FORMAT = "%Y-%m-%d--%H"

_LINES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class KafkaOutput:
    """At-least-once sink that writes one unkeyed message per row. Requires the `spark-sql-kafka-0-10` package."""

    brokers: str
    topic: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        producer_options = {
            f"kafka.{name}": value for name, value in self.properties.items()
        }
        return producer_options | {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
        }

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.select("value").write.format(KAFKA_FORMAT).options(
            **self.options()
        ).mode("append").save()


@dataclass(frozen=True)
class ConsoleOutput:
    """At-least-once sink that prints one line per row, sorted by the `order` columns.

    On a cluster, each task prints its partition of the sorted lines to the executor log. In local
    mode, partitions are printed sequentially to the driver's stdout. If `write` is provided, it
    receives the text instead.
    """

    order: Sequence[str] = ()
    write: Callable[[str], object] | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        write = self.write or (
            lambda text: print(text, end="", file=sys.stdout, flush=True)
        )

        def print_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                write("".join(f"{line}\n" for line in batch["value"].to_pylist()))
            yield from ()

        lines = (batch_df.orderBy(*self.order) if self.order else batch_df).select(
            "value"
        )
        if is_local_mode(batch_df.sparkSession):
            for chunk in _iter_chunks(lines.toLocalIterator()):
                write("".join(f"{line.value}\n" for line in chunk))
        else:
            lines.mapInArrow(print_batches, lines.schema).write.format("noop").mode(
                "append"
            ).save()


def _iter_chunks(rows: Iterator[Row]) -> Iterator[list[Row]]:
    return iter(lambda: list(itertools.islice(rows, _LINES_PER_CHUNK)), [])


class HourlyTextFiles:
    """Exactly-once sink that writes one line per row to text files under `<path>/<UTC hour of writing>/`.

    Each batch is fully written to the hidden `_staged` directory, in files of about `file_bytes`, which
    `movers` threads then move into place. Both Spark and external readers see only complete files, and a
    retried batch moves only the remaining ones. Multiple streams may write to the same path.
    """

    def __init__(self, path: str, file_bytes: int = 128 << 20, max_workers: int = 32):
        self.path = path
        self.file_bytes = file_bytes
        self.movers = max_workers
        self._clear_previous: Callable[[], object] = lambda: None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        root = Folder(batch_df.sparkSession, self.path)
        staging_dir = (
            root / "_staged" / (get_current_stream_id(batch_df.sparkSession) or "batch")
        )
        batch_dir = staging_dir / str(batch_id)
        if not batch_dir.exists():
            # Spark retries only the latest batch, so the previous batch's empty directory is safe to delete.
            self._clear_previous()
            total_bytes = (
                batch_df.agg(F.sum(F.octet_length("value") + 1)).first()[0] or 1
            )
            lines = batch_df.select("value").coalesce(
                math.ceil(total_bytes / self.file_bytes)
            )
            self._clear_previous = staging_dir.publish(
                str(batch_id), lines.write.text
            ).remove
        hour_dir = (root / datetime.now(UTC).strftime(HOUR_FOLDER_FORMAT)).create()
        with ThreadPoolExecutor(self.movers) as pool:
            list(
                pool.map(
                    lambda name: (batch_dir / name).move_to(hour_dir / name),
                    batch_dir.names(),
                )
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines of all committed files into the `value` column."""
        root = Folder(spark, self.path)
        return spark.read.text([f"{root.path}/{hour}" for hour in root.names()])
