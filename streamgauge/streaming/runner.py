"""Start streaming queries and manage their lifecycle."""

import math
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamgauge.session import (
    default_settings,
    forced_settings,
    get_shuffle_partitions,
)
from streamgauge.sinks.outputs import Output
from streamgauge.storage.folders import Folder
from streamgauge.streaming.counts import MessageCountListener

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_SETTINGS = {
    # Keep state on executor disks rather than on the heap, and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle, so a high-volume device doesn't send every reading to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Hadoop's local file system already provides atomic renames and checksums. Spark's defaults
# would spawn several subprocesses for every local checkpoint file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_POLL_INTERVAL_SECONDS = 5
# Small batches are coalesced to avoid writing a tiny file for every state partition.
_MIN_ROWS_PER_TASK = 1000

_start_lock = threading.Lock()
_counts: WeakKeyDictionary[StreamingQuery, MessageCountListener] = WeakKeyDictionary()


class Job:
    """A handle to a job's streaming queries and its output table."""

    def __init__(
        self, *queries: StreamingQuery, read: Callable[[], DataFrame] | None = None
    ):
        self.queries = list(queries)
        self._read = read
        self.cached: list[DataFrame] = []
        """Cached DataFrames to unpersist when the job is stopped."""

    @property
    def counts(self) -> Counter[str]:
        """Counts of messages decoded so far in this run, and of rejected messages by reason."""
        total: Counter[str] = Counter()
        for query in self.queries:
            total.update(_counts[query].so_far(query))
        return total

    def wait(self) -> "Job":
        """Block until the job terminates; see `wait_for_all`."""
        wait_for_all([self])
        return self

    def catch_up(self) -> "Job":
        """Block until all available input is processed; the job keeps running."""
        for query in self.queries:
            query.processAllAvailable()
        return self

    def stop(self) -> None:
        """Stop the queries and wait until the rejections from their last batches are logged."""
        for query in self.queries:
            query.stop()
            _counts[query].so_far(query)
        for cached_df in self.cached:
            cached_df.unpersist()

    def result(self) -> DataFrame:
        """Wait for the job to terminate and read its output table."""
        self.wait()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current contents of the job's output table."""
        if self._read is None:
            raise ValueError(
                "this job delivers to outputs and keeps no table of its own"
            )
        return self._read()

    def rejected(self) -> int:
        """Return the number of messages rejected so far in this run."""
        counts = self.counts
        return counts.total() - counts["messages"]


def wait_for_all(jobs: Sequence[Job]) -> None:
    """Block until all jobs terminate. If any query fails, all are stopped."""
    queries = [query for job in jobs for query in job.queries]
    try:
        while True:
            active = [query for query in queries if query.isActive]
            for query in queries:
                if error := query.exception():
                    raise error
            if not active:
                return
            active[0].awaitTermination(_POLL_INTERVAL_SECONDS)
    finally:
        for job in jobs:
            job.stop()


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint, trigger and state partitioning settings for a job.

    With an `interval` such as "1 second", the job runs until it is stopped, and the watermark advances
    with every batch. Without one, it processes the available messages and terminates. Either way, a
    later run on the same `checkpoint` resumes from the saved offsets, watermark and state.

    `partitions` sets the state partition count of a new checkpoint and defaults to the session's shuffle
    partitions. Every batch runs tasks for all of them, so keep it low for jobs with many small batches.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Output, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each batch of `df`. Every action recomputes the batch."""
        return self._start(
            name,
            df.sparkSession,
            df.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def deliver(
        self, name: str, df: DataFrame, *outputs: Output, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that computes each batch of `df` once and writes it to every output in order."""
        return self.deliver_together(name, [(df, outputs)], mode)

    def deliver_together(
        self,
        name: str,
        streams: Sequence[tuple[DataFrame, Sequence[Output]]],
        mode: str = "append",
    ) -> StreamingQuery:
        """Like `deliver`, but for multiple streams, each with its own outputs and schema.

        The streams run as one query, so those from the same source share its offsets, and a batch is
        committed only once all outputs have received it. An output is skipped if a batch has no rows for it.
        """
        tagged_dfs = (
            df.withColumn("_stream", F.lit(stream_id))
            for stream_id, (df, _) in enumerate(streams)
        )
        stream_filters = [
            F.col("_stream") == stream_id for stream_id in range(len(streams))
        ]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # Counting also advances the query's state when an output skips an already written batch.
                (row_counts,) = batch_df.agg(*map(F.count_if, stream_filters)).collect()
                for (df, outputs), stream_filter, row_count in zip(
                    streams, stream_filters, row_counts
                ):
                    for output in outputs if row_count else ():
                        output_df = batch_df.filter(stream_filter).select(*df.columns)
                        output(
                            output_df.coalesce(
                                math.ceil(row_count / _MIN_ROWS_PER_TASK)
                            ),
                            batch_id,
                        )
            finally:
                batch_df.unpersist()

        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        return self.for_each_batch(name, union_df, write_batch, mode)

    def append(self, name: str, df: DataFrame, path: str) -> Job:
        """Start a job that appends `df` to a Parquet table with exactly-once semantics."""
        spark, schema = df.sparkSession, df.schema
        query = self._start(
            name, spark, df.writeStream.format("parquet").option("path", path)
        )
        return Job(query, read=lambda: spark.read.schema(schema).parquet(path))

    def saved_state(
        self, spark: SparkSession, name: str, operator_id: int = 0
    ) -> DataFrame:
        """Read a stateful operator's `key` and `value` rows from the named query's checkpoint."""
        reader = spark.read.format("statestore").option("operatorId", operator_id)
        return reader.load((Folder(spark, self.checkpoint) / name).path)

    def _start(
        self, name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        checkpoint = Folder(spark, self.checkpoint) / name
        settings = _STATE_SETTINGS | (
            _LOCAL_CHECKPOINT_SETTINGS if checkpoint.is_local() else {}
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        unique_name = f"{name}-{uuid.uuid4().hex[:8]}"
        writer = writer.queryName(unique_name).option(
            "checkpointLocation", checkpoint.path
        )
        listener = MessageCountListener(spark, unique_name)
        spark.streams.addListener(listener)
        try:
            # A query copies the session's settings on start, so the caller's settings can be restored afterwards.
            with _start_lock, default_settings(spark, settings):
                num_partitions = self.partitions or get_shuffle_partitions(spark)
                with forced_settings(
                    spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
                ):
                    query = writer.start()
        except BaseException:
            spark.streams.removeListener(listener)
            raise
        _counts[query] = listener
        return query
