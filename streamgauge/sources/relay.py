"""Incremental replay of a stored topic to a stream, in arrival order."""

import json
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.sources.topics import ARRIVAL_ORDER, StoredTopic
from streamgauge.storage.folders import Folder, OwnFolder

# Stored alongside each set of staged ranges: the last offset and cumulative message count per partition.
_OFFSETS_FILE = "_positions.json"
_MIN_MESSAGES_PER_FILE = 1000


class TopicRelay:
    """Replays `source` into the stored topic `topic`, one offset range at a time.

    A file stream can only be rate-limited by whole files, which it reads in modification time order.
    A job that catches up after each range instead gets bounded batches in ascending offset order, regardless
    of the source's file layout. A new relay on the same `path` resumes after the last delivered range.

    All ranges are staged in one pass over the messages, after at most two passes over their offsets.
    Delivering a range then only requires a directory rename.
    """

    def __init__(self, spark: SparkSession, source: StoredTopic, path: str):
        self._spark, self._source = spark, source
        self._cuts = Folder(spark, path) / "cuts"
        self._delivered = (Folder(spark, path) / "topic").create()
        # Spark tolerates a directory being deleted during listing only if it was matched by a glob.
        self.topic = StoredTopic(f"{self._delivered.path}/*")

    def deliveries(self, max_messages: int, min_ranges: int = 1) -> Iterator[None]:
        """Split new messages into at least `min_ranges` offset ranges and deliver one per iteration.

        Each range has up to about `max_messages` messages. Advancing the iterator marks the previous range
        as consumed and deletes its copy. Ranges left by an interrupted run come first and are not deleted.
        """
        staging_dirs = [
            self._cuts / name for name in sorted(self._cuts.names(), key=int)
        ]
        positions = (
            json.loads((staging_dirs[-1] / _OFFSETS_FILE).read_text())
            if staging_dirs
            else []
        )
        if staging_dir := self._cut(
            str(len(staging_dirs)), positions, max_messages, min_ranges
        ):
            staging_dirs.append(staging_dir)
        return self._deliver(staging_dirs)

    def _deliver(self, staging_dirs: list[Folder]) -> Iterator[None]:
        for staging_id, staging_dir in enumerate(staging_dirs):
            for range_id in sorted(
                int(name.partition("=")[2]) for name in staging_dir.names()
            ):
                delivered_dir = (staging_dir / f"range={range_id}").move_to(
                    self._delivered / f"{staging_id}-{range_id}"
                )
                yield
                if isinstance(delivered_dir, OwnFolder):
                    delivered_dir.remove()

    def _cut(
        self, name: str, positions: list[list[int]], max_messages: int, min_ranges: int
    ) -> OwnFolder | None:
        """Stage the messages after `positions` in one directory per offset range. Return None if there are none."""
        messages = self._source.scan(self._spark)
        is_new = _is_after_offsets(positions)
        aggregates = (
            F.max("msg_offset"),
            F.count("*").alias("held"),
            F.count_if(is_new).alias("new"),
        )
        partition_stats = messages.groupBy("msg_partition").agg(*aggregates).collect()
        staged_counts = {partition: count for partition, _, count in positions}
        if any(
            row.held - row.new > staged_counts.get(row.msg_partition, 0)
            for row in partition_stats
        ):
            raise ValueError(
                f"{self._source.path} has gained messages below the offsets already delivered"
            )
        if not (new_count := sum(row.new for row in partition_stats)):
            return None

        num_ranges = max(min_ranges, math.ceil(new_count / max_messages))
        files_per_range = min(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(new_count / num_ranges / _MIN_MESSAGES_PER_FILE),
        )
        file_id = F.col("range") * files_per_range + F.pmod(
            F.hash(*ARRIVAL_ORDER), F.lit(files_per_range)
        )
        max_offset = max(row[1] for row in partition_stats)
        partitioned_df = _with_offset_range(
            messages.filter(is_new), num_ranges, max_offset
        ).repartitionById(num_ranges * files_per_range, file_id)
        updated_positions = {
            row[0]: row[:3]
            for row in [*positions, *(row for row in partition_stats if row.new)]
        }

        def write_ranges(path: str) -> None:
            partitioned_df.write.partitionBy("range").parquet(path)
            (Folder(self._spark, path) / _OFFSETS_FILE).write_text(
                json.dumps(list(updated_positions.values()))
            )

        return self._cuts.publish(name, write_ranges)


def _is_after_offsets(positions: list[list[int]]) -> Column:
    """Return a predicate matching messages after the last staged offset of their partition."""
    offsets_json = json.dumps({partition: offset for partition, offset, _ in positions})
    last_offset = F.try_element_at(
        F.from_json(F.lit(offsets_json), "map<string,bigint>"),
        F.col("msg_partition").cast("string"),
    )
    return F.coalesce(F.col("msg_offset") > last_offset, F.lit(True))


def _with_offset_range(
    messages: DataFrame, num_ranges: int, max_offset: int
) -> DataFrame:
    """Add a `range` column that buckets messages into offset ranges with roughly equal message counts."""
    # Percentiles are computed as doubles, which lose precision on very large offsets, so use relative offsets.
    relative_offset = F.col("msg_offset") - max_offset
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    upper_bounds = (
        messages.agg(
            F.percentile_approx(relative_offset, quantiles, 100 * num_ranges)
        ).first()[0]
        if quantiles
        else []
    )
    bounds_array = F.from_json(F.lit(json.dumps(upper_bounds)), "array<bigint>")
    bucketed_df = messages.withColumn("range", F.lit(0))
    # Binary search for the number of upper bounds below each message's offset.
    for bit in reversed(range(len(upper_bounds).bit_length())):
        candidate_range = F.col("range") + (1 << bit)
        is_above_bound = F.get(bounds_array, candidate_range - 1) < relative_offset
        bucketed_df = bucketed_df.withColumn(
            "range", F.when(is_above_bound, candidate_range).otherwise(F.col("range"))
        )
    return bucketed_df
