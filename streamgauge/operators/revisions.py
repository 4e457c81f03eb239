"""A device rollup table that supports upserting arbitrarily late readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.functions.times import HOUR_MS, window_start
from streamgauge.operators import rollups
from streamgauge.operators.rollups import DEVICE_KEY, MEASURES, WINDOW_KEY
from streamgauge.sources.topics import ARRIVAL_ORDER
from streamgauge.storage.tables import PartitionedKeyedTable

# A batch that touches more hourly partitions than this skips partition pruning and scans the whole table.
MAX_PRUNING_HOURS = 200

_SCHEMA = (
    "device_id BIGINT, window_start_ms BIGINT, readings ARRAY<STRUCT<msg_offset: BIGINT, "
    "msg_partition: BIGINT, delivery: BIGINT, temperature: DOUBLE, humidity: DOUBLE>>, hour_ms BIGINT"
)


def _hour_column() -> Column:
    return window_start("window_start_ms", HOUR_MS).alias("hour_ms")


def _collect_distinct_hours(windows_df: DataFrame) -> list[int] | None:
    """Return the distinct hours in `windows_df`, or None if there are too many for pruning to be worthwhile."""
    hours = (
        windows_df.select(_hour_column())
        .distinct()
        .limit(MAX_PRUNING_HOURS + 1)
        .collect()
    )
    return [hour for (hour,) in hours] if len(hours) <= MAX_PRUNING_HOURS else None


def _deduplicate_readings(readings_column: str) -> Column:
    """Deduplicate a readings array by offset and partition, keeping the earliest delivery.

    The array must be sorted so that duplicates are adjacent, with the earliest delivery last.
    """

    def is_last_occurrence(reading: Column, index: Column) -> Column:
        next_reading = F.get(readings_column, index + 1)
        same_offset, same_partition = (
            reading[column].eqNullSafe(next_reading[column]) for column in ARRIVAL_ORDER
        )
        return ~(same_offset & same_partition)

    return F.filter(readings_column, is_last_occurrence)


class UpsertableRollups:
    """A rollup table that stores each window's readings with their topic offset and partition.

    This lets redelivered messages be deduplicated, even across batches. A merge reads only the
    hourly partitions that its batch touches, and compaction rewrites only those.
    """

    def __init__(
        self, spark: SparkSession, path: str, size_ms: int, compact_every: int = 50
    ):
        key_columns = ["window_start_ms", "device_id"]
        self.table = PartitionedKeyedTable(
            spark, path, key_columns, _SCHEMA, "hour_ms", compact_every
        )
        self.size_ms = size_ms

    def merge(self, readings_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of readings, inserting new windows and updating existing ones."""
        batch_df = readings_df.withColumn("delivery", F.lit(batch_id).cast("bigint"))
        incoming_df = rollups.collect_by_window(
            batch_df,
            self.size_ms,
            DEVICE_KEY,
            rollups.collect_sorted_readings([*ARRIVAL_ORDER, "delivery"], MEASURES),
        )
        if not self.table.batches(before=batch_id):
            self._store(incoming_df, batch_id)
            return
        incoming_df.persist()
        try:
            existing_df = self.table.read(
                keys=incoming_df, partitions=_collect_distinct_hours(incoming_df)
            ).drop("hour_ms")
            combined_readings = F.sort_array(
                F.concat("readings", F.coalesce("stored", F.array())), asc=False
            )
            joined_df = incoming_df.join(
                existing_df.withColumnRenamed("readings", "stored"),
                list(WINDOW_KEY),
                "left",
            )
            self._store(joined_df.withColumn("readings", combined_readings), batch_id)
        finally:
            incoming_df.unpersist()

    def _store(self, windows_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = windows_df.select(
            *WINDOW_KEY,
            _deduplicate_readings("readings").alias("readings"),
            _hour_column()
        )
        self.table.upsert(
            deduplicated_df.sortWithinPartitions("window_start_ms"), batch_id
        )

    def read(self) -> DataFrame:
        """Return the rollups, with `was_revised` flagging those that have readings from multiple batches."""
        was_revised = F.array_min("readings.delivery") < F.array_max(
            "readings.delivery"
        )
        return rollups.with_measure_lists(
            self.table.read().drop("hour_ms").withColumn("was_revised", was_revised)
        )
