"""Built-in whole-window functions; see `rollups.WindowFunction`."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamgauge.functions.values import let, lower_median
from streamgauge.operators.rollups import WindowFunction
from streamgauge.operators.table_functions import WindowBounds, TableFunction

# Number of output rows that a chunked function buffers before flushing.
_MAX_BUFFERED_ROWS = 1000


def temperature_summary(device: Column, window: Column, readings: Column) -> Column:
    """Return one row with the first, last and median temperature and the largest change between consecutive readings."""
    temperatures = readings["temperature"]
    count = F.size(readings)
    deltas = F.zip_with(
        F.slice(temperatures, 1, count - 1),
        F.slice(temperatures, 2, count),
        lambda a, b: F.abs(b - a),
    )
    summary = F.struct(
        count.cast("bigint").alias("reading_count"),
        F.element_at(temperatures, 1).alias("first_temperature"),
        F.element_at(temperatures, -1).alias("last_temperature"),
        lower_median(temperatures).alias("median_temperature"),
        F.array_max(deltas).alias("max_step"),
    )
    return F.array(summary)


def temperature_spikes(tolerance: float = 5.0, min_readings: int = 3) -> WindowFunction:
    """Build a function that emits readings more than `tolerance` from the window's median temperature.

    Windows with fewer than `min_readings` readings are too small for outlier detection and are skipped.
    """

    def find_spikes(device: Column, window: Column, readings: Column) -> Column:
        count = F.size(readings).cast("bigint")

        def select_outliers(median: Column) -> Column:
            outliers = F.filter(
                readings,
                lambda reading: F.abs(reading["temperature"] - median) > tolerance,
            )
            return F.transform(
                outliers,
                lambda reading: reading.withField(
                    "median_temperature", median
                ).withField("reading_count", count),
            )

        return F.when(
            count >= min_readings,
            let(lower_median(readings["temperature"]), select_outliers),
        )

    return find_spikes


def deadband_filter(
    temperature_threshold: float = 0.5, humidity_threshold: float = 2.0
) -> TableFunction:
    """Build a filter that keeps a window's first reading and any later reading outside the deadband.

    A reading is kept if either measure differs from the last retained reading by more than its threshold.
    `covered_count` counts the retained reading plus those dropped after it. Readings with a NaN or infinite
    measure are ignored. A loop is needed because each decision depends on the previous one; only the last
    retained reading is needed as state.
    """

    def apply_deadband(
        device: int, window: WindowBounds, chunks: Iterator[pa.Table]
    ) -> Iterator[list[dict]]:
        buffer: list[dict] = []
        for chunk in chunks:
            columns = (
                chunk[name].to_numpy().tolist()
                for name in ("reading_id", "temperature", "humidity")
            )
            for reading_id, temperature, humidity in zip(*columns):
                if not (math.isfinite(temperature) and math.isfinite(humidity)):
                    continue
                if (
                    not buffer
                    or abs(temperature - buffer[-1]["temperature"])
                    > temperature_threshold
                    or abs(humidity - buffer[-1]["humidity"]) > humidity_threshold
                ):
                    reading = {
                        "reading_id": reading_id,
                        "temperature": temperature,
                        "humidity": humidity,
                    }
                    buffer.append(reading | {"covered_count": 0})
                buffer[-1]["covered_count"] += 1
            if len(buffer) > _MAX_BUFFERED_ROWS:
                yield buffer[:-1]
                buffer = buffer[-1:]
        yield buffer

    schema = (
        "reading_id BIGINT, temperature DOUBLE, humidity DOUBLE, covered_count BIGINT"
    )
    return TableFunction(apply_deadband, schema, in_pieces=True)
