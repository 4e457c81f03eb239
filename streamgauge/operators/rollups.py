"""Batch rollups per key and tumbling window. The streaming jobs reuse the aggregate expressions.

A rollup with value lists grows with the number of rows in its window. When the lists aren't
needed, use `mean_rollup`, which keeps three numbers per window even for hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.functions.times import to_epoch_millis, window_start
from streamgauge.functions.values import with_pushdown_barrier, list_sum
from streamgauge.operators.table_functions import TableFunction
from streamgauge.sources.topics import ARRIVAL_ORDER

DEVICE_KEY = ("device_id",)
MEASURES = ("temperature", "humidity")

WINDOW_KEY = ("device_id", "window_start_ms")
LIST_COLUMNS = ("reading_count", "temperature_list", "humidity_list")
AVERAGE_COLUMNS = ("avg_temperature", "avg_humidity")

WindowFunction = Callable[[Column, Column, Column], Column] | TableFunction
"""Takes the key, the window (`start_ms`, `end_ms`) and the array of its readings in arrival order.
Returns an array of structs, one per output row. Use a `TableFunction` when column expressions aren't enough."""


def collect_sorted_readings(
    order: Sequence[str],
    values: Sequence[str],
    latest_first: bool = True,
    distinct: bool = False,
) -> Column:
    """Collect a group's rows into a sorted `readings` array, deduplicated if `distinct`. Structs keep values aligned."""
    collect = F.collect_set if distinct else F.collect_list
    return F.sort_array(collect(F.struct(*order, *values)), asc=not latest_first).alias(
        "readings"
    )


def mean_aggregates(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return aggregate expressions for `reading_count` and the mean of each measure."""
    return [
        F.count("*").alias("reading_count"),
        *(F.avg(measure).alias(f"avg_{measure}") for measure in measures),
    ]


def with_measure_lists(
    windows: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Replace `readings` with `reading_count` and a value list and average for each measure."""
    lists = {f"{measure}_list": F.col(f"readings.{measure}") for measure in measures}
    averages = {
        f"avg_{measure}": list_sum(f"{measure}_list") / F.col("reading_count")
        for measure in measures
    }
    with_lists = windows.withColumns(
        {"reading_count": F.size("readings").cast("bigint"), **lists}
    )
    return with_lists.withColumns(averages).drop("readings")


def collect_by_window(
    df: DataFrame, size_ms: int, keys: Sequence[str], readings_agg: Column
) -> DataFrame:
    """Group by key and `event_ms` window, and aggregate with `readings_agg` (see `collect_sorted_readings`)."""
    # Collecting doesn't shrink the data, so repartition first to avoid sorting on both sides of the shuffle.
    group_cols = [*keys, "window_start_ms"]
    return (
        df.withColumn("window_start_ms", window_start("event_ms", size_ms))
        .repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(readings_agg)
        .withColumn("window_end_ms", F.expr(f"window_start_ms + {size_ms}"))
    )


def list_rollup(
    df: DataFrame,
    size_ms: int,
    keys: Sequence[str] = DEVICE_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute the count, value lists (descending by `order`) and averages per key and `event_ms` window."""
    return with_measure_lists(
        collect_by_window(df, size_ms, keys, collect_sorted_readings(order, measures)),
        measures,
    )


def mean_rollup(
    df: DataFrame,
    size_ms: int,
    *extra_aggs: Column,
    keys: Sequence[str] = DEVICE_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute the count, averages and `extra_aggs` per key and `event_ms` window."""
    return df.groupBy(
        *keys, window_start("event_ms", size_ms).alias("window_start_ms")
    ).agg(*mean_aggregates(measures), *extra_aggs)


def rollup_events(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    measures: Sequence[str],
    size_ms: int,
) -> DataFrame:
    """Apply `list_rollup` to any event table. Rows with a null time are dropped and null measures count as 0."""
    numeric_measures = {
        measure: F.coalesce(F.col(measure).cast("double"), F.lit(0.0))
        for measure in measures
    }
    normalized_events = events.filter(F.col(time).isNotNull()).withColumns(
        {
            "event_ms": to_epoch_millis(F.col(time), events.schema[time].dataType),
            **numeric_measures,
        }
    )
    return list_rollup(normalized_events, size_ms, keys, order, measures)


def call_window_function(
    windows: DataFrame, function: WindowFunction, key: str = "device_id"
) -> DataFrame:
    """Apply `function` to each window's `readings` and return its output rows with the key and window start."""
    if isinstance(function, TableFunction):
        return function.over_arrays(windows, key)
    window = F.expr(
        "named_struct('start_ms', window_start_ms, 'end_ms', window_end_ms)"
    )
    return windows.select(
        key,
        "window_start_ms",
        F.inline(function(F.col(key), window, F.col("readings"))),
    )


def apply_window_function(
    df: DataFrame,
    size_ms: int,
    function: WindowFunction,
    key: str = "device_id",
    order: Sequence[str] = ARRIVAL_ORDER,
    values: Sequence[str] = MEASURES,
    distinct: bool = False,
) -> DataFrame:
    """Call `function` once per key and `event_ms` window, passing the `order` and `values` columns.

    With `distinct`, rows are first deduplicated on those columns. For a `TableFunction`, Spark sorts
    the rows, spilling to disk if needed, and never collects them into an array.
    """
    if isinstance(function, TableFunction):
        group_cols = [key, "window_start_ms"]
        input_cols = [*order, *values]
        windowed = df.withColumn("window_start_ms", window_start("event_ms", size_ms))
        # Prevent constant folding of the key, which would make Spark add a second sort on the grouping key alone.
        partitioned = windowed.select(
            with_pushdown_barrier(
                **{name: F.col(name) for name in group_cols + input_cols}
            )
        ).repartition(*group_cols)
        sorted_rows = (
            partitioned.distinct() if distinct else partitioned
        ).sortWithinPartitions(*group_cols, *input_cols)
        return function.over_groups(sorted_rows, key, input_cols, size_ms)
    windows = collect_by_window(
        df,
        size_ms,
        [key],
        collect_sorted_readings(order, values, latest_first=False, distinct=distinct),
    )
    return call_window_function(windows, function, key)
