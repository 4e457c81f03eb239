"""Per-device time series operators for readings with `device_id`, `event_ms` and finite measures."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, window_start
from streamgauge.functions.values import is_finite
from streamgauge.operators.ordered import RangeSlices
from streamgauge.operators.rollups import AVERAGE_COLUMNS, MEASURES, mean_rollup

RESOLUTIONS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

# In orders of magnitude: the maximum weight decay within one span, and where a double underflows to zero.
_WEIGHT_EXPONENT_RANGE = 150
_UNDERFLOW_EXPONENT = 325


def filter_valid_readings(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Keep readings with a non-null `reading_time` and finite `measures`."""
    return readings.filter(F.col("reading_time").isNotNull() & is_finite(*measures))


def rollup_at_resolutions(
    readings: DataFrame, resolutions: Mapping[str, int] = RESOLUTIONS
) -> DataFrame:
    """Compute per-device rollups at each named resolution. Raw readings are shuffled once, for the finest one."""
    finest_ms = min(resolutions.values())
    if any(size % finest_ms for size in resolutions.values()):
        raise ValueError("every resolution must be a multiple of the finest")
    agg_functions = {
        "reading_count": F.sum,
        "temperature_sum": F.sum,
        "humidity_sum": F.sum,
        "min_temperature": F.min,
        "max_temperature": F.max,
    }

    def merge_partials(partials: DataFrame, size: int) -> DataFrame:
        period = window_start("period_start_ms", size).alias("period_start_ms")
        return partials.groupBy("device_id", period).agg(
            *(agg(name).alias(name) for name, agg in agg_functions.items())
        )

    initial_partials = readings.selectExpr(
        "device_id",
        "event_ms AS period_start_ms",
        "1L AS reading_count",
        "temperature AS temperature_sum",
        "humidity AS humidity_sum",
        "temperature AS min_temperature",
        "temperature AS max_temperature",
    )
    base_rollup = merge_partials(initial_partials, finest_ms)
    levels = (
        (
            base_rollup if size == finest_ms else merge_partials(base_rollup, size)
        ).withColumn("resolution", F.lit(name))
        for name, size in resolutions.items()
    )
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "resolution",
        "device_id",
        "period_start_ms",
        "reading_count",
        *(f"{measure}_sum / reading_count AS avg_{measure}" for measure in MEASURES),
        "min_temperature",
        "max_temperature",
    )


def summarize_fleet(readings: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Return fleet averages and the hottest device per window, weighting devices equally regardless of reading count."""
    aggregates = [
        "count(*) AS device_count",
        "sum(reading_count) AS reading_count",
        *(f"avg({average}) AS {average}" for average in AVERAGE_COLUMNS),
        "max(peak) AS max_temperature",
        "min(struct(-peak, device_id)).device_id AS hottest_device_id",
    ]
    per_device = mean_rollup(readings, size_ms, F.max("temperature").alias("peak"))
    return per_device.groupBy("window_start_ms").agg(*map(F.expr, aggregates))


def fill_gaps(windows: DataFrame, size_ms: int, max_gap_ms: int) -> DataFrame:
    """Fill in the missing windows between a device's consecutive windows that start at most `max_gap_ms` apart.

    Added windows have linearly interpolated averages and a `reading_count` of 0. Rows are partitioned
    by device and day; windows near the start of a day are also copied to the previous day's partition.
    """
    span_ms = max(DAY_MS, max_gap_ms)
    spans_expr = f"if(window_start_ms - own_span < {max_gap_ms}, array(own_span, own_span - {span_ms}), array(own_span))"
    over_span = "OVER (PARTITION BY device_id, span ORDER BY window_start_ms)"
    return (
        windows.withColumn("own_span", window_start("window_start_ms", span_ms))
        .selectExpr("*", f"explode({spans_expr}) AS span")
        .selectExpr(
            "*",
            f"lead(window_start_ms) {over_span} - window_start_ms AS gap",
            *(
                f"lead({average}) {over_span} - {average} AS {average}_change"
                for average in AVERAGE_COLUMNS
            ),
        )
        .filter("span = own_span")
        .selectExpr(
            "*",
            f"explode(sequence(0L, if(gap <= {max_gap_ms}, gap - {size_ms}, 0L), {size_ms}L)) AS shift",
        )
        .selectExpr(
            "device_id",
            "window_start_ms + shift AS window_start_ms",
            "if(shift = 0, reading_count, 0) AS reading_count",
            *(
                f"if(shift = 0, {name}, {name} + {name}_change * shift / gap) AS {name}"
                for name in AVERAGE_COLUMNS
            ),
        )
    )


def smooth_exponentially(
    windows: DataFrame, value: str, weight: float, size_ms: int
) -> DataFrame:
    """Add `smoothed`, computed as `weight * value + (1 - weight) * previous` and seeded with each device's first `value`.

    The recurrence is linear, so each span of windows is summed independently from zero and the carry-over
    from earlier spans is added afterwards. The per-device pass only processes one row per span.
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie between 0 and 1")
    decay = f"{1 - weight!r}D"
    decay_exponent = -math.log10(1 - weight)
    span_steps = max(
        1, min(DAY_MS // size_ms, int(_WEIGHT_EXPONENT_RANGE / decay_exponent))
    )
    lookback_steps = math.ceil(_UNDERFLOW_EXPONENT / decay_exponent)

    over_span = "OVER (PARTITION BY device_id, span ORDER BY window_start_ms ROWS UNBOUNDED PRECEDING)"
    partial_sums = (
        windows.withColumn(
            "span", window_start("window_start_ms", span_steps * size_ms)
        )
        .selectExpr("*", f"count(*) {over_span} AS step")
        .selectExpr("*", f"pow({decay}, {span_steps} - step) AS scale")
        .selectExpr(
            "*", f"sum({weight!r}D * {value} * scale) {over_span} / scale AS from_span"
        )
    )
    device_window_spec = "PARTITION BY device_id ORDER BY steps_so_far"
    carry_over = (
        partial_sums.groupBy("device_id", "span")
        .agg(
            F.max("step").alias("steps"),
            F.max_by("from_span", "step").alias("left_over"),
            F.min_by(value, "step").alias("first"),
        )
        .selectExpr(
            "*",
            "sum(steps) OVER (PARTITION BY device_id ORDER BY span) AS steps_so_far",
        )
        # Spans more than `lookback_steps` back can be skipped because their weight underflows to exactly zero.
        .selectExpr(
            "*",
            f"first_value(first) OVER ({device_window_spec}) AS initial",
            f"""collect_list(struct(steps_so_far, left_over))
                    OVER ({device_window_spec} RANGE BETWEEN {lookback_steps + span_steps} PRECEDING AND 1 PRECEDING) AS earlier""",
        )
        .withColumn("steps_before", F.expr("steps_so_far - steps"))
        .selectExpr(
            "device_id",
            "span",
            f"""aggregate(earlier, initial * pow({decay}, steps_before),
                          (total, past) -> total + past.left_over * pow({decay}, steps_before - past.steps_so_far)
                ) AS inherited""",
        )
    )
    return partial_sums.join(carry_over, ["device_id", "span"]).selectExpr(
        *windows.columns, f"from_span + inherited * pow({decay}, step) AS smoothed"
    )


def find_stuck_runs(readings: DataFrame, min_length: int) -> DataFrame:
    """Find runs of at least `min_length` consecutive readings in which a device reports identical measures."""
    order = ["first_ms", "first_reading_id"]
    rows = readings.selectExpr(
        "device_id", "event_ms AS first_ms", "reading_id AS first_reading_id", *MEASURES
    )
    return RangeSlices(rows, ["device_id"], order).runs(
        rows.distinct().selectExpr("*", "first_ms AS last_ms", "1L AS reading_count"),
        links={measure: measure for measure in MEASURES},
        totals={"last_ms": "max", "reading_count": "sum"},
        keep=f"reading_count >= {min_length}",
    )


def estimate_temperature_quantiles(
    readings: DataFrame,
    size_ms: int,
    quantiles: Mapping[str, float],
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate the named temperature quantiles per device and window using a bounded-size sketch."""
    estimates = F.percentile_approx(
        "temperature", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return mean_rollup(
        readings, size_ms, estimates.alias("estimates"), measures=[]
    ).selectExpr(
        "* EXCEPT (estimates)",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )
