"""Watermarks and windows on a stream's `event_ms` column.

Spark's watermark starts at the Unix epoch, so readings dated before 1970 would be dropped as late. The
`event_time` column is therefore shifted forward by exactly 2,000 years, and results are shifted back. In
Spark's progress reports, a watermark of 4025-03-10 means 2025-03-10.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.functions.times import DAY_MS, SECOND_MS
from streamgauge.functions.values import with_pushdown_barrier
from streamgauge.operators import decoding
from streamgauge.operators.rollups import MEASURES
from streamgauge.operators.windowing import Windowing
from streamgauge.sources.topics import ARRIVAL_ORDER
from streamgauge.streaming.counts import DECODING_METRICS

_DAYS_IN_400_YEARS = 146_097
_SHIFT_MS = 5 * _DAYS_IN_400_YEARS * DAY_MS


def with_watermark(df: DataFrame, delay_seconds: int) -> DataFrame:
    """Add an `event_time` column with a watermark that trails its maximum by `delay_seconds`."""
    event_time = F.expr(f"timestamp_millis(event_ms + {_SHIFT_MS})")
    return df.withColumn("event_time", event_time).withWatermark(
        "event_time", f"{delay_seconds} seconds"
    )


def decode_reading_stream(messages: DataFrame, windowing: Windowing) -> DataFrame:
    """Decode a message stream into valid, watermarked readings, counting rejected messages by reason.

    The filter must stay above the watermark in the plan, because with record time, rejected messages also
    advance the watermark. Spark doesn't push filters down through `observe`, which keeps it in place.
    """
    decoded = decoding.decode(messages, windowing.clock).drop(
        "topic", "timestamp_type", "msg_key", "msg_value"
    )
    observed = with_watermark(decoded, windowing.delay_seconds).observe(
        DECODING_METRICS, *decoding.reject_count_aggregates()
    )
    return decoding.select_valid_readings(observed)


def window(size_seconds: int, slide_seconds: int | None = None) -> Column:
    """Return the epoch-aligned `window` grouping column: tumbling, or sliding if `slide_seconds` is given."""
    slide_seconds = slide_seconds or size_seconds
    start_offset = _SHIFT_MS // SECOND_MS % slide_seconds
    return F.window(
        "event_time",
        *(
            f"{seconds} seconds"
            for seconds in (size_seconds, slide_seconds, start_offset)
        ),
    )


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Replace the `window` column with `window_start_ms` and `window_end_ms`."""
    bounds = (
        f"unix_millis(window.{bound}) - {_SHIFT_MS} AS window_{bound}_ms"
        for bound in ("start", "end")
    )
    return windows.selectExpr("* EXCEPT (window)", *bounds)


def aggregate_device_windows(
    readings: DataFrame,
    size_seconds: int,
    *aggregates: Column,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Aggregate per device and window. In append mode, each window is emitted once, when it closes."""
    return with_window_bounds(
        readings.groupBy("device_id", window(size_seconds, slide_seconds)).agg(
            *aggregates
        )
    )


def aggregate_windows_with_rejects(
    messages: DataFrame, windowing: Windowing, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `aggregate_device_windows` and `decoding.rejected` from a single read of the stream.

    Both share the shuffle that the stateful aggregation already requires, and Spark runs it once if a single
    query writes both. Each reject gets a synthetic device ID to avoid skew in the shuffle, then bypasses the
    state store: it is emitted with its micro-batch, regardless of the watermark.

    The windows must come first in that query. The second stream only reuses the first one's exchange, and
    Spark doesn't look for a watermark below a reused exchange.
    """
    is_reject = F.col("reason").isNotNull()
    # Rejects without a timestamp default to the initial watermark, so they don't advance it.
    decoded = decoding.decode(messages, windowing.clock).fillna(
        {"event_ms": -_SHIFT_MS}
    )
    observed = with_watermark(decoded, windowing.delay_seconds).observe(
        DECODING_METRICS, *decoding.reject_count_aggregates()
    )
    shuffled = observed.select(
        F.when(is_reject, F.xxhash64(*ARRIVAL_ORDER))
        .otherwise(F.col("device_id"))
        .alias("device_id"),
        window(windowing.size_seconds),
        *ARRIVAL_ORDER,
        *MEASURES,
        "record_ms",
        "reason",
        F.when(is_reject, F.col("msg_value")).alias("msg_value"),
    ).repartition("device_id", "window")
    # Without the barrier, Spark would push each branch's filter and projection below the shuffle, duplicating it.
    shared = shuffled.select(
        "device_id",
        "window",
        with_pushdown_barrier(**{name: F.col(name) for name in shuffled.columns[2:]}),
    )
    windows = shared.filter(~is_reject).groupBy("device_id", "window").agg(*aggregates)
    return with_window_bounds(windows), decoding.rejected(shared)
