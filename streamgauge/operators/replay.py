"""Batch simulation of a rollup job whose watermark advances after every message.

A streaming job advances its watermark between micro-batches, so which readings it drops depends on
timing. The replay is the deterministic worst case: each message is checked against the watermark set
by all earlier messages, across all devices and partitions.

A reading is late if it arrives after the message that closed its window. Closing messages are found
by aggregation, so classifying the readings doesn't require shuffling them. Only the reports that need
the exact watermark sort the messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.functions.times import SECOND_MS, window_end, window_start
from streamgauge.operators import decoding, rollups
from streamgauge.operators.decoding import TimeSource
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.ordered import RangeSlices, max_before, min_before
from streamgauge.operators.windowing import Windowing
from streamgauge.sources.topics import ARRIVAL_ORDER
from streamgauge.storage.scratch import materialize

READING_COLUMNS = ("device_id", *rollups.MEASURES)
_TIMELINE_COLUMNS = (*ARRIVAL_ORDER, "record_ms", "event_ms")

# Message outcomes. A message is open if its window has not closed by the end of the input.
REJECTED, LATE, EMITTED, OPEN = FATES = ("rejected", "late", "emitted", "open")


def _build_timeline(
    messages_df: DataFrame, clock: TimeSource, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all messages with their timestamps, `is_reading` and `columns`, and the event times that advance the watermark.

    The event times are cheap to re-read, and messages are decoded only once: record timestamps need
    no decoding, and the timeline is materialized for other time sources.
    """
    timeline_df = decoding.decode(messages_df, clock).select(
        *_TIMELINE_COLUMNS, F.isnull("reason").alias("is_reading"), *columns
    )
    if clock is TimeSource.RECORD:
        record_ms = F.unix_millis("record_time")
        return timeline_df, messages_df.select(
            *ARRIVAL_ORDER, record_ms.alias("record_ms"), record_ms.alias("event_ms")
        )
    materialized_df = materialize(timeline_df)
    return materialized_df, materialized_df.filter("is_reading").select(
        *_TIMELINE_COLUMNS
    )


def _find_closing_messages(
    event_times_df: DataFrame, windowing: Windowing
) -> DataFrame:
    """Return each window's `message_count` and `closed_by`, the message that closes it, if any.

    A message closes every window before the one that it advances the watermark into. A window is
    therefore closed by the first message that advances the watermark into any later window.
    """
    event_window = window_start("event_ms", windowing.size_ms).alias("own")
    watermark_window = window_start(
        f"event_ms - {windowing.delay_ms}", windowing.size_ms
    ).alias("reached")
    start_ms = F.col("window_start_ms")
    windows_df = materialize(
        event_times_df.groupBy(event_window, watermark_window, "msg_partition")
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("record_ms", "msg_offset").alias("record_ms"),
            F.count("*").alias("message_count"),
        )
        .withColumn(
            "window_start_ms", F.explode(F.array_distinct(F.array("own", "reached")))
        )
        .groupBy(start_ms)
        .agg(
            F.sum(
                F.when(start_ms == F.col("own"), F.col("message_count")).otherwise(0)
            ).alias("message_count"),
            F.min(
                F.when(
                    start_ms == F.col("reached"), F.struct(*ARRIVAL_ORDER, "record_ms")
                )
            ).alias("first_reached"),
        )
        .withColumn("latest_first", -start_ms)
    )
    closings_df = RangeSlices(windows_df, [], ["latest_first"]).scan(
        windows_df, closed_by=min_before("first_reached")
    )
    return closings_df.select("window_start_ms", "message_count", "closed_by")


def _with_outcome(
    readings_df: DataFrame, event_times_df: DataFrame, windowing: Windowing
) -> DataFrame:
    windowed_df = readings_df.withColumn(
        "window_start_ms", window_start("event_ms", windowing.size_ms)
    )
    joined_df = lookup_join(
        windowed_df,
        _find_closing_messages(event_times_df, windowing),
        "window_start_ms",
        "message_count",
        ARRIVAL_ORDER,
    )
    is_late = F.struct(*ARRIVAL_ORDER) > F.struct(
        *(f"closed_by.{column}" for column in ARRIVAL_ORDER)
    )
    outcome = F.when(F.isnull("closed_by"), OPEN).when(is_late, LATE).otherwise(EMITTED)
    return joined_df.withColumn("fate", outcome).drop("message_count")


def replay(
    messages_df: DataFrame,
    windowing: Windowing,
    columns: Sequence[str] = READING_COLUMNS,
) -> DataFrame:
    """Return every message with the decoded `columns` and its outcome in `fate`. Readings also get their window and `closed_by`."""
    timeline_df, event_times_df = _build_timeline(messages_df, windowing.clock, columns)
    rejected_df = timeline_df.filter("NOT is_reading").withColumn(
        "fate", F.lit(REJECTED)
    )
    readings_df = _with_outcome(
        timeline_df.filter("is_reading"), event_times_df, windowing
    )
    return readings_df.unionByName(rejected_df, allowMissingColumns=True).drop(
        "is_reading"
    )


def replay_with_clock_guard(
    messages_df: DataFrame, windowing: Windowing, max_lead_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Run like `replay`, but quarantine readings whose event time is over `max_lead_ms` ahead of their record timestamp.

    Returns the replayed readings and the quarantined ones, which keep both timestamps and don't advance the watermark.
    """
    readings_df = materialize(
        decoding.readings(messages_df, windowing.clock).select(
            *_TIMELINE_COLUMNS, *READING_COLUMNS
        )
    )
    is_future_dated = F.col("event_ms") - F.col("record_ms") > max_lead_ms
    accepted_df = readings_df.filter(~is_future_dated)
    quarantined_df = readings_df.filter(is_future_dated)
    return _with_outcome(
        accepted_df, accepted_df, windowing
    ), quarantined_df.withColumnRenamed("event_ms", "payload_ms")


def filter_emitted_readings(replayed_df: DataFrame) -> DataFrame:
    """Return the readings included in an emitted rollup."""
    return replayed_df.filter(F.col("fate") == EMITTED)


def find_open_window_readings(
    messages_df: DataFrame, windowing: Windowing
) -> DataFrame:
    """Return the readings whose window is still open at the end of the input. None of them can be late."""
    timeline_df, event_times_df = _build_timeline(
        messages_df, windowing.clock, READING_COLUMNS
    )
    final_watermark_ms = (
        event_times_df.agg(F.max("event_ms")).first()[0] or 0
    ) - windowing.delay_ms
    first_open_window_ms = final_watermark_ms - final_watermark_ms % windowing.size_ms
    if windowing.clock is TimeSource.RECORD:
        # Filter on the source column so that predicate pushdown skips all but the latest files.
        recent_df = messages_df.filter(
            F.col("record_time") >= F.timestamp_millis(F.lit(first_open_window_ms))
        )
        timeline_df, _ = _build_timeline(recent_df, windowing.clock, READING_COLUMNS)
    return timeline_df.filter(
        F.col("is_reading") & (F.col("event_ms") >= first_open_window_ms)
    )


def count_message_outcomes(replayed_df: DataFrame) -> DataFrame:
    """Count the messages with each outcome per topic partition."""
    outcome_counts = (
        F.count_if(F.col("fate") == outcome).alias(f"{outcome}_count")
        for outcome in FATES
    )
    return replayed_df.groupBy("msg_partition").agg(
        F.count("*").alias("message_count"), *outcome_counts
    )


def _filter_closed_windows(replayed_df: DataFrame) -> DataFrame:
    return replayed_df.filter(F.col("fate").isin(EMITTED, LATE))


def summarize_window_closings(
    messages_df: DataFrame, windowing: Windowing
) -> DataFrame:
    """Summarize each closed window with readings: its closing message, delay after the window end, and on-time and late counts."""
    return (
        _filter_closed_windows(replay(messages_df, windowing, []))
        .groupBy(
            "window_start_ms",
            F.col("closed_by.msg_offset").alias("closing_offset"),
            F.col("closed_by.msg_partition").alias("closing_partition"),
            (
                F.col("closed_by.record_ms")
                - F.col("window_start_ms")
                - windowing.size_ms
            ).alias("delay_ms"),
        )
        .agg(
            F.count_if(F.col("fate") == EMITTED).alias("on_time_readings"),
            F.count_if(F.col("fate") == LATE).alias("late_readings"),
        )
    )


def find_incomplete_rollups(replayed_df: DataFrame) -> DataFrame:
    """Return the device windows that dropped late readings, with both their emitted and complete counts and averages.

    A window with only late readings was never emitted; its emitted count is 0 and its emitted averages are null.
    """
    is_on_time = F.col("fate") == EMITTED
    emitted_averages = (
        F.avg(F.when(is_on_time, F.col(measure))).alias(f"emitted_avg_{measure}")
        for measure in rollups.MEASURES
    )
    return (
        _filter_closed_windows(replayed_df)
        .groupBy(*rollups.WINDOW_KEY)
        .agg(
            F.count_if(is_on_time).alias("emitted_count"),
            *emitted_averages,
            *rollups.mean_aggregates(),
        )
        .filter("emitted_count < reading_count")
    )


def _with_max_prior_time(messages_df: DataFrame, clock: TimeSource) -> DataFrame:
    """Return every reading with its device ID and `latest_before`, the maximum event time of all earlier messages."""
    timeline_df, event_times_df = _build_timeline(messages_df, clock, ["device_id"])
    timestamped_df = timeline_df.filter("event_ms IS NOT NULL")
    scanned_df = RangeSlices(event_times_df, [], ARRIVAL_ORDER).scan(
        timestamped_df,
        summarize_from=event_times_df,
        latest_before=max_before("event_ms"),
    )
    return scanned_df.filter("is_reading")


def find_late_readings(messages_df: DataFrame, windowing: Windowing) -> DataFrame:
    """Return the readings that arrived after their window closed, with the watermark at arrival as `clock_ms`."""
    return (
        _with_max_prior_time(messages_df, windowing.clock)
        .withColumn("window_end_ms", window_end("event_ms", windowing.size_ms))
        .withColumn("clock_ms", F.col("latest_before") - windowing.delay_ms)
        .filter("window_end_ms <= clock_ms")
        .select(*ARRIVAL_ORDER, "device_id", "event_ms", "window_end_ms", "clock_ms")
    )


def count_late_readings_by_setting(
    messages_df: DataFrame,
    clock: TimeSource,
    sizes_seconds: Sequence[int],
    delays_seconds: Sequence[int],
) -> DataFrame:
    """Count late readings and affected devices for each window size and watermark delay, using a single replay."""
    settings = {
        f"late_{size}_{delay}": (size, delay)
        for size in sizes_seconds
        for delay in delays_seconds
    }
    late_counts = (
        F.count_if(
            window_end("event_ms", size * SECOND_MS)
            <= F.col("latest_before") - delay * SECOND_MS
        ).alias(name)
        for name, (size, delay) in settings.items()
    )
    device_counts_df = (
        _with_max_prior_time(messages_df, clock)
        .groupBy("device_id")
        .agg(F.count("*").alias("readings"), *late_counts)
    )
    setting_summaries = (
        F.struct(
            F.lit(size).alias("window_seconds"),
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum(name), F.lit(0)).alias("late_readings"),
            F.count_if(F.col(name) > 0).alias("affected_devices"),
            (F.sum(name) / F.sum("readings")).alias("late_share"),
        )
        for name, (size, delay) in settings.items()
    )
    return device_counts_df.agg(F.array(*setting_summaries).alias("settings")).select(
        F.inline("settings")
    )
