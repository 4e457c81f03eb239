"""Batch jobs that write tables. Each job overwrites its previous output on rerun and returns the data it wrote."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from streamgauge.functions import formats
from streamgauge.functions.times import HOUR_MS, MINUTE_MS
from streamgauge.functions.values import is_finite
from streamgauge.line_archive import LineArchive, get_rejection_reason
from streamgauge.operators import (
    decoding,
    legacy,
    models,
    replay,
    rollups,
    series,
    words,
)
from streamgauge.operators.decoding import TimeSource
from streamgauge.operators.ordered import RangeSlices, running_count
from streamgauge.operators.rollups import (
    AVERAGE_COLUMNS,
    LIST_COLUMNS,
    MEASURES,
    WINDOW_KEY,
    WindowFunction,
)
from streamgauge.operators.windowing import PAYLOAD_TIME, Windowing
from streamgauge.session import default_settings
from streamgauge.sinks.outputs import Output
from streamgauge.sources.topics import ARRIVAL_ORDER, MESSAGE_SCHEMA, StoredTopic
from streamgauge.storage.scratch import materialize
from streamgauge.storage.tables import AppendTable, SnapshotTable

DECODERS = {"untimed": TimeSource.RECORD, "timed": TimeSource.PAYLOAD}

# If every message is rejected, AQE would prune the empty stage from the plan and lose its observed metrics.
_DISABLE_EMPTY_PROPAGATION_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}

log = logging.getLogger(__name__)


def overwrite_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `table` with `df` and read the result back."""
    return (
        SnapshotTable(df.sparkSession, table)
        .replace(df, partition_by=partition_by)
        .read()
        .select(*df.columns)
    )


def _overwrite_and_log_metrics(
    df: DataFrame, table: str, label: str, metrics: Sequence[Column]
) -> DataFrame:
    """Call `overwrite_table` and log the metrics observed during the write."""
    observation = Observation()
    written_df = overwrite_table(df.observe(observation, *metrics), table)
    log.info("%s: %s", label, observation.get)
    return written_df


def backfill_rollups(
    messages: DataFrame, table: str, windowing: Windowing = PAYLOAD_TIME
) -> DataFrame:
    """Rebuild all rollups from stored messages. No data is dropped as late and every window is emitted."""
    observation = Observation()
    decoded_df = decoding.decode(messages, windowing.clock).drop(
        "topic", "msg_key", "msg_value"
    )
    readings = decoding.select_valid_readings(
        decoded_df.observe(observation, *decoding.reject_count_aggregates())
    )
    rollup_df = rollups.list_rollup(readings, windowing.size_ms).select(
        *WINDOW_KEY, "window_end_ms", *LIST_COLUMNS, *AVERAGE_COLUMNS
    )
    with default_settings(messages.sparkSession, _DISABLE_EMPTY_PROPAGATION_CONF):
        written_df = overwrite_table(rollup_df, table)
    log.info("messages read and rejected: %s", observation.get)
    return written_df


def write_rejected_messages(messages: DataFrame, table: str) -> DataFrame:
    """Write the messages that each decoder rejects, and log the counts by decoder and reason."""
    reject_counts = [
        F.expr(
            f"count_if(decoder = '{decoder}' AND reason = '{reason}') AS {decoder}_{reason}"
        )
        for decoder in DECODERS
        for reason in decoding.REJECT_REASONS
    ]
    return _overwrite_and_log_metrics(
        decoding.find_rejects_by_decoder(messages, DECODERS),
        table,
        "rejected messages",
        reject_counts,
    )


def replay_averages_with_quarantine(
    messages: DataFrame,
    quarantine: str,
    windowing: Windowing = PAYLOAD_TIME,
    max_lead_ms: int = MINUTE_MS,
) -> DataFrame:
    """Replay messages to compute the rollup averages, routing future-dated readings to `quarantine`."""
    replayed_df, future_dated_df = replay.replay_with_clock_guard(
        messages, windowing, max_lead_ms
    )
    SnapshotTable(messages.sparkSession, quarantine).replace(future_dated_df)
    return rollups.mean_rollup(
        replay.filter_emitted_readings(replayed_df), windowing.size_ms
    )


def compute_archive_rollups(
    readings: DataFrame, windowing: Windowing = PAYLOAD_TIME
) -> DataFrame:
    """Roll up archived readings that have a timestamp, ordering each list by `reading_id` descending."""
    timestamped_df = readings.filter("reading_time IS NOT NULL")
    return rollups.list_rollup(timestamped_df, windowing.size_ms, order=["reading_id"])


def publish_archive_rollups(
    readings: DataFrame, topic: Output, batch_id: int = 0
) -> None:
    """Publish rollups of archived readings to `topic` as JSON, skipping readings that JSON can't represent."""
    topic(
        compute_archive_rollups(series.filter_valid_readings(readings)).select(
            *WINDOW_KEY, formats.json_message().alias("value")
        ),
        batch_id,
    )


def republish_archive(
    readings: DataFrame, topic: str, quarantine: str, name: str = "archive"
) -> StoredTopic:
    """Publish archived readings to a single-partition stored topic in device wire format, ordered by `reading_id`.

    Readings with a measure that JSON can't represent go to `quarantine`. The topic's files also store each
    message's `reading_id`, so a rerun appends only new readings, continuing from the next offset.
    """
    spark = readings.sparkSession
    is_serializable = is_finite(*MEASURES)
    archived_df = readings.select(
        "reading_id", "device_id", *MEASURES, "reading_time", "record_time"
    )
    overwrite_table(archived_df.filter(~is_serializable).distinct(), quarantine)

    topic_table = AppendTable(spark, topic, f"{MESSAGE_SCHEMA}, reading_id BIGINT")
    pending_df = archived_df.filter(is_serializable)
    existing_batches = topic_table.batches()
    first_offset = 0
    if existing_batches:
        pending_df = pending_df.join(topic_table.read(), "reading_id", "left_anti")
        first_offset = topic_table.read().count()
    pending_df = materialize(pending_df.distinct())
    messages = (
        RangeSlices(pending_df, [], ["reading_id"])
        .scan(pending_df, place=running_count())
        .select(
            (F.col("place") + (first_offset - 1)).alias("msg_offset"),
            F.lit(0).cast("bigint").alias("msg_partition"),
            F.lit(name).alias("topic"),
            "record_time",
            F.lit(0).alias("timestamp_type"),
            F.lit(None).cast("binary").alias("msg_key"),
            formats.format_sensor_message().cast("binary").alias("msg_value"),
            "reading_id",
        )
    )
    topic_table.append(messages, len(existing_batches))
    return StoredTopic(topic)


def downsample_archive(readings: DataFrame, table: str) -> DataFrame:
    """Write minute, hour and day rollups, partitioned by resolution."""
    return overwrite_table(
        series.rollup_at_resolutions(series.filter_valid_readings(readings)),
        table,
        partition_by=["resolution"],
    )


def apply_to_archive_windows(
    readings: DataFrame,
    table: str,
    window_function: WindowFunction,
    size_ms: int = HOUR_MS,
) -> DataFrame:
    """Apply `window_function` to each device and event-time window of the archive and write the result.

    The function receives deduplicated readings (`reading_id`, `event_ms` and both measures), ordered by id.
    Readings without an event time are skipped.
    """
    timestamped_df = readings.filter("event_ms IS NOT NULL")
    value_columns = ["event_ms", *MEASURES]
    result_df = rollups.apply_window_function(
        timestamped_df,
        size_ms,
        window_function,
        order=["reading_id"],
        values=value_columns,
        distinct=True,
    )
    return overwrite_table(result_df, table)


def compact_rollup_files(
    lines: DataFrame, archive: LineArchive, quarantine: str
) -> DataFrame:
    """Compact small text files into a few per hour in `archive`, without dropping or duplicating lines.

    `lines` has the `file_path`, `line_no` and `line_text` of all files for the hours to compact. Lines outside an
    hourly directory or containing a line break go to `quarantine` with the reason. Returns the archive's lines.
    """
    validated_df = lines.select(
        "file_path", "line_no", "line_text", get_rejection_reason().alias("reason")
    )
    overwrite_table(validated_df.filter("reason IS NOT NULL"), quarantine)
    archive.replace_hours(validated_df.filter("reason IS NULL"))
    return archive.read()


def count_corpus_words(documents: DataFrame, table: str) -> DataFrame:
    """Write word totals for the `text` column, using the same counting rules as the streaming job."""
    return overwrite_table(words.compute_word_totals(documents, F.col("text")), table)


def load_legacy_lines(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write valid rollup lines to `table` as typed rows and invalid ones to `quarantine`, and return their union."""
    parsed_df = legacy.parse_lines(lines).withColumn(
        "bucket", F.substring_index("file_path", "/", 1)
    )
    is_valid = F.col("status") == legacy.STATUS_OK
    parsed_df.persist()
    try:
        valid_df = overwrite_table(parsed_df.filter(is_valid).drop("line_text"), table)
        invalid_df = overwrite_table(parsed_df.filter(~is_valid), quarantine)
    finally:
        parsed_df.unpersist()
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def convert_legacy_topic(
    messages: DataFrame, topic: Output, quarantine: str, batch_id: int = 0
) -> DataFrame:
    """Publish valid legacy messages to a topic as JSON and quarantine the invalid ones.

    Returns the quarantined rows.
    """
    is_valid = F.col("status") == legacy.STATUS_OK
    parsed_df = legacy.parse_messages(messages).select(
        *ARRIVAL_ORDER,
        "status",
        "device_id",
        "reading_count",
        F.col("message").alias("value"),
        F.when(~is_valid, F.col("msg_value")).alias("raw_value"),
    )
    parsed_df.persist()
    try:
        topic(parsed_df.filter(is_valid).drop("raw_value"), batch_id)
        return overwrite_table(parsed_df.filter(~is_valid).drop("value"), quarantine)
    finally:
        parsed_df.unpersist()


def forecast_last_day(readings: DataFrame, table: str) -> DataFrame:
    """Write hourly temperature forecasts for the archive's last day, and log the model and baseline errors."""
    forecast_df = models.forecast_temperatures(
        readings, models.last_day_start(readings)
    )
    return _overwrite_and_log_metrics(
        forecast_df, table, "temperature forecast", models.prediction_errors()
    )


def impute_humidities(readings: DataFrame, table: str) -> DataFrame:
    """Write imputed values for missing or invalid humidity, and log the error on the archive's held-out last day."""
    imputed_df = models.impute_humidity(readings, models.last_day_start(readings))
    return _overwrite_and_log_metrics(
        imputed_df, table, "humidity imputation", models.prediction_errors()
    )
