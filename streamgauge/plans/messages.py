"""Batch plans that decode, audit and aggregate stored sensor messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge import batch
from streamgauge.operators import audits, decoding, rollups
from streamgauge.operators.decoding import TimeSource
from streamgauge.operators.rollups import AVERAGE_COLUMNS, MEASURES, WINDOW_KEY
from streamgauge.operators.windowing import PAYLOAD_TIME
from streamgauge.plans.workspace import Workspace
from streamgauge.sources.dataset import Dataset
from streamgauge.sources.topics import ARRIVAL_ORDER


def _read_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).messages("sensor_messages")


def decode_timed_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode complete messages into typed readings with their payload timestamp."""
    readings = decoding.readings(_read_messages(spark, sf_dir), TimeSource.PAYLOAD)
    return readings.select(*ARRIVAL_ORDER, "device_id", *MEASURES, "payload_ms")


def decode_untimed_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode messages into typed readings with their record timestamp. The payload timestamp is optional."""
    readings = decoding.readings(_read_messages(spark, sf_dir), TimeSource.RECORD)
    return readings.select(*ARRIVAL_ORDER, "device_id", *MEASURES, "record_ms")


def rejected_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the messages rejected by the untimed and timed decoders, with the reason and raw bytes."""
    return batch.write_rejected_messages(
        _read_messages(spark, sf_dir), Workspace(spark, "rejects").path()
    )


def strict_json_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the messages per partition that would fail a strict consumer such as `decoding.require_json`."""
    return audits.count_json_violations(_read_messages(spark, sf_dir))


def payload_time_rollup_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all 10-second device rollups into a table, including late readings."""
    return batch.backfill_rollups(
        _read_messages(spark, sf_dir), Workspace(spark, "backfill").path()
    )


def fallback_time_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 10-second averages on payload time, falling back to record time when it is missing."""
    readings = decoding.readings(
        _read_messages(spark, sf_dir), TimeSource.PAYLOAD_OR_RECORD
    )
    fallback_count = F.count_if(F.isnull("payload_ms")).alias("fallback_count")
    windows = rollups.mean_rollup(readings, PAYLOAD_TIME.size_ms, fallback_count)
    return windows.select(
        *WINDOW_KEY, "reading_count", "fallback_count", *AVERAGE_COLUMNS
    )


def rollup_without_junk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each device's per-minute averages with and without the non-numeric values coerced to zero."""
    minute_averages = audits.compare_coerced_and_numeric_averages(
        _read_messages(spark, sf_dir)
    )
    return minute_averages.withColumnRenamed("window_start_ms", "minute_start_ms")


def coercion_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the JSON types sent in each field to measure silent type coercion."""
    return audits.count_field_types(_read_messages(spark, sf_dir))


def payload_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile all payload keys, including new and misspelt ones."""
    return audits.profile_payload_keys(_read_messages(spark, sf_dir))


def device_clock_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each device's clock skew against record time to find sources of late data."""
    return audits.compute_clock_skew(_read_messages(spark, sf_dir))


def device_window_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure value list lengths per device to find rollups that may exceed the message size limit."""
    return audits.compute_window_load(
        decoding.readings(_read_messages(spark, sf_dir), TimeSource.PAYLOAD),
        PAYLOAD_TIME.size_ms,
    )


def topic_offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report offset gaps, missing values and out-of-order messages per partition of the three stored topics."""
    dataset = Dataset(spark, sf_dir)
    topics = ("sensor_messages", "text_messages", "legacy_messages")
    return audits.compute_partition_health(
        {name: dataset.topic(name).scan(spark) for name in topics}
    )
