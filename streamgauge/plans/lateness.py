"""Plans that replay the two rollup jobs message by message to show what they emit, drop and keep in state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge import batch
from streamgauge.operators import replay, rollups
from streamgauge.operators.decoding import TimeSource
from streamgauge.operators.rollups import AVERAGE_COLUMNS, LIST_COLUMNS, WINDOW_KEY
from streamgauge.operators.windowing import PAYLOAD_TIME, RECORD_TIME, Windowing
from streamgauge.plans.workspace import Workspace
from streamgauge.sources.dataset import Dataset

CANDIDATE_SIZES_SECONDS = (10, 20)
CANDIDATE_DELAYS_SECONDS = (0, 1, 5, 30, 60, 300, 3600)


def _read_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).messages("sensor_messages")


def _replay_emitted_rollups(messages: DataFrame, windowing: Windowing) -> DataFrame:
    return rollups.list_rollup(
        replay.filter_emitted_readings(replay.replay(messages, windowing)),
        windowing.size_ms,
    )


def late_readings_payload_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings that the payload-time rollup drops as late."""
    return replay.find_late_readings(
        _read_messages(spark, sf_dir), PAYLOAD_TIME
    ).withColumnRenamed("event_ms", "payload_ms")


def late_readings_record_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings that the record-time rollup drops as late despite its watermark delay."""
    return replay.find_late_readings(
        _read_messages(spark, sf_dir), RECORD_TIME
    ).withColumnRenamed("event_ms", "record_ms")


def payload_time_rollup_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproduce the rollups emitted by the payload-time streaming job."""
    return _replay_emitted_rollups(_read_messages(spark, sf_dir), PAYLOAD_TIME).select(
        *WINDOW_KEY, *LIST_COLUMNS, *AVERAGE_COLUMNS
    )


def record_time_rollup_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproduce the rollups written by the record-time streaming job."""
    return _replay_emitted_rollups(_read_messages(spark, sf_dir), RECORD_TIME).select(
        *WINDOW_KEY, *LIST_COLUMNS
    )


def clock_guarded_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute payload-time averages without letting readings over a minute ahead of record time advance the watermark."""
    return batch.replay_averages_with_quarantine(
        _read_messages(spark, sf_dir),
        Workspace(spark, "clock-guard").path("quarantine"),
    )


def open_window_flush(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both jobs' rollups for windows still open at the end of the input, for a shutdown or cutover."""
    messages = _read_messages(spark, sf_dir)

    def rollup_open_windows(job: str, windowing: Windowing) -> DataFrame:
        windows = rollups.list_rollup(
            replay.find_open_window_readings(messages, windowing), windowing.size_ms
        )
        return windows.select(F.lit(job).alias("job"), *WINDOW_KEY, *LIST_COLUMNS)

    return rollup_open_windows("payload_time", PAYLOAD_TIME).unionByName(
        rollup_open_windows("record_time", RECORD_TIME)
    )


def window_close_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when each payload-time window closed, which message closed it and how many readings arrived late."""
    return replay.summarize_window_closings(_read_messages(spark, sf_dir), PAYLOAD_TIME)


def incomplete_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payload-time rollups that are incorrect or missing due to late readings, to republish after a backfill."""
    return replay.find_incomplete_rollups(
        replay.replay(_read_messages(spark, sf_dir), PAYLOAD_TIME)
    )


def message_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the payload-time rollup with its input for each partition."""
    return replay.count_message_outcomes(
        replay.replay(_read_messages(spark, sf_dir), PAYLOAD_TIME, [])
    )


def lateness_by_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the readings that each candidate window size and watermark delay would drop on payload time."""
    messages = _read_messages(spark, sf_dir)
    return replay.count_late_readings_by_setting(
        messages, TimeSource.PAYLOAD, CANDIDATE_SIZES_SECONDS, CANDIDATE_DELAYS_SECONDS
    )
