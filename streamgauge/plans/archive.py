"""Plans for the archive of decoded readings and for other event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge import batch
from streamgauge.functions import formats
from streamgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from streamgauge.operators import baselines, rollups, series
from streamgauge.operators.rollups import WINDOW_KEY
from streamgauge.operators.window_functions import deadband_filter, temperature_spikes
from streamgauge.operators.windowing import PAYLOAD_TIME
from streamgauge.plans.streams import KEYED_TEXT_SCHEMA
from streamgauge.plans.workspace import Workspace
from streamgauge.sources.dataset import Dataset


def _read_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).readings()


def _read_valid_temperatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return series.filter_valid_readings(_read_archive(spark, sf_dir), ["temperature"])


def rollup_json_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the archive's 10-second rollups to a topic as JSON and return the messages."""
    topic = Workspace(spark, "json-messages").stand_in("topic", KEYED_TEXT_SCHEMA)
    batch.publish_archive_rollups(_read_archive(spark, sf_dir), topic.append)
    return topic.read().select(*WINDOW_KEY, F.col("value").alias("message"))


def archive_republish_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish the archive as sensor messages for the streaming jobs to reprocess, and return the messages."""
    workspace = Workspace(spark, "republish")
    topic = batch.republish_archive(
        _read_archive(spark, sf_dir),
        workspace.path("topic"),
        workspace.path("quarantine"),
    )
    return topic.scan(spark).selectExpr(
        "msg_offset",
        "unix_millis(record_time) AS record_ms",
        "string(msg_value) AS message",
    )


def rollup_legacy_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the archive's 10-second rollups as legacy messages and lines for consumers that still expect them."""
    return batch.compute_archive_rollups(_read_archive(spark, sf_dir)).select(
        *WINDOW_KEY,
        formats.legacy_message().alias("message"),
        formats.rollup_line().alias("line")
    )


def window_function_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find readings more than 5 degrees from their 20-second window's median, using a user-defined window function."""
    readings = _read_valid_temperatures(spark, sf_dir).select(
        "reading_id", "device_id", "event_ms", "temperature"
    )
    spikes = rollups.apply_window_function(
        readings,
        20 * SECOND_MS,
        temperature_spikes(),
        order=["reading_id"],
        values=["temperature"],
        distinct=True,
    )
    return spikes.select(
        "reading_id", *WINDOW_KEY, "temperature", "median_temperature", "reading_count"
    )


def thinned_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep only significant changes per device and hour, using a user-defined Python deadband filter."""
    output_path = Workspace(spark, "thinned").path()
    filtered_readings = batch.apply_to_archive_windows(
        _read_archive(spark, sf_dir), output_path, deadband_filter(), size_ms=HOUR_MS
    )
    return filtered_readings.select(
        "reading_id", *WINDOW_KEY, *rollups.MEASURES, "covered_count"
    )


def multi_resolution_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample the archive into minute, hour and day rollups for long-term storage."""
    return batch.downsample_archive(
        _read_archive(spark, sf_dir), Workspace(spark, "resolutions").path()
    )


def fleet_minute_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the fleet per minute, weighting all devices equally."""
    minute_summary = series.summarize_fleet(
        series.filter_valid_readings(_read_archive(spark, sf_dir))
    )
    return minute_summary.withColumnRenamed("window_start_ms", "minute_start_ms")


def gap_filled_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each device's readings to 10-second averages, interpolating gaps of up to five minutes."""
    windows = rollups.mean_rollup(
        series.filter_valid_readings(_read_archive(spark, sf_dir)), PAYLOAD_TIME.size_ms
    )
    return series.fill_gaps(windows, PAYLOAD_TIME.size_ms, max_gap_ms=5 * MINUTE_MS)


def smoothed_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each device's per-minute mean temperature and its exponentially weighted moving average (alpha = 0.2)."""
    minute_averages = rollups.mean_rollup(
        _read_valid_temperatures(spark, sf_dir), MINUTE_MS, measures=["temperature"]
    )
    return series.smooth_exponentially(
        minute_averages, "avg_temperature", weight=0.2, size_ms=MINUTE_MS
    ).selectExpr(
        "device_id",
        "window_start_ms AS minute_start_ms",
        "avg_temperature",
        "smoothed AS smoothed_temperature",
    )


def stuck_sensor_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of five or more readings with identical measures, which suggest a stuck sensor."""
    runs = series.find_stuck_runs(
        series.filter_valid_readings(_read_archive(spark, sf_dir)), min_length=5
    )
    return runs.select(
        "first_reading_id",
        "device_id",
        "first_ms",
        "last_ms",
        "reading_count",
        *rollups.MEASURES
    )


def approx_temperature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each device's daily 5th, 50th and 95th temperature percentiles without collecting value lists."""
    daily_quantiles = series.estimate_temperature_quantiles(
        _read_valid_temperatures(spark, sf_dir),
        DAY_MS,
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
    )
    return daily_quantiles.withColumnRenamed("window_start_ms", "day_start_ms")


def clipped_device_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each device's baseline temperature after clipping outliers such as faults and spurious zeros."""
    return baselines.clipped_baselines(_read_archive(spark, sf_dir))


def device_climate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group devices into four climate clusters by average temperature and humidity."""
    return baselines.climate_clusters(_read_archive(spark, sf_dir))


def temperature_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each device's hourly temperatures for the archive's last day from the preceding days."""
    return batch.forecast_last_day(
        _read_archive(spark, sf_dir), Workspace(spark, "forecast").path()
    )


def humidity_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute invalid humidity values from device and temperature, and predict the last day's for validation."""
    return batch.impute_humidities(
        _read_archive(spark, sf_dir), Workspace(spark, "imputation").path()
    )


def event_window_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the list rollup to the events table, aggregating event values per user and day."""
    events = Dataset(spark, sf_dir).events()
    daily_rollups = rollups.rollup_events(
        events,
        ["user_id"],
        time="ts",
        order=["event_id"],
        measures=["value"],
        size_ms=DAY_MS,
    )
    return daily_rollups.selectExpr(
        "user_id",
        "window_start_ms",
        "reading_count AS event_count",
        "value_list",
        "avg_value",
    )
