"""Plans that run the streaming sensor jobs over the stored topic."""

from collections import Counter
from functools import reduce
from itertools import islice, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge import batch
from streamgauge.functions import formats
from streamgauge.functions.times import HOUR_MS, window_start
from streamgauge.operators import models
from streamgauge.operators.rollups import WINDOW_KEY
from streamgauge.operators.window_functions import temperature_summary
from streamgauge.plans.workspace import Workspace
from streamgauge.sinks.outputs import HourlyTextFiles
from streamgauge.sources.dataset import Dataset
from streamgauge.sources.relay import TopicRelay
from streamgauge.storage.tables import BATCH_COLUMN
from streamgauge.streaming import device_jobs, rollup_jobs
from streamgauge.streaming.live import LIVE_TRIGGER_INTERVAL, live_jobs

SENT_ROLLUPS_SCHEMA = (
    "device_id BIGINT, window_start_ms BIGINT, reading_count BIGINT, temperature_list ARRAY<DOUBLE>, "
    "humidity_list ARRAY<DOUBLE>, avg_temperature DOUBLE, avg_humidity DOUBLE, value STRING"
)
KEYED_TEXT_SCHEMA = "device_id BIGINT, window_start_ms BIGINT, value STRING"
TEXT_SCHEMA = "value STRING"

NUM_LIVE_DELIVERIES = 3


def _read_backlog_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).backlog("sensor_messages")


def _read_batched_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).batches("sensor_messages")


def parse_written_lines(lines: DataFrame) -> DataFrame:
    """Return each output line of the record-time rollup with its parsed device ID and reading count."""
    fields = formats.rollup_line_values(F.col("value"))
    integer_columns = (
        fields[name].cast("bigint").alias(name) for name in formats.INTEGER_COLUMNS
    )
    return lines.select(*integer_columns, F.col("value").alias("line"))


def record_time_rollup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream 20-second rollups on record time into hourly text files, and return their lines."""
    workspace = Workspace(spark, "record-time-rollup")
    job = rollup_jobs.start_record_time_rollup(
        _read_backlog_stream(spark, sf_dir),
        workspace.run(),
        workspace.path("files"),
        workspace.path("quarantine"),
    )
    return parse_written_lines(job.result())


def payload_time_rollup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream 10-second payload-time rollups to a topic and the console, and return each with its message and line."""
    workspace = Workspace(spark, "payload-time-rollup")
    topic = workspace.stand_in("topic", SENT_ROLLUPS_SCHEMA)
    console = workspace.stand_in("console", KEYED_TEXT_SCHEMA)
    rollup_jobs.start_payload_time_rollup(
        _read_backlog_stream(spark, sf_dir),
        workspace.run(),
        topic.append,
        console.append,
        workspace.path("quarantine"),
    ).wait()
    lines = console.read().drop(BATCH_COLUMN).withColumnRenamed("value", "line")
    return (
        topic.read()
        .drop(BATCH_COLUMN)
        .withColumnRenamed("value", "message")
        .join(lines, list(WINDOW_KEY))
    )


def live_broker_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the three live jobs on a processing-time trigger, with one restart, and summarize their output.

    Stored topics simulate the broker and are replayed in three or more batches while the jobs run. After
    the second batch, the jobs stop and resume from their checkpoint. The watermark advances between
    batches, so readings can be late. `python -m streamgauge live` runs the same jobs on Kafka.
    """
    dataset = Dataset(spark, sf_dir)
    workspace = Workspace(spark, "live")
    word_console, topic, console = (
        workspace.stand_in(name, TEXT_SCHEMA) for name in ("words", "topic", "console")
    )
    file_sink = HourlyTextFiles(workspace.path("files"))
    text_relay = TopicRelay(
        spark, dataset.topic("text_messages"), workspace.path("text")
    )
    sensor_relay = TopicRelay(
        spark, dataset.topic("sensor_messages"), workspace.path("sensors")
    )
    batch_size = dataset.messages_per_batch()
    batches = zip_longest(
        text_relay.deliveries(batch_size, NUM_LIVE_DELIVERIES),
        sensor_relay.deliveries(batch_size, NUM_LIVE_DELIVERIES),
    )
    # Batch size scales with the core count, so partition by cores rather than by a setting tuned for full tables.
    run_config = workspace.run(
        LIVE_TRIGGER_INTERVAL, partitions=spark.sparkContext.defaultParallelism
    )
    rejected_counts: Counter[str] = Counter()
    for run_batches in (islice(batches, NUM_LIVE_DELIVERIES - 1), batches):
        outputs = word_console.append, file_sink.path, topic.append, console.append
        with live_jobs(
            spark, text_relay.topic, sensor_relay.topic, run_config, *outputs
        ) as jobs:
            for _ in run_batches:
                for job in jobs.values():
                    job.catch_up()
        rejected_counts.update({name: job.rejected() for name, job in jobs.items()})

    def summarize_output(
        job_name: str, output_name: str, output_df: DataFrame
    ) -> DataFrame:
        return output_df.select(
            F.lit(job_name).alias("job"),
            F.lit(output_name).alias("output"),
            F.count("*").alias("delivered_count"),
            F.expr("coalesce(sum(octet_length(value)), 0) AS delivered_bytes"),
            F.lit(rejected_counts[job_name]).cast("bigint").alias("rejected_messages"),
        )

    summaries = [
        summarize_output("word_count", "console", word_console.read()),
        summarize_output("record_time_rollup", "files", file_sink.read(spark)),
        summarize_output("payload_time_rollup", "topic", topic.read()),
        summarize_output("payload_time_rollup", "console", console.read()),
    ]
    return reduce(DataFrame.unionByName, summaries)


def sensor_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream every message into a readings table or a quarantine, and aggregate both by hour and outcome."""
    workspace = Workspace(spark, "ingest")
    ingested = device_jobs.start_ingest(
        _read_batched_stream(spark, sf_dir),
        workspace.run(),
        workspace.path("readings"),
        workspace.path("quarantine"),
    ).result()
    return ingested.groupBy(
        window_start("record_ms", HOUR_MS).alias("hour_start_ms"), "outcome"
    ).agg(
        F.count("*").alias("message_count"),
        F.nullifzero(F.count_distinct("device_id")).alias("device_count"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )


def record_time_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream 20-second record-time averages, omitting value lists to keep state small for high-volume devices."""
    workspace = Workspace(spark, "averages")
    return rollup_jobs.start_averages(
        _read_backlog_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def sliding_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream per-device averages over one-minute payload-time windows that slide every ten seconds."""
    workspace = Workspace(spark, "sliding-averages")
    return rollup_jobs.start_sliding_averages(
        _read_backlog_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def deduplicated_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream 10-second averages after deduplicating resent readings."""
    workspace = Workspace(spark, "deduplicated")
    return rollup_jobs.start_deduplicated_averages(
        _read_backlog_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def window_function_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream an order-dependent temperature summary of each closed window using a custom window function."""
    workspace = Workspace(spark, "window-summary")
    job = rollup_jobs.start_window_function(
        _read_backlog_stream(spark, sf_dir),
        workspace.run(),
        workspace.path(),
        temperature_summary,
    )
    return job.result()


def device_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream one rollup per device session, using a 30-second inactivity gap."""
    workspace = Workspace(spark, "sessions")
    return device_jobs.start_sessions(
        _read_backlog_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def device_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream each device's latest reading into a table, handling out-of-order messages."""
    workspace = Workspace(spark, "latest-state")
    return device_jobs.start_latest_state(
        _read_batched_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def heat_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream one alert per period in which a device stays at or above 30 degrees for at least three windows."""
    workspace = Workspace(spark, "heat-alerts")
    return device_jobs.start_heat_alerts(
        _read_backlog_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()


def approx_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the approximate number of active devices per minute."""
    workspace = Workspace(spark, "active-devices")
    device_counts = device_jobs.start_active_devices(
        _read_backlog_stream(spark, sf_dir), workspace.run(), workspace.path()
    ).result()
    return device_counts.withColumnRenamed("window_start_ms", "minute_start_ms")


def window_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each device's daily profile on archived readings, and score its streamed 10-second averages against it."""
    workspace = Workspace(spark, "anomaly-scores")
    profiles = batch.overwrite_table(
        models.learn_profiles(Dataset(spark, sf_dir).readings()),
        workspace.path("profiles"),
    )
    return rollup_jobs.start_anomaly_scores(
        _read_backlog_stream(spark, sf_dir), workspace.run(), workspace.path(), profiles
    ).result()
