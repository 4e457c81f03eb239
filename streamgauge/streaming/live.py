"""Run the word count and both rollups as one long-running application."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamgauge.operators import decoding
from streamgauge.sinks.outputs import Output
from streamgauge.sources.topics import Topic
from streamgauge.streaming.rollup_jobs import (
    start_payload_time_rollup,
    start_record_time_rollup,
)
from streamgauge.streaming.runner import Job, RunConfig
from streamgauge.streaming.word_jobs import start_word_count

# How often a live job polls for messages and advances its watermark.
LIVE_TRIGGER_INTERVAL = "1 second"


@contextmanager
def live_jobs(
    spark: SparkSession,
    text: Topic,
    sensors: Topic,
    run: RunConfig,
    word_console: Output,
    rollup_folder: str,
    rollup_topic: Output,
    rollup_console: Output,
    quarantine: str | None = None,
    legacy_messages: bool = False,
    strict: bool = False,
) -> Iterator[dict[str, Job]]:
    """Run the word count and both rollups concurrently, each resuming from its checkpoint.

    The jobs are stopped when the context exits. `quarantine` stores the messages rejected by the payload-time
    rollup, a superset of those rejected by the record-time rollup. With `strict`, both rollups fail on a
    key or value that isn't valid JSON.
    """

    def read_sensor_stream() -> DataFrame:
        return (
            decoding.require_json(sensors.stream(spark))
            if strict
            else sensors.stream(spark)
        )

    job_factories = {
        "word_count": lambda: start_word_count(text.stream(spark), run, word_console),
        "record_time_rollup": lambda: start_record_time_rollup(
            read_sensor_stream(), run, rollup_folder
        ),
        "payload_time_rollup": lambda: start_payload_time_rollup(
            read_sensor_stream(),
            run,
            rollup_topic,
            rollup_console,
            quarantine,
            legacy_messages=legacy_messages,
        ),
    }
    with ExitStack() as stack:
        jobs = {}
        for name, start_job in job_factories.items():
            jobs[name] = start_job()
            stack.callback(jobs[name].stop)
        yield jobs
