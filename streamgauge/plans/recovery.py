"""Plans that rehearse stops, failures and late deliveries on a stored topic, as one would before an upgrade."""

import logging
from collections.abc import Iterator
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.functions import formats
from streamgauge.landing import Landing
from streamgauge.operators import decoding, legacy
from streamgauge.operators.revisions import UpsertableRollups
from streamgauge.operators.rollups import (
    AVERAGE_COLUMNS,
    LIST_COLUMNS,
    MEASURES,
    WINDOW_KEY,
)
from streamgauge.operators.windowing import PAYLOAD_TIME
from streamgauge.plans.streams import (
    SENT_ROLLUPS_SCHEMA,
    TEXT_SCHEMA,
    parse_written_lines,
)
from streamgauge.plans.workspace import Workspace
from streamgauge.sources.dataset import Dataset
from streamgauge.sources.topics import ARRIVAL_ORDER, StoredTopic
from streamgauge.storage.tables import BATCH_COLUMN
from streamgauge.streaming import device_jobs, rollup_jobs, word_jobs
from streamgauge.streaming.runner import wait_for_all

log = logging.getLogger(__name__)


class ConsoleOutage(RuntimeError):
    """The failure that the crash rehearsal causes."""


def _split_at_mid_offset(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages up to the offset midway between the least and the greatest, and those after it."""
    least, greatest = messages.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    midway = 0 if least is None else (least + greatest) // 2
    return messages.filter(f"msg_offset <= {midway}"), messages.filter(
        f"msg_offset > {midway}"
    )


def _stream_in_two_runs(work: Workspace, messages: DataFrame) -> Iterator[DataFrame]:
    """Fill a topic in two halves and yield its stream after each, for a job to start on."""
    topic = StoredTopic(work.path("input"))
    for half in _split_at_mid_offset(messages):
        half.write.mode("append").parquet(topic.path)
        yield topic.stream(work.spark)


def word_count_job_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the word count halfway and resume it; returns each word's total at the stop and at the end."""
    work = Workspace(spark, "word-count-restart")
    at_stop, at_end = (
        word_jobs.start_word_totals(stream, work.run(), work.path()).result()
        for stream in _stream_in_two_runs(
            work, Dataset(spark, sf_dir).messages("text_messages")
        )
    )
    return (
        at_end.withColumnRenamed("total_count", "final_count")
        .join(at_stop, "word", "left")
        .selectExpr("word", "coalesce(total_count, 0) AS count_at_stop", "final_count")
    )


def record_time_rollup_job_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the record-time rollup halfway and resume it; its files hold every closed window once."""
    work = Workspace(spark, "record-time-restart")
    for stream in _stream_in_two_runs(
        work, Dataset(spark, sf_dir).messages("sensor_messages")
    ):
        job = rollup_jobs.start_record_time_rollup(
            stream, work.run(), work.path("files")
        ).wait()
    return parse_written_lines(job.read())


def payload_time_rollup_job_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the payload-time rollup halfway and resume it; returns each rollup with the run that emitted it."""
    work = Workspace(spark, "payload-time-restart")
    topic = work.stand_in("topic", SENT_ROLLUPS_SCHEMA)
    console = work.stand_in("console", TEXT_SCHEMA)
    last_batches = []
    for stream in _stream_in_two_runs(
        work, Dataset(spark, sf_dir).messages("sensor_messages")
    ):
        rollup_jobs.start_payload_time_rollup(
            stream, work.run(), topic.append, console.append
        ).wait()
        last_batches.append(max(topic.batches(), default=-1))
    return topic.read().selectExpr(
        *WINDOW_KEY,
        f"if({BATCH_COLUMN} <= {last_batches[0]}, 1, 2) AS run_no",
        *LIST_COLUMNS,
        *AVERAGE_COLUMNS,
    )


def _filter_new_file_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows in those files of an output that an earlier read of it didn't find."""
    # Every write names its files uniquely, and Spark doesn't open those that this filter rules out.
    known = [path.rpartition("/")[2] for path in before.inputFiles()]
    return after.filter(~F.col("_metadata.file_name").isin(known)) if known else after


def rollup_quarantine_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop and resume both rollups, each with a quarantine fed by the same read; returns what each run delivered."""
    work = Workspace(spark, "quarantines")
    topic = work.stand_in("topic", TEXT_SCHEMA)
    console = work.stand_in("console", TEXT_SCHEMA)
    quarantines = {
        name: work.path(f"{name}_quarantine")
        for name in ("record_time", "payload_time")
    }
    lines, rejects = ({name: [] for name in quarantines} for _ in range(2))
    for stream in _stream_in_two_runs(
        work, Dataset(spark, sf_dir).messages("sensor_messages")
    ):
        by_record, by_payload = quarantines.values()
        jobs = (
            rollup_jobs.start_record_time_rollup(
                stream, work.run(), work.path("files"), by_record
            ),
            rollup_jobs.start_payload_time_rollup(
                stream, work.run(), topic.append, console.append, by_payload
            ),
        )
        wait_for_all(jobs)
        for (name, path), job, delivered in zip(
            quarantines.items(), jobs, (jobs[0].read(), console.read())
        ):
            log.info(
                "the %s rollup has rejected and quarantined %d messages in this run",
                name,
                job.rejected(),
            )
            lines[name].append(delivered)
            rejects[name].append(rollup_jobs.quarantine_table(spark, path).read())

    parts = (
        rows.selectExpr(f"'{name}' AS job", f"{run_no} AS run_no", *columns)
        for reads, columns in (
            (lines, ["value AS line"]),
            (rejects, [*ARRIVAL_ORDER, "reason", "raw_value"]),
        )
        for name, (at_stop, at_end) in reads.items()
        for run_no, rows in ((1, at_stop), (2, _filter_new_file_rows(at_stop, at_end)))
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def payload_time_rollup_crash_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail the payload-time rollup between its two outputs and restart it; returns the rollups in each output."""
    work = Workspace(spark, "crash-recovery")
    source = Dataset(spark, sf_dir).topic("sensor_messages")
    topic = work.stand_in("topic", TEXT_SCHEMA)
    console = work.stand_in("console", TEXT_SCHEMA)

    def broken_console(rows: DataFrame, batch_id: int) -> None:
        raise ConsoleOutage(
            f"batch {batch_id} has reached the topic but not the console"
        )

    try:
        rollup_jobs.start_payload_time_rollup(
            source.stream(spark), work.run(), topic.append, broken_console
        ).wait()
    except StreamingQueryException as failure:
        if ConsoleOutage.__name__ not in str(failure):
            raise
    rollup_jobs.start_payload_time_rollup(
        source.stream(spark), work.run(), topic.append, console.append
    ).wait()

    messages, lines = (
        output.read().select("value").distinct() for output in (topic, console)
    )
    sent = messages.select(
        formats.parse_json_message(F.col("value")).alias("rollup")
    ).select("rollup.*")
    return sent.select(
        F.lit("topic").alias("sink"), "device_id", *LIST_COLUMNS
    ).unionByName(
        legacy.parse_lines(lines, "value").select(
            F.lit("console").alias("sink"), "device_id", *LIST_COLUMNS
        )
    )


def rollup_late_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the topic into a rollup table in two deliveries, so that late readings revise stored windows."""
    table = UpsertableRollups(
        spark, Workspace(spark, "late-upsert").path(), PAYLOAD_TIME.size_ms
    )
    for delivery, messages in enumerate(
        _split_at_mid_offset(Dataset(spark, sf_dir).messages("sensor_messages"))
    ):
        table.merge(decoding.readings(messages, PAYLOAD_TIME.clock), delivery)
    return table.read().select(
        *WINDOW_KEY, *LIST_COLUMNS, *AVERAGE_COLUMNS, "was_revised"
    )


def quarantine_redrive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the topic and move what can be repaired out of the quarantine; returns the fate of each reject."""
    work = Workspace(spark, "redrive")
    paths = work.path("readings"), work.path("quarantine")
    device_jobs.start_ingest(
        Dataset(spark, sf_dir).batches("sensor_messages"), work.run(), *paths
    ).wait()
    tables = Landing(spark, *paths)
    tables.redrive()
    recovered = tables.recovered().select(
        *ARRIVAL_ORDER,
        F.lit("recovered").alias("outcome"),
        "device_id",
        *MEASURES,
        "payload_ms",
    )
    left = tables.quarantine().select(
        *ARRIVAL_ORDER, F.lit("quarantined").alias("outcome")
    )
    return recovered.unionByName(left, allowMissingColumns=True)
