"""Command-line interface: `python -m streamgauge <command> --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from streamgauge import batch
from streamgauge.functions.times import HOUR_MS, SECOND_MS
from streamgauge.landing import Landing
from streamgauge.line_archive import LineArchive
from streamgauge.operators import decoding
from streamgauge.operators.decoding import TimeSource
from streamgauge.operators.rollups import WINDOW_KEY
from streamgauge.operators.window_functions import deadband_filter
from streamgauge.operators.windowing import PAYLOAD_TIME, RECORD_TIME, Windowing
from streamgauge.plans import catalog
from streamgauge.session import build_session
from streamgauge.sinks.outputs import ConsoleOutput, KafkaOutput, Output
from streamgauge.sources.dataset import read_archived_readings
from streamgauge.sources.text_files import read_all_lines
from streamgauge.sources.topics import KafkaTopic, StoredTopic, Topic
from streamgauge.storage.tables import AppendTable, SnapshotTable
from streamgauge.streaming import device_jobs, rollup_jobs, word_jobs
from streamgauge.streaming.live import LIVE_TRIGGER_INTERVAL, live_jobs
from streamgauge.streaming.runner import Job, RunConfig, wait_for_all

# Jobs that need only an input stream, a run config and an output table path.
TABLE_JOBS: dict[str, Callable[[DataFrame, RunConfig, str], Job]] = {
    "top-words": word_jobs.start_top_words,
    "frequent-words": word_jobs.start_frequent_words,
    "averages": rollup_jobs.start_averages,
    "sliding-averages": rollup_jobs.start_sliding_averages,
    "deduplicated-averages": rollup_jobs.start_deduplicated_averages,
    "revised-rollups": device_jobs.start_revised_rollups,
    "sessions": device_jobs.start_sessions,
    "latest-state": device_jobs.start_latest_state,
    "active-devices": device_jobs.start_active_devices,
    "heat-alerts": device_jobs.start_heat_alerts,
}

Arguments = argparse.Namespace
Options = argparse.ArgumentParser
CommandHandler = Callable[[SparkSession, Arguments], None]


def _is_path(topic: str) -> bool:
    """Return whether `topic` is a path. Kafka topic names can't contain a slash."""
    return "/" in topic


def _build_kafka_topic(arguments: Arguments, name: str) -> Topic:
    if _is_path(name):
        return StoredTopic(name, arguments.max_per_batch)
    return KafkaTopic(
        arguments.brokers,
        name,
        group=arguments.group,
        starting_offsets=arguments.starting_offsets,
        max_messages_per_batch=arguments.max_per_batch,
        min_tasks=arguments.min_tasks,
        properties=arguments.properties,
    )


def _read_messages(spark: SparkSession, arguments: Arguments) -> DataFrame:
    messages = _build_kafka_topic(arguments, arguments.topic_in).stream(spark)
    return decoding.require_json(messages) if arguments.strict else messages


def _build_topic_output(spark: SparkSession, arguments: Arguments) -> Output:
    if _is_path(arguments.topic_out):
        return AppendTable(spark, arguments.topic_out).append
    return KafkaOutput(arguments.brokers, arguments.topic_out, arguments.properties)


def _run(arguments: Arguments) -> RunConfig:
    return RunConfig(
        arguments.checkpoint, None if arguments.once else arguments.interval
    )


def _build_windowing(arguments: Arguments, default: Windowing) -> Windowing:
    return replace(
        default,
        size_seconds=arguments.window_seconds,
        delay_seconds=arguments.delay_seconds,
    )


def _read_initial_totals(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    return (
        SnapshotTable(spark, arguments.initial_totals).read()
        if arguments.initial_totals
        else None
    )


def _run_word_count(spark: SparkSession, arguments: Arguments) -> None:
    console = ConsoleOutput(word_jobs.OCCURRENCE_ORDER)
    initial_totals = _read_initial_totals(spark, arguments)
    if _is_path(arguments.topic_in) and arguments.max_per_batch:
        topic = StoredTopic(arguments.topic_in)
        word_jobs.count_stored_words(
            spark,
            topic,
            arguments.checkpoint,
            console,
            arguments.max_per_batch,
            initial_totals,
        )
    else:
        word_jobs.start_word_count(
            _read_messages(spark, arguments), _run(arguments), console, initial_totals
        ).wait()


def _run_word_totals(spark: SparkSession, arguments: Arguments) -> None:
    initial_totals = _read_initial_totals(spark, arguments)
    word_jobs.start_word_totals(
        _read_messages(spark, arguments),
        _run(arguments),
        arguments.table,
        initial_totals,
    ).wait()


def _export_word_totals(spark: SparkSession, arguments: Arguments) -> None:
    batch.overwrite_table(
        word_jobs.saved_totals(spark, RunConfig(arguments.checkpoint)), arguments.table
    )


def _run_record_time_rollup(spark: SparkSession, arguments: Arguments) -> None:
    windowing = _build_windowing(arguments, RECORD_TIME)
    rollup_jobs.start_record_time_rollup(
        _read_messages(spark, arguments),
        _run(arguments),
        arguments.output,
        arguments.quarantine,
        windowing,
    ).wait()


def _run_payload_time_rollup(spark: SparkSession, arguments: Arguments) -> None:
    time_source = (
        TimeSource.PAYLOAD_OR_RECORD
        if arguments.fall_back_to_record_time
        else TimeSource.PAYLOAD
    )
    rollup_jobs.start_payload_time_rollup(
        _read_messages(spark, arguments),
        _run(arguments),
        _build_topic_output(spark, arguments),
        ConsoleOutput(WINDOW_KEY[::-1]),
        arguments.quarantine,
        replace(_build_windowing(arguments, PAYLOAD_TIME), clock=time_source),
        arguments.legacy_messages,
    ).wait()


def _run_live_jobs(spark: SparkSession, arguments: Arguments) -> None:
    text_topic = arguments.text_topic
    with live_jobs(
        spark,
        # A per-batch file limit could read a stored topic out of order, which would change the word count output.
        text=(
            StoredTopic(text_topic)
            if _is_path(text_topic)
            else _build_kafka_topic(arguments, text_topic)
        ),
        sensors=_build_kafka_topic(arguments, arguments.topic_in),
        run=_run(arguments),
        word_console=ConsoleOutput(word_jobs.OCCURRENCE_ORDER),
        rollup_folder=arguments.output,
        rollup_topic=_build_topic_output(spark, arguments),
        rollup_console=ConsoleOutput(WINDOW_KEY[::-1]),
        quarantine=arguments.quarantine,
        legacy_messages=arguments.legacy_messages,
        strict=arguments.strict,
    ) as jobs:
        wait_for_all(list(jobs.values()))


def _run_ingest(spark: SparkSession, arguments: Arguments) -> None:
    device_jobs.start_ingest(
        _read_messages(spark, arguments),
        _run(arguments),
        arguments.table,
        arguments.quarantine,
    ).wait()


def _run_redrive(spark: SparkSession, arguments: Arguments) -> None:
    Landing(spark, arguments.table, arguments.quarantine).redrive()


def _republish_archive(spark: SparkSession, arguments: Arguments) -> None:
    batch.republish_archive(
        spark.read.parquet(arguments.archive), arguments.output, arguments.quarantine
    )


def _compress_readings(spark: SparkSession, arguments: Arguments) -> None:
    """Compress an archive with a deadband filter, keeping readings where a measure changed significantly."""
    readings = read_archived_readings(spark, arguments.archive)
    size_ms = arguments.window_seconds * SECOND_MS
    window_function = deadband_filter(
        arguments.temperature_step, arguments.humidity_step
    )
    batch.apply_to_archive_windows(readings, arguments.table, window_function, size_ms)


def _compact_files(spark: SparkSession, arguments: Arguments) -> None:
    lines = (
        read_all_lines(spark, arguments.files)
        if arguments.files
        else spark.read.parquet(arguments.lines)
    )
    batch.compact_rollup_files(
        lines, LineArchive(spark, arguments.output), arguments.quarantine
    )


def _run_table_job(spark: SparkSession, arguments: Arguments) -> None:
    TABLE_JOBS[arguments.command](
        _read_messages(spark, arguments), _run(arguments), arguments.table
    ).wait()


def _run_backfill(spark: SparkSession, arguments: Arguments) -> None:
    messages = _build_kafka_topic(arguments, arguments.topic_in).read(spark)
    batch.backfill_rollups(
        messages,
        arguments.table,
        replace(PAYLOAD_TIME, size_seconds=arguments.window_seconds),
    )


def _convert_legacy_topic(spark: SparkSession, arguments: Arguments) -> None:
    messages = _build_kafka_topic(arguments, arguments.topic_in).read(spark)
    batch.convert_legacy_topic(
        messages, _build_topic_output(spark, arguments), arguments.quarantine
    )


def _run_plan(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined plan on a directory of stored topics and tables."""
    result_df = catalog.discover_plans()[arguments.name](spark, arguments.dataset)
    if arguments.table:
        batch.overwrite_table(result_df, arguments.table)
    else:
        result_df.show()


def _get_help_summary(func: Callable) -> str:
    return (func.__doc__ or "").partition("\n")[0].replace("%", "%%")


def _add_input_options(options: Options) -> None:
    options.epilog = (
        "Any other --name.with.dots VALUE is passed on to the Kafka client."
    )
    topic_help = "input topic, or the path of a stored one"
    options.add_argument(
        "--kafka-topic",
        "--kafka-topic-in",
        dest="topic_in",
        required=True,
        help=topic_help,
    )
    options.add_argument(
        "--bootstrap.servers", dest="brokers", help="brokers; required for Kafka topics"
    )
    options.add_argument(
        "--group.id", dest="group", help="prefix of the consumer group's name"
    )
    options.add_argument(
        "--starting-offsets",
        help="where a first run starts: earliest, latest or offsets as JSON",
    )
    limit_help = "most messages in one batch; for a stored topic most files, except in word-count"
    options.add_argument("--max-per-batch", type=int, help=limit_help)
    options.add_argument(
        "--min-tasks",
        type=int,
        help="fewest tasks that read from Kafka (default: one per core)",
    )


def _add_stream_options(options: Options) -> None:
    _add_input_options(options)
    options.set_defaults(strict=False)
    options.add_argument(
        "--checkpoint", required=True, help="shared folder for the saved progress"
    )
    options.add_argument(
        "--interval",
        default=LIVE_TRIGGER_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    options.add_argument(
        "--once", action="store_true", help="work off the backlog and stop"
    )


def _add_rollup_options(options: Options, default: Windowing) -> None:
    options.add_argument(
        "--window-seconds",
        type=int,
        default=default.size_seconds,
        help="default: %(default)s",
    )
    options.add_argument(
        "--delay-seconds",
        type=int,
        default=default.delay_seconds,
        help="default: %(default)s",
    )
    _add_reject_options(options)


def _add_reject_options(options: Options) -> None:
    options.add_argument("--quarantine", help="table that keeps the rejected messages")
    options.add_argument(
        "--strict", action="store_true", help="fail at a key or value that is not JSON"
    )


def _add_initial_totals_option(options: Options) -> None:
    options.add_argument(
        "--initial-totals",
        help="table of word totals to count on from; needs a new checkpoint",
    )


def _add_topic_output_option(options: Options) -> None:
    options.add_argument(
        "--kafka-topic-out",
        dest="topic_out",
        required=True,
        help="output topic, or a folder for it",
    )


def _add_legacy_option(options: Options) -> None:
    options.add_argument(
        "--legacy-messages",
        action="store_true",
        help="send the old form instead of JSON",
    )


def _add_text_output_option(options: Options) -> None:
    options.add_argument(
        "--output", required=True, help="folder for the hourly text files"
    )


def _add_table_option(options: Options) -> None:
    options.add_argument("--table", required=True, help="folder of the table to write")


def _add_quarantine_option(options: Options) -> None:
    options.add_argument(
        "--quarantine", required=True, help="table that keeps the rejected messages"
    )


def _build_parser() -> Options:
    parser = argparse.ArgumentParser(
        prog="streamgauge", description="Word counts and sensor rollups on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: CommandHandler,
        job: Callable,
        *option_groups: Callable[[Options], None],
    ) -> Options:
        """Add a subcommand, using the first line of `job`'s docstring as its help text."""
        options = subparsers.add_parser(
            name,
            help=_get_help_summary(job),
            description=_get_help_summary(job),
            allow_abbrev=False,
        )
        options.set_defaults(action=handler)
        for add_group in option_groups:
            add_group(options)
        return options

    def add_streaming_command(
        name: str,
        handler: CommandHandler,
        job: Callable,
        *option_groups: Callable[[Options], None],
    ) -> Options:
        return add_command(name, handler, job, _add_stream_options, *option_groups)

    add_streaming_command(
        "word-count",
        _run_word_count,
        word_jobs.start_word_count,
        _add_initial_totals_option,
    )

    options = add_streaming_command(
        "record-time-rollup",
        _run_record_time_rollup,
        rollup_jobs.start_record_time_rollup,
        _add_text_output_option,
    )
    _add_rollup_options(options, RECORD_TIME)

    options = add_streaming_command(
        "payload-time-rollup",
        _run_payload_time_rollup,
        rollup_jobs.start_payload_time_rollup,
        _add_topic_output_option,
    )
    _add_rollup_options(options, PAYLOAD_TIME)
    _add_legacy_option(options)
    options.add_argument(
        "--fall-back-to-record-time",
        action="store_true",
        help="keep readings without a timestamp",
    )

    options = add_streaming_command(
        "live",
        _run_live_jobs,
        live_jobs,
        _add_topic_output_option,
        _add_text_output_option,
        _add_reject_options,
        _add_legacy_option,
    )
    options.add_argument("--text-topic", required=True, help="input of the word count")

    add_streaming_command(
        "ingest",
        _run_ingest,
        device_jobs.start_ingest,
        _add_table_option,
        _add_quarantine_option,
    )
    add_streaming_command(
        "word-totals",
        _run_word_totals,
        word_jobs.start_word_totals,
        _add_table_option,
        _add_initial_totals_option,
    )
    for name, start_job in TABLE_JOBS.items():
        add_streaming_command(name, _run_table_job, start_job, _add_table_option)

    options = add_command(
        "export-word-totals",
        _export_word_totals,
        word_jobs.saved_totals,
        _add_table_option,
    )
    options.add_argument(
        "--checkpoint", required=True, help="the word count's saved progress"
    )

    options = add_command(
        "backfill",
        _run_backfill,
        batch.backfill_rollups,
        _add_input_options,
        _add_table_option,
    )
    options.add_argument(
        "--window-seconds",
        type=int,
        default=PAYLOAD_TIME.size_seconds,
        help="default: %(default)s",
    )

    add_command(
        "redrive",
        _run_redrive,
        Landing.redrive,
        _add_table_option,
        _add_quarantine_option,
    )

    options = add_command(
        "republish-archive",
        _republish_archive,
        batch.republish_archive,
        _add_quarantine_option,
    )
    options.add_argument(
        "--archive", required=True, help="Parquet table of archived readings"
    )
    options.add_argument(
        "--output", required=True, help="folder of the stored topic to write"
    )

    options = add_command(
        "thin-readings", _compress_readings, _compress_readings, _add_table_option
    )
    options.add_argument(
        "--archive", required=True, help="Parquet table of archived readings"
    )
    options.add_argument(
        "--window-seconds",
        type=int,
        default=HOUR_MS // SECOND_MS,
        help="default: %(default)s",
    )
    options.add_argument(
        "--temperature-step", type=float, default=0.5, help="default: %(default)s"
    )
    options.add_argument(
        "--humidity-step", type=float, default=2.0, help="default: %(default)s"
    )

    options = add_command(
        "compact-files",
        _compact_files,
        batch.compact_rollup_files,
        _add_quarantine_option,
    )
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", help="folder of hourly text files, finished or not"
    )
    source_group.add_argument(
        "--lines",
        help="Parquet table with the file_path, line_no and line_text of any files",
    )
    options.add_argument(
        "--output", required=True, help="folder of the archive, apart from the input"
    )

    option_groups = _add_input_options, _add_topic_output_option, _add_quarantine_option
    add_command(
        "convert-legacy-topic",
        _convert_legacy_topic,
        batch.convert_legacy_topic,
        *option_groups,
    )

    options = add_command("plan", _run_plan, _run_plan)
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "plans:\n" + "\n".join(
        f"  {name}: {_get_help_summary(plan)}"
        for name, plan in catalog.discover_plans().items()
    )
    options.add_argument("name", choices=catalog.discover_plans(), metavar="name")
    options.add_argument(
        "--dataset", required=True, help="folder with the <table>.parquet files"
    )
    options.add_argument(
        "--table", help="store the result here instead of showing its first rows"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse and validate the arguments, collecting Kafka client settings in `properties`."""
    parser = _build_parser()
    arguments, extra_args = parser.parse_known_args(argv)
    extra_args = [
        part
        for arg in extra_args
        for part in (arg.split("=", 1) if arg.startswith("--") else [arg])
    ]
    names, values = extra_args[::2], extra_args[1::2]
    are_kafka_properties = len(names) == len(values) and all(
        name.startswith("--") and "." in name for name in names
    )
    if extra_args and not (are_kafka_properties and "topic_in" in arguments):
        parser.error(f"unrecognized arguments: {' '.join(extra_args)}")
    arguments.properties = {
        name.removeprefix("--"): value for name, value in zip(names, values)
    }

    if (
        arguments.command == "word-count"
        and _is_path(arguments.topic_in)
        and arguments.max_per_batch
    ):
        if not arguments.once:
            parser.error("--max-per-batch on a stored topic needs --once")
    if arguments.command == "compact-files" and arguments.output.rstrip("/") == (
        arguments.files or ""
    ).rstrip("/"):
        parser.error("--output must be another folder than --files")
    topics = (
        getattr(arguments, arg_name, None)
        for arg_name in ("topic_in", "topic_out", "text_topic")
    )
    if any(topic and not _is_path(topic) for topic in topics):
        if not arguments.brokers:
            parser.error("--bootstrap.servers is required for Kafka topics")
        if "topic_out" in arguments and not arguments.group:
            parser.error("--group.id is required for Kafka topics")
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("streamgauge").setLevel(logging.INFO)
    arguments.action(build_session(arguments.master), arguments)
