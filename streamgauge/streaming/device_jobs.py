"""Streaming jobs that maintain device tables from sensor messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.functions import sketches
from streamgauge.functions.times import MINUTE_MS, SECOND_MS
from streamgauge.landing import READING_COLUMNS, Landing
from streamgauge.operators import decoding
from streamgauge.operators.decoding import TimeSource
from streamgauge.operators.ordered import RangeSlices
from streamgauge.operators.revisions import UpsertableRollups
from streamgauge.operators.rollups import AVERAGE_COLUMNS, MEASURES
from streamgauge.operators.sessions import SUM_COLUMNS, build_partial_sessions
from streamgauge.operators.windowing import PAYLOAD_TIME, RECORD_TIME, Windowing
from streamgauge.sources.topics import ARRIVAL_ORDER
from streamgauge.storage.tables import KeyedTable, SnapshotTable
from streamgauge.streaming import event_time
from streamgauge.streaming.counts import DECODING_METRICS
from streamgauge.streaming.runner import Job, RunConfig

STORED = "stored"
ALERT_SCHEMA = (
    "device_id BIGINT, start_ms BIGINT, end_ms BIGINT, "
    "window_count BIGINT, reading_count BIGINT, peak_temperature DOUBLE"
)
RECORD_TIME_MINUTE_WINDOWS = Windowing(
    TimeSource.RECORD, MINUTE_MS // SECOND_MS, RECORD_TIME.delay_seconds
)


def _decode_with_metrics(messages: DataFrame) -> DataFrame:
    return decoding.decode(messages, TimeSource.PAYLOAD).observe(
        DECODING_METRICS, *decoding.reject_count_aggregates()
    )


def start_ingest(
    messages: DataFrame, run: RunConfig, readings_table: str, quarantine_table: str
) -> Job:
    """Ingest each message exactly once: as a typed reading, or quarantined with its raw payload and reject reason.

    The job's `read` returns the union of both tables, distinguished by the `outcome` column.
    """
    decoded = _decode_with_metrics(messages).selectExpr(
        *READING_COLUMNS, "reason", "if(reason IS NULL, NULL, msg_value) AS msg_value"
    )
    tables = Landing(messages.sparkSession, readings_table, quarantine_table)

    def read_outcomes() -> DataFrame:
        stored = tables.readings().withColumn("outcome", F.lit(STORED))
        return stored.unionByName(
            tables.quarantine().withColumnRenamed("reason", "outcome"),
            allowMissingColumns=True,
        )

    return Job(run.deliver("ingest", decoded, tables.land), read=read_outcomes)


def start_latest_state(messages: DataFrame, run: RunConfig, table: str) -> Job:
    """Upsert each device's latest reading by payload time, along with its last-seen record time."""
    state = (
        decoding.select_valid_readings(_decode_with_metrics(messages))
        .groupBy("device_id")
        .agg(
            F.max(F.struct("payload_ms", *ARRIVAL_ORDER, *MEASURES)).alias("newest"),
            F.max("record_ms").alias("last_record_ms"),
            F.count("*").alias("reading_count"),
        )
        .select("device_id", "newest.*", "last_record_ms", "reading_count")
        .drop(*ARRIVAL_ORDER)
    )
    devices = KeyedTable(messages.sparkSession, table, ["device_id"], state.schema)
    return Job(
        run.deliver("latest-state", state, devices.upsert, mode="update"),
        read=devices.read,
    )


def start_revised_rollups(
    messages: DataFrame, run: RunConfig, table: str, size_ms: int = PAYLOAD_TIME.size_ms
) -> Job:
    """Maintain a payload-time rollup table in which late readings update their windows instead of being dropped."""
    rollups = UpsertableRollups(messages.sparkSession, table, size_ms)
    query = run.for_each_batch(
        "revised-rollups",
        decoding.select_valid_readings(_decode_with_metrics(messages)),
        rollups.merge,
    )
    return Job(query, read=rollups.read)


def start_sessions(
    messages: DataFrame,
    run: RunConfig,
    table: str,
    gap_seconds: int = 30,
    delay_seconds: int = 0,
) -> Job:
    """Append one rollup per device session, in which consecutive readings are at most `gap_seconds` apart.

    Spark's session window buffers and sorts all rows in a task, so readings are pre-aggregated into partial sessions.
    """
    windowing = Windowing(TimeSource.PAYLOAD, gap_seconds, delay_seconds)
    partial_sessions = build_partial_sessions(
        decoding.select_valid_readings(_decode_with_metrics(messages)),
        windowing.size_ms,
    )
    # Emit a start row whose window spans the partial session, and an uncounted end row to advance the watermark.
    boundaries = partial_sessions.withColumn(
        "is_start", F.explode(F.lit([True, False]))
    ).withColumn("event_ms", F.expr("if(is_start, first_ms, last_ms)"))
    gap_duration = F.make_interval(
        secs=F.expr(f"(last_ms - event_ms + {windowing.size_ms}) * 0.001BD")
    )
    count, *sums = (
        F.sum(F.when(F.col("is_start"), F.col(name)))
        for name in ("reading_count", *SUM_COLUMNS)
    )
    sessions = (
        event_time.with_watermark(boundaries, windowing.delay_seconds)
        .groupBy("device_id", F.session_window("event_time", gap_duration))
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            count.alias("reading_count"),
            *(
                (total / count).alias(name)
                for name, total in zip(AVERAGE_COLUMNS, sums)
            ),
        )
        .drop("session_window")
    )
    return run.append("sessions", sessions, table)


def start_active_devices(
    messages: DataFrame,
    run: RunConfig,
    table: str,
    windowing: Windowing = RECORD_TIME_MINUTE_WINDOWS,
) -> Job:
    """Append each closed window's reading count and approximate distinct device count, using a bounded-size sketch."""
    windows = (
        event_time.decode_reading_stream(messages, windowing)
        .groupBy(
            event_time.window(windowing.size_seconds),
            sketches.assign_bucket("device_id"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            sketches.build_bucket_sketch("device_id").alias("devices"),
        )
        .groupBy("window")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            sketches.union("devices").alias("devices"),
        )
    )
    estimates = event_time.with_window_bounds(windows).select(
        "window_start_ms",
        "reading_count",
        F.theta_sketch_estimate("devices").alias("approx_devices"),
    )
    return run.append("active-devices", estimates, table)


def start_heat_alerts(
    messages: DataFrame,
    run: RunConfig,
    table: str,
    min_temperature: float = 30.0,
    min_windows: int = 3,
    windowing: Windowing = PAYLOAD_TIME,
) -> Job:
    """Upsert one alert per run of at least `min_windows` consecutive windows with no reading below `min_temperature`.

    Alerts are keyed by device and start time, so a run that continues in a later batch extends its alert.
    Open runs of any length are saved with the checkpoint.
    """
    spark = messages.sparkSession
    alerts = KeyedTable(spark, table, ["device_id", "start_ms"], ALERT_SCHEMA)
    open_runs = SnapshotTable(spark, f"{run.checkpoint}/open-heat-runs", ALERT_SCHEMA)
    windows = event_time.aggregate_device_windows(
        event_time.decode_reading_stream(messages, windowing),
        windowing.size_seconds,
        F.count("*").alias("reading_count"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("peak_temperature"),
    )
    hot_windows = windows.filter(F.col("lowest") >= min_temperature).selectExpr(
        "device_id",
        "window_start_ms AS start_ms",
        "window_end_ms AS end_ms",
        "1L AS window_count",
        "reading_count",
        "peak_temperature",
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # All windows ending before the batch's latest window are closed, so only runs that reach it can continue.
        is_open = f"end_ms = {batch_df.agg(F.max('end_ms')).first()[0]}"
        is_alert = f"window_count >= {min_windows}"
        partial_runs = batch_df.unionByName(open_runs.read(before=batch_id))
        runs = RangeSlices(partial_runs, ["device_id"], ["start_ms"]).runs(
            partial_runs,
            links={"start_ms": "end_ms"},
            totals={
                "window_count": "sum",
                "reading_count": "sum",
                "peak_temperature": "max",
            },
            keep=f"{is_alert} OR {is_open}",
        )
        runs.persist()
        try:
            alerts.upsert(runs.filter(is_alert), batch_id)
            open_runs.replace(runs.filter(is_open), batch_id)
        finally:
            runs.unpersist()

    return Job(run.deliver("heat-alerts", hot_windows, upsert_alerts), read=alerts.read)
