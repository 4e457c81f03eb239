import pytest

from streamgauge.operators.sessions import build_partial_sessions
from streamgauge.plans import expected_sql, streams
from streamgauge.session import forced_settings
from streamgauge.streaming import device_jobs
from tests.building import T0, make_reading, collect_sorted_rows
from tests.comparing import connect_duckdb


def test_ingest_writes_each_message_exactly_once_across_runs(spark, bench):
    def run_ingest():
        return device_jobs.start_ingest(
            bench.stream(), bench.once, bench.path("readings"), bench.path("bad")
        ).result()

    bench.send(make_reading(0), (1, "{made-up damage"))
    run_ingest()
    bench.send(make_reading(0), (2, None))
    run_ingest()
    outcomes = ["stored", "malformed_json", "stored", "missing_field"]
    assert collect_sorted_rows(run_ingest(), "msg_offset", "outcome") == list(
        enumerate(outcomes)
    )
    readings_df, quarantine_df = (
        spark.read.parquet(bench.path(name)) for name in ("readings", "bad")
    )
    assert collect_sorted_rows(
        readings_df, "msg_offset", "payload_ms", "record_ms"
    ) == [(0, T0, T0), (2, T0, T0)]
    assert collect_sorted_rows(quarantine_df, "msg_offset", "raw_value") == [
        (1, b"{made-up damage"),
        (3, None),
    ]


def test_older_reading_does_not_overwrite_latest_state(bench):
    bench.send(
        make_reading(5000, 1, 20.0),
        make_reading(1000, 2, 30.0),
        make_reading(1000, 3, 5.0),
    )
    device_jobs.start_latest_state(bench.stream(), bench.once, bench.path()).wait()
    bench.send((9000, make_reading(4000, 1, 99.0)[1]), make_reading(1000, 2, 31.0))
    assert collect_sorted_rows(
        device_jobs.start_latest_state(
            bench.stream(), bench.once, bench.path()
        ).result()
    ) == [
        (1, T0 + 5000, 20.0, 50.0, T0 + 9000, 2),
        (2, T0 + 1000, 31.0, 50.0, T0 + 1000, 2),
        (3, T0 + 1000, 5.0, 50.0, T0 + 1000, 1),
    ]


def test_session_continues_across_runs_until_inactivity_exceeds_gap(bench):
    bench.send(make_reading(0), make_reading(30_000), make_reading(40_000, device=2))
    assert (
        collect_sorted_rows(
            device_jobs.start_sessions(
                bench.stream(), bench.once, bench.path()
            ).result()
        )
        == []
    )
    bench.send(
        make_reading(60_000), make_reading(90_001), make_reading(120_001, device=2)
    )
    sessions_df = device_jobs.start_sessions(
        bench.stream(), bench.once, bench.path()
    ).result()
    assert collect_sorted_rows(
        sessions_df, "device_id", "first_ms", "last_ms", "reading_count"
    ) == [
        (1, T0, T0 + 60_000, 3),
        (1, T0 + 90_001, T0 + 90_001, 1),
        (2, T0 + 40_000, T0 + 40_000, 1),
    ]


def test_session_window_sorts_partial_sessions_instead_of_raw_readings(bench):
    bench.send(
        *(
            make_reading(second * 1000, temperature=second % 2)
            for second in range(5000)
        ),
        make_reading(5_029_000, 2),
    )
    job = device_jobs.start_sessions(bench.stream(), bench.once, bench.path()).wait()
    assert collect_sorted_rows(job.read()) == [(1, T0, T0 + 4_999_000, 5000, 0.5, 50.0)]
    assert job.counts["messages"] == 5001

    # These readings do not advance the watermark, so their micro-batch runs last and its plan can be inspected.
    bench.send(*(make_reading(5_000_000 + step, 3) for step in range(5000)))
    (query,) = (
        device_jobs.start_sessions(bench.stream(), bench.once, bench.path())
        .wait()
        .queries
    )
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    output_row_counts = []
    while not node.children().isEmpty():
        if node.nodeName() == "HashAggregate":
            output_row_counts.append(node.metrics().apply("numOutputRows").value())
        node = node.children().head()
    assert output_row_counts[-1] == 2


@pytest.mark.parametrize("rows_at_a_time", [2, 100])
def test_partial_sessions_split_on_gaps_and_chunk_boundaries(spark, rows_at_a_time):
    events = [(1, 10), (1, -20), (2, 10), (1, 41), (1, 40), (1, 72)]
    schema = "device_id BIGINT, event_ms BIGINT, temperature DOUBLE, humidity DOUBLE"
    readings_df = spark.createDataFrame(
        [(*row, 1.0, 2.0) for row in events], schema
    ).coalesce(1)
    with forced_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        partial_sessions = collect_sorted_rows(
            build_partial_sessions(readings_df, 30, rows_at_a_time)
        )
    first_session_parts = (
        [(1, -20, 41, 4)]
        if rows_at_a_time == 100
        else [(1, -20, 10, 2), (1, 40, 40, 1), (1, 41, 41, 1)]
    )
    assert partial_sessions == [
        (*part, part[3], 2 * part[3])
        for part in [*first_session_parts, (1, 72, 72, 1), (2, 10, 10, 1)]
    ]


def test_heat_alert_accumulates_and_extends_across_runs(bench):
    def send_and_collect_alerts(*readings: tuple[int, float]):
        bench.send(
            *(
                make_reading(window * 10_000, temperature=temperature)
                for window, temperature in readings
            )
        )
        return collect_sorted_rows(
            device_jobs.start_heat_alerts(
                bench.stream(), bench.once, bench.path()
            ).result()
        )

    assert send_and_collect_alerts((0, 30.0), (1, 31.0), (2, 32.0)) == []
    assert send_and_collect_alerts((3, 35.0)) == [(1, T0, T0 + 30_000, 3, 3, 32.0)]
    assert send_and_collect_alerts(
        (3, 33.0),
        (4, 40.0),
        (4, 29.9),
        (5, 30.0),
        (6, 30.0),
        (7, 30.0),
        (9, 30.0),
        (10, 30.0),
    ) == [
        (1, T0, T0 + 40_000, 4, 5, 35.0),
        (1, T0 + 50_000, T0 + 80_000, 3, 3, 30.0),
    ]


def test_active_device_estimate_is_within_five_percent_and_ignores_duplicates(bench):
    device_ids = list(range(60_000))
    devices_by_minute = {
        0: [0, 0, 7],
        1: device_ids,
        2: device_ids + device_ids[::-3],
        4: [1],
    }
    bench.send(
        *(
            make_reading(minute * 60_000, device)
            for minute, devices in devices_by_minute.items()
            for device in devices
        )
    )
    low_cardinality, high_cardinality, with_duplicates = collect_sorted_rows(
        device_jobs.start_active_devices(
            bench.stream(), bench.once, bench.path()
        ).result()
    )
    assert low_cardinality == (T0, 3, 2)
    assert high_cardinality[1] == 60_000 and abs(high_cardinality[2] - 60_000) <= 3000
    assert with_duplicates[1:] == (80_000, high_cardinality[2])


def test_active_devices_match_sql_on_sample_data(spark, sample_data):
    closed_windows = connect_duckdb(sample_data).sql(
        f"""SELECT record_ms // 60000 * 60000 AS minute, count(*), count(DISTINCT device_id)
            FROM ({expected_sql.load("decode_untimed_readings")})
            WHERE minute + 60000 <= (SELECT max(epoch_ms(record_time)) - 5000 FROM sensor_messages)
            GROUP BY minute ORDER BY minute"""
    )
    assert (
        collect_sorted_rows(streams.approx_active_devices(spark, sample_data))
        == closed_windows.fetchall()
    )
