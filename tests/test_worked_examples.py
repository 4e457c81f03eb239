"""Tests that check plans against hand-computed results on small, synthetic edge-case datasets."""

import math

import pyarrow.parquet as pq
import pytest

from streamgauge import batch
from streamgauge.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from streamgauge.plans import archive, lateness, messages, migration, streams
from streamgauge.sources.dataset import Dataset
from streamgauge.storage.tables import SnapshotTable
from tests.building import (
    EVENTS_ARROW_SCHEMA,
    FILE_LINES_ARROW_SCHEMA,
    MESSAGES_ARROW_SCHEMA,
    READINGS_ARROW_SCHEMA,
    T0,
    make_message_rows,
    make_reading,
    collect_sorted_rows,
    table,
)

MIDNIGHT = T0 - T0 % DAY_MS + DAY_MS


@pytest.fixture
def dataset(tmp_path):
    def write_tables(**tables) -> str:
        schemas = {
            "sensor_readings": READINGS_ARROW_SCHEMA,
            "legacy_file_lines": FILE_LINES_ARROW_SCHEMA,
            "events": EVENTS_ARROW_SCHEMA,
        }
        for name, rows in tables.items():
            arrow_table = (
                table(schemas[name], rows)
                if name in schemas
                else table(MESSAGES_ARROW_SCHEMA, make_message_rows(rows))
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def make_archive_rows(*rows: tuple) -> list[tuple]:
    """Build archive rows from (device ID, temperature, humidity, event time) tuples."""
    return [(reading_id, *row, T0) for reading_id, row in enumerate(rows)]


def test_sliding_averages(spark, dataset):
    data_dir = dataset(
        sensor_messages=[
            make_reading(9_999, 1, 10.0, 1.0),
            make_reading(10_000, 1, 20.0, 3.0),
            make_reading(60_000, 2),
        ]
    )
    windows_with_both_readings = [
        (1, T0 + start, 2, 15.0, 2.0) for start in range(-40_000, 1, 10_000)
    ]
    assert collect_sorted_rows(streams.sliding_averages(spark, data_dir)) == [
        (1, T0 - 50_000, 1, 10.0, 1.0),
        *windows_with_both_readings,
    ]


def test_fleet_minute_summary(spark, dataset):
    rows = [
        (5, 30.0, 10.0, T0),
        (5, 10.0, 10.0, T0),
        (5, 20.0, 40.0, T0 + 59_999),
        (0, 30.0, 60.0, T0),
    ]
    rows += [
        (5, 1.0, 2.0, T0 + MINUTE_MS),
        (6, 99.0, math.nan, T0),
        (6, math.inf, 1.0, T0),
        (6, 99.0, 1.0, None),
    ]
    actual = collect_sorted_rows(
        archive.fleet_minute_summary(
            spark, dataset(sensor_readings=make_archive_rows(*rows))
        )
    )
    assert actual == [
        (T0, 2, 4, 25.0, 40.0, 30.0, 0),
        (T0 + MINUTE_MS, 1, 1, 1.0, 2.0, 1.0, 5),
    ]


def test_multi_resolution_rollup(spark, dataset):
    rows = [
        (1, 10.0, 1.0, MIDNIGHT),
        (1, 10.0, 1.0, MIDNIGHT + 59_999),
        (1, 40.0, 4.0, MIDNIGHT + MINUTE_MS),
    ]
    rows += [(1, 0.0, 0.0, -1), (1, math.nan, 1.0, MIDNIGHT), (1, 5.0, 1.0, None)]
    pre_epoch_stats = (1, 0.0, 0.0, 0.0, 0.0)
    combined_stats = (3, 20.0, 2.0, 10.0, 40.0)
    assert collect_sorted_rows(
        archive.multi_resolution_rollup(
            spark, dataset(sensor_readings=make_archive_rows(*rows))
        )
    ) == [
        ("day", 1, -DAY_MS, *pre_epoch_stats),
        ("day", 1, MIDNIGHT, *combined_stats),
        ("hour", 1, -HOUR_MS, *pre_epoch_stats),
        ("hour", 1, MIDNIGHT, *combined_stats),
        ("minute", 1, -MINUTE_MS, *pre_epoch_stats),
        ("minute", 1, MIDNIGHT, 2, 10.0, 1.0, 10.0, 10.0),
        ("minute", 1, MIDNIGHT + MINUTE_MS, 1, 40.0, 4.0, 40.0, 40.0),
    ]


def test_coercion_audit(spark, dataset):
    payloads = [
        '{"deviceId":1e999,"temperature":" 1e2 ","humidity":[],"timestamp":1,"timestamp":null}',
        "[1]",
        "{bad",
        None,
    ]
    payloads += [
        '{"deviceId":-0.5,"temperature":"","humidity":{"timestamp":1},"Timestamp":true}'
    ]
    assert collect_sorted_rows(
        messages.coercion_audit(
            spark, dataset(sensor_messages=[(0, payload) for payload in payloads])
        )
    ) == [
        ("deviceId", "number", 2, 1.0),
        ("humidity", "array", 1, 0.5),
        ("humidity", "object", 1, 0.5),
        ("temperature", "numeric_string", 1, 0.5),
        ("temperature", "other_string", 1, 0.5),
        ("timestamp", "absent", 1, 0.5),
        ("timestamp", "null", 1, 0.5),
    ]


def test_payload_key_profile(spark, dataset):
    input_messages = [
        (5, '{"\\u0061":null,"a":{"nested":1},"deviceId":1}'),
        (2, '{"a":1,"deviceid":1}'),
        (9, "{}"),
        (9, '{"b":1} x'),
    ]
    assert collect_sorted_rows(
        messages.payload_key_profile(spark, dataset(sensor_messages=input_messages))
    ) == [
        ("a", False, 2, T0 + 2, T0 + 5),
        ("deviceId", True, 1, T0 + 5, T0 + 5),
        ("deviceid", False, 1, T0 + 2, T0 + 2),
    ]


def test_clock_guarded_rollup_quarantines_excessive_clock_skew(
    spark, dataset, tmp_path
):
    over_skew_limit = (0, make_reading(60_001, 7)[1])
    at_skew_limit = (0, make_reading(60_000, 8)[1])
    data_dir = dataset(
        sensor_messages=[
            make_reading(0, 1, 10.0),
            over_skew_limit,
            make_reading(9_999, 1, 30.0),
            at_skew_limit,
            make_reading(1),
        ]
    )
    assert collect_sorted_rows(lateness.clock_guarded_rollup(spark, data_dir)) == [
        (1, T0, 2, 20.0, 50.0)
    ]

    batch.replay_averages_with_quarantine(
        Dataset(spark, data_dir).messages("sensor_messages"), str(tmp_path / "ahead")
    )
    quarantined_df = SnapshotTable(spark, str(tmp_path / "ahead")).read()
    assert collect_sorted_rows(
        quarantined_df, "msg_offset", "device_id", "record_ms", "payload_ms"
    ) == [(1, 7, T0, T0 + 60_001)]


def test_lateness_by_delay(spark, dataset):
    # T0 is aligned to both window sizes. The max event time advances to 15 s, then to the exact end of the first 20 s window.
    data_dir = dataset(
        sensor_messages=[
            make_reading(15_000),
            make_reading(9_999, 2),
            make_reading(20_000),
            make_reading(0, 2),
            make_reading(10_000, 3),
        ]
    )
    late_counts = {(10, 0): (3, 2), (10, 1): (2, 1), (10, 5): (2, 1), (20, 0): (2, 2)}
    settings = [
        (window_size, delay)
        for window_size in (10, 20)
        for delay in (0, 1, 5, 30, 60, 300, 3600)
    ]
    expected = [
        (
            *setting,
            *late_counts.get(setting, (0, 0)),
            late_counts.get(setting, (0, 0))[0] / 5,
        )
        for setting in settings
    ]
    assert collect_sorted_rows(lateness.lateness_by_delay(spark, data_dir)) == expected


def test_rollup_without_junk(spark, dataset):
    input_messages = [
        make_reading(0, 1, 0, None),
        make_reading(1, 1, " 8 ", True),
        make_reading(59_999, 1, "hot", [2]),
        make_reading(MINUTE_MS, 1, 3.0, 4.0),
    ]
    assert collect_sorted_rows(
        messages.rollup_without_junk(spark, dataset(sensor_messages=input_messages))
    ) == [
        (1, T0, 3, 8 / 3, 1 / 3, 2, 0, 4.0, None),
        (1, T0 + MINUTE_MS, 1, 3.0, 4.0, 1, 1, 3.0, 4.0),
    ]


def test_legacy_device_totals(spark, dataset):
    rollups = [
        "7,3,List(1.0, 2.0, NaN),List(NaN, NaN, Infinity)",
        *["7,1,List(9.0),List(NaN)"] * 2,
        "7,2,List(5.0),List(5.0)",
    ]
    lines = [
        ("hour/file", line_number, f"SensorAggregatedResult({rollup})")
        for line_number, rollup in enumerate(rollups)
    ]
    message = (
        '{"count" : 2, "deviceId" : 7, "avgTemperatures" : 99.0, "avgHumidity" : 99.0, '
        '"humidityList" : List(4.0, 6.0), "temperatureList" : List(1.0, 2.0)}'
    )
    data_dir = dataset(
        legacy_file_lines=lines,
        legacy_messages=[(0, message), (0, message[:-1]), (0, None)],
    )
    assert collect_sorted_rows(migration.legacy_device_totals(spark, data_dir)) == [
        ("file", 7, 3, 5, 5.25, None),
        ("topic", 7, 1, 2, 1.5, 5.0),
    ]


def test_event_window_rollup(spark, dataset):
    events = [
        (1, 0, 4, 1.0),
        (2, DAY_MS - 1, 4, None),
        (2, 5, 4, 5.0),
        (3, DAY_MS, 4, 2.0),
        (4, -1, None, 3.0),
        (5, None, 4, 9.0),
    ]
    actual = sorted(
        map(
            tuple, archive.event_window_rollup(spark, dataset(events=events)).collect()
        ),
        key=lambda row: row[1],
    )
    assert actual == [
        (None, -DAY_MS, 1, [3.0], 3.0),
        (4, 0, 3, [5.0, 0.0, 1.0], 2.0),
        (4, DAY_MS, 1, [2.0], 2.0),
    ]


def test_device_window_load(spark, dataset):
    data_dir = dataset(
        sensor_messages=[
            make_reading(0),
            make_reading(9_999),
            make_reading(9_999),
            make_reading(10_000),
            make_reading(0, 2),
            (0, "{bad"),
        ]
    )
    actual = collect_sorted_rows(
        messages.device_window_load(spark, data_dir),
        "device_id",
        "window_count",
        "longest_list",
    )
    assert actual == [(1, 2, 3), (2, 1, 1)]


def test_incomplete_rollups(spark, dataset):
    input_messages = [
        make_reading(0, 1, 10.0),
        make_reading(0, 3),
        make_reading(10_000),
        make_reading(9_999, 1, 30.0),
        make_reading(5, 2, 7.0),
        make_reading(10_001),
    ]
    assert collect_sorted_rows(
        lateness.incomplete_rollups(spark, dataset(sensor_messages=input_messages))
    ) == [
        (1, T0, 1, 10.0, 50.0, 2, 20.0, 50.0),
        (2, T0, 0, None, None, 1, 7.0, 50.0),
    ]


def test_live_jobs_restore_counts_and_watermarks_on_restart(spark, dataset):
    first_batch = [make_reading(0), (1, "{bad"), make_reading(10_000)]
    second_batch = [make_reading(15_000), make_reading(25_000), (25_001, "{}")]
    # The first reading is late for both rollups, which a job can only detect if it restored its watermark.
    third_batch = [make_reading(5), (30_000, None), make_reading(45_000)]
    data_dir = dataset(
        sensor_messages=first_batch + second_batch + third_batch,
        text_messages=[(0, "a a a a")] * 3,
    )

    def compute_text_size(*reading_counts: int) -> int:
        return sum(
            len("SensorAggregatedResult(1,1,List(),List())")
            + 2 * len(", ".join(["20.0"] * n))
            for n in reading_counts
        )

    def compute_json_size(*reading_counts: int) -> int:
        json_template = (
            '{"deviceId":1,"count":1,"temperatureList":[],"avgTemperatures":20.0,'
        )
        json_template += '"humidityList":[],"avgHumidity":50.0}'
        return sum(
            len(json_template) + 2 * len(",".join(["20.0"] * n)) for n in reading_counts
        )

    assert collect_sorted_rows(streams.live_broker_jobs(spark, data_dir)) == [
        ("payload_time_rollup", "console", 3, compute_text_size(1, 2, 1), 3),
        ("payload_time_rollup", "topic", 3, compute_json_size(1, 2, 1), 3),
        ("record_time_rollup", "files", 2, compute_text_size(3, 1), 3),
        ("word_count", "console", 12, 9 * len("(a,9)") + 3 * len("(a,10)"), 0),
    ]
