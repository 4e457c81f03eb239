import logging

import pytest

from streamgauge import batch
from streamgauge.functions.times import HOUR_MS
from streamgauge.operators import decoding, replay, revisions, rollups
from streamgauge.operators.decoding import TimeSource
from streamgauge.operators.revisions import UpsertableRollups
from streamgauge.plans import expected_sql, streams
from streamgauge.sources.topics import StoredTopic
from streamgauge.storage.tables import AppendTable
from streamgauge.streaming import device_jobs
from tests.building import (
    MESSAGES_ARROW_SCHEMA,
    T0,
    make_message_rows,
    make_reading,
    collect_sorted_rows,
    table,
)
from tests.comparing import connect_duckdb

# Includes readings that are out of order, on window boundaries, and late for one or both jobs.
TRACE = [
    make_reading(1000, 1, 20.0, 50.0),
    make_reading(4000, 2, 30.0, 70.0),
    make_reading(9999, 1, 22.0, 54.0),
    make_reading(3000, 1, 24.0, 58.0),
    make_reading(10000, 1, 10.0, 40.0),
    make_reading(8000, 2, 32.0, 80.0),
    make_reading(24999, 3, 5.0, 10.0),
    make_reading(19000, 1, 14.0, 38.0),
    make_reading(25000, 3, 7.0, 20.0),
    make_reading(15000, 2, 1.0, 1.0),
]
MISSING_HUMIDITY_PAYLOAD = f'{{"timestamp":{T0 + 30000},"deviceId":1,"temperature":1}}'


def make_fake_sinks(bench) -> tuple[AppendTable, AppendTable]:
    return tuple(
        AppendTable(bench.spark, bench.path(name), "value STRING")
        for name in ("topic", "console")
    )


def collect_sorted_values(df) -> list[str]:
    return sorted(row.value for row in df.collect())


def test_backfill_logs_reject_counts_when_all_messages_are_rejected(
    spark, bench, caplog
):
    bench.send((0, MISSING_HUMIDITY_PAYLOAD), (0, None), (0, "{made-up damage"))
    with caplog.at_level(logging.INFO, "streamgauge"):
        assert (
            collect_sorted_rows(
                batch.backfill_rollups(
                    StoredTopic(str(bench.topic)).read(spark), bench.path()
                )
            )
            == []
        )
    assert "'messages': 3, 'malformed_json': 1, 'missing_field': 2" in caplog.text


def test_rollup_merge_is_idempotent(spark, bench):
    bench.send(*TRACE)
    readings_df = decoding.readings(
        StoredTopic(str(bench.topic)).read(spark), TimeSource.PAYLOAD
    )
    first_df = readings_df.filter("msg_offset < 5")
    second_df = readings_df.filter("msg_offset >= 5")
    rollup_store = UpsertableRollups(spark, bench.path(), 10_000)
    for batch_id, batch_df in [
        (0, first_df),
        (1, second_df),
        (1, second_df),
        (2, second_df),
        (3, first_df),
    ]:
        rollup_store.merge(batch_df, batch_id)

    columns = [*rollups.WINDOW_KEY, *rollups.LIST_COLUMNS, *rollups.AVERAGE_COLUMNS]
    assert collect_sorted_rows(rollup_store.read(), *columns) == collect_sorted_rows(
        rollups.list_rollup(readings_df, 10_000), *columns
    )
    assert collect_sorted_rows(
        rollup_store.read().filter("was_revised"), *rollups.WINDOW_KEY
    ) == [(1, T0 + 10_000), (2, T0)]


@pytest.mark.parametrize(
    "max_hours", [revisions.MAX_PRUNING_HOURS, 1], ids=["pruned", "whole table"]
)
def test_late_readings_of_any_age_update_streaming_rollups(
    spark, bench, monkeypatch, max_hours
):
    monkeypatch.setattr(revisions, "MAX_PRUNING_HOURS", max_hours)
    hour_end_ms = HOUR_MS - T0 % HOUR_MS
    offsets_ms = [-T0 - 1, -T0, hour_end_ms - 1, hour_end_ms, 30 * HOUR_MS]
    initial_readings = [make_reading(ms) for ms in offsets_ms]
    late_readings = [make_reading(ms, temperature=9.0) for ms in offsets_ms[:4]]
    for messages in (initial_readings, [(0, "{made-up damage")], late_readings):
        bench.send(*messages)
        job = device_jobs.start_revised_rollups(
            bench.stream(), bench.once, bench.path()
        ).wait()
        assert job.counts["messages"] == len(messages)

    revised_rows = [
        ((T0 + ms) // 10_000 * 10_000, [9.0, 20.0], True) for ms in offsets_ms[:4]
    ]
    unchanged_row = (T0 + 30 * HOUR_MS, [20.0], False)
    assert collect_sorted_rows(
        job.read(), "window_start_ms", "temperature_list", "was_revised"
    ) == [*revised_rows, unchanged_row]


def test_compaction_rewrites_only_changed_hourly_partitions(spark, bench):
    rollup_store = UpsertableRollups(spark, bench.path(), 10_000, compact_every=2)
    hours = [0, 1, 1, 2, 2]
    for batch_id, hour in enumerate(hours):
        messages_df = spark.createDataFrame(
            table(
                MESSAGES_ARROW_SCHEMA,
                make_message_rows(
                    [make_reading(hour * HOUR_MS, temperature=batch_id)], batch_id
                ),
            )
        )
        rollup_store.merge(decoding.readings(messages_df, TimeSource.PAYLOAD), batch_id)

    slot_dirs = bench.folder.glob("table/snapshots/batch=*/slot_*=*")
    hour_by_slot = {
        (T0 // HOUR_MS + hour) * HOUR_MS % rollup_store.table.slots: hour
        for hour in hours
    }
    written_partitions = sorted(
        (slot_dir.parent.name, hour_by_slot[int(slot_dir.name.partition("=")[2])])
        for slot_dir in slot_dirs
    )
    assert written_partitions == [
        ("batch=1", 0),
        ("batch=1", 1),
        ("batch=3", 1),
        ("batch=3", 2),
    ]
    expected = [(T0, [0.0]), (T0 + HOUR_MS, [2.0, 1.0]), (T0 + 2 * HOUR_MS, [4.0, 3.0])]
    for reader in (rollup_store, UpsertableRollups(spark, bench.path(), 10_000)):
        assert (
            collect_sorted_rows(reader.read(), "window_start_ms", "temperature_list")
            == expected
        )


def test_live_jobs_count_all_words_and_rejects_in_sample_data(spark, sample_data):
    summary = {
        (job, sink): metrics
        for job, sink, *metrics in collect_sorted_rows(
            streams.live_broker_jobs(spark, sample_data)
        )
    }
    conn = connect_duckdb(sample_data)
    (word_metrics,) = conn.sql(
        f"SELECT count(*), sum(strlen(line)) FROM ({expected_sql.load('word_count_job')})"
    ).fetchall()
    reject_counts_sql = f"SELECT decoder, count(*) FROM ({expected_sql.load('rejected_messages')}) GROUP BY decoder"
    reject_counts = dict(conn.sql(reject_counts_sql).fetchall())
    assert summary["word_count", "console"] == [*word_metrics, 0]
    assert summary["record_time_rollup", "files"][2] == reject_counts["untimed"]
    assert summary["payload_time_rollup", "topic"][2] == reject_counts["timed"]
    assert (
        summary["payload_time_rollup", "topic"][0]
        == summary["payload_time_rollup", "console"][0]
        > 0
    )
