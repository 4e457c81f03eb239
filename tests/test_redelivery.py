"""Tests for republishing the archive and redriving the quarantine, including reruns. All messages are synthetic."""

import math

import pytest
from pyspark.sql import DataFrame

from streamgauge import batch, cli
from streamgauge.landing import Landing
from streamgauge.operators import decoding
from streamgauge.operators.decoding import TimeSource
from streamgauge.storage.folders import Folder
from streamgauge.storage.tables import SnapshotTable
from streamgauge.streaming import device_jobs
from tests.building import (
    READINGS_ARROW_SCHEMA,
    T0,
    messages,
    make_reading,
    collect_sorted_rows,
    table,
)

REPAIRABLE_PAYLOADS = {
    '{"DEVICEID":1,"deviceid":"2.9","temperature":3,"Temperature":9,"humidity":null,"TimeStamp":7}': (
        2,
        3.0,
        0.0,
        7,
    ),
    '{"deviceId":1,"temperature":2,"humidity":3}': (1, 2.0, 3.0, T0),
    '{"deviceId":1,"temperature":2,"humidity":3,"timestamp":1600000000123456789}': (
        1,
        2.0,
        3.0,
        1_600_000_000_123,
    ),
    '{"deviceId":1,"temperature":2,"humidity":3,"timestamp":-62135596800001}': (
        1,
        2.0,
        3.0,
        -62_135_596_800,
    ),
}
UNREPAIRABLE_PAYLOADS = [
    '{"deviceİd":1,"temperature":2,"humidity":3}',
    '{"x":{"deviceId":1}}',
    "[1]",
    "{bad",
    None,
]


def test_republish_writes_each_reading_once_to_a_consumable_topic(spark, bench):
    initial_rows = [
        (30, 2**60 + 1, 5e-4, 0.0, None, T0),
        *[(10, 7, 21.5, 48.0, T0, T0 + 1)] * 2,
        (20, 7, math.nan, 1.0, T0, T0),
    ]
    for rows in (initial_rows, initial_rows, [*initial_rows, (5, 0, 1.0, 2.0, -1, T0)]):
        archive_df = spark.createDataFrame(table(READINGS_ARROW_SCHEMA, rows))
        topic = batch.republish_archive(
            archive_df, bench.path("topic"), bench.path("bad")
        )
    assert collect_sorted_rows(
        topic.scan(spark).selectExpr(
            "msg_offset", "unix_millis(record_time)", "string(msg_value)"
        )
    ) == [
        (
            0,
            T0 + 1,
            f'{{"timestamp":{T0},"deviceId":7,"temperature":21.5,"humidity":48.0}}',
        ),
        (1, T0, '{"deviceId":1152921504606846977,"temperature":5.0E-4,"humidity":0.0}'),
        (2, T0, '{"timestamp":-1,"deviceId":0,"temperature":1.0,"humidity":2.0}'),
    ]
    assert collect_sorted_rows(
        SnapshotTable(spark, bench.path("bad")).read(), "reading_id"
    ) == [(20,)]
    assert decoding.readings(topic.read(spark), TimeSource.RECORD).count() == 3
    ingested_df = device_jobs.start_ingest(
        topic.stream(spark), bench.once, bench.path(), bench.path("rejects")
    ).result()
    assert collect_sorted_rows(ingested_df, "msg_offset", "outcome") == [
        (0, "stored"),
        (1, "missing_field"),
        (2, "stored"),
    ]


@pytest.mark.parametrize(
    "failing_move",
    ["_redriven/1/batch=0", "_redriven/1/batch=1", "quarantine/batch=-1"],
)
def test_interrupted_or_repeated_redrive_moves_each_message_exactly_once(
    spark, bench, monkeypatch, failing_move
):
    paths = bench.path("readings"), bench.path("quarantine")
    landing_zone = Landing(spark, *paths)

    def ingest(*values: str | None) -> None:
        bench.send(*((0, value) for value in values))
        device_jobs.start_ingest(bench.stream(), bench.once, *paths).wait()

    def collect_offsets(*dfs: DataFrame) -> list[list[int]]:
        dfs = dfs or (landing_zone.readings(), landing_zone.quarantine())
        return [
            [offset for (offset,) in collect_sorted_rows(df, "msg_offset")]
            for df in dfs
        ]

    def move_or_fail(
        source: Folder, target: Folder, original_move_to=Folder.move_to
    ) -> Folder:
        if target.path.endswith(failing_move):
            raise OSError("made-up outage")
        return original_move_to(source, target)

    ingest(*REPAIRABLE_PAYLOADS, UNREPAIRABLE_PAYLOADS[0])
    ingest(*UNREPAIRABLE_PAYLOADS[1:], make_reading(0)[1])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(Folder, "move_to", move_or_fail)
        landing_zone.redrive()
    assert collect_offsets() == [[0, 1, 2, 3, 9], [4, 5, 6, 7, 8]]
    landing_zone.redrive()
    assert (
        collect_offsets(*map(spark.read.parquet, paths))
        == collect_offsets()
        == [[0, 1, 2, 3, 9], [4, 5, 6, 7, 8]]
    )
    assert (
        "Join"
        not in landing_zone.quarantine()
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    recovered = collect_sorted_rows(
        landing_zone.recovered(),
        "msg_offset",
        "device_id",
        "temperature",
        "humidity",
        "payload_ms",
    )
    assert [row[1:] for row in recovered] == list(REPAIRABLE_PAYLOADS.values())

    ingest(next(iter(REPAIRABLE_PAYLOADS)), "{bad")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["redrive", "--table", paths[0], "--quarantine", paths[1]])
    assert (
        collect_offsets(*map(spark.read.parquet, paths))
        == collect_offsets()
        == [[0, 1, 2, 3, 9, 10], [4, 5, 6, 7, 8, 11]]
    )


def test_batch_replayed_after_redrive_is_not_quarantined_again(spark, bench):
    landing_zone = Landing(spark, bench.path("readings"), bench.path("quarantine"))
    decoded_df = decoding.decode(
        messages(spark, [next(iter(REPAIRABLE_PAYLOADS)), "{bad"]), TimeSource.PAYLOAD
    )
    landing_zone.land(decoded_df, 0)
    landing_zone.redrive()
    landing_zone.land(decoded_df, 0)
    assert [
        collect_sorted_rows(df, "msg_offset")
        for df in (landing_zone.readings(), landing_zone.quarantine())
    ] == [[(0,)], [(1,)]]
