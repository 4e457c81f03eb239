import json

import pytest
from pyspark.errors import StreamingQueryException

from streamgauge import cli
from streamgauge.storage.tables import KeyedTable, SnapshotTable
from tests.building import T0, make_reading, collect_sorted_rows

KAFKA_ARGS = ["--bootstrap.servers", "broker:9092", "--group.id", "rollups"]


@pytest.fixture
def run(spark, bench, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_once(command: str, *options: str) -> None:
        common_args = [
            "--kafka-topic",
            str(bench.topic),
            "--checkpoint",
            bench.path("checkpoint"),
            "--once",
        ]
        cli.main([command, *common_args, *options])

    return run_once


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["record-time-rollup", *KAFKA_ARGS, "--output", "/files"], "--kafka-topic"),
        (
            ["record-time-rollup", "--kafka-topic", "in", "--output", "/files"],
            "--bootstrap.servers",
        ),
        (
            ["payload-time-rollup", *KAFKA_ARGS, "--kafka-topic-in", "in"],
            "--kafka-topic-out",
        ),
        (
            [
                "payload-time-rollup",
                *KAFKA_ARGS[:2],
                "--kafka-topic-in",
                "in",
                "--kafka-topic-out",
                "out",
            ],
            "--group.id",
        ),
        (["word-count", "--kafka-topic", "/stored", "--max-per-batch", "5"], "--once"),
        (
            ["word-count", *KAFKA_ARGS, "--kafka-topic", "in", "--misspelt", "1"],
            "unrecognized",
        ),
    ],
)
def test_rejects_missing_and_unknown_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments([*arguments, "--checkpoint", "/progress"])
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_dotted_options_become_client_properties():
    required_args = [
        "--kafka-topic",
        "in",
        "--output",
        "/files",
        "--checkpoint",
        "/progress",
    ]
    argv = [
        "record-time-rollup",
        *KAFKA_ARGS,
        "--fetch.min.bytes",
        "9",
        *required_args,
        "--client.id=a=b",
    ]
    arguments = cli.parse_arguments(argv)
    assert arguments.properties == {"fetch.min.bytes": "9", "client.id": "a=b"}


def test_payload_time_rollup_with_file_backed_topics(spark, bench, run, capsys):
    payload_without_timestamp = json.dumps(
        {"deviceId": 1, "temperature": 22, "humidity": 52}
    )
    bench.send(
        make_reading(1000),
        (2000, payload_without_timestamp),
        (3000, "{made-up damage"),
        make_reading(5000),
    )
    options = [
        "--kafka-topic-out",
        bench.path("out"),
        "--quarantine",
        bench.path("bad"),
        "--window-seconds",
        "5",
    ]
    run("payload-time-rollup", *options, "--fall-back-to-record-time")

    assert (
        capsys.readouterr().out
        == "SensorAggregatedResult(1,2,List(22.0, 20.0),List(52.0, 50.0))\n"
    )
    assert (
        json.loads(spark.read.parquet(bench.path("out")).first().value)[
            "avgTemperatures"
        ]
        == 21.0
    )
    assert collect_sorted_rows(spark.read.parquet(bench.path("bad")), "msg_offset") == [
        (2,)
    ]


def test_live_command_runs_all_three_jobs(spark, bench, run, capsys):
    bench.send(make_reading(1000), make_reading(25_000))
    output_args = [
        "--kafka-topic-out",
        bench.path("out"),
        "--output",
        bench.path("files"),
    ]
    run("live", "--text-topic", str(bench.topic), *output_args)
    line = "SensorAggregatedResult(1,1,List(20.0),List(50.0))"
    assert set(capsys.readouterr().out.splitlines()) == {
        line,
        f"({make_reading(1000)[1]},1)",
        f"({make_reading(25_000)[1]},1)",
    }
    assert [path.read_text() for path in bench.folder.glob("files/[!_]*/part-*")] == [
        f"{line}\n"
    ]


def test_live_command_supports_quarantine_legacy_format_and_strict_mode(
    spark, bench, run
):
    bench.send(make_reading(0), (1, "{made-up damage"), make_reading(10_000))
    options = [
        "--text-topic",
        str(bench.topic),
        "--kafka-topic-out",
        bench.path("out"),
        "--output",
        bench.path("files"),
    ]
    run("live", *options, "--quarantine", bench.path("bad"), "--legacy-messages")
    assert collect_sorted_rows(
        spark.read.parquet(bench.path("bad")), "reason", "raw_value"
    ) == [("malformed_json", b"{made-up damage")]
    assert (
        '"temperatureList" : List(20.0)'
        in spark.read.parquet(bench.path("out")).first().value
    )

    bench.send((10_001, "{more made-up damage"))
    with pytest.raises(StreamingQueryException, match="is not JSON"):
        run("live", *options, "--strict")


def test_exported_word_totals_seed_new_job(spark, bench, run):
    bench.send((0, "a b a"))
    run("word-count")
    cli.main(
        [
            "export-word-totals",
            "--checkpoint",
            bench.path("checkpoint"),
            "--table",
            bench.path("exported"),
        ]
    )
    seed_args = [
        "--checkpoint",
        bench.path("new-checkpoint"),
        "--initial-totals",
        bench.path("exported"),
    ]
    run("word-totals", "--table", bench.path(), *seed_args)
    assert collect_sorted_rows(KeyedTable(spark, bench.path(), ["word"]).read()) == [
        ("a", 4),
        ("b", 2),
    ]


def test_converts_legacy_topic_and_quarantines_malformed_messages(spark, bench, run):
    rollup = {"deviceId": 7, "count": 1, "avgTemperatures": 2.5, "avgHumidity": 48.0}
    legacy_message = json.dumps(rollup, separators=(", ", " : "))[:-1]
    legacy_message += ', "temperatureList" : List(2.5), "humidityList" : List(48.0)}'
    bench.send((0, legacy_message), (0, "made-up damage"))
    output_args = [
        "--kafka-topic-out",
        bench.path("out"),
        "--quarantine",
        bench.path("bad"),
    ]
    cli.main(["convert-legacy-topic", "--kafka-topic", str(bench.topic), *output_args])

    (message,) = spark.read.parquet(bench.path("out")).collect()
    assert json.loads(message.value) == rollup | {
        "temperatureList": [2.5],
        "humidityList": [48.0],
    }
    assert collect_sorted_rows(
        SnapshotTable(spark, bench.path("bad")).read(), "raw_value"
    ) == [(b"made-up damage",)]


def test_backfill_is_idempotent(spark, bench, run):
    bench.send(make_reading(1000), make_reading(2000))
    for _ in range(2):
        cli.main(
            ["backfill", "--kafka-topic", str(bench.topic), "--table", bench.path()]
        )
    assert collect_sorted_rows(
        SnapshotTable(spark, bench.path()).read(), "window_start_ms", "reading_count"
    ) == [(T0, 2)]


def test_runs_plan_by_name(spark, bench, run, sample_data):
    cli.main(
        ["plan", "strict_json_check", "--dataset", sample_data, "--table", bench.path()]
    )
    assert SnapshotTable(spark, bench.path()).read().count() > 0
