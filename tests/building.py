"""Builders for small synthetic test inputs, many of them deliberately malformed."""

import json
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from streamgauge.sources.topics import StoredTopic
from streamgauge.streaming.runner import RunConfig

# A multiple of every window size in the tests.
T0 = 1_600_000_200_000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MESSAGES_ARROW_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int64(),
        "topic": pa.string(),
        "record_time": _TIMESTAMP_TYPE,
        "timestamp_type": pa.int32(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)
READINGS_ARROW_SCHEMA = pa.schema(
    {
        "reading_id": pa.int64(),
        "device_id": pa.int64(),
        "temperature": pa.float64(),
        "humidity": pa.float64(),
        "reading_time": _TIMESTAMP_TYPE,
        "record_time": _TIMESTAMP_TYPE,
    }
)
FILE_LINES_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
DOCUMENTS_ARROW_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EVENTS_ARROW_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "value": pa.float64(),
    }
)


def table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Timestamps are given in epoch milliseconds."""
    columns = list(zip(*rows)) or [[]] * len(schema)
    arrays = [
        pa.array(
            column,
            pa.timestamp("ms", dtype.tz) if pa.types.is_timestamp(dtype) else dtype,
        ).cast(dtype)
        for column, dtype in zip(columns, schema.types)
    ]
    return pa.table(arrays, schema=schema)


def make_reading(
    time_ms: int, device: int = 1, temperature: float = 20.0, humidity: float = 50.0
) -> tuple[int, str]:
    """Build a sensor message whose record and payload timestamps are both `time_ms` after `T0`."""
    fields = {
        "timestamp": T0 + time_ms,
        "deviceId": device,
        "temperature": temperature,
        "humidity": humidity,
    }
    return time_ms, json.dumps(fields, separators=(",", ":"))


def make_message_rows(
    timed_values: Iterable[tuple[int, str | bytes | None]], first_offset: int = 0
) -> list[tuple]:
    return [
        (
            offset,
            0,
            "test",
            T0 + time_ms,
            0,
            None,
            value.encode() if isinstance(value, str) else value,
        )
        for offset, (time_ms, value) in enumerate(timed_values, first_offset)
    ]


def messages(spark: SparkSession, values: Iterable[str | bytes | None]) -> DataFrame:
    """Build a DataFrame with one message per value and offsets starting at 0."""
    return spark.createDataFrame(
        table(MESSAGES_ARROW_SCHEMA, make_message_rows((0, value) for value in values))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


class JobHarness:
    """A streaming test harness with an appendable input topic, a checkpoint and output paths."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.topic = base_dir / "input"
        self.topic.mkdir()
        self.sent = 0
        self.once = RunConfig(self.path("checkpoint"))
        self.live = RunConfig(self.path("checkpoint"), "0 seconds")

    def path(self, name: str = "table") -> str:
        return str(self.folder / name)

    def send(self, *timed_values: tuple[int, str | bytes | None]) -> None:
        staging_path = self.topic / f".{self.sent}"
        pq.write_table(
            table(MESSAGES_ARROW_SCHEMA, make_message_rows(timed_values, self.sent)),
            staging_path,
        )
        staging_path.rename(self.topic / f"{self.sent}.parquet")
        self.sent += len(timed_values)

    def stream(self) -> DataFrame:
        return StoredTopic(str(self.topic)).stream(self.spark)


def _make_topic_table(
    rng: random.Random, timed_values: Iterable[tuple[int, bytes | None]]
) -> pa.Table:
    """Build a three-partition topic with offset gaps and rows in random order."""
    rows, offset = [], 2**40
    for index, (time_ms, value) in enumerate(timed_values):
        offset += (index % 3 == 0) * rng.choice([1, 1, 1, 7, 10**6])
        key = rng.choice(
            [None, b"7", b"007", b"", b"unit-7", b' "a" ', b"7 8", b"\xff"]
        )
        rows.append((offset, index % 3, "test", T0 + time_ms, 0, key, value))
    rng.shuffle(rows)
    return table(MESSAGES_ARROW_SCHEMA, rows)


def _make_edge_case_sensor_messages(rng: random.Random) -> pa.Table:
    edge_values = [
        "null",
        "true",
        "false",
        '"7.9"',
        '" -3 "',
        '"1e2"',
        '"NaN"',
        '"1.5d"',
        '""',
        "[1]",
        '{"a":1,"a":2}',
    ]
    edge_values += [
        "-0.0",
        "2e23",
        "5e-4",
        "12500000.0",
        "-1.9",
        "9223372036854775807",
        "9223372036854775808",
    ]
    edge_timestamps = [
        "-1",
        "-10000",
        "0",
        "-62135596800000",
        "-62135596800001",
        "253402300800000",
        "null",
        '"x"',
    ]
    edge_payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"[1,2]",
        b"{}",
        b"\xc1\x9f",
        b"{'deviceId':1}",
    ]
    edge_payloads += [b'{"\\u0061":1,"a":{"b":2}}']

    def make_payload(time_ms: int) -> bytes | None:
        clock_skew = rng.choice([0] * 40 + [-25_000, -3_000, 4_000]) + 90_000 * (
            rng.random() < 0.001
        )
        fields = {
            "timestamp": str(T0 + time_ms + clock_skew),
            "deviceId": str(
                rng.choice([1, 1, 1, 2, 3, -4, 2**60 + 1, 100 + time_ms // 40_000])
            ),
            "temperature": str(rng.choice([30.0, 30.5, 31.0] * 20 + [29.9])),
            "humidity": str(rng.randrange(400, 404) / 10),
        }
        mutation = rng.randrange(60)
        if mutation == 0:
            return rng.choice(edge_payloads)
        if mutation == 1:
            del fields[rng.choice(list(fields))]
        if mutation == 2:
            fields["timestamp"] = rng.choice(edge_timestamps)
        if mutation in (3, 4):
            fields[rng.choice(["deviceId", "humidity"])] = rng.choice(edge_values)
        entries = [f'"{name}":{value}' for name, value in fields.items()]
        if mutation == 5:
            entries.insert(rng.randrange(5), '"temperature":35.5')
        text = "{" + ",".join(entries) + "}"
        return (
            {6: text + " x", 7: text[:-1], 8: f" {text}\r\n", 9: text + text}
            .get(mutation, text)
            .encode()
        )

    # Half-second steps produce ties and timestamps on window boundaries; the gaps close sessions.
    times_ms = [
        index // 4 * 500 + index // 900 * 29_500 - 20_000 * (rng.random() < 0.02)
        for index in range(5000)
    ]
    return _make_topic_table(
        rng, [(time_ms, make_payload(time_ms)) for time_ms in times_ms]
    )


def _make_edge_case_texts(rng: random.Random, count: int) -> list[str | None]:
    vocabulary = ["hot"] * 30 + [
        "",
        "A",
        "a",
        "a\tb",
        "é",
        "é",
        "￮",
        "😀",
        "a b",
        "(x,1)",
        "line\n",
    ]
    vocabulary += [f"w{index}" for index in range(40)]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(1, 20))) for _ in range(count)
    ]
    return texts + [None, "", "   ", " lead", "trail  "]


def _make_edge_case_readings(rng: random.Random) -> pa.Table:
    edge_values = [
        0.0,
        6553.5,
        float("nan"),
        float("inf"),
        float("-inf"),
        5e-4,
        1.25e7,
        2e23,
    ]
    rows = []
    time_ms = T0 - 2 * 86_400_000
    measurements = {}
    for index in range(5000):
        time_ms += rng.choice([0, 0, 1000, 3000, 10_000, 290_000])
        device = rng.choice([1, 1, 1, 0, 2, -3, 2**60 + 1])
        if rng.random() < 0.3 or device not in measurements:
            measurements[device] = (
                rng.randrange(150, 260) / 10,
                rng.randrange(400, 402) / 10,
            )
        temperature, humidity = (
            rng.choice(edge_values) if rng.random() < 0.005 else value
            for value in measurements[device]
        )
        device_time_ms = rng.choice([time_ms] * 30 + [None, 0, -1, time_ms + 10**12])
        rows += [
            (index * 10**6, device, temperature, humidity, device_time_ms, time_ms)
        ] * rng.choice([1] * 30 + [3])
    rng.shuffle(rows)
    return table(READINGS_ARROW_SCHEMA, rows)


def _make_edge_case_legacy_data() -> tuple[list[str], list[bytes | None]]:
    long_list = ", ".join(["-1.5"] * 6000)
    list_cases = [
        ("2", "21.5, 20.0"),
        ("3", "21.5, 20.0"),
        ("2", "NaN, -Infinity"),
        ("2", "5.0E-4, 1.25E7"),
    ]
    list_cases += [("0", ""), ("6000", long_list)]
    lines = [""]
    values = [None, b"", b"probe 1", b"\xff"]
    for device in ("7", "-7", "9223372036854775807", "9223372036854775808"):
        for count, numbers in list_cases:
            line = f"SensorAggregatedResult({device},{count},List({numbers}),List({numbers}))"
            lines += [line, line[:-1], line + line, line + "\n", line.lower()]
            entries = [f'"deviceId" : {device}', f'"count" : {count}']
            entries += ['"avgTemperatures" : 20.75', '"avgHumidity" : NaN']
            entries += [
                f'"temperatureList" : List({numbers})',
                f'"humidityList" : List({numbers})',
            ]
            for variant in (
                entries,
                entries[::-1],
                entries[1:],
                entries[1:] + entries[1:2],
                entries + entries[:1],
            ):
                values.append(("{" + ", ".join(variant) + "}").encode())
    return lines, values


def write_edge_case_dataset(data_dir: Path) -> None:
    """Write all tables with device and word skew, ties, pre-1970 timestamps, nulls, duplicates and malformed data."""
    rng = random.Random(7)
    texts = [
        None if text is None else text.encode()
        for text in _make_edge_case_texts(rng, 600)
    ]
    texts += [b"bad \xff\xe2\x82 bytes \xed\xa0\x80", None]
    lines, legacy_values = _make_edge_case_legacy_data()
    event_values = [None, 1.5, 2.5, 0.1, float("nan"), float("inf")]
    tables = {
        "sensor_messages": _make_edge_case_sensor_messages(rng),
        "text_messages": _make_topic_table(
            rng, [(index * 3000, text) for index, text in enumerate(texts)]
        ),
        "legacy_messages": _make_topic_table(
            rng, [(rng.randrange(10**5), value) for value in legacy_values]
        ),
        "legacy_file_lines": table(
            FILE_LINES_ARROW_SCHEMA,
            [
                (rng.choice(["2020-09-13--12/a/b", "loose"]), line_no, line)
                for line_no, line in enumerate(lines)
            ],
        ),
        "sensor_readings": _make_edge_case_readings(rng),
        "documents": table(
            DOCUMENTS_ARROW_SCHEMA,
            [
                (rng.getrandbits(63) - 2**62, text)
                for text in _make_edge_case_texts(rng, 600)
            ],
        ),
        "events": table(
            EVENTS_ARROW_SCHEMA,
            [
                (
                    index // 3,
                    rng.choice([None, -1, 0, T0, T0 + index * 10**6]),
                    rng.choice([None, 1, 2]),
                    value,
                )
                for index, value in enumerate(
                    rng.choices(event_values, [5, 20, 20, 20, 1, 1], k=300)
                )
            ],
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")


def write_empty_dataset(data_dir: Path) -> None:
    schemas = dict.fromkeys(
        ["sensor_messages", "text_messages", "legacy_messages"], MESSAGES_ARROW_SCHEMA
    )
    schemas |= {
        "legacy_file_lines": FILE_LINES_ARROW_SCHEMA,
        "sensor_readings": READINGS_ARROW_SCHEMA,
        "documents": DOCUMENTS_ARROW_SCHEMA,
        "events": EVENTS_ARROW_SCHEMA,
    }
    for name, schema in schemas.items():
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
