import json
import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from streamgauge.functions import formats
from streamgauge.operators import legacy
from tests.building import messages

ROLLUP_SCHEMA = (
    "device_id BIGINT, reading_count BIGINT, temperature_list ARRAY<DOUBLE>, humidity_list ARRAY<DOUBLE>, "
    "avg_temperature DOUBLE, avg_humidity DOUBLE"
)


def reference_format_double(number: float) -> str:
    if not math.isfinite(number):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(number)]
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    normalized = Decimal(repr(abs(number))).normalize()
    leading_digit, *fraction_digits = normalized.as_tuple().digits
    return f"{'-' * (number < 0)}{leading_digit}.{''.join(map(str, fraction_digits)) or 0}E{normalized.adjusted()}"


def test_formats_doubles_with_shortest_representation(spark):
    rng = random.Random(2)
    numbers = [
        0.0,
        -0.0,
        1e-3,
        9.999e-4,
        9999999.9,
        1e7,
        5e-4,
        1.25e7,
        2e23,
        1e23,
        2.0**-44,
        2.82879384806159e17,
    ]
    numbers += [
        8.964664559044244e18,
        -8.964664559044244e18,
        math.nan,
        math.inf,
        -math.inf,
    ]
    numbers += [
        rng.randrange(-4000, 4000) / 10 / rng.randrange(1, 50) for _ in range(5000)
    ]
    numbers += [
        rng.randrange(1, 1000) * 10.0 ** rng.randrange(-30, 30) for _ in range(2000)
    ]
    df = spark.createDataFrame([(number,) for number in numbers], "number DOUBLE")
    formatted = [
        row[0] for row in df.select(formats.printed_double(F.col("number"))).collect()
    ]
    assert formatted == [reference_format_double(number) for number in numbers]


def test_random_doubles_round_trip_with_minimal_length(spark):
    rng = random.Random(3)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000))
    numbers = [number for number in random_doubles if 1e-300 < abs(number) < math.inf]
    df = spark.createDataFrame([(number,) for number in numbers], "number DOUBLE")
    formatted = [
        row[0] for row in df.select(formats.printed_double(F.col("number"))).collect()
    ]
    assert [float(text) for text in formatted] == numbers
    assert [len(text) for text in formatted] == [
        len(reference_format_double(number)) for number in numbers
    ]


def test_serializes_rollup_in_json_legacy_and_line_formats(spark):
    rollup_df = spark.createDataFrame(
        [(7, 2, [21.5, 20.0], [48.0, 47.5], 20.75, 47.75)], ROLLUP_SCHEMA
    )
    assert tuple(
        rollup_df.select(
            formats.json_message(), formats.legacy_message(), formats.rollup_line()
        ).first()
    ) == (
        '{"deviceId":7,"count":2,"temperatureList":[21.5,20.0],"avgTemperatures":20.75,'
        '"humidityList":[48.0,47.5],"avgHumidity":47.75}',
        '{"deviceId" : 7, "count" : 2, "temperatureList" : List(21.5, 20.0), "avgTemperatures" : 20.75, '
        '"humidityList" : List(48.0, 47.5), "avgHumidity" : 47.75}',
        "SensorAggregatedResult(7,2,List(21.5, 20.0),List(48.0, 47.5))",
    )


def test_json_message_serializes_non_finite_values_as_null(spark):
    rollup_df = spark.createDataFrame(
        [(7, 2, [math.nan, 1.0], [math.inf, 1.0], math.nan, math.inf)], ROLLUP_SCHEMA
    )
    message = json.loads(
        rollup_df.select(formats.json_message()).first()[0],
        parse_constant=lambda name: name,
    )
    assert (message["temperatureList"], message["avgHumidity"]) == ([None, 1.0], None)


def test_all_rollup_formats_round_trip(spark):
    rng = random.Random(4)
    rows = []
    for device, count in [(-(2**63), 1), (2**63 - 1, 3), (0, 20_000)]:
        measurements = [
            [
                rng.uniform(-1, 1) * 10 ** rng.choice([0, 1, 1, 1, -5, 9])
                for _ in range(count)
            ]
            for _ in range(2)
        ]
        rows.append((device, count, *measurements, 1 / 3, -2e23))
    rollups_df = spark.createDataFrame(rows, ROLLUP_SCHEMA)
    columns = ["device_id", "reading_count", "temperature_list", "humidity_list"]

    lines_df = legacy.parse_lines(
        rollups_df.select(formats.rollup_line().alias("line_text"))
    )
    assert [tuple(row) for row in lines_df.select("status", *columns).collect()] == [
        ("ok", *row[:4]) for row in rows
    ]

    json_df = rollups_df.select(formats.json_message().alias("message"))
    assert [
        tuple(row[0])
        for row in json_df.select(
            formats.parse_json_message(F.col("message"))
        ).collect()
    ] == [
        (device, count, temperatures, avg_temperature, humidities, avg_humidity)
        for device, count, temperatures, humidities, avg_temperature, avg_humidity in rows
    ]

    legacy_df = messages(
        spark, [row[0] for row in rollups_df.select(formats.legacy_message()).collect()]
    )
    assert (
        legacy.parse_messages(legacy_df)
        .orderBy("msg_offset")
        .select("message")
        .collect()
        == json_df.collect()
    )
